"""Deterministic surrogate keys that are stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def version_surrogate_key(natural_key: str, effective_from: str) -> Column:
    """The MD5 of text like ``SKU-7|2024-07-01 00:00:00+00``; null if either column is null.

    A fraction of a second is written with three digits, or six if three are not enough.
    """
    return expr(f"""md5(concat(
        {natural_key}, '|', date_format({effective_from}, 'yyyy-MM-dd HH:mm:ss'),
        CASE WHEN unix_micros({effective_from}) % 1000 != 0 THEN date_format({effective_from}, '.SSSSSS')
             WHEN unix_micros({effective_from}) % 1000000 != 0 THEN date_format({effective_from}, '.SSS')
             ELSE '' END,
        '+00'))""")
