"""Repair and reshape SCD Type 2 histories, which have one row per key and ``effective_from``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, struct, to_date

from stockwarden.operators.frames import union_all


def with_next_start(
    versions: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the ``effective_from`` of the key's next version. Versions with a null start sort first."""
    return _with_running_extreme(
        versions, key_cols, output_col, col("effective_from"), F.min, desc
    )


def repair_scd_history(versions: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Classify each version in ``scd_status``, truncate overlaps and clear stale ``is_current`` flags.

    An end at or after the next start is moved to one second before that start. Open-ended versions stay
    open, even with a successor. ``next_effective_from`` and ``scd_status`` are inserted after ``is_current``.
    """
    classified = with_next_start(versions, key_cols, "next_effective_from").withColumn(
        "scd_status",
        expr("""CASE WHEN effective_from IS NULL THEN 'MISSING_START_DATE'
                       WHEN effective_to < effective_from THEN 'END_BEFORE_START'
                       WHEN effective_to >= next_effective_from THEN 'OVERLAP'
                       ELSE 'OK' END"""),
    )
    repair_exprs = {
        "effective_to": "IF(scd_status = 'OVERLAP', next_effective_from - INTERVAL 1 SECOND, effective_to)",
        "is_current": "next_effective_from IS NULL AND is_current",
    }
    columns = [f"{repair_exprs.get(name, name)} AS {name}" for name in versions.columns]
    insert_at = versions.columns.index("is_current") + 1
    return classified.selectExpr(
        *columns[:insert_at], "next_effective_from", "scd_status", *columns[insert_at:]
    )


def build_effective_periods(
    repaired: DataFrame, key_cols: Sequence[str], attribute_cols: Sequence[str]
) -> DataFrame:
    """Split a repaired history into non-overlapping periods, each with the latest-starting effective version.

    A version applies from its start until it ends or the next one starts. If it ends first, the
    most recent earlier open-ended version applies again. An event joined on ``valid_from`` and
    ``valid_to`` matches at most one row, however many versions overlap.
    """
    versions = repaired.filter("effective_from IS NOT NULL").select(
        *key_cols,
        "effective_from",
        "effective_to",
        "next_effective_from",
        struct("effective_from", *attribute_cols).alias("version"),
    )
    open_version = expr("IF(effective_to IS NULL, version, NULL)")
    periods = _with_running_extreme(
        versions, key_cols, "older_open", open_version, F.max, asc
    ).selectExpr(
        *key_cols,
        """stack(2,
            effective_from, least(effective_to, next_effective_from), version,
            greatest(effective_from, effective_to), next_effective_from,
                IF(effective_to IS NULL, NULL, older_open)
        ) AS (valid_from, valid_to, governing)""",
    )
    return periods.filter(
        "governing IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)"
    ).select(*key_cols, "valid_from", "valid_to", "governing.*")


def _with_running_extreme(
    versions: DataFrame,
    key_cols: Sequence[str],
    output_col: str,
    value: Column,
    agg_fn: Callable[[str], Column],
    sort_fn: Callable[[str], Column],
) -> DataFrame:
    """Add the running min or max (``agg_fn``) of ``value`` over the key's preceding versions in ``sort_fn`` order.

    The window is partitioned by key and day so that no task processes a key's entire history. The
    result for preceding days is carried in by one seed row, computed from daily aggregates per key.
    """
    frame = (Window.unboundedPreceding, -1)
    cross_day_window = (
        Window.partitionBy(*key_cols).orderBy(sort_fn("_day")).rowsBetween(*frame)
    )
    intraday_window = (
        Window.partitionBy(*key_cols, "_day")
        .orderBy(desc("_seed"), sort_fn("effective_from"))
        .rowsBetween(*frame)
    )
    dated = versions.withColumns({"_day": to_date("effective_from"), "_value": value})
    seeds = (
        dated.groupBy(*key_cols, "_day")
        .agg(agg_fn("_value").alias("_value"))
        .withColumns(
            {"_value": agg_fn("_value").over(cross_day_window), "_seed": lit(True)}
        )
        .filter("_value IS NOT NULL")
    )
    return (
        union_all([dated, seeds])
        .withColumn(output_col, agg_fn("_value").over(intraday_window))
        .filter("_seed IS NULL")
        .drop("_day", "_value", "_seed")
    )
