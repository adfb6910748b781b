"""Latest-record deduplication shared by batch, incremental and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

RECENCY_COLUMNS = ("record_updated_at", "ingestion_timestamp")


def keep_latest(
    df: DataFrame,
    key_cols: Sequence[str | Column],
    recency_cols: Sequence[str] = RECENCY_COLUMNS,
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``recency_cols``, breaking ties on the other columns from left to right.

    The greatest values are kept, nulls sort lowest, and null keys are grouped together. The ordering is
    total, so the selected row does not depend on input order, duplicates or batch boundaries. Partial
    aggregation runs before the shuffle, so a key with millions of duplicates shuffles one row per input task.

    If set, ``count_as`` names an extra column holding each key's row count before deduplication.
    """
    excluded_cols = {
        *recency_cols,
        *(column for column in key_cols if isinstance(column, str)),
    }
    order_cols = [
        *recency_cols,
        *(name for name in df.columns if name not in excluded_cols),
    ]
    aggregates = [expr(f"max(struct({', '.join(order_cols)})) AS _winner")]
    columns = [
        f"_winner.{name} AS {name}" if name in order_cols else name
        for name in df.columns
    ]
    if count_as:
        aggregates.append(count("*").alias(count_as))
        columns.append(count_as)
    return df.groupBy(*key_cols).agg(*aggregates).selectExpr(*columns)
