"""Key range predicates for data skipping, and distributed global row numbering."""

from collections.abc import Sequence
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    translate,
    xxhash64,
)

from stockwarden.operators.frames import materialize

_MAX_RANGES = 16
# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


def in_key_ranges(keys: DataFrame) -> Column:
    """Build a range predicate covering every value in the first column of ``keys``.

    The bounds are literals, so the predicate can be pushed down to Parquet. Values that differ only in
    their digits share a range. An outlier such as ``UNKNOWN`` or an empty ID among recent document numbers
    therefore gets its own range instead of widening theirs to cover the whole table.
    """
    name, dtype = keys.dtypes[0]
    key_col = col(name)
    bucket = pmod(
        xxhash64(translate(key_col.cast("string"), digits, "")), lit(_MAX_RANGES)
    )
    bounds = (
        F.min(key_col).cast("string"),
        F.max(key_col).cast("string"),
        bool_or(key_col.isNull()),
    )
    predicate = lit(False)
    for _, low, high, has_null in keys.groupBy(bucket).agg(*bounds).collect():
        if low is not None:
            predicate |= key_col.between(lit(low).cast(dtype), lit(high).cast(dtype))
        if has_null:
            predicate |= key_col.isNull()
    return predicate


def with_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers in ascending order, nulls first, without moving all rows to one partition.

    Rows are range-partitioned and numbered within each partition. Only the partition row counts go
    through a global window, which computes each partition's offset.
    """
    ordered = materialize(
        df.orderBy(*order_cols).withColumn("_place", monotonically_increasing_id()),
        "ordered",
    )
    ordered = ordered.withColumn("_range", shiftright("_place", _ROW_BITS))
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        ordered.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_earlier"))
    )
    row_number = col("_earlier") + col("_place") % (1 << _ROW_BITS) + 1
    return ordered.join(broadcast(offsets), "_range").select(
        row_number.alias(output_col), *df.columns
    )
