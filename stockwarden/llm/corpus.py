"""Helpers for reading corpus tables and adding result columns to them."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    isnull,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stockwarden.session import configure

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``source_dir``."""
    return configure(spark).read.parquet(f"{source_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Folds are deterministic, and null ids belong to none."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any existing columns with the same names.

    Expanding the struct with a generator ensures it is evaluated only once per row, regardless of
    how many of its fields are selected or filtered on downstream.
    """
    fields = inline(array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def apply_text_udf(
    batch_fn: Callable[[list[bytes]], Sequence[tuple]],
    text_col: str | Column,
    schema: str,
) -> Column:
    """Build a struct column by applying ``batch_fn`` to Arrow batches of UTF-8 texts.

    ``batch_fn`` must return one tuple per text. Null text is treated as empty.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(batch_fn(texts.to_pylist()), arrow_type)

    return process_batch(coalesce(text_col, lit("")).cast("binary"))


def deduplicate_documents(
    docs: DataFrame, dedup_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return the full rows that ``dedup_fn(docs, carry=...)`` marks as ``kept``.

    Rows are keyed by id and content hash, so ids may be duplicated or null. Identical rows are reduced
    to one. The text column is shuffled once.
    """
    present_cols = [name for name in DOCUMENT_COLUMNS if name in docs.columns]
    content_hash = xxhash64(*present_cols, *map(isnull, present_cols))
    keyed_docs = docs.withColumn("_row_key", concat_ws(":", "doc_id", content_hash))
    retained_keys = (
        dedup_fn(keyed_docs, carry=["_row_key"]).where("kept").select("_row_key")
    )
    return (
        keyed_docs.dropDuplicates(["_row_key"])
        .join(retained_keys, "_row_key", "left_semi")
        .drop("_row_key")
    )
