"""Pack document pieces into as few sequences as possible, without splitting them further.

Only the length histogram is collected to the driver, where a linear program decides how many sequences
use each combination of lengths. Spark then ranks the pieces of each length and joins them to their slots.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from stockwarden.llm.configurations import Configuration, plan_sequences
from stockwarden.operators.frames import create_literal_df, materialize

# Approximate number of evenly sized buckets used to rank pieces, plus one for each rare length.
_NUM_BUCKETS = 8192


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``max_tokens``; a null or out-of-range
    length raises ``ValueError``. Every row, including duplicates, gets its own position, independent of
    input partitioning. Other columns pass through unless they share a name with an output column.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select("doc_id", "piece", "length", struct("*").alias("row")), "pieces"
    )
    histogram = dict(materialized.groupBy("length").count().take(max_tokens + 1))
    if not all(length in range(1, max_tokens + 1) for length in histogram):
        raise ValueError(f"Every piece must have 1 to {max_tokens} tokens")

    schema = "slot_length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, at bigint"
    slots = broadcast(
        create_literal_df(
            spark, _iter_slots(plan_sequences(histogram, max_tokens)), schema
        )
    )
    join_condition = expr(
        "length = slot_length AND first_rank <= rank AND rank < end_rank"
    )
    return (
        _with_rank_by_length(materialized, histogram)
        .join(slots, join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "at + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed ``tokenize_into_pieces`` output into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _iter_slots(plan: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per length in each configuration, with its range of piece ranks and its start position."""
    next_rank, first_sequence = Counter(), 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, copies in configuration:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * num_sequences, copies, first_sequence, offset
            next_rank[length] += copies * num_sequences
            offset += copies * length
        first_sequence += num_sequences


def _with_rank_by_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Frequent lengths are salted across buckets to avoid skew."""
    total = sum(histogram.values())
    bucket_counts = [
        (length, math.ceil(_NUM_BUCKETS * count / total))
        for length, count in histogram.items()
    ]
    bucket_counts = create_literal_df(
        pieces.sparkSession, bucket_counts, "length bigint, buckets bigint"
    )
    bucketed = pieces.join(broadcast(bucket_counts), "length").withColumn(
        "bucket", pmod(xxhash64("doc_id", "piece"), "buckets")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    )
    ranked = bucketed.withColumn("in_bucket", rank_in_bucket).join(
        broadcast(offsets), ["length", "bucket"]
    )
    return ranked.withColumn("rank", col("earlier") + col("in_bucket") - 1)
