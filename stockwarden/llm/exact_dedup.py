"""Exact deduplication in stages: compare lengths, then prefix hashes, then full-text hashes.

Only short signatures are shuffled. A text is normalised and hashed in full only if it is a duplicate
candidate based on its length and prefix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from stockwarden.llm.text import ascii_lower
from stockwarden.operators.frames import materialize
from stockwarden.operators.joins import lookup_join

_SIGNATURE = ["_length", "_prefix"]

# The Bloom filter uses 16 bits per duplicate signature, capped at this many 64-bit blocks.
_FILTER_BLOCKS = 1 << 22
_SIGNATURES_PER_BLOCK = 4


def text_digest() -> Column:
    """Return the hex SHA-256 digest of ASCII-lowercased ``text``. Null is treated as empty."""
    return sha2(ascii_lower(_text_or_empty()), 256)


def exact_duplicates(
    docs: DataFrame, prefix_chars: int = 256, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Exactly
    one row per group is kept: one with the largest id, even if that id is duplicated. Null ids sort
    lowest. Other columns are ignored.
    """
    prefix = ascii_lower(substring(_text_or_empty(), 1, prefix_chars))
    with_signatures = docs.select("doc_id", "text", *carry).withColumns(
        {"_length": octet_length(_text_or_empty()), "_prefix": xxhash64(prefix)}
    )
    duplicate_signatures = _find_duplicate_signatures(
        materialize(with_signatures.select(_SIGNATURE), "signatures")
    )
    hashed = _flag_duplicate_candidates(
        with_signatures, materialize(duplicate_signatures, "contested")
    ).select(
        "doc_id",
        when(col("_is_contested"), unhex(text_digest())).alias("_digest"),
        monotonically_increasing_id().alias("_row"),
        *carry,
    )
    # Row ids are only tie-breakers for duplicate rows; materializing them keeps them stable.
    digests = materialize(hashed, "digests")

    unique_docs = digests.filter("_digest IS NULL").selectExpr(
        "*", "struct(doc_id, _row) AS _keeper", "1L AS group_size"
    )
    candidates = digests.filter("_digest IS NOT NULL")
    groups = candidates.groupBy("_digest").agg(
        F.max(struct("doc_id", "_row")).alias("_keeper"), count("*").alias("group_size")
    )
    return unique_docs.unionByName(
        lookup_join(candidates, groups, ["_digest"], spread_by=["_row"])
    ).select(
        "doc_id",
        col("_keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("_row") == col("_keeper._row")).alias("kept"),
        *carry,
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _find_duplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Return the (length, prefix hash) signatures that occur more than once, pre-filtering by length."""
    duplicate_lengths = (
        signatures.groupBy("_length")
        .agg(count("*").alias("of_length"))
        .filter("of_length > 1")
    )
    same_length = lookup_join(signatures, duplicate_lengths, ["_length"]).filter(
        "of_length IS NOT NULL"
    )
    return (
        same_length.groupBy(_SIGNATURE).count().filter("count > 1").select(_SIGNATURE)
    )


def _flag_duplicate_candidates(
    signed: DataFrame, duplicate_signatures: DataFrame
) -> DataFrame:
    """Add ``_is_contested`` by broadcasting a size-bounded Bloom filter, which avoids shuffling the text.

    The flag is true for every duplicate signature. The few false positives only cost an unnecessary full hash.
    """
    num_blocks = min(
        1 + duplicate_signatures.count() // _SIGNATURES_PER_BLOCK, _FILTER_BLOCKS
    )
    hash_expr = f"xxhash64({', '.join(_SIGNATURE)})"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    block_col = expr(f"pmod({hash_expr}, {num_blocks}) AS _block")
    bloom_filter = duplicate_signatures.groupBy(block_col).agg(
        expr(f"bit_or({mask_expr}) AS _bits")
    )
    joined = signed.select("*", block_col).join(
        broadcast(bloom_filter), "_block", "left"
    )
    return joined.withColumn("_is_contested", expr(f"(_bits | {mask_expr}) = _bits"))
