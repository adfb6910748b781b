"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints follow Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and the
search follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Texts are
read once and never shuffled. Identical fingerprints are deduplicated before the search.
"""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
)

from stockwarden.llm.corpus import apply_text_udf
from stockwarden.llm.hamming import find_hamming_pairs
from stockwarden.llm.text import iter_word_chunks
from stockwarden.operators.components import find_connected_components
from stockwarden.operators.frames import materialize
from stockwarden.operators.joins import lookup_join

_SEED = 42


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` flag and ``carry`` columns.

    Documents are linked if their 64-bit fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Exactly one row with that id is kept
    per component, even if the id is duplicated. Null ids sort last. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Other columns are ignored.
    """

    def fingerprint_batch(texts: list[bytes]) -> list[tuple[int]]:
        return [(fingerprint(text, shingle_words),) for text in texts]

    simhash = apply_text_udf(fingerprint_batch, "text", "bits bigint").bits.alias(
        "fingerprint"
    )
    # Row ids only distinguish duplicate rows, and are stable once materialized.
    rows = materialize(
        docs.select(
            "doc_id", simhash, monotonically_increasing_id().alias("_row"), *carry
        ),
        "simhash",
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "_row")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("_first")), "fingerprints"
    )
    roots = find_connected_components(
        find_hamming_pairs(fingerprints.select("fingerprint"), max_distance)
    )
    return lookup_join(
        rows,
        _find_component_representatives(fingerprints, roots),
        ["fingerprint"],
        spread_by=["_row"],
    ).select(
        "doc_id",
        "fingerprint",
        col("_leader.doc_id").alias("component_id"),
        (col("_row") == col("_leader._row")).alias("kept"),
        *carry,
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed 64-bit integer: the bits set in more than half of the shingle hashes.

    Text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    digest = np.packbits(2 * bit_counts > num_shingles).tobytes()
    if words and not num_shingles:
        digest = xxhash.xxh64_digest(b" ".join(words), _SEED)
    return int.from_bytes(digest, "big", signed=True)


def _find_component_representatives(
    fingerprints: DataFrame, roots: DataFrame
) -> DataFrame:
    """Map each distinct fingerprint to ``_leader``, the minimum ``_first`` row in its connected component."""
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("root", coalesce("root", "fingerprint")), "components"
    )
    representatives = members.groupBy("root").agg(F.min("_first").alias("_leader"))
    return lookup_join(members.drop("_first"), representatives, ["root"]).select(
        "fingerprint", "_leader"
    )
