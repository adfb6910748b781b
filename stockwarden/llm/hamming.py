"""Exact Hamming distance search over 64-bit fingerprints, using multi-index hashing and equi-joins.

Every fingerprint is indexed by each of its segments. Any pair within the distance threshold is within a
smaller radius in at least one segment, so probing a small Hamming ball around each segment finds all pairs.
"""

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from stockwarden.operators.frames import materialize

_FINGERPRINT_BITS = 64
_BUCKET_KEY = ["segment", "value"]


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, num_segments: int = 2
) -> DataFrame:
    """Return the distinct (``fingerprint``, ``match``) pairs that differ in at most ``max_distance`` bits.

    ``fingerprints`` must be deduplicated and should be materialized, as it is read several times. Segments
    of about log2(rows) bits work best, as they keep random bucket collisions rare.

    Near-duplicates can still cause skew. Once a bucket is larger than the Hamming ball over the remaining
    bits, probes enumerate and look up the values in that ball instead of joining to the whole bucket. This
    bounds the work per probe and distributes skewed buckets across all tasks without missing any pairs.
    """
    if (
        not 2 <= num_segments <= _FINGERPRINT_BITS
        or not 0 <= max_distance < _FINGERPRINT_BITS
    ):
        raise ValueError(
            f"Need 2 to {_FINGERPRINT_BITS} segments and a distance of 0 to {_FINGERPRINT_BITS - 1} bits"
        )
    entries = fingerprints.select(
        "fingerprint", _explode_segments(num_segments, max_distance)
    )
    index = entries.selectExpr(
        "segment", "fingerprint & mask AS value", "fingerprint AS match"
    )
    ball_size = sum(
        comb(_FINGERPRINT_BITS - _FINGERPRINT_BITS // num_segments, flips)
        for flips in range(max_distance + 1)
    )
    skewed_buckets = materialize(
        index.groupBy(_BUCKET_KEY).count().filter(col("count") > ball_size),
        "crowded_buckets",
    )

    # Matching is symmetric, so a fingerprint only probes buckets whose value is at most its own.
    probes = _expand_hamming_ball(
        entries.withColumn("probe", col("fingerprint")),
        "low",
        "high",
        max_distance // num_segments,
    )
    probes = probes.withColumn("value", expr("probe & mask")).filter(
        "value <= (fingerprint & mask)"
    )
    regular_pairs = probes.select(*_BUCKET_KEY, "fingerprint").join(
        index.join(skewed_buckets, _BUCKET_KEY, "left_anti"), _BUCKET_KEY
    )

    remaining_radius = lit(max_distance) - expr("bit_count(probe ^ fingerprint)")
    skewed_probes = probes.join(skewed_buckets, _BUCKET_KEY, "left_semi").withColumn(
        "radius", remaining_radius
    )
    expanded_probes = _expand_hamming_ball(
        skewed_probes, "high", f"low + {_FINGERPRINT_BITS}", max_distance
    ).withColumnRenamed("probe", "match")
    skewed_pairs = expanded_probes.join(
        fingerprints.toDF("match"), "match", "left_semi"
    )

    pair_exprs = (
        "greatest(fingerprint, match) AS fingerprint",
        "least(fingerprint, match) AS match",
    )
    candidates = regular_pairs.selectExpr(*pair_exprs).union(
        skewed_pairs.selectExpr(*pair_exprs)
    )
    return candidates.filter(
        expr("bit_count(fingerprint ^ match)").between(1, max_distance)
    ).distinct()


def _explode_segments(num_segments: int, max_distance: int) -> Column:
    """Generate one row per ``segment`` to search, with its bit range [``low``, ``high``), ``mask`` and ``radius``.

    The radii are the smallest such that exceeding all of them implies a distance greater than ``max_distance``.
    """
    structs = []
    for segment in range(min(num_segments, max_distance + 1)):
        low = _FINGERPRINT_BITS * segment // num_segments
        high = _FINGERPRINT_BITS * (segment + 1) // num_segments
        mask = f"shiftleft({(1 << high - low) - 1}L, {low})"
        radius = (max_distance - segment) // num_segments
        structs.append(
            f"struct({segment} AS segment, {low} AS low, {high} AS high, {mask} AS mask, {radius} AS radius)"
        )
    return expr(f"inline(array({', '.join(structs)}))")


def _expand_hamming_ball(
    df: DataFrame, start_bit: str, end_bit: str, max_radius: int
) -> DataFrame:
    """Explode each row into all variants of ``probe`` with up to ``radius`` bits flipped in [``start_bit``, ``end_bit``).

    Both bounds are SQL expressions, and bit positions wrap around. Bits are flipped in ascending order,
    with ``end_bit`` as the sentinel for no flip.
    """
    df = df.withColumn("flipped", expr(f"{start_bit} - 1"))
    for step in range(max_radius):
        positions_expr = f"sequence(IF(radius > {step}, least(flipped + 1, {end_bit}), {end_bit}), {end_bit})"
        df = df.withColumn("flipped", explode(expr(positions_expr)))
        df = df.withColumn(
            "probe",
            expr(f"IF(flipped < {end_bit}, probe ^ shiftleft(1L, flipped), probe)"),
        )
    return df.drop("flipped")
