"""Skew-aware joins for data in which one key holds a large share of the rows.

Lookups within the session's broadcast threshold are left for Spark to broadcast, which avoids a
shuffle and makes skew irrelevant. Otherwise, join keys are sampled first to detect hot keys.
Rows with hot keys are salted, and only the lookup rows for those keys are replicated.

If the input is expensive to compute, skew can be estimated from a ``proxy``: a cheap DataFrame with
the same key columns and a similar distribution, such as the raw feed. It affects only partitioning,
never the result. Pre-aggregated keys also work, with their row counts in ``WEIGHT_COLUMN``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    expr,
    lit,
    pmod,
    rand,
    shiftright,
    struct,
    unix_seconds,
    xxhash64,
)

from stockwarden.functions.measures import global_aggregate
from stockwarden.operators.frames import fits_broadcast, create_literal_df, materialize

WEIGHT_COLUMN = "_weight"

_SAMPLE_FRACTION = 0.01
# Salt buckets are hash-partitioned, so keep them small enough for several to share a partition.
_SALTS_PER_PARTITION = 16

# Split histories with more versions than the threshold into time bins averaging _VERSIONS_PER_BIN versions long.
_LONG_HISTORY_THRESHOLD = 256
_VERSIONS_PER_BIN = 16

# Maximum Bloom filter size in 64-bit words. More keys only add false positives, which the exact join removes.
_FILTER_WORDS = 1 << 19


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    spread_by: Sequence[str] | None = None,
    proxy: DataFrame | None = None,
    condition: str = "true",
) -> DataFrame:
    """Left join on ``key_cols`` and an additional SQL ``condition``. Null keys never match.

    The salt is a hash of the ``spread_by`` columns (default: all) and the input partition ID.
    Even identical rows are therefore no more skewed than in the input, and a recomputed task
    assigns the same salts.
    """
    if fits_broadcast(lookup):
        return _left_join(df, lookup, key_cols, condition)
    key_hash = _key_hash(df, lookup, key_cols)
    hot_keys = _find_hot_keys(df if proxy is None else proxy, key_hash)
    row_hash = f"xxhash64({', '.join(spread_by or df.columns)}, spark_partition_id())"
    df = _with_salt(df, key_hash, hot_keys, f"pmod({row_hash}, _salts)")
    lookup = _with_salt(lookup, key_hash, hot_keys, "explode(sequence(0L, _salts - 1))")
    # Force a sort-merge join: size estimates ignore the replicated rows, so broadcasting is unsafe.
    return _left_join(df, lookup.hint("merge"), ["_salt", *key_cols], condition).drop(
        "_salt"
    )


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    period_cols: tuple[str, str] = ("effective_from", "effective_to"),
    proxy: DataFrame | None = None,
    all_short: bool = False,
) -> DataFrame:
    """Left join each event to every version of its key that is effective at ``time_col``.

    Periods are start-inclusive and end-exclusive. A null end is open-ended; a null start never
    matches. Both period columns are dropped.

    Long histories are binned by time, so an event is compared only with versions in its own bin.
    Detecting them takes an extra scan of ``versions``, which should therefore be materialized. For
    repeated joins, call ``histories_are_short`` once and pass the result as ``all_short``.
    Skew across bins is estimated from ``proxy`` if it also contains ``time_col``.
    """
    start, end = period_cols
    is_effective = f"{time_col} >= {start} AND ({end} IS NULL OR {time_col} < {end})"
    spans = _find_long_histories(versions, key_cols, start)
    if all_short or spans.isEmpty():
        return lookup_join(
            events, versions, key_cols, proxy=proxy, condition=is_effective
        ).drop(start, end)

    bin_specs = materialize(
        _with_bin_widths(versions, spans, key_cols, period_cols), "slicing"
    )

    def assign_bins(
        df: DataFrame, bin_expr: str, skew_proxy: DataFrame | None = None
    ) -> DataFrame:
        return lookup_join(df, bin_specs, key_cols, proxy=skew_proxy).selectExpr(
            *df.columns, f"{bin_expr} AS _slice"
        )

    bin_proxy = proxy if proxy is not None and time_col in proxy.columns else events
    covered_bins = f"explode(sequence({_bin_index(start)}, greatest({_bin_index(start)}, {_bin_index(end)})))"
    return lookup_join(
        assign_bins(events, _bin_index(time_col), proxy),
        materialize(assign_bins(versions, covered_bins), "versions"),
        [*key_cols, "_slice"],
        proxy=assign_bins(bin_proxy.select(*key_cols, time_col), _bin_index(time_col)),
        condition=is_effective,
    ).drop(start, end, "_slice")


def histories_are_short(
    versions: DataFrame, key_cols: Sequence[str], start_col: str = "effective_from"
) -> bool:
    """Return whether every key's history is short enough for ``point_in_time_join`` to skip binning."""
    return _find_long_histories(versions, key_cols, start_col).isEmpty()


def semi_join(df: DataFrame, keys: DataFrame, skew_free: bool = False) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns, using null-safe equality.

    If ``keys`` is too large to broadcast, rows are prefiltered with a Bloom filter before the shuffle.
    Set ``skew_free`` to skip hot key detection when no key has many rows, as in a deduplicated table.
    """
    candidates = (
        df if fits_broadcast(keys) else split_by_bloom_filter(df, keys, keys.columns)[0]
    )
    return (
        _flag_matching_keys(candidates, keys, df, skew_free)
        .filter("_is_listed")
        .select(*df.columns)
    )


def anti_join(df: DataFrame, keys: DataFrame, skew_free: bool = False) -> DataFrame:
    """Return the rows with no null-safe match in ``keys``: the complement of ``semi_join``."""

    def filter_unmatched(candidates: DataFrame) -> DataFrame:
        return (
            _flag_matching_keys(candidates, keys, df, skew_free)
            .filter("_is_listed IS NULL")
            .select(*df.columns)
        )

    if fits_broadcast(keys):
        return filter_unmatched(df)
    candidates, unmatched = split_by_bloom_filter(df, keys, keys.columns)
    return unmatched.unionByName(filter_unmatched(candidates))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str | Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``keys``.

    Rows with the same key, including null, always go to the same output. The Bloom filter has a
    bounded size, and each key in ``keys`` sets three bits in a single word.
    """
    key_hash = _key_hash(df, keys, key_cols)
    word_index = pmod(shiftright(key_hash, 18), lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (col("_word") == word_index) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _flag_matching_keys(
    df: DataFrame, keys: DataFrame, proxy: DataFrame, skew_free: bool
) -> DataFrame:
    # Join on a struct for null-safe equality: null struct fields compare as equal.
    key_struct = struct(*keys.columns).alias("_key")
    distinct_keys = keys.distinct().select(key_struct, lit(True).alias("_is_listed"))
    skew_proxy = proxy.limit(0) if skew_free else proxy
    return lookup_join(
        df.select("*", key_struct),
        distinct_keys,
        ["_key"],
        proxy=skew_proxy.select(key_struct),
    )


def _left_join(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], condition: str
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in key_cols}
    key_condition = " AND ".join(
        f"{name} = {alias}" for name, alias in key_aliases.items()
    )
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases),
        expr(f"{key_condition} AND {condition}"),
        "left",
    )
    return joined.drop(*key_aliases.values())


def _key_hash(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str | Column]
) -> Column:
    """Hash the join key cast to both sides' common types, since equal int and bigint values hash differently."""
    columns = [
        col(column) if isinstance(column, str) else column for column in key_cols
    ]
    common_schema = left.select(*columns).union(right.select(*columns)).schema
    return xxhash64(
        *(column.cast(field.dataType) for column, field in zip(columns, common_schema))
    )


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the ``_key_hash`` and salt count (``_salts``) of keys that exceed half an average shuffle partition.

    This threshold limits the result to fewer than twice as many keys as there are partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if WEIGHT_COLUMN in df.columns:
        key_counts = df.groupBy(key_hash.alias("hash")).agg(
            F.sum(WEIGHT_COLUMN).alias("count")
        )
    else:
        # Unlike ``sample``, a filter is pushed down below projections, so only sampled rows are parsed.
        sample = df.filter(rand(seed=0) < _SAMPLE_FRACTION).select(
            key_hash.alias("hash")
        )
        key_counts = sample.groupBy("hash").count()
    key_stats = key_counts.withColumn(
        "fair", global_aggregate(key_counts, F.sum("count")) / num_partitions
    )
    salt_counts = [
        (
            hash_value,
            min(
                row_count,
                math.ceil(_SALTS_PER_PARTITION * row_count / rows_per_partition),
            ),
        )
        for hash_value, row_count, rows_per_partition in key_stats.filter(
            "count > fair / 2"
        ).collect()
    ]
    return create_literal_df(
        df.sparkSession, salt_counts, "_key_hash bigint, _salts bigint"
    )


def _with_salt(
    df: DataFrame, key_hash: Column, hot_keys: DataFrame, salt_expr: str
) -> DataFrame:
    """Add ``_salt`` from the SQL ``salt_expr``, which can refer to the key's salt count as ``_salts``.

    The key hash is XORed into the salt so that the join can sort on it first. IDs often share a
    prefix, so sorting on them would fetch both rows for every comparison.
    """
    joined = df.withColumn("_key_hash", key_hash).join(
        broadcast(hot_keys), "_key_hash", "left"
    )
    salted = joined.fillna(1, "_salts").selectExpr("*", f"{salt_expr} AS _salt")
    return salted.selectExpr(*df.columns, "_key_hash ^ _salt AS _salt")


def _find_long_histories(
    versions: DataFrame, key_cols: Sequence[str], start_col: str
) -> DataFrame:
    """Return the ``_first`` and ``_last`` start time, in epoch seconds, for each key with a long history."""
    starts = unix_seconds(start_col)
    spans = versions.groupBy(*key_cols).agg(
        F.min(starts).alias("_first"), F.max(starts).alias("_last"), count(starts)
    )
    return spans.filter(spans[-1] > _LONG_HISTORY_THRESHOLD).select(
        *key_cols, "_first", "_last"
    )


def _with_bin_widths(
    versions: DataFrame,
    spans: DataFrame,
    key_cols: Sequence[str],
    period_cols: tuple[str, str],
) -> DataFrame:
    """Add each key's bin ``_width``, a multiple of its mean version duration.

    Versions then span fewer than 3 bins on average, regardless of overlap.
    """
    start, end = period_cols
    duration = f"greatest(least(unix_seconds({end}), _last) - unix_seconds({start}), 1)"
    width = expr(f"ceil({_VERSIONS_PER_BIN} * avg({duration})) AS _width")
    return versions.join(spans, list(key_cols)).groupBy(*spans.columns).agg(width)


def _bin_index(time_col: str) -> str:
    """Return SQL for a timestamp's bin index: the last bin if it is null, or 0 if the key's history is short."""
    return f"coalesce((greatest(least(unix_seconds({time_col}), _last), _first) - _first) DIV _width, 0)"
