"""Test the generic operators against brute-force results and under data skew."""

import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from stockwarden.operators.components import find_connected_components
from stockwarden.operators.frames import materialize
from stockwarden.operators.history import (
    build_effective_periods,
    repair_scd_history,
    with_next_start,
)
from stockwarden.operators.joins import (
    WEIGHT_COLUMN,
    point_in_time_join,
    lookup_join,
    split_by_bloom_filter,
    semi_join,
    anti_join,
)
from stockwarden.operators.latest import keep_latest
from stockwarden.operators.quarantine import absent, blank, quarantine, valid_rows
from stockwarden.operators.ranges import in_key_ranges, with_row_numbers
from stockwarden.session import settings
from stockwarden.sources.feeds import read_feed
from stockwarden.staging.stock import clean_movements
from tests.support import (
    assert_same_rows,
    physical_plan,
    count_shuffled_rows,
    sorted_tuples,
)

VERSION_SCHEMA = "key string, effective_from timestamp, effective_to timestamp, is_current boolean, number int"


def instant(step):
    return (
        None
        if step is None
        else datetime(2024, 7, 1, tzinfo=UTC)
        + timedelta(days=step // 8, seconds=step % 8 * 25)
    )


def random_history(rng, size):
    steps = [None, *range(60)]
    return [
        (
            key,
            instant(start),
            instant(rng.choice([None, rng.choice(steps), (start or 0) + 2])),
            True,
            number,
        )
        for key in ("A", "B", None)
        for number, start in enumerate([None, *rng.sample(range(60), size)])
    ]


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_keep_latest_breaks_ties_on_remaining_columns_and_groups_null_keys(spark):
    rows = [
        ("a", "x", 1),
        ("a", None, 2),
        ("b", "Z", 1),
        ("b", "é", 1),
        ("b", None, 1),
        (None, "p", None),
    ]
    rows += [(None, "o", 0), ("", "q", 0)]
    df = spark.createDataFrame(rows * 2, "key string, value string, updated int")
    latest_df = keep_latest(df, ["key"], ["updated"], count_as="copies")
    assert sorted_tuples(latest_df) == [
        (None, "o", 0, 4),
        ("", "q", 0, 2),
        ("a", None, 2, 4),
        ("b", "é", 1, 6),
    ]
    assert "partial_max" in physical_plan(latest_df)


def test_quarantine_reports_first_failed_rule_and_ignores_null_predicates(spark):
    df = spark.createDataFrame(
        [("", None, -1), ("a", None, -1), ("b", 1, -1), ("c", 1, None)],
        ["id", "line", "qty"],
    )
    validated_df = quarantine(
        df, {"NO_ID": blank("id"), "NO_LINE": absent("line"), "NEGATIVE": "qty < 0"}
    )
    assert sorted_tuples(validated_df, "id", "is_valid_record", "exception_reason") == [
        ("", False, "NO_ID"),
        ("a", False, "NO_LINE"),
        ("b", False, "NEGATIVE"),
        ("c", True, None),
    ]


def test_validity_filter_does_not_reparse_fields(spark, sample_dir):
    movements_df = clean_movements(read_feed(spark, sample_dir, "movements"))
    assert physical_plan(valid_rows(movements_df)).count("RLIKE") == physical_plan(
        movements_df
    ).count("RLIKE")


def test_with_next_start_spans_days_and_sorts_null_starts_first(spark):
    history = random_history(random.Random(2), 25)
    expected = [
        (
            *row,
            min(
                (
                    v[1]
                    for v in history
                    if v[0] == row[0] and v[1] and (not row[1] or v[1] > row[1])
                ),
                default=None,
            ),
        )
        for row in history
    ]
    actual_df = with_next_start(
        spark.createDataFrame(history, VERSION_SCHEMA), ["key"], "next"
    )
    assert_same_rows(
        actual_df, spark.createDataFrame(expected, f"{VERSION_SCHEMA}, next timestamp")
    )


def is_effective_at(version, key, ts):
    return (
        key
        and version[0] == key
        and version[1]
        and version[1] <= ts
        and (not version[2] or ts < version[2])
    )


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_point_in_time_join_matches_all_effective_versions(spark, threshold):
    history = random_history(random.Random(3), 30)
    events = [
        (key, instant(step))
        for key in ("A", "A", "B", "C", None)
        for step in range(-2, 64)
    ]
    expected = [
        (key, ts, number)
        for key, ts in events
        for number in [v[4] for v in history if is_effective_at(v, key, ts)] or [None]
    ]
    versions_df = materialize(
        spark.createDataFrame(history, VERSION_SCHEMA).drop("is_current"), "versions"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        joined_df = point_in_time_join(
            spark.createDataFrame(events, ["key", "at"]), versions_df, ["key"], "at"
        )
        assert_same_rows(
            joined_df,
            spark.createDataFrame(expected, "key string, at timestamp, number int"),
        )
        assert ("_salt" in physical_plan(joined_df)) == (threshold == "-1")


def test_long_history_is_time_sliced_even_when_broadcastable(spark):
    versions_df = spark.range(100_000).selectExpr(
        "'A' AS key",
        "timestamp_seconds(id * 150) AS effective_from",
        "timestamp_seconds(id * 150 + 150) AS effective_to",
        "id AS number",
    )
    events_df = spark.range(1_000_000).selectExpr(
        "'A' AS key", "timestamp_seconds(id * 15) AS at", "id DIV 10 AS due"
    )
    joined_df = point_in_time_join(
        events_df, materialize(versions_df, "versions"), ["key"], "at"
    )
    assert "_slice" in physical_plan(joined_df)
    assert sorted_tuples(
        joined_df.selectExpr("count(*)", "count_if(number = due)")
    ) == [(1_000_000, 1_000_000)]


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_time_slicing_handles_open_overlapping_and_inverted_intervals(spark, threshold):
    rng = random.Random(6)
    lengths = [-5, 0, 1, 2, 3, 9] * 10 + [700]
    history = [
        (
            key,
            instant(start),
            instant(start + rng.choice(lengths)) if start % 200 else None,
        )
        for key, size in (("long", 600), ("short", 5))
        for start in range(size)
    ]
    events = [
        (key, instant(step))
        for key in ("long", "short")
        for step in (-9, *range(0, 1400, 13))
    ]
    expected = [
        (*event, ts)
        for event in events
        for ts in [v[1] for v in history if is_effective_at(v, *event)] or [None]
    ]
    versions_df = spark.createDataFrame(
        history, ["key", "effective_from", "effective_to"]
    )
    versions_df = materialize(
        versions_df.selectExpr("*", "effective_from AS start"), "versions"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = point_in_time_join(
            spark.createDataFrame(events, ["key", "at"]), versions_df, ["key"], "at"
        )
        assert_same_rows(
            joined_df, spark.createDataFrame(expected, ["key", "at", "start"])
        )


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
@pytest.mark.parametrize("seconds", ["id", "0"], ids=["spread", "one instant"])
def test_point_in_time_join_distributes_hot_key_when_another_key_has_long_history(
    spark, threshold, seconds
):
    events_df = spark.range(400_000, numPartitions=8).selectExpr(
        "IF(id % 16 < 9, 0, id % 1000) AS key",
        f"timestamp_seconds({seconds}) AS at",
        "id AS event",
    )
    versions_df = spark.range(1300).selectExpr(
        "least(id, 1000) AS key",
        "timestamp_seconds(id - key) AS effective_from",
        "timestamp(NULL) AS effective_to",
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            largest_partition_share(
                point_in_time_join(
                    events_df, materialize(versions_df, "versions"), ["key"], "at"
                )
            )
            < 0.2
        )


def test_lookup_join_with_proxy_does_not_evaluate_input_eagerly(spark, no_broadcast):
    df = spark.range(1000).selectExpr("IF(id < 0, id, raise_error('computed')) AS key")
    keys_df = spark.range(1000).selectExpr("id AS key")
    assert "_salt" in physical_plan(lookup_join(df, keys_df, ["key"], proxy=keys_df))


@pytest.mark.parametrize(
    ("hot_key", "versions"), [("0", 1000), ("NULL", 1000), ("0", 1300)]
)
def test_weighted_proxy_distributes_hot_key_with_and_without_long_history(
    spark, no_broadcast, hot_key, versions
):
    events_df = spark.range(40_000).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id % 1000) AS key", "timestamp_seconds(id) AS at"
    )
    history_df = spark.range(versions).selectExpr(
        "least(id, 1000) AS key",
        "timestamp_seconds(id - key) AS effective_from",
        "timestamp(NULL) AS effective_to",
    )
    key_counts_df = events_df.groupBy("key").agg(count("*").alias(WEIGHT_COLUMN))
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = point_in_time_join(
            events_df,
            materialize(history_df, "versions"),
            ["key"],
            "at",
            proxy=key_counts_df,
        )
        assert largest_partition_share(joined_df) < 0.1
        assert_same_rows(joined_df, events_df)


def test_shuffled_lookup_join_sorts_by_salted_key_hash(spark, no_broadcast):
    df = spark.range(100).selectExpr("concat('SKU-0000', id) AS key", "id")
    joined_df = lookup_join(df, df.withColumnRenamed("id", "found"), ["key"])
    plan = physical_plan(joined_df)
    assert set(re.findall(r"Sort \[(\w+)#", plan)) == {"_salt", "_lookup__salt"}
    assert re.search(r"_key_hash#\w+ \^", plan)
    assert sorted_tuples(joined_df, "id", "found") == [
        (number, number) for number in range(100)
    ]


def test_effective_periods_resolve_each_timestamp_to_latest_effective_version(spark):
    repaired_df = repair_scd_history(
        spark.createDataFrame(random_history(random.Random(4), 14), VERSION_SCHEMA),
        ["key"],
    )
    versions = sorted_tuples(
        repaired_df, "key", "effective_from", "effective_to", "number"
    )
    periods = sorted_tuples(
        build_effective_periods(repaired_df, ["key"], ["number"]),
        "key",
        "valid_from",
        "valid_to",
        "number",
    )
    timestamps = [
        instant(step).replace(tzinfo=None) - timedelta(seconds=lag)
        for step in range(64)
        for lag in (0, 0.5)
    ]
    for key in "AB":
        for ts in timestamps:
            expected = [
                version[3] for version in versions if is_effective_at(version, key, ts)
            ][-1:]
            assert [
                period[3] for period in periods if is_effective_at(period, key, ts)
            ] == expected


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_joins_distribute_hot_key_across_partitions(spark, no_broadcast, hot_key):
    df = spark.range(40_000).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key", "timestamp_seconds(id * 60) AS at"
    )
    lookup_df = spark.range(40_000).selectExpr(
        "id AS key",
        "timestamp_seconds(0) AS effective_from",
        "timestamp(NULL) AS effective_to",
        "id AS found",
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        for joined_df in (
            lookup_join(df, lookup_df, ["key"]),
            point_in_time_join(df, lookup_df, ["key"], "at"),
        ):
            assert largest_partition_share(joined_df) < 0.1
            assert joined_df.filter("key <=> found").count() == 40_000


def test_lookup_join_distributes_identical_keys_without_aqe(spark, no_broadcast):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id AS payload"
    )
    lookup_df = spark.range(200_000).groupBy(col("id").alias("key")).count()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_partition_share(
                lookup_join(df, lookup_df, ["key"], spread_by=["key"]).filter(
                    "payload >= count"
                )
            )
            < 0.5
        )


def test_semi_and_anti_joins_are_null_safe(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", None), (None, None), ("", 1)], "id string, line int"
    )
    keys_df = spark.createDataFrame(
        [("a", None), ("a", None), (None, None), (None, 1)], "id string, line int"
    )
    assert sorted_tuples(semi_join(df, keys_df)) == [(None, None), ("a", None)]
    assert sorted_tuples(anti_join(df, keys_df)) == [("", 1), ("a", 1)]


def test_semi_join_distributes_hot_key(spark, no_broadcast):
    df = spark.range(100_000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert largest_partition_share(semi_join(df, df.select("key"))) < 0.2


def test_semi_and_anti_joins_shuffle_few_unmatched_rows(spark, no_broadcast):
    df = spark.range(50_000).selectExpr(
        "nullif('SO-' || id DIV 2, 'SO-0') AS name", "nullif(id % 2, 0) AS line"
    )
    keys_df = spark.createDataFrame(
        [("SO-7", 1), ("SO-8", None), (None, None), ("SO-9", 5)] * 2,
        "name string, line int",
    )
    matched_df = semi_join(df, keys_df)
    unmatched_df = anti_join(df, keys_df)
    assert sorted_tuples(matched_df) == [(None, None), ("SO-7", 1), ("SO-8", None)]
    assert_same_rows(matched_df.union(unmatched_df), df)
    assert (
        count_shuffled_rows(matched_df) < 100
        and count_shuffled_rows(unmatched_df) < 100
    )


def test_bloom_filter_false_positives_do_not_affect_results(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr("stockwarden.operators.joins._FILTER_WORDS", 2)
    df, keys_df = spark.range(2000), spark.range(50)
    assert 50 < split_by_bloom_filter(df, keys_df, ["id"])[0].count() < 2000
    assert_same_rows(semi_join(df, keys_df), keys_df)
    assert_same_rows(anti_join(df, keys_df), spark.range(50, 2000))


def test_outlier_keys_do_not_widen_key_ranges(spark):
    keys_df = spark.createDataFrame(
        [(key,) for key in ("", None, "UNKNOWN", "SO-500", "SO-520")], "id string"
    )
    stored_df = spark.createDataFrame(
        [(key,) for key in (None, "SO-100", "SO-510", "SO-900", "UNKNOWN")], "id string"
    )
    assert sorted_tuples(stored_df.filter(in_key_ranges(keys_df))) == [
        (None,),
        ("SO-510",),
        ("UNKNOWN",),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000, numPartitions=3).selectExpr(
        "nullif(id * 7 % 1000, 0) AS value"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert sorted_tuples(with_row_numbers(df, ["value"], "line")) == [
            (n + 1, n or None) for n in range(1000)
        ]


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_connected_components_on_chain_star_and_random_graphs(spark, threshold):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2500)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(500), rng.randrange(500)) for _ in range(280)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = sorted_tuples(
            find_connected_components(spark.createDataFrame(edges, ["left", "right"]))
        )
    assert Counter(actual) == Counter(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
