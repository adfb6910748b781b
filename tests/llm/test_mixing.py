"""Test raking (iterative proportional fitting) against NumPy, and samples against their target distributions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stockwarden.llm import jobs
from stockwarden.llm.mixing import TemperedTarget, sample_training_mix
from stockwarden.llm.topics import label_topics
from stockwarden.operators.frames import create_literal_df
from tests.llm.corpus import make_df, write_tables
from tests.support import physical_plan, records, sorted_tuples

TARGETS = {
    "source": {"0": 1, "1": 1, "2": 2},
    "lang": {"0": 1, "1": 1},
    "topic": {"0": 3, "1": 2},
}


def make_corpus(spark, rows):
    return create_literal_df(
        spark, rows, "doc_id bigint, source string, lang string, n_tokens bigint"
    )


def sum_tokens_by(rows, group_column, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row["n_tokens"] * row[weight_column]
    return totals


def test_probabilities_match_reference_raking_and_sample_meets_targets(spark):
    docs_df = spark.range(60_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "string(least(id % 5, 2)) AS source",
        "string(int(id % 7 < 2 + id % 5 / 2)) AS lang",
        "string(id % 2) AS topic",
        "10 + id % 11 AS n_tokens",
    )
    mixed_df = sample_training_mix(docs_df, TARGETS, keep_share=0.3, tolerance=1e-7)
    rows = records(mixed_df)
    token_counts = np.zeros((3, 2, 2))
    cells = [tuple(int(row[column]) for column in TARGETS) for row in rows]
    np.add.at(token_counts, tuple(zip(*cells)), [row["n_tokens"] for row in rows])
    fitted_counts = token_counts.copy()
    for axis, weights in [*enumerate(TARGETS.values())] * 100:
        view = np.moveaxis(fitted_counts, axis, -1)
        target_shares = np.array([*weights.values()]) / sum(weights.values())
        view *= 0.3 * token_counts.sum() * target_shares / view.sum(axis=(0, 1))
    assert np.allclose(
        [row["probability"] for row in rows],
        (fitted_counts / token_counts)[tuple(zip(*cells))],
    )
    for column, weights in TARGETS.items():
        target_shares = {
            level: 0.3 * token_counts.sum() * weight / sum(weights.values())
            for level, weight in weights.items()
        }
        assert sum_tokens_by(rows, column, "selected") == pytest.approx(
            target_shares, rel=0.05
        )
    assert not [
        node
        for node in ("hashpartitioning", "Python")
        if node in physical_plan(mixed_df)
    ]


def test_rare_level_reduces_token_budget_and_unlisted_levels_share_one_weight(spark):
    rows = [
        (1, "big", 900),
        (2, "small", 50),
        (3, None, 150),
        (3, "x", 50),
        (None, "big", None),
    ]
    colliding_columns = {
        name: lit("stale") for name in ("probability", "selected", "tokens")
    }
    docs_df = create_literal_df(
        spark, rows, "doc_id bigint, source string, n_tokens bigint"
    ).withColumns(colliding_columns)
    mixed_df = sample_training_mix(
        docs_df, {"source": {"big": 1, "small": 1, "absent": 5, None: 1}}
    )
    assert sorted_tuples(
        mixed_df.selectExpr("source", "round(probability * 18, 6)")
    ) == [*[(None, 4.5), ("big", 1), ("big", 1), ("small", 18), ("x", 4.5)]]
    assert sorted_tuples(
        sample_training_mix(docs_df, {"source": {"small": 1}}).filter(
            "probability > 0"
        ),
        "doc_id",
        "selected",
    ) == [(2, True)]


def test_redistributes_saturated_cell_shortfall_and_warns_on_conflicting_targets(spark):
    uniform_targets = {"source": {"a": 1, "b": 1}, "lang": {"x": 1, "y": 1}}
    rows = [
        (1, "a", "x", 600),
        (2, "a", "y", 200),
        (3, "b", "x", 190),
        (4, "b", "y", 10),
    ]
    actual = records(
        sample_training_mix(make_corpus(spark, rows), uniform_targets, keep_share=0.3)
    )
    assert max(row["probability"] for row in actual) == 1
    assert [*sum_tokens_by(actual, "lang", "probability").values()] == pytest.approx(
        [150, 150], rel=2e-3
    )
    with pytest.warns(UserWarning, match="contradict"):
        actual = records(
            sample_training_mix(
                make_corpus(spark, rows[::3]),
                {**uniform_targets, "lang": {"x": 9, "y": 1}},
                max_sweeps=4,
            )
        )
    assert sum_tokens_by(actual, "source", "probability") == pytest.approx(
        {"a": 10, "b": 10}
    )


def test_many_equal_sized_sources_get_equal_probabilities(spark, no_broadcast):
    small_source_rows = [(i, f"s{i}" if i else None, "en", 10) for i in range(1000)]
    mixed_df = sample_training_mix(
        make_corpus(spark, [*small_source_rows, (1000, "hot", "en", 5000)]),
        {"source": TemperedTarget(0.5)},
    )
    tokens_per_weight = 7500 / (1000 * 10**0.5 + 5000**0.5)
    expected = [tokens_per_weight / 10**0.5] * 1000 + [tokens_per_weight / 5000**0.5]
    assert [
        row[1] for row in sorted_tuples(mixed_df, "doc_id", "probability")
    ] == pytest.approx(expected)


def test_labels_topics_and_counts_tokens(spark):
    texts = [
        None,
        "",
        "The COURT's judge saw a film.",
        "film, bank",
        "élan 42 " * 100_000,
    ]
    labelled_df = label_topics(
        make_df(spark, "documents", list(enumerate(texts)), clashing="topic")
    )
    assert sorted_tuples(labelled_df.select("doc_id", "topic", "n_tokens")) == [
        *[
            (0, "general", 0),
            (1, "general", 0),
            (2, "law", 7),
            (3, "business", 2),
            (4, "general", 200_000),
        ]
    ]


def test_training_mix_meets_targets_and_handles_empty_input(
    spark, sample_dir, tmp_path
):
    rows = [{**row, "all": 1} for row in records(jobs.training_mix(spark, sample_dir))]
    for column, target in jobs.MIX_TARGETS.items():
        token_counts = sum_tokens_by(rows, column, "all")
        weights = target.weights(token_counts)
        expected = {
            level: token_counts.total() / 2 * weight / sum(weights.values())
            for level, weight in weights.items()
        }
        assert sum_tokens_by(rows, column, "probability") == pytest.approx(
            expected, rel=2e-3
        )
    assert jobs.training_mix(spark, write_tables(tmp_path)).collect() == []
