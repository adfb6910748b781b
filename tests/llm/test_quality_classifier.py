"""Test the quality classifier's gradients, input coverage and accuracy on held-out documents."""

from unittest import mock
from zlib import crc32

import numpy as np
import pytest

from stockwarden.llm import convnet, jobs
from stockwarden.llm.quality_classifier import fit_quality_classifier, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_rows,
    write_tables,
)
from tests.support import records, sorted_tuples


def random_weights():
    rng = np.random.default_rng(1)
    return convnet.Weights(
        *(
            param + rng.normal(0, 0.03, param.shape)
            for param in convnet.init_weights(rng)
        )
    )


@pytest.mark.parametrize("text", ["", "short", random_text(1)])
def test_gradient_matches_finite_differences(text):
    weights = random_weights()
    rng = np.random.default_rng(2)
    for name, gradient in (
        convnet.compute_gradient(weights, text.encode(), 1)._asdict().items()
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed_weights = (
            weights._replace(**{name: getattr(weights, name) + sign * step})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -np.log(convnet.probability(model, text.encode()))
            for model in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )


def test_pattern_affects_score_at_any_position():
    weights = random_weights()
    blank_text = b" " * 5000
    baseline_score = convnet.probability(weights, blank_text)
    for pos in (0, 222, 254, 2500, 4995):
        assert (
            convnet.probability(
                weights, blank_text[:pos] + b"#x!?%" + blank_text[pos + 5 :]
            )
            != baseline_score
        )


def test_ranks_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(read_rows(sample_dir, "labels"))
    docs = read_rows(sample_dir, "documents")
    held_out_ids = {row[0] for row in docs if crc32(b"%d" % row[0]) % 5 == 0}
    corrupted_labels = [
        (doc_id, 1 - quality if doc_id in held_out_ids else quality)
        for doc_id, quality in true_labels.items()
    ]
    predictions = records(
        jobs.quality_scores(
            spark, write_tables(tmp_path, documents=docs, labels=corrupted_labels)
        )
    )
    assert (
        len(predictions) == len(docs)
        and {row["doc_id"] for row in predictions if row["held_out"]} == held_out_ids
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in predictions
    )
    eval_rows = [
        row for row in predictions if row["held_out"] and row["doc_id"] in true_labels
    ]
    negative_scores, positive_scores = (
        np.array(
            [row["score"] for row in eval_rows if true_labels[row["doc_id"]] == label]
        )
        for label in (0, 1)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.97
    assert sum(
        row["predicted"] == true_labels[row["doc_id"]] for row in eval_rows
    ) >= 0.93 * len(eval_rows)


def test_training_sample_is_bounded_and_handles_null_and_conflicting_labels(spark):
    docs_df = make_df(
        spark,
        "documents",
        [(1, None), (2, "two"), (3, "three"), (4, "too long"), (None, "none")],
        "quality",
    )
    labels_df = make_df(
        spark,
        "labels",
        [(1, 1), (2, 0), (2, 1), (3, None), (4, 1), (None, 1)],
        clashing="text",
    )
    with mock.patch.object(convnet, "train") as mock_train:
        fit_quality_classifier(docs_df, labels_df, max_text_bytes=5)
        assert sorted(zip(*mock_train.call_args.args[:2])) == [(b"", 1), (b"two", 0.5)]
        fit_quality_classifier(docs_df.union(docs_df), labels_df, max_rows=2)
        assert len(mock_train.call_args.args[0]) == 2


def test_scores_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "one", random_text(1) * 1500]
    weights = random_weights()
    scored_df = score_quality(
        make_df(spark, "documents", [(None, text) for text in texts], clashing="score"),
        weights,
    )
    expected = sorted(
        convnet.probability(weights, (text or "").encode()) for text in texts
    )
    assert sorted(
        score for (score,) in sorted_tuples(scored_df, "score")
    ) == pytest.approx(expected)


def test_score_defaults_to_one_half_without_labels(spark, tmp_path):
    assert jobs.quality_scores(spark, write_tables(tmp_path / "empty")).collect() == []
    scored_df = jobs.quality_scores(
        spark, write_tables(tmp_path / "unlabelled", documents=[(None, "text")])
    )
    assert sorted_tuples(scored_df) == [(None, False, 0.5, 1)]
