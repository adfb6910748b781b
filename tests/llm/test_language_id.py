"""Test PPM code lengths against a reference implementation, and language ID accuracy on held-out documents."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from stockwarden.llm import jobs, ppm
from stockwarden.llm.language_id import (
    compute_code_lengths,
    fit_language_models,
    identify_languages,
)
from tests.llm.corpus import make_df, random_text, read_rows, write_tables
from tests.support import records, sorted_tuples

NGRAM_ORDER = 3
TRAINING_TEXTS = {
    "aa": [random_text(1), random_text(2), "t"],
    "bb": ["über größe kühe " * 5, "zwölf"],
}


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (None, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    invalid_rows = [(1, None, "cc"), (2, "", "dd"), (3, "no label", None)]
    return fit_language_models(
        make_df(spark, "documents", rows + invalid_rows, clashing="gram count"),
        NGRAM_ORDER,
    )


def reference_bits(training_texts, text):
    context_counts = defaultdict(Counter)
    for training_bytes in map(str.encode, training_texts):
        for pos, byte in enumerate(training_bytes):
            for order in range(min(pos, NGRAM_ORDER) + 1):
                context_counts[training_bytes[pos - order : pos]][byte] += 1
    bits = 0
    for pos, byte in enumerate(text):
        excluded = set()
        for order in range(min(pos, NGRAM_ORDER), -1, -1):
            counts = context_counts[text[pos - order : pos]]
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                bits += math.log2(total / counts[byte])
                break
            bits += math.log2(total / len(counts)) if counts else 0
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_code_lengths_match_reference_implementation(models, monkeypatch, block_bytes):
    monkeypatch.setattr(ppm, "_BLOCK_BYTES", block_bytes)
    texts = [
        text.encode()
        for text in (random_text(3), "", "t", "größe zwölf über", "\x00\x00ta 中 Q")
    ]
    assert models.keys() == TRAINING_TEXTS.keys()
    expected = [
        [
            reference_bits(training_texts, text)
            for training_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    assert compute_code_lengths(
        texts, [models[lang] for lang in TRAINING_TEXTS]
    ) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_grams", [400, 4000])
def test_model_of_any_size_retains_rare_ngrams_and_probabilities_sum_to_one(
    spark, no_broadcast, max_grams
):
    training_text = random_text(1, 200)
    contexts = ("a", " th", "ren", "???a")
    fitted_models = fit_language_models(
        make_df(
            spark, "documents", [(1, training_text, "zz"), (2, training_text, "aa")]
        ),
        NGRAM_ORDER,
        max_grams,
    )
    assert isinstance(fitted_models, dict) == (max_grams == 4000)
    texts = [random_text(3), random_text(3), "\x00\x00ta 中 Q", *contexts]
    docs_df = make_df(
        spark,
        "documents",
        list(enumerate([*texts, None, "12"])),
        clashing="score gram count",
    )
    actual = sorted_tuples(
        identify_languages(docs_df, fitted_models),
        "doc_id",
        "lang_pred",
        "score",
        "code_bits",
    )
    assert [row[1:3] for row in actual] == [("aa", 0.5)] * len(texts) + [("und", 0)] * 2
    expected = [reference_bits([training_text], text.encode()) for text in texts]
    assert [row[3] for row in actual] == pytest.approx([*expected, None, None])
    if isinstance(fitted_models, dict):
        for context in (b"", b" th", b"ren", b"???"):
            bits = compute_code_lengths(
                [context, *(context + bytes([byte]) for byte in range(256))],
                [fitted_models["aa"]],
            )[:, 0]
            assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1)


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_rows(sample_dir, "documents")
    true_labels = {doc_id: lang for doc_id, _, lang, *_ in docs}
    held_out_ids = {doc_id for doc_id in true_labels if crc32(b"%d" % doc_id) % 3 == 1}
    rows = [
        (doc_id, text, "leak" if doc_id in held_out_ids else lang)
        for doc_id, text, lang, *_ in docs
    ]
    predictions = records(
        jobs.predicted_languages(spark, write_tables(tmp_path, documents=rows))
    )
    assert (
        len(predictions) == len(true_labels)
        and {row["doc_id"] for row in predictions if row["held_out"]} == held_out_ids
    )
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ) >= 0.98 * len(held_out_ids)
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] != "leak" for row in predictions
    )


def test_handles_edge_case_rows_and_tied_models(spark, models):
    rows = [
        (None, None),
        (1, ""),
        (2, "12 + 3 🚚"),
        *[(3, "kühe größe")] * 2,
        (4, "zwölf" + random_text(5) * 4000),
    ]
    docs_df = make_df(spark, "documents", rows, clashing="score lang_pred")
    actual = sorted_tuples(
        identify_languages(docs_df, models).selectExpr(
            "doc_id", "lang_pred", "round(score, 2) AS score"
        )
    )
    assert actual == [
        (None, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "bb", 1),
        (3, "bb", 1),
        (4, "aa", 1),
    ]
    identical_models = {"zz": models["aa"], "yy": models["aa"]}
    assert (
        sorted_tuples(
            identify_languages(docs_df.filter("doc_id = 3"), identical_models),
            "lang_pred",
            "score",
        )
        == [("yy", 0.5)] * 2
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_df(spark, "documents", [])
    assert (
        fit_language_models(empty_df) == {}
        and identify_languages(empty_df, {}).collect() == []
    )
    assert sorted_tuples(
        identify_languages(make_df(spark, "documents", [(1, "word")]), {}), "lang_pred"
    ) == [("und",)]
