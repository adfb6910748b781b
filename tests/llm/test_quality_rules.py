"""Test line filters and document metrics against reference SQL, quality labels and hand-computed cases."""

import pytest

from stockwarden.llm import jobs
from stockwarden.llm.quality_rules import QualityRules, clean_lines
from stockwarden.llm.statements import QUALITY_VERDICTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    run_sql,
    read_rows,
    write_tables,
)
from tests.support import assert_same_rows, physical_plan, records, sorted_tuples

# Synthetic non-content web page lines, each mapped to the rule that removes it.
BAD_LINES = {
    "Home | News | About.": "navigation",
    "Shop » Tools » Saws": "navigation",
    " [Back to top]\r": "navigation",
    "This site uses cookies.": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!!! NOW!!! $$$ CHEAP!!!": "punctuation",
}


def run_clean_lines(spark, *texts, rules=QualityRules()):
    return records(
        clean_lines(make_df(spark, "documents", list(enumerate(texts))), rules).orderBy(
            "doc_id"
        )
    )


def test_verdicts_match_sql_and_labels_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    edge_cases = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            *BAD_LINES,
            random_text(1, 10_000),
            "again " * 30_000,
            random_text(2),
            random_text(2),
        ]
    ]
    data_dir = write_tables(
        tmp_path, documents=read_rows(sample_dir, "documents") + edge_cases
    )
    verdicts_df = jobs.quality_verdicts(spark, data_dir)
    actual = verdicts_df.toArrow()
    assert_same_rows(actual, run_sql(data_dir, QUALITY_VERDICTS_SQL))
    assert not [
        node for node in ("Exchange", "Python") if node in physical_plan(verdicts_df)
    ]
    labels = dict(read_rows(sample_dir, "labels"))
    eval_rows = [
        row
        for row in records(actual)
        if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_metrics_match_hand_computed_values(spark):
    [row] = run_clean_lines(spark, "a b c\n\na b c\n \n \nd é#\n🚚 b c a")
    metrics = [
        row[name]
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    assert metrics == [12, 13, 1, 1, 9]


def test_splits_words_on_ascii_whitespace_only(spark):
    [row] = run_clean_lines(spark, "  a\tb\vc\fd\r\n\t \r\ne\u00a0f\x1cg\u2028h  ")
    assert (row["n_words"], row["word_chars"], row["punctuation_lines"]) == (5, 11, 2)
    assert (row["clean_text"], row["lost_share"]) == ("\t \r", 1)


def test_removes_bad_lines_and_rejects_documents_with_too_much_text_removed(spark):
    clean_text = (
        random_text(1)
        + "\n\nHe said “stop.”\nA full sentence. Then a stray word\n句子。"
    )
    boilerplate = "\n".join(BAD_LINES)
    unchanged, trimmed, rejected = run_clean_lines(
        spark,
        clean_text,
        f"{boilerplate}\n{clean_text}",
        clean_text + "\n" + random_text(2).replace(".", ""),
    )
    assert (unchanged["clean_text"], unchanged["kept"], unchanged["lost_share"]) == (
        clean_text,
        True,
        0,
    )
    assert (trimmed["clean_text"], trimmed["kept"]) == (clean_text, True)
    assert [
        trimmed[f"{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ] == [3, 1, 2]
    assert trimmed["lost_share"] == pytest.approx(
        len("".join(boilerplate.split())) / trimmed["word_chars"]
    )
    assert (rejected["clean_text"], rejected["base_failed"], rejected["kept"]) == (
        clean_text,
        False,
        False,
    )


def test_base_thresholds_are_exact_and_phrases_match_literally(spark):
    def make_text(num_unique, num_repeated):
        return " ".join(
            [*(f"w{i}." for i in range(num_unique)), *["again"] * num_repeated]
        )

    rules = QualityRules(navigation_captions=(), boilerplate_phrases=("it's (c)",))
    actual = run_clean_lines(
        spark,
        make_text(49, 0),
        make_text(50, 0),
        make_text(25, 25),
        make_text(25, 26),
        "It's (c).",
        rules=rules,
    )
    assert [row["base_failed"] for row in actual] == [True, False, False, True, True]
    assert [row["boilerplate_lines"] for row in actual] == [0, 0, 0, 0, 1]


def test_overwrites_colliding_columns_and_filter_does_not_recompute_metrics(spark):
    colliding_columns = "KEPT n_words words lines parts chars place a.b"
    docs_df = make_df(
        spark, "documents", [(1, random_text(1))] * 2 + [(2, None)], colliding_columns
    )
    result_df = clean_lines(docs_df)
    assert (
        sorted_tuples(result_df.filter("kept"), "doc_id", "n_words", "words", "a.b")
        == [(1, 96, "stale", "stale")] * 2
    )
    assert physical_plan(result_df.filter("kept")).count("sort_array") == physical_plan(
        result_df
    ).count("sort_array")
    assert run_clean_lines(spark) == []
