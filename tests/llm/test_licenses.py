"""Test the suffix automaton against brute force, base phrases against SQL, and notice detection on handwritten cases."""

import random

import pytest

from stockwarden.llm.__main__ import main
from stockwarden.llm.license_templates import NOTICES
from stockwarden.llm.licenses import LicenseScanner, scan_licenses
from stockwarden.llm.statements import LICENSE_PHRASES_SQL
from stockwarden.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    run_sql,
    read_rows,
    write_tables,
)
from tests.support import assert_same_rows, sorted_tuples

SCANNER = LicenseScanner()
MIT_GRANT = max((notice.text for notice in NOTICES if notice.label == "mit"), key=len)


def scan_notices(text):
    return [span for span in SCANNER.scan(text.encode())[2] if not span.phrase]


@pytest.mark.parametrize("min_length", [1, 3])
def test_maximal_matches_agree_with_brute_force(min_length):
    rng = random.Random(min_length)
    for _ in range(60):
        sequences = [
            rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 12)) for _ in range(4)
        ]
        text, expected = rng.choices([b"a", b"b", b"c"] * 3 + [b"?"], k=40), []
        for sequence_index, words in enumerate(sequences):
            for start, offset in (
                (start, offset)
                for start in range(len(text))
                for offset in range(len(words))
            ):
                length = [
                    *map(bytes.__eq__, text[start:], words[offset:]),
                    False,
                ].index(False)
                if length >= min_length and not (
                    start and offset and text[start - 1] == words[offset - 1]
                ):
                    expected.append((start, length, sequence_index, offset))
        assert SuffixAutomaton(sequences).maximal_matches(text, min_length) == sorted(
            expected
        )


def test_each_notice_matches_only_its_own_license():
    for notice in NOTICES:
        [span] = scan_notices(
            f"{random_text(1)} {notice.text.upper()} {random_text(2)}"
        )
        assert (span.label, span.first_word, span.coverage) == (notice.label, 96, 1)


def test_chains_matches_across_edits_but_not_large_gaps_or_reordering():
    [span] = scan_notices(
        MIT_GRANT.replace("any person", "any natural or legal person").replace(
            "merge", "combine"
        )
    )
    assert (span.label, span.first_word, span.end_word, span.coverage) == (
        "mit",
        0,
        52,
        48 / 49,
    )
    head, _, tail = MIT_GRANT.partition("to deal")
    for text in (f"{head} {random_text(1)} {tail}", f"{tail} {head}", head):
        _, score, spans = SCANNER.scan(text.encode())
        assert spans == [] and 0.3 < score < 0.7
    assert len(scan_notices(f"{MIT_GRANT} {MIT_GRANT}")) == 2


def test_base_phrases_match_sql_and_notices_add_labels(spark, sample_dir, tmp_path):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "CC_BY cc\ncc-by",
        "écc by cc by cc bye",
        random_text(1, 10_000) + " All (rights) RESERVED",
    ]
    docs = read_rows(sample_dir, "documents") + list(enumerate(edge_cases, -50))
    data_dir = write_tables(tmp_path, documents=docs)
    main(["license_findings", data_dir, f"{data_dir}/findings"])
    actual = spark.read.parquet(f"{data_dir}/findings").toArrow()
    expected = run_sql(data_dir, LICENSE_PHRASES_SQL)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert set(sorted_tuples(actual, "base_labels", "labels", "score")) == {
        *[
            ("", "", 0),
            ("", "mit", 1),
            ("", "apache-2.0", 1),
            ("gpl", "gpl,gpl-3.0", 1),
        ],
        *[
            ("cc-by", "cc-by", 1),
            ("cc-by", "cc-by,cc-by-nc", 1),
            ("reserved", "reserved", 1),
        ],
    }


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs_df = make_df(
        spark,
        "documents",
        [(None, None), (1, "cc by"), (1, "cc by")],
        clashing="spans score",
    )
    assert sorted_tuples(scan_licenses(docs_df), "doc_id", "n_words", "score") == [
        (None, 0, 0),
        (1, 2, 1),
        (1, 2, 1),
    ]
    assert scan_licenses(make_df(spark, "documents", [])).collect() == []
