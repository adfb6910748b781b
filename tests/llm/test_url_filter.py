"""Test segmentation against brute force, naive Bayes against hand-computed values, and rules against SQL. All URLs are synthetic."""

import random

import pytest

from stockwarden.llm import jobs
from stockwarden.llm.segmentation import Segmenter, fit_segmenter
from stockwarden.llm.statements import URL_RULE_MATCHES_SQL
from stockwarden.llm.url_filter import (
    UrlClassifier,
    fit_url_classifier,
    classify_urls,
    tokenize_urls,
)
from stockwarden.llm.url_rules import ALLOW, BLOCK, Rule
from stockwarden.operators.frames import create_literal_df
from tests.llm.corpus import make_df, run_sql, read_rows, write_tables
from tests.support import assert_same_rows, records, sorted_tuples

# Maps each URL to its expected host, path and matching rule.
EDGE_CASE_URLS = {
    None: ("", "", None),
    "example.net/de/": ("", "", None),
    "http://A.Example.NET/en/X?q=/y#z": ("a.example.net", "/en/X", "example.net/en/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://example.net?to=http://org/fr/": ("example.net", "", None),
    "://org/fr/a\nb": ("org", "/fr/a\nb", "org/fr/"),
    "http://É.planet/": ("É.planet", "/", None),
    "http://example.com:80/de/": ("example.com:80", "/de/", None),
}


def all_splits(text):
    return [
        [text[:end], *rest]
        for end in range(1, len(text) + 1)
        for rest in all_splits(text[end:])
    ] or [[]]


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(1)
    segmenter = Segmenter(
        {
            "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 99)
            for _ in range(25)
        }
    )
    for text in (
        "".join(rng.choices("aabbcz", k=length)) for length in [*range(10)] * 3
    ):
        words = segmenter.split(text)
        min_cost = min(sum(map(segmenter.cost, split)) for split in all_splits(text))
        assert "".join(words) == text and sum(
            map(segmenter.cost, words)
        ) == pytest.approx(min_cost)


def test_corpus_vocabulary_prevents_oversegmenting_benign_words(spark):
    docs_df = make_df(
        spark,
        "documents",
        [(1, "Alphabet soup, garden roads."), (2, None), (3, "Über alphabet")],
    )
    segmenter = fit_segmenter(docs_df, known_words=["bet", "ads", "free"])
    assert [
        segmenter.split(text) for text in ("alphabetsoup", "freebetads", "gardenroads")
    ] == [*[["alphabet", "soup"], ["free", "bet", "ads"], ["garden", "roads"]]]


def test_naive_bayes_matches_hand_computed_probabilities(spark):
    rows = [
        (["win", "win", "cash"], True),
        *[(["news", "cash"], False)] * 5,
        (["news"], False),
        (["win"], None),
    ]
    classifier = fit_url_classifier(
        spark.createDataFrame(rows, "tokens array<string>, blocked boolean")
    )
    odds = 2 / 3 * (3 / 6) / (1 / 6) * (2 / 6) / (2 / 6)
    assert classifier.probability(["win", "cash", "unseen"]) == pytest.approx(
        odds / (1 + odds)
    )
    assert classifier.probability([]) == pytest.approx(0.4)


@pytest.mark.parametrize("max_tokens", [1, 10])
def test_rare_token_contributes_to_block_probability(spark, no_broadcast, max_tokens):
    rows = [
        (1, ["casino"], True),
        (2, ["news"] * 50, False),
        (3, ["unseen"], None),
        (4, [], None),
        (5, None, None),
    ]
    urls_df = create_literal_df(
        spark,
        rows,
        "page_id bigint, tokens array<string>, blocked boolean, host string, path string",
    )
    actual = sorted_tuples(
        classify_urls(urls_df, fit_url_classifier(urls_df, max_tokens)),
        "page_id",
        "verdict",
        "block_probability",
    )
    expected_odds = [(2 / 3) / (1 / 52), ((1 / 3) / (51 / 52)) ** 50, 1, 1, 1]
    assert [row[1] for row in actual] == [BLOCK, *[ALLOW] * 4]
    assert [row[2] for row in actual] == pytest.approx(
        [odds / (1 + odds) for odds in expected_odds]
    )


@pytest.mark.parametrize("max_words", [1, 10])
def test_rare_word_is_not_oversegmented(spark, no_broadcast, max_words):
    segmenter = fit_segmenter(
        make_df(spark, "documents", [(1, "alphabet" + " soup" * 50)]),
        ["bet"],
        max_words,
    )
    urls = ["http://AlphabetSoup.bet/a-b", "http://soupbetsoup.é", "http://zz", None]
    tokenized_df = tokenize_urls(
        make_df(spark, "pages", list(enumerate(urls)), clashing="host tokens word"),
        segmenter,
    )
    assert [row[1] for row in sorted_tuples(tokenized_df, "page_id", "tokens")] == [
        *[["alphabet", "soup", "bet", "/a", "/b"], ["soup", "bet", "soup"], ["zz"], []]
    ]


def test_rules_match_sql_and_unmatched_urls_fall_back_to_classifier(
    spark, sample_dir, tmp_path
):
    compound_host_urls = [
        "http://freecasinowin.example.com/en/",
        "http://cheappills.example.org/en/",
    ]
    pages = read_rows(sample_dir, "pages") + list(
        enumerate([*EDGE_CASE_URLS, *compound_host_urls], -50)
    )
    data_dir = write_tables(tmp_path, pages=pages)
    actual = jobs.url_verdicts(spark, data_dir).toArrow()
    expected = run_sql(data_dir, URL_RULE_MATCHES_SQL)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert [row[1:] for row in sorted_tuples(expected)[: len(EDGE_CASE_URLS)]] == list(
        EDGE_CASE_URLS.values()
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES}
    for row in records(actual):
        has_blocked_keyword = any(
            word in row["host"]
            for word in ("casino", "bets", "adult", "pills", "spam", "ads-")
        )
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], BLOCK if has_blocked_keyword else ALLOW
        ), row


def test_handles_tied_rules_long_urls_duplicate_ids_and_column_collisions(spark):
    rows = [
        (None, "http://a.org/x"),
        (1, "http://winwin.com/Win-9"),
        (1, "http://" + "win" * 3000),
        (2, None),
    ]
    pages_df = make_df(spark, "pages", rows, clashing="host path tokens rule verdict")
    urls_df = tokenize_urls(pages_df, Segmenter({"win": 5, "com": 5}))
    assert sorted_tuples(urls_df.filter("path = '/Win-9'"), "tokens") == [
        (["win", "win", "com", "/win"],)
    ]
    classified_df = classify_urls(
        urls_df,
        UrlClassifier(-1, {"win": 2}),
        [Rule(ALLOW, "a.org"), Rule(BLOCK, "a.org")],
    )
    assert sorted_tuples(classified_df, "page_id", "verdict") == [
        (None, BLOCK),
        (1, BLOCK),
        (1, BLOCK),
        (2, ALLOW),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert jobs.url_verdicts(spark, write_tables(tmp_path)).collect() == []
