"""Word segmentation of concatenated names using a unigram model."""

import math
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    struct,
)

from stockwarden.operators.frames import create_literal_df, materialize

_MAX_WORD_LENGTH = 24
# Per-letter penalty for out-of-vocabulary words, added to the cost of a word with count 1.
_UNKNOWN_LETTER_COST = math.log(10)


class Segmenter:
    """Splits a name into its most probable words based on word frequencies."""

    def __init__(self, counts: Mapping[str, float], total: float | None = None):
        """Pass the corpus-wide word count as ``total`` if ``counts`` only covers words in the names to split."""
        total = (sum(counts.values()) if total is None else total) + 2
        self._costs = {word: math.log(total / count) for word, count in counts.items()}
        self._unknown_cost = math.log(total)

    def cost(self, word: str) -> float:
        """Return the negative log probability of a word."""
        return self._costs.get(
            word, self._unknown_cost + _UNKNOWN_LETTER_COST * len(word)
        )

    def split(self, name: str) -> list[str]:
        """Return the minimum-cost segmentation of the name, using the Viterbi algorithm over its prefixes."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(end - _MAX_WORD_LENGTH, 0), end)
            best.append(
                min(
                    (best[start][0] + self.cost(name[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


class WordCountTable(NamedTuple):
    """A table of ``word`` and ``count``, plus the total count, for a vocabulary too large for one machine."""

    counts: DataFrame
    total: float

    def words_in(self, hosts: DataFrame) -> DataFrame:
        """Return each distinct ``host`` with ``_words``, the word counts of its substrings needed to segment it."""
        starts = (
            hosts.select("host")
            .distinct()
            .withColumn("start", expr("explode(sequence(1, length(host) + 1))"))
        )
        spans = starts.withColumn(
            "size", explode(sequence(lit(1), lit(_MAX_WORD_LENGTH)))
        )
        substrings = (
            spans.selectExpr("host", "substr(host, start, size) AS word")
            .filter("word RLIKE '^[a-z]+$'")
            .distinct()
        )
        count_map = map_from_entries(collect_list(struct("word", "count"))).alias(
            "_words"
        )
        return substrings.join(self.counts, "word").groupBy("host").agg(count_map)


def fit_segmenter(
    texts: DataFrame, known_words: Collection[str] = (), max_words: int = 1_000_000
) -> Segmenter | WordCountTable:
    """Count all ASCII words in ``text``. Vocabularies up to ``max_words`` are collected; larger ones stay distributed.

    ``known_words`` get a minimum frequency of one in ten thousand, even if they do not occur in the texts.
    """
    words = explode(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)).alias("word")
    observed = (
        texts.select(words)
        .filter(col("word").rlike(f"^[a-z]{{1,{_MAX_WORD_LENGTH}}}$"))
        .groupBy("word")
        .count()
    )
    observed = materialize(observed, "word_counts")
    min_count = 1 + (observed.agg(F.sum("count")).first()[0] or 0) / 10_000
    known = create_literal_df(
        texts.sparkSession,
        [(word, min_count) for word in known_words],
        "word string, count double",
    )
    counts = (
        observed.unionByName(known).groupBy("word").agg(F.max("count").alias("count"))
    )
    if observed.count() > max_words:
        return WordCountTable(counts, counts.agg(F.sum("count")).first()[0])
    collected = counts.toArrow()
    return Segmenter(
        dict(zip(collected["word"].to_pylist(), collected["count"].to_pylist()))
    )
