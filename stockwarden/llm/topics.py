"""Keyword-based topic labels and token counts for corpora that lack them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
)

from stockwarden.llm.corpus import with_struct_fields

GENERAL_TOPIC = "general"

# Lowercase keywords for each broad topic.
TOPIC_KEYWORDS = {
    "business": "bank company customer economy investment market price profit revenue trade".split(),
    "computing": "api code computer database key password server software token user".split(),
    "culture": "album art artist book film museum music novel poem theatre".split(),
    "health": "cancer clinical disease doctor health hospital medical patient therapy vaccine".split(),
    "law": "contract copyright court judge law legal license licensed rights statute".split(),
    "science": "biology chemistry energy experiment hypothesis physics planet research species theory".split(),
    "sport": "champion coach football goal league match player season team tournament".split(),
}


def label_topics(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add ``n_tokens``, the alphanumeric token count, and the ``topic`` with the most distinct keyword matches.

    Ties are broken alphabetically by topic. Texts with no matches, including null and empty texts, are
    labelled ``general``. Input columns are preserved unless they share a name with an output column.
    """

    def to_array_column(words: Sequence[str]) -> Column:
        return split(lit(" ".join(words)), " ")

    def select_best_topic(matches: Column) -> Column:
        hits = {
            topic: size(array_intersect(matches, to_array_column(words)))
            for topic, words in keywords.items()
        }
        # A score of 0.5 selects the general topic only when no other topic matches.
        scores = {GENERAL_TOPIC: lit(0.5), **hits}
        ranked = [
            struct((-1.0 * score).alias("rank"), lit(topic).alias("topic"))
            for topic, score in scores.items()
        ]
        return array_min(array(*ranked)).topic

    def build_labels(tokens: Column) -> Column:
        matches = array_intersect(
            tokens,
            to_array_column([word for words in keywords.values() for word in words]),
        )
        topic = transform(array(matches), select_best_topic)[0]
        return struct(size(tokens).cast("long").alias("n_tokens"), topic.alias("topic"))

    tokens = regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return with_struct_fields(docs, transform(array(tokens), build_labels)[0])
