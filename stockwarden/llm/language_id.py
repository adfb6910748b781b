"""Compression-based language identification: predict the language whose model gives the shortest code length.

Spark counts byte n-grams over all training texts, without pruning. Models that fit in memory are shipped
to the executors, which score whole texts without a shuffle. Larger models are stored in a table that is
joined to each text's distinct n-grams. Both strategies produce the same code lengths.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    sha2,
    shiftright,
    try_element_at,
    unhex,
    when,
)

from stockwarden.llm.corpus import apply_text_udf, with_struct_fields
from stockwarden.llm.ppm import (
    ALPHABET_SIZE,
    MAX_ORDER,
    SYMBOL_BITS,
    ContextTree,
    iter_ngram_blocks,
)
from stockwarden.operators.frames import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000


def fit_language_models(
    docs: DataFrame, order: int = 4, max_grams: int = 4_000_000
) -> dict[str, ContextTree] | DataFrame:
    """Fit a model for each non-null ``lang`` that has any text, using contexts of up to ``order`` bytes.

    All bytes are counted, with no sampling or pruning. Returns one context tree per language if there
    are at most ``max_grams`` n-grams in total, and a single cost table otherwise.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
    counts = materialize(
        _count_ngrams(docs.where("lang IS NOT NULL AND text IS NOT NULL"), order),
        "byte_grams",
    )
    language_sizes = (
        counts.where(col("gram") < 1 << SYMBOL_BITS)
        .groupBy("lang")
        .sum("count")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_sizes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    if counts.count() > max_grams:
        return materialize(_build_cost_table(counts, order), "gram_costs")
    by_language = (
        counts.toArrow()
        .to_pandas(strings_to_categorical=True)
        .groupby("lang", observed=True)
    )
    return {
        lang: ContextTree(group["gram"].to_numpy(), group["count"].to_numpy(), order)
        for lang, group in by_language
    }


def identify_languages(
    docs: DataFrame, models: Mapping[str, ContextTree] | DataFrame
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and ``code_bits``, the text's code length under the predicted language's model.

    The score is the posterior probability of the language under a uniform prior. Ties go to the first
    language by name. Texts that are null or contain no letters get ``und``, a score of 0 and null
    ``code_bits``, as do all texts if there are no models. Rows are scored independently.
    Other columns pass through unless their names collide with an output column.
    """
    valid_text = when(col("text").rlike(r"\p{L}"), col("text"))
    if isinstance(models, DataFrame):
        return _identify_by_join(docs, valid_text, models)
    languages = sorted(models)
    trees = [models[language] for language in languages]

    def predict_batch(texts: list[bytes]) -> list[tuple]:
        if not trees:
            return [(UNDETERMINED, 0.0, None)] * len(texts)
        bits = compute_code_lengths(texts, trees)
        min_bits = bits.min(axis=1)
        scores = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return [
            (
                (languages[best_idx], score, code_length)
                if text
                else (UNDETERMINED, 0.0, None)
            )
            for text, best_idx, score, code_length in zip(
                texts, bits.argmin(axis=1), scores, min_bits
            )
        ]

    return with_struct_fields(
        docs,
        apply_text_udf(
            predict_batch,
            valid_text,
            "lang_pred string, score double, code_bits double",
        ),
    )


def compute_code_lengths(texts: list[bytes], trees: list[ContextTree]) -> np.ndarray:
    """Compute each text's code length in bits under each model, looking up each distinct n-gram once per block."""
    bits = np.zeros((len(texts), len(trees)))
    for text_indices, starts, ngrams in iter_ngram_blocks(
        texts, max(tree.order for tree in trees)
    ):
        inverse, unique_ngrams = pd.factorize(ngrams)
        for tree_idx, tree in enumerate(trees):
            np.add.at(
                bits[:, tree_idx],
                text_indices,
                np.add.reduceat(tree.bits(unique_ngrams)[inverse], starts),
            )
    return bits


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` per ``lang`` and ``gram``. Tasks count the longest n-grams, then suffix counts are derived."""

    def count_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                for _, _, ngrams in iter_ngram_blocks(texts, order):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "count": counts,
                        }
                    )

    texts = docs.select(col("lang").cast("string"), col("text").cast("binary"))
    total_count = F.sum("count").alias("count")
    partial_counts = texts.mapInArrow(
        count_longest_ngrams, "lang string, gram bigint, count bigint"
    )
    longest_ngrams = partial_counts.groupBy("lang", "gram").agg(total_count)
    return (
        longest_ngrams.withColumn("gram", explode(_ends(order)))
        .groupBy("lang", "gram")
        .agg(total_count)
    )


def _ends(order: int) -> Column:
    """Return the distinct suffixes of ``gram``, from its last byte up to the full n-gram."""
    suffixes = [
        col("gram").bitwiseAND((1 << SYMBOL_BITS * length) - 1)
        for length in range(1, order + 2)
    ]
    return array_distinct(array(*suffixes))


def _context_term() -> Column:
    """Encode the context of ``gram`` as a negative number so that it cannot collide with any n-gram."""
    return bitwise_not(shiftright("gram", SYMBOL_BITS))


def _build_cost_table(counts: DataFrame, order: int) -> DataFrame:
    """Compute, per ``lang``, the ``bits`` that each ``term`` (an n-gram or a context) adds to the base cost of a byte.

    A known context adds its escape cost, as in ``ContextTree``. A known n-gram cancels that cost and replaces the
    cost of its next shorter suffix with its own. Summing the terms of all suffixes therefore gives the code length.
    """
    context_window = Window.partitionBy("lang", "context")
    escape_count = count("*").over(context_window)
    total_count = F.sum("count").over(context_window) + escape_count
    probs = counts.withColumn("context", _context_term()).withColumns(
        {
            "share": col("count") / total_count,
            "escape": escape_count / total_count,
            "shorter": try_element_at(_ends(order), lit(-2)),
        }
    )
    backoff_probs = probs.selectExpr(
        "lang", "gram AS shorter", "share AS shorter_share"
    )
    with_backoff = probs.join(backoff_probs, ["lang", "shorter"], "left").fillna(
        {"shorter_share": 1 / ALPHABET_SIZE}
    )
    remaining_mass = greatest(
        1 - F.sum("shorter_share").over(context_window),
        lit(float(np.finfo(float).tiny)),
    )
    with_escape_bits = with_backoff.withColumn(
        "escape_bits", log2(remaining_mass / col("escape"))
    )
    ngram_costs = with_escape_bits.selectExpr(
        "lang", "gram AS term", "log2(shorter_share / share) - escape_bits AS bits"
    )
    context_costs = with_escape_bits.groupBy("lang", col("context").alias("term")).agg(
        F.max("escape_bits").alias("bits")
    )
    return ngram_costs.unionByName(context_costs).withColumn("order", lit(order))


def _identify_by_join(docs: DataFrame, text_col: Column, costs: DataFrame) -> DataFrame:
    """Score each distinct text by joining to the cost table. Every language has the empty context, so none is dropped."""
    order = costs.first()["order"]

    def count_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_indices, starts, ngrams in iter_ngram_blocks(
                batch["text"].to_pylist(), order
            ):
                per_text_counts = [
                    np.unique(text_ngrams, return_counts=True)
                    for text_ngrams in np.split(ngrams, starts[1:])
                ]
                keys = batch["_text_key"].take(
                    np.repeat(
                        text_indices,
                        [len(unique_ngrams) for unique_ngrams, _ in per_text_counts],
                    )
                )
                unique_ngrams, counts = map(np.concatenate, zip(*per_text_counts))
                yield pa.record_batch(
                    {"_text_key": keys, "gram": unique_ngrams, "count": counts}
                )

    text_bytes = coalesce(text_col, lit("")).cast("binary")
    keyed_docs = docs.drop("lang_pred", "score", "code_bits").withColumn(
        "_text_key", unhex(sha2(text_bytes, 256))
    )
    texts = keyed_docs.select("_text_key", text_bytes.alias("text")).distinct()
    longest_ngrams = texts.mapInArrow(
        count_longest_ngrams, "_text_key binary, gram bigint, count bigint"
    )
    suffixes = longest_ngrams.withColumn("gram", explode(_ends(order)))
    terms = suffixes.withColumn("term", explode(array("gram", _context_term())))
    term_counts = terms.groupBy("_text_key", "term").agg(F.sum("count").alias("count"))
    # Sum as decimals so the result is independent of row order and ties are preserved.
    bits = expr("double(sum(CAST(count * bits AS decimal(28, 12)))) AS bits")
    code_lengths = (
        term_counts.join(costs, "term").groupBy("_text_key", "lang").agg(bits)
    )
    ranked = code_lengths.groupBy("_text_key").agg(
        expr("sort_array(collect_list(struct(bits, lang))) AS _codes")
    )
    best = col("_codes")[0]
    normalizer = aggregate(
        "_codes", lit(0.0), lambda acc, x: acc + F.pow(2.0, best.bits - x.bits)
    )
    result_cols = {
        "lang_pred": coalesce(best.lang, lit(UNDETERMINED)),
        "score": coalesce(1 / normalizer, lit(0.0)),
        "code_bits": best.bits + F.length(text_bytes) * log2(lit(ALPHABET_SIZE)),
    }
    return (
        keyed_docs.join(ranked, "_text_key", "left")
        .withColumns(result_cols)
        .drop("_text_key", "_codes")
    )
