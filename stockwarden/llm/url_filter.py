"""URL classification with multinomial naive Bayes over segmented host names and path tokens."""

import json
import math
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    log,
    sha2,
    struct,
    tanh,
    to_json,
    when,
)

from stockwarden.llm.corpus import apply_text_udf, with_struct_fields
from stockwarden.llm.segmentation import Segmenter, WordCountTable
from stockwarden.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    longest_matching_rule,
    parse_urls,
)
from stockwarden.operators.frames import materialize

# Keywords that indicate gambling, adult, pharmaceutical, spam or advertising sites.
UNWANTED_WORDS = """bet bets betting casino jackpot poker roulette slots adult escort porn xxx cialis pills viagra
    malware phishing scam spam warez ads adserver popunder""".split()

# Common words in the host names of both allowed and blocked sites.
SITE_WORDS = """best blog book buy cheap city click club daily deal farm forum free game guide health home hot info
    live mail market media money music news now online play shop site sport star store tech top track travel video
    web wiki win world""".split()

_TOKENS_SCHEMA = "tokens array<string>"


class UrlClassifier(NamedTuple):
    """In-memory model holding the prior log odds of blocking and each known token's log-likelihood ratio."""

    prior: float
    evidence: Mapping[str, float]

    def probability(self, tokens: Sequence[str]) -> float:
        """Return the probability that a URL with these tokens should be blocked."""
        return (
            1
            + math.tanh(
                (self.prior + sum(self.evidence.get(token, 0.0) for token in tokens))
                / 2
            )
        ) / 2


class DistributedUrlClassifier(NamedTuple):
    """Model too large for one machine, holding the prior and a DataFrame of ``evidence`` per ``token``."""

    prior: float
    evidence: DataFrame

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability``, matching the output of a ``UrlClassifier`` with the same evidence."""
        tokens = urls.select("tokens").distinct().withColumn("token", explode("tokens"))
        # Use a hash as the join key to avoid shuffling the full array once per token.
        join_key = sha2(to_json("tokens"), 256).alias("_tokens_key")
        # Decimal sums are order-independent, so summation order cannot shift a probability of exactly 0.5.
        evidence_sum = expr(
            "double(sum(CAST(evidence AS decimal(28, 18)))) AS _evidence"
        )
        totals = (
            tokens.select(join_key, "token")
            .join(self.evidence, "token")
            .groupBy("_tokens_key")
            .agg(evidence_sum)
        )
        probability = (1 + tanh((self.prior + coalesce("_evidence", lit(0.0))) / 2)) / 2
        joined = (
            urls.drop("block_probability")
            .select("*", join_key)
            .join(totals, "_tokens_key", "left")
        )
        return joined.withColumn("block_probability", probability).drop(
            "_tokens_key", "_evidence"
        )


def tokenize_urls(pages: DataFrame, segmenter: Segmenter | WordCountTable) -> DataFrame:
    """Add ``host``, ``path`` and ``tokens`` (segmented host words followed by slash-prefixed path words).

    Tokens contain only ASCII letters. URLs that are null or lack ``://`` have no tokens. Input columns
    are preserved unless they share a name with an output column.
    """

    def tokenize(addresses: list[bytes]) -> list[tuple[list[str]]]:
        segment = cache(segmenter.split)
        return [(_tokenize_address(address, segment),) for address in addresses]

    urls = parse_urls(pages)
    address = concat("host", "path")
    if isinstance(segmenter, WordCountTable):
        urls = urls.drop("_words")
        joined = urls.join(segmenter.words_in(urls), "host", "left")
        row_json = to_json(
            struct(
                address.alias("address"), "_words", lit(segmenter.total).alias("total")
            )
        )
        return with_struct_fields(
            joined,
            apply_text_udf(_tokenize_with_row_vocabulary, row_json, _TOKENS_SCHEMA),
        ).drop("_words")
    return with_struct_fields(urls, apply_text_udf(tokenize, address, _TOKENS_SCHEMA))


def _tokenize_with_row_vocabulary(rows: list[bytes]) -> list[tuple[list[str]]]:
    return [
        (
            _tokenize_address(
                row["address"].encode(),
                Segmenter(row.get("_words") or {}, row["total"]).split,
            ),
        )
        for row in map(json.loads, rows)
    ]


def _tokenize_address(address: bytes, segment: Callable[[str], list[str]]) -> list[str]:
    host, _, path = (
        re.findall("[a-z]+", part.lower().decode("latin-1"))
        for part in address.partition(b"/")
    )
    return [word for name in host for word in segment(name)] + [
        f"/{word}" for word in path
    ]


def host_contains_any(words: Collection[str] = UNWANTED_WORDS) -> Column:
    """Check whether any host token is in ``words``. Useful as a weak label for unlabelled corpora."""
    return arrays_overlap("tokens", lit(list(words)))


def fit_url_classifier(
    examples: DataFrame, max_tokens: int = 1_000_000
) -> UrlClassifier | DistributedUrlClassifier:
    """Fit a naive Bayes classifier on ``tokens`` and the ``blocked`` label, with add-one smoothing.

    Examples are deduplicated by tokens and label so that large sites do not dominate. The vocabulary is never
    pruned: it is collected if it fits within ``max_tokens`` and otherwise stays in a DataFrame. Rows with a
    null label are ignored. If the examples contain only one class, the classifier always predicts it.
    """
    deduplicated = materialize(
        examples.select("tokens", "blocked").dropna().distinct(), "url_examples"
    )
    class_counts = (
        expr("count_if(blocked) AS blocked"),
        expr("count_if(NOT blocked) AS allowed"),
    )
    blocked_urls, allowed_urls = deduplicated.agg(*class_counts).first()
    prior = math.log((blocked_urls + 1) / (allowed_urls + 1))
    if not blocked_urls or not allowed_urls:
        return UrlClassifier(prior, {})
    counts = (
        deduplicated.select(explode("tokens").alias("token"), "blocked")
        .groupBy("token")
        .agg(*class_counts)
    )
    counts = materialize(
        counts.selectExpr("token", "blocked + 1 AS blocked", "allowed + 1 AS allowed"),
        "token_counts",
    )
    vocab_size, blocked_total, allowed_total = counts.agg(
        count("*"), F.sum("blocked"), F.sum("allowed")
    ).first()
    log_ratio = log(col("blocked") / blocked_total) - log(
        col("allowed") / allowed_total
    )
    evidence = counts.select("token", log_ratio.alias("evidence"))
    if vocab_size > max_tokens:
        return DistributedUrlClassifier(prior, evidence)
    collected = evidence.toArrow()
    return UrlClassifier(
        prior,
        dict(zip(collected["token"].to_pylist(), collected["evidence"].to_pylist())),
    )


def classify_urls(
    urls: DataFrame,
    classifier: UrlClassifier | DistributedUrlClassifier,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Add ``block_probability``, the matching ``rule`` (if any) and ``verdict`` to tokenized URLs.

    A matching rule overrides the classifier. Otherwise, a URL is blocked if its probability exceeds 0.5.
    URLs without tokens get the prior. Rows are classified independently. Input columns are preserved
    unless they share a name with an output column.
    """

    def score_batch(lines: list[bytes]) -> list[tuple[float]]:
        return [(classifier.probability(line.decode().split()),) for line in lines]

    if isinstance(classifier, DistributedUrlClassifier):
        scored = classifier.score(urls)
    else:
        scored = with_struct_fields(
            urls,
            apply_text_udf(
                score_batch, array_join("tokens", " "), "block_probability double"
            ),
        )
    prediction = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return with_struct_fields(scored, longest_matching_rule(rules)).withColumn(
        "verdict", coalesce("verdict", prediction)
    )
