"""Jobs that each run one corpus operator with production settings over the full tables in a directory."""

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, regexp_extract

from stockwarden.llm import url_filter
from stockwarden.llm.corpus import in_fold, read_table
from stockwarden.llm.exact_dedup import exact_duplicates, text_digest
from stockwarden.llm.language_id import fit_language_models, identify_languages
from stockwarden.llm.licenses import scan_licenses
from stockwarden.llm.mixing import TemperedTarget, Weights, sample_training_mix
from stockwarden.llm.packing import pack_pieces
from stockwarden.llm.quality_classifier import fit_quality_classifier, score_quality
from stockwarden.llm.quality_rules import clean_lines
from stockwarden.llm.segmentation import fit_segmenter
from stockwarden.llm.simhash import near_duplicates
from stockwarden.llm.tokens import tokenize_into_pieces
from stockwarden.llm.topics import label_topics
from stockwarden.llm.url_rules import ALLOW, BLOCK, Rule
from stockwarden.llm.warc import read_archive, write_archive
from stockwarden.operators.frames import materialize
from stockwarden.operators.joins import lookup_join
from stockwarden.session import scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3

# Explicit crawl policy rules, which take precedence over the classifier's prediction.
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# The training mix rebalances sources most strongly, then languages, then topics.
MIX_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.9),
}


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicates(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(
    spark: SparkSession, source_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL using explicit rules, falling back to a classifier on host and path tokens.

    Word frequencies come from page titles. Pages are unlabelled, so the classifier is weakly supervised:
    it learns from hosts that contain a blocklisted keyword and generalises to co-occurring tokens.
    """
    pages = read_table(spark, source_dir, "pages")
    titles = pages.select(
        regexp_extract("html", r"(?i)<title[^<>]*+>([^<]*)", 1).alias("text")
    )
    segmenter = fit_segmenter(
        titles, [*url_filter.SITE_WORDS, *url_filter.UNWANTED_WORDS]
    )
    urls = materialize(
        url_filter.tokenize_urls(pages.select("page_id", "url"), segmenter).drop("url"),
        "url_tokens",
    )
    classifier = url_filter.fit_url_classifier(
        urls.withColumn("blocked", url_filter.host_contains_any())
    )
    classified = url_filter.classify_urls(urls, classifier, rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text digest, along with the retained id and size of its duplicate group."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", text_digest().alias("text_sha256")
    )
    return exact_duplicates(docs, carry=["text_sha256"])


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return packing_plan(read_table(spark, source_dir, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return pack_pieces(_checksummed_pieces(docs, tokenizer_dir).drop("ids"))


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``packing_plan`` with each piece's ``ids`` included, ready for ``assemble_sequences``."""
    return pack_pieces(_checksummed_pieces(docs, tokenizer_dir))


def _checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document. One third are marked ``held_out`` and excluded from training."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", in_fold(1, 3).alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), fit_language_models(docs.filter("NOT held_out"))
    ).drop("text")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics, lines removed per rule, and whether enough text remains to keep it."""
    return clean_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "navigation_lines",
        "boilerplate_lines",
        "punctuation_lines",
        "lost_share",
    )


def quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality classifier and score every document. Labels of the ``held_out`` fifth are excluded from training."""
    held_out = in_fold(0, 5)
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    model = fit_quality_classifier(
        docs, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    return (
        score_quality(docs, model)
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
        .drop("text")
    )


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return, per document, the positions and labels of base phrase matches and the labels of all licence matches."""
    scanned = scan_licenses(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span.phrase)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(spans.label)), ',') AS labels",
        "score",
    )


def training_mix(
    spark: SparkSession,
    source_dir: str,
    targets: Mapping[str, Weights | TemperedTarget] = MIX_TARGETS,
) -> DataFrame:
    """Sample a mix of half the tokens, returning each document's sampling probability and whether it was selected."""
    labelled = label_topics(read_table(spark, source_dir, "documents"))
    return sample_training_mix(
        materialize(labelled.select("doc_id", *targets, "n_tokens"), "document_cells"),
        targets,
    )


def archived_pages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata for each page.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Revisit records
    report the size and digest of the response record they refer to.
    """
    archive_dir = output_dir or scratch_dir(spark, "archive")
    write_archive(read_table(spark, source_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir).selectExpr(
        "page_id",
        "record_type",
        "coalesce(refers_to, record_id) AS response_id",
        "struct(page_id, bigint(length(payload)) AS size, sha1(payload) AS digest) AS stored",
    )
    records = materialize(records, "archive_listing")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("stored")
    resolved = lookup_join(
        revisits, responses.select("response_id", "stored"), ["response_id"]
    )
    return responses.unionByName(resolved).selectExpr(
        "page_id",
        "stored.size AS payload_bytes",
        "stored.digest AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', stored.page_id, NULL) AS refers_to",
    )
