"""Build packed training sequences from raw documents: clean, remove exact and near duplicates, mix and pack.

Each stage is materialized in the shared scratch directory and read back by the next, so losing an
executor recomputes at most part of one stage. All stages except the last return only the columns of
``documents``. They accept nulls in every column, duplicate rows and ids, and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stockwarden.llm.corpus import DOCUMENT_COLUMNS, read_table, deduplicate_documents
from stockwarden.llm.exact_dedup import exact_duplicates
from stockwarden.llm.jobs import MIX_TARGETS, packed_tokens
from stockwarden.llm.mixing import sample_training_mix
from stockwarden.llm.quality_rules import clean_lines
from stockwarden.llm.simhash import near_duplicates
from stockwarden.llm.topics import label_topics
from stockwarden.operators.frames import materialize, temporary_scratch
from stockwarden.session import create_session, scratch_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and keep documents that pass the quality rules. Null and empty texts are dropped."""
    valid_df = clean_lines(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    cleaned_df = valid_df.withColumns(
        {"text": col("clean_text"), "n_chars": length("clean_text").cast("long")}
    )
    return cleaned_df.select(*DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return deduplicate_documents(docs.select(*DOCUMENT_COLUMNS), exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return deduplicate_documents(docs.select(*DOCUMENT_COLUMNS), near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balancing sources, languages and topics. Null is treated as its own category."""
    return (
        sample_training_mix(label_topics(docs.select(*DOCUMENT_COLUMNS)), MIX_TARGETS)
        .filter("selected")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ``ids`` and position in 2048-token sequences. Null text yields only the EOS token."""
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir`` and return the final result.

    Intermediate outputs are deleted once the result has been written.
    """
    result_dir = scratch_dir(spark, "packed_corpus")
    with temporary_scratch(spark):
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
        docs.write.parquet(result_dir)
    return spark.read.parquet(result_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source_dir", help="holds documents.parquet")
    parser.add_argument("result_dir", help="a new folder")
    arguments = parser.parse_args()
    run(create_session(), arguments.source_dir).write.parquet(arguments.result_dir)
