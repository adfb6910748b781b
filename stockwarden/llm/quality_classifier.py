"""Model-based quality scoring: train a byte-level network on a bounded sample, then score every text in Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, length, lit, xxhash64

from stockwarden.llm import convnet
from stockwarden.llm.corpus import apply_text_udf, with_struct_fields


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_text_bytes: int = 16_384,
    steps: int = 200,
    seed: int = 0,
) -> convnet.Weights:
    """Train a classifier to predict the ``quality`` label (0 or 1) from document text.

    Documents are sampled by a hash of their id. Only the sample is collected to the driver: at most
    ``max_rows`` untruncated texts, none longer than ``max_text_bytes``. Labels with a null id or quality
    are ignored, and multiple labels for one id are averaged. Null text is treated as empty. With no
    labels, the model scores every text 0.5.
    """
    id_hash = xxhash64(lit(seed), "doc_id")
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    labelled = texts.join(
        broadcast(mean_labels.orderBy(id_hash).limit(max_rows)), "doc_id"
    )
    sample = (
        labelled.filter(length("text") <= max_text_bytes)
        .orderBy(id_hash, "text")
        .limit(max_rows)
        .toArrow()
    )
    return convnet.train(
        sample["text"].to_pylist(), sample["quality"].to_pylist(), steps, seed
    )


def score_quality(docs: DataFrame, model: convnet.Weights) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality. Null text is treated as empty.

    Rows are scored independently. Other columns pass through; an existing ``score`` column is replaced.
    """

    def score_batch(texts: list[bytes]) -> list[tuple[float]]:
        return [(convnet.probability(model, text),) for text in texts]

    return with_struct_fields(docs, apply_text_udf(score_batch, "text", "score double"))
