"""Score document quality using gradient-boosted trees over document-level text statistics."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from kilocast.llm.frames import sanitize_text
from kilocast.llm.text_statistics import STATISTIC_NAMES, text_statistics
from kilocast.llm.texts import apply_text_kernel

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> BoostedTrees:
    """Train a binary classifier that predicts a document's 0/1 label from its text alone.

    Training uses at most ``max_training_rows`` labeled documents, sampled by id hash so that reruns are
    deterministic. The same limit bounds the data broadcast (ids and labels) and collected (statistics).

    Other label values, null ids and labels with no matching document are ignored. Multiple labels for the same id
    are averaged. If there are no labels, the model scores every text 0.5.
    """
    numeric_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    valid_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"))
        .limit(max_training_rows)
    )

    statistics = apply_text_kernel(_statistics_as_arrow, F.col("text"), "array<double>")
    examples = texts.join(F.broadcast(sampled_labels), "id").select(
        F.xxhash64("id"), "label", statistics.alias("statistics")
    )
    sample = examples.orderBy(1, 3).limit(max_training_rows).toArrow()
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    return fit_trees(features, sample["label"].to_numpy(), boosting)


def quality_score(model: BoostedTrees, text_column: str = "text") -> Column:
    """Return the predicted probability that the text is labeled 1. Null text is scored as an empty string.

    The model is serialized with each task; its size depends only on the number and depth of its trees.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_statistics(texts)))

    return apply_text_kernel(score, sanitize_text(text_column), "double")


def drop_low_quality_documents(
    docs: DataFrame,
    model: BoostedTrees,
    *,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged. Does not shuffle."""
    return docs.filter(quality_score(model, text_column) >= threshold)


def _statistics_as_arrow(texts: pa.Array) -> pa.Array:
    return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))
