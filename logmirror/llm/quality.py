"""A quality classifier: boosted trees over text statistics, fitted on a bounded sample and applied on the map side."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from logmirror.llm.arrays import list_array, slice_batches
from logmirror.llm.boosting import BoostingParams, Forest, fit_forest
from logmirror.llm.corpus import utf8
from logmirror.llm.text_statistics import FEATURES, text_statistics

QUALITY_THRESHOLD = 0.5


def _from_statistics(
    text: Column | str, transform: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    @arrow_udf(return_type)
    def statistics_udf(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [transform(text_statistics(chunk_texts)) for _, chunk_texts in chunks]
        )

    return statistics_udf(utf8(text))


def extract_text_features(text: Column | str) -> Column:
    """Return a text's statistics as a feature array, in the order of ``text_statistics.FEATURES``."""

    def to_list_array(features: np.ndarray) -> pa.Array:
        return list_array(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
        )

    return _from_statistics(text, to_list_array, "array<float>")


def quality_score(text: Column | str, model: Forest) -> Column:
    """Predict the probability that a text is of good quality from the text alone. Null is scored as empty text."""
    return _from_statistics(
        text, lambda features: pa.array(model.probabilities(features)), "double"
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a model of ``labels.quality`` on the texts of at most ``max_training_rows`` documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, as are null ids and ids missing from either table. Multiple labels for one
    id are averaged. With no labels, the model scores every text 0.5.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        documents.select("doc_id").distinct().hint("merge"), "doc_id"
    )
    sampled_labels = matched_labels.sort(*sample_order).limit(max_training_rows)
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    featurized = examples.select(
        "doc_id", "label", extract_text_features("text").alias("statistics")
    )
    # Reapply the limit because several documents may share an id.
    sample = (
        featurized.sort(*sample_order, "statistics").limit(max_training_rows).toArrow()
    )
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_forest(features, sample["label"].to_numpy(), boosting)


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 for scores of at least 0.5."""
    scored = documents.withColumn("score", quality_score("text", model))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def filter_by_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Return the rows whose score meets the quality threshold, with their columns unchanged."""
    return documents.filter(quality_score("text", model) >= QUALITY_THRESHOLD)
