"""Predict an event's gzipped size without compressing it, for sizing buffers and packets in advance."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    floor,
    lit,
    log2,
    when,
)

from logmirror.capacity.tuning import gzip_sizes
from logmirror.functions.codecs import is_utf8
from logmirror.functions.compression import has_gzip_magic
from logmirror.operators.records import get_record_sizes, drop_tombstones
from logmirror.schemas import RECORD_KEYS
from logmirror.session import materialize
from logmirror.sources.tables import read_table

TRAIN_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)
EMPTY_GZIP_BYTES = 20
DEFAULT_COMPRESSION_RATIO = 0.6
N_HASHED_FEATURES = 512
REG_PARAM = 1e-6


def _content_kind() -> Column:
    value = col("record_value")
    return (
        when(has_gzip_magic(value), "gzip")
        .when(is_utf8(value), "text")
        .otherwise("binary")
        .alias("kind")
    )


def _with_features(sizes: DataFrame) -> DataFrame:
    """Add coarse-to-fine feature crosses, so an unseen topic or size bucket falls back on the content type."""
    size_bucket = floor(log2(col("nbytes") + 1))
    return sizes.withColumns(
        {
            "kind_size": concat_ws("/", "kind", size_bucket),
            "kind_topic": concat_ws("/", "kind", "topic"),
            "kind_topic_size": concat_ws("/", "kind", "topic", size_bucket),
            "text_octave": when(col("kind") == "text", size_bucket)
            .otherwise(0)
            .cast("double"),
        }
    )


def fit_gzip_size(log: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression of the log compression ratio, or return None if there is no training data.

    Examples with identical features are first aggregated into one weighted row, which leaves the fit unchanged.
    """
    features = ["kind", "kind_size", "kind_topic", "kind_topic_size", "text_octave"]
    log_ratio = F.log(col("gzip_bytes") / (col("nbytes") + EMPTY_GZIP_BYTES))
    examples = _with_features(gzip_sizes(log, _content_kind()))
    training_data = materialize(
        examples.groupBy(features).agg(
            avg(log_ratio).alias("label"), count("*").alias("weight")
        )
    )
    if training_data.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=N_HASHED_FEATURES
    )
    regression = LinearRegression(
        weightCol="weight", regParam=REG_PARAM, solver="normal"
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def predict_gzip_size(model: PipelineModel | None, log: DataFrame) -> DataFrame:
    """Return ``plain_bytes`` and ``predicted_bytes`` per non-tombstone record. Without a model, assume a 60% ratio."""
    records = _with_features(get_record_sizes(drop_tombstones(log), _content_kind()))
    if model is None:
        predicted = DEFAULT_COMPRESSION_RATIO * col("nbytes") + EMPTY_GZIP_BYTES
    else:
        records = model.transform(records)
        predicted = exp("prediction") * (col("nbytes") + EMPTY_GZIP_BYTES)
    return records.select(
        *RECORD_KEYS,
        col("nbytes").alias("plain_bytes"),
        predicted.alias("predicted_bytes")
    )


def gzip_size_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Train on records that arrived before ``train_until`` and predict the gzipped size of the remaining records.

    Returns ``plain_bytes`` and ``predicted_bytes`` for each held-out non-tombstone record. The prediction uses only the
    record's size, topic and content type (text, binary or already gzipped).
    """
    log = read_table(spark, data_dir, "log_records")
    is_training = col("arrived_at") < lit(train_until)
    return predict_gzip_size(
        fit_gzip_size(log.filter(is_training)), log.filter(~is_training)
    )
