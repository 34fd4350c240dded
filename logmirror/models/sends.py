"""Models of per-worker send duration and of the probability that the hub throttles a send."""

import math
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    cos,
    count,
    covar_pop,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sin,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from logmirror.functions.clock import DAY_MS, MINUTE_MS, period_index
from logmirror.session import materialize
from logmirror.sinks.folders import scratch_folder
from logmirror.sources.tables import read_table

TRAIN_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)
SLOT_MS = 15 * MINUTE_MS
SIZE_STEPS_PER_OCTAVE = 4
NUMERIC_FEATURES = ["log_size", "day_sin", "day_cos", "half_day_sin", "half_day_cos"]
CATEGORICAL_FEATURES = ["group_id", "sender"]
N_HASHED_FEATURES = 256
REG_PARAM = 1e-3

# Residual variance below this fraction of the total variance is floating-point noise from a perfect fit.
RELATIVE_TOLERANCE = 1e-14


def fit_send_times(attempts: DataFrame) -> DataFrame:
    """Fit a per-worker least-squares regression of duration on size for successful attempts, in one aggregation."""
    successful_attempts = (
        attempts.filter(col("outcome") == "ok")
        .select(
            "send_id",
            "attempt_no",
            "worker",
            "duration_ms",
            (col("n_bytes") / 1024).alias("kib"),
        )
        .dropna()
        .distinct()
    )
    has_size_variation = F.min("kib") < F.max("kib")
    moments = successful_attempts.groupBy("worker").agg(
        count("*").alias("n_attempts"),
        avg("kib").alias("mean_kib"),
        avg("duration_ms").alias("mean_ms"),
        var_pop("duration_ms").alias("variance"),
        covar_pop("duration_ms", "kib").alias("covariance"),
        when(
            has_size_variation,
            try_divide(covar_pop("duration_ms", "kib"), var_pop("kib")),
        ).alias("ms_per_kib"),
    )
    mse = col("variance") - col("ms_per_kib") * col("covariance")
    return moments.select(
        "worker",
        "n_attempts",
        (col("mean_ms") - col("ms_per_kib") * col("mean_kib")).alias("base_ms"),
        "ms_per_kib",
        when(mse < RELATIVE_TOLERANCE * col("variance"), 0.0)
        .otherwise(sqrt(mse))
        .alias("rmse_ms"),
    )


def first_attempts(attempts: DataFrame) -> DataFrame:
    """Return first attempts that have an outcome, with the ``throttled`` label and the features known at send time."""
    throttled = (col("outcome") == "busy").alias("throttled")
    sends = (
        attempts.filter((col("attempt_no") == 0) & col("outcome").isNotNull())
        .select("send_id", "group_id", "worker", "n_bytes", "started_at", throttled)
        .distinct()
    )
    angle = pmod(period_index("started_at", SLOT_MS), lit(DAY_MS // SLOT_MS)) * (
        2 * math.pi * SLOT_MS / DAY_MS
    )
    return sends.withColumns(
        {
            "log_size": floor(
                SIZE_STEPS_PER_OCTAVE * log2(greatest("n_bytes", lit(1)))
            ),
            "day_sin": sin(angle),
            "day_cos": cos(angle),
            "half_day_sin": sin(2 * angle),
            "half_day_cos": cos(2 * angle),
            "sender": concat_ws(":", lit("worker"), "worker"),
        }
    )


def _without_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Drop the model's training summary by saving and reloading the model; ``copy`` would keep the summary.

    The summary references the SparkSession and would be serialized with every scoring task. A session that has ever
    used an ``Observation``, as a backfill does, cannot be serialized.
    """
    with scratch_folder(spark) as temp_dir:
        model.write().session(spark).save(temp_dir.path)
        return LogisticRegressionModel.read().session(spark).load(temp_dir.path)


def fit_throttling_model(sends: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on size, time of day, group and worker, or return None if there is no training data.

    Sends with identical features and label are aggregated into one weighted row, so the solver never rescans the input.
    """
    label = col("throttled").cast("double").alias("label")
    training_data = materialize(
        sends.groupBy(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, label).agg(
            count("*").alias("weight")
        )
    )
    if training_data.isEmpty():
        return None
    stages = [
        FeatureHasher(
            inputCols=CATEGORICAL_FEATURES,
            outputCol="categories",
            numFeatures=N_HASHED_FEATURES,
        ),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "categories"], outputCol="features"
        ),
        LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=REG_PARAM,
            tol=1e-4,
            probabilityCol="chances",
        ),
    ]
    *encoders, classifier = Pipeline(stages=stages).fit(training_data).stages
    return PipelineModel([*encoders, _without_summary(sends.sparkSession, classifier)])


def predict_throttling(model: PipelineModel | None, sends: DataFrame) -> DataFrame:
    """Add each send's throttling ``probability``, defaulting to 0.5 if there is no model."""
    if model is None:
        return sends.withColumn("probability", lit(0.5))
    return model.transform(sends).select(
        *sends.columns, vector_to_array(col("chances"))[1].alias("probability")
    )


def send_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each worker's fixed send overhead and time per KiB, to find slow network links.

    ``base_ms``, ``ms_per_kib`` and ``rmse_ms`` are the intercept, slope and RMSE of a linear fit to the worker's
    successful attempts. All three are null unless its packets vary in size.
    """
    return fit_send_times(read_table(spark, data_dir, "send_attempts"))


def send_throttle_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Train on sends before ``train_until`` and predict the throttling probability of the remaining sends.

    ``probability`` uses only features known when a send starts, so a mirror could back off in advance.
    ``throttled`` is the observed label.
    """
    sends = first_attempts(read_table(spark, data_dir, "send_attempts"))
    is_training = col("started_at") < lit(train_until)
    scored = predict_throttling(
        fit_throttling_model(sends.filter(is_training)), sends.filter(~is_training)
    )
    return scored.select("send_id", "throttled", "probability")
