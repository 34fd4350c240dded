"""Next-day forecasting and anomaly detection for each topic's hourly traffic.

The log is first aggregated to one row per topic and hour, so the size of the model input depends on the time range
rather than the record volume.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    max_by,
    median,
    pmod,
    sequence,
    sqrt,
    timestamp_millis,
    try_divide,
    var_samp,
    when,
)

from logmirror.functions.aggregates import total
from logmirror.functions.bitmaps import count_offsets
from logmirror.functions.clock import HOUR_MS, MINUTE_MS, floor_div, period_index
from logmirror.operators.records import build_offset_bitmaps, get_record_sizes
from logmirror.schemas import MAX_PACKET_BYTES, PARTITION_KEYS
from logmirror.session import materialize
from logmirror.sources.tables import read_table

FORECAST_DAY = datetime(2025, 3, 9, tzinfo=UTC)
TRAINING_DAYS = 6
HOURS_PER_DAY = 24
MINUTES_PER_HOUR = 60

# Moving-average weights for smoothing the daily seasonal profile, keyed by hour offset.
SMOOTHING_WEIGHTS = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}

ALARM_SCORE_THRESHOLD = 4.0
SILENCE_SCORE_THRESHOLD = 3.0
SILENCE_VOLUME_RATIO = 0.1
MAD_TO_SIGMA = 1.4826
# Standard deviation floors: that of the square root of a Poisson count, and that of log sizes varying by about 10%.
POISSON_STDDEV = 0.5
MIN_SIZE_STDDEV = 0.1


def _hour_start() -> Column:
    return timestamp_millis(col("hour") * HOUR_MS).alias("hour_start")


def _hour_of_day(hour: Column) -> Column:
    return pmod(hour, lit(HOURS_PER_DAY)).cast("int").alias("hour_of_day")


def _fill_missing_hours(
    hourly_stats: DataFrame, first_hours: DataFrame, last_hour: int
) -> DataFrame:
    """Gap-fill ``hourly_stats`` with zero record counts from each topic's ``first_hour`` through ``last_hour``."""
    all_hours = explode(
        sequence(col("first_hour").cast("bigint"), lit(last_hour))
    ).alias("hour")
    return (
        first_hours.select("topic", all_hours)
        .join(hourly_stats, ["topic", "hour"], "left")
        .fillna(0, "n_records")
    )


def forecast_day(
    log: DataFrame, day: datetime, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Forecast each topic's record counts for the 24 hours from ``day``, using only the preceding ``training_days``.

    Each hour-of-day mean is shrunk towards the topic's daily seasonal profile, smoothed over neighbouring hours. The
    raw means get weight only to the extent that they deviate from the profile by more than day-to-day noise explains.
    """
    start_hour = int(day.timestamp() * 1_000) // HOUR_MS
    first_hour = start_hour - training_days * HOURS_PER_DAY
    last_hour = start_hour + HOURS_PER_DAY - 1
    is_training = col("hour") < start_hour
    range_start, range_end = (
        timestamp_millis(lit(hour * HOUR_MS)) for hour in (first_hour, last_hour + 1)
    )
    records = log.filter(
        (col("arrived_at") >= range_start) & (col("arrived_at") < range_end)
    )
    bitmaps = build_offset_bitmaps(
        records.withColumn("hour", period_index("arrived_at", HOUR_MS)),
        [*PARTITION_KEYS, "hour"],
    )
    hourly_counts = materialize(
        bitmaps.groupBy("topic", "hour").agg(count_offsets("bits").alias("n_records"))
    )
    training_topics = (
        hourly_counts.filter(is_training)
        .select("topic", lit(first_hour).alias("first_hour"))
        .distinct()
    )

    training_count = when(is_training, col("n_records"))
    profiles = (
        _fill_missing_hours(hourly_counts, training_topics, last_hour)
        .groupBy("topic", _hour_of_day(col("hour")))
        .agg(
            F.max("hour").alias("hour"),
            max_by("n_records", "hour").alias("actual_records"),
            avg(training_count).alias("own"),
            (var_samp(training_count) / training_days).alias("noise"),
        )
    )
    topic_window = Window.partitionBy("topic")
    day_window = topic_window.orderBy("hour_of_day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weighted_terms = (
        weight * get("day", _hour_of_day(col("hour") + shift))
        for shift, weight in SMOOTHING_WEIGHTS.items()
    )
    residual = col("own") - col("rhythm")
    residual_weight = greatest(
        1
        - try_divide(
            avg("noise").over(topic_window), avg(residual**2).over(topic_window)
        ),
        lit(0.0),
    )
    return (
        profiles.withColumn("day", collect_list("own").over(day_window))
        .withColumn("rhythm", sum(weighted_terms) / sum(SMOOTHING_WEIGHTS.values()))
        .withColumn(
            "forecast_records",
            greatest(col("rhythm") + residual_weight * residual, lit(0.0)),
        )
        .select("topic", _hour_start(), "actual_records", "forecast_records")
    )


def aggregate_hourly_traffic(
    log: DataFrame, max_bytes: int = MAX_PACKET_BYTES
) -> DataFrame:
    """Compute counts, the mean and variance of log ``size``, and ``burstiness`` per topic and non-empty hour.

    Burstiness is the index of dispersion (variance / mean) of per-minute counts: about 1 if records arrive
    independently, and about n if they arrive in bursts of n.
    """
    log_size = log1p("nbytes")
    aggregates = {
        "n_records": count("*"),
        "n_values": count("nbytes"),
        "n_bytes": total("nbytes"),
        "n_oversize": count_if(col("nbytes") > max_bytes),
        "sizes": F.sum(log_size),
        "squared_sizes": F.sum(log_size * log_size),
    }
    mean_log_size = try_divide("sizes", "n_values")
    moments = {
        "size": mean_log_size,
        "size_variance": try_divide("squared_sizes", "n_values") - mean_log_size**2,
        "burstiness": col("squared_counts") / col("n_records")
        - col("n_records") / MINUTES_PER_HOUR,
    }
    return (
        get_record_sizes(log, period_index("arrived_at", MINUTE_MS).alias("minute"))
        .groupBy("topic", "minute")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy("topic", floor_div(col("minute"), MINUTES_PER_HOUR).alias("hour"))
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            F.sum(col("n_records") ** 2).alias("squared_counts"),
        )
        .withColumns(moments)
        .drop("sizes", "squared_sizes", "squared_counts")
    )


def score_hourly_anomalies(
    log: DataFrame,
    alarm_threshold: float = ALARM_SCORE_THRESHOLD,
    max_bytes: int = MAX_PACKET_BYTES,
) -> DataFrame:
    """Score each topic's hourly traffic against its baseline, from the topic's first hour to the log's last.

    Baseline volume is the median over the same and the two adjacent hours of the day; baseline size is the topic's
    median hourly geometric mean. Scores are robust z-scores based on the median absolute deviation, so anomalies do
    not widen the limits, although a topic's typical burstiness does. An hour is flagged as ``silence`` if its volume
    is at most 10% of the baseline and the drop is statistically significant.
    """
    hourly_stats = materialize(aggregate_hourly_traffic(log, max_bytes))
    first_hours = hourly_stats.groupBy("topic").agg(F.min("hour").alias("first_hour"))
    filled_stats = _fill_missing_hours(
        hourly_stats, first_hours, hourly_stats.agg(F.max("hour")).first()[0] or 0
    )
    baseline_volume = (
        filled_stats.withColumn(
            "near", explode(sequence(col("hour") - 1, col("hour") + 1))
        )
        .groupBy("topic", _hour_of_day(col("near")))
        .agg(median("n_records").alias("usual_records"))
    )

    topic_window = Window.partitionBy("topic")
    volume_deviation = sqrt("n_records") - sqrt("usual_records")
    size_deviation = col("size") - col("usual_size")
    pooled_variance = try_divide(
        F.sum(col("size_variance") * col("n_values")).over(topic_window),
        F.sum("n_values").over(topic_window),
    )

    def estimate_robust_stddev(deviation: Column, min_stddev: Column | float) -> Column:
        return greatest(
            MAD_TO_SIGMA * median(F.abs(deviation)).over(topic_window), lit(min_stddev)
        )

    baseline_burstiness = greatest(median("burstiness").over(topic_window), lit(1.0))
    volume_stddev = estimate_robust_stddev(
        volume_deviation, POISSON_STDDEV * sqrt(baseline_burstiness)
    )
    # Include the sampling variance of the mean size, which is large for hours with few values.
    size_stddev = sqrt(
        estimate_robust_stddev(size_deviation, MIN_SIZE_STDDEV) ** 2
        + try_divide(pooled_variance, "n_values")
    )
    is_low_volume = col("n_records") <= SILENCE_VOLUME_RATIO * col("usual_records")
    return (
        filled_stats.select("*", _hour_of_day(col("hour")))
        .join(baseline_volume, ["topic", "hour_of_day"])
        .withColumn("usual_size", median("size").over(topic_window))
        .withColumns(
            {
                "volume_score": volume_deviation / volume_stddev,
                "size_score": size_deviation / size_stddev,
            }
        )
        .fillna(0, ["n_bytes", "n_oversize", "size_score"])
        .select(
            "topic",
            _hour_start(),
            "n_records",
            "usual_records",
            "volume_score",
            "n_bytes",
            "n_oversize",
            expm1("size").alias("typical_bytes"),
            expm1("usual_size").alias("usual_bytes"),
            "size_score",
            (col("volume_score") > alarm_threshold).alias("surge"),
            (is_low_volume & (col("volume_score") < -SILENCE_SCORE_THRESHOLD)).alias(
                "silence"
            ),
            (F.abs("size_score") > alarm_threshold).alias("size_shift"),
        )
    )


def throughput_forecast(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Forecast each topic's hourly record counts on ``day`` from the previous six days, alongside the actual counts.

    Returns 24 hourly rows for every topic with records in the training period, for provisioning mirror and hub
    capacity.
    """
    return forecast_day(read_table(spark, data_dir, "log_records"), day)


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a topic had a volume spike, a volume drop or a shift in event size.

    Returns one row per topic and hour, with its volume, typical event size and their baselines. ``volume_score`` and
    ``size_score`` are robust z-scores, used to derive the ``surge``, ``silence`` and ``size_shift`` flags.
    """
    return score_hourly_anomalies(read_table(spark, data_dir, "log_records"))
