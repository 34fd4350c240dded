"""Send metrics: retries, micro-batch overruns and per-worker network contention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    nvl,
    stack,
    struct,
    unix_millis,
    when,
)

from logmirror.functions.aggregates import total
from logmirror.functions.clock import (
    duration_millis,
    millis_between,
    plus_millis,
    utc_day,
)
from logmirror.operators.scans import before, with_running_aggregates, slice_by_value
from logmirror.sinks.retry import RetryPolicy
from logmirror.sources.tables import read_table, read_tables


def summarise_retries(
    attempts: DataFrame, max_retries: int = RetryPolicy.retries
) -> DataFrame:
    """Aggregate send counts, attempt counts, bytes and retry time by group and final outcome."""
    sends = (
        attempts.select(
            "send_id", "attempt_no", "started_at", "group_id", "n_bytes", "outcome"
        )
        .distinct()
        .groupBy("send_id")
        .agg(
            count("*").alias("n_attempts"),
            min_by("started_at", "attempt_no").alias("first_started_at"),
            F.max(
                struct("attempt_no", "started_at", "group_id", "n_bytes", "outcome")
            ).alias("last"),
        )
    )
    outcome = col("last.outcome")
    result = (
        when(outcome.isin("ok", "too_large"), outcome)
        .when(outcome.isNull(), "unknown")
        .when(col("last.attempt_no") >= max_retries, "exhausted")
        .otherwise("abandoned")
    )
    return sends.groupBy(
        col("last.group_id").alias("group_id"), result.alias("result")
    ).agg(
        count("*").alias("n_sends"),
        F.sum("n_attempts").alias("n_attempts"),
        count_if(col("n_attempts") > 1).alias("n_retried"),
        F.sum("last.n_bytes").alias("n_bytes"),
        F.sum(millis_between("first_started_at", "last.started_at")).alias("retry_ms"),
    )


def measure_overlap(attempts: DataFrame) -> DataFrame:
    """Compute peak concurrent attempts, busy time and overlapping time per worker and day.

    Uses a sweep line (+1 at each attempt's start, -1 at its end) to avoid pairwise comparisons.
    """
    keys = ["worker", "started_day"]
    valid_attempts = (
        attempts.filter(col("worker").isNotNull() & (col("duration_ms") > 0))
        .select("send_id", "attempt_no", "worker", "started_at", "duration_ms")
        .distinct()
    )
    start_ms = unix_millis("started_at")
    endpoints = stack(
        lit(2), start_ms, lit(1), start_ms + col("duration_ms"), lit(-1)
    ).alias("ms", "step")
    deltas = (
        valid_attempts.select(
            "worker", utc_day("started_at").alias("started_day"), endpoints
        )
        .groupBy(*keys, "ms")
        .agg(
            F.sum("step").alias("change"), count_if(col("step") > 0).alias("n_started")
        )
    )
    intervals = with_running_aggregates(
        slice_by_value(deltas, "ms"),
        keys,
        ["ms"],
        active=before(F.sum, "change"),
        since=before(F.max, "ms"),
    )
    interval_ms = col("ms") - col("since")
    return intervals.groupBy(keys).agg(
        F.sum("n_started").alias("n_attempts"),
        F.max("active").alias("peak_active"),
        total(when(col("active") >= 1, interval_ms)).alias("busy_ms"),
        total(when(col("active") >= 2, interval_ms)).alias("shared_ms"),
    )


def find_overruns(
    attempts: DataFrame, jobs: DataFrame, settings: DataFrame
) -> DataFrame:
    """Find micro-batches whose sends exceeded the group's batch duration and so delayed the next batch.

    A batch commits only after its slowest partition, so the last partition to finish is reported. If several jobs share
    a group id, the shortest duration is used. A job without a group id falls back to its ``group.id`` setting.
    """
    group_id_settings = settings.filter(col("setting") == "group.id")
    jobs = jobs.join(group_id_settings, "settings_name", "left").withColumn(
        "group_id", nvl("group_id", "setting_value")
    )
    intervals = jobs.groupBy("group_id").agg(
        F.min(duration_millis("batch_duration")).alias("interval_ms")
    )
    ended_at = plus_millis("started_at", greatest("duration_ms", lit(0))).alias(
        "ended_at"
    )
    batches = attempts.groupBy("batch_id", "group_id").agg(
        F.min("started_at").alias("first_sent_at"),
        F.max("attempt_no").alias("max_attempt_no"),
        F.max(struct(ended_at, "topic", "src_partition")).alias("last"),
    )
    batch_timings = batches.join(intervals, "group_id").select(
        "group_id",
        "batch_id",
        "first_sent_at",
        "interval_ms",
        millis_between("first_sent_at", "last.ended_at").alias("elapsed_ms"),
        "max_attempt_no",
        col("last.topic").alias("last_topic"),
        col("last.src_partition").alias("last_partition"),
    )
    return batch_timings.filter(col("elapsed_ms") > col("interval_ms"))


def send_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise send outcomes under the limit of 30 retries.

    Returns one row per group and ``result``: 'ok', 'too_large', 'exhausted', 'abandoned' (stopped with retries
    remaining) or 'unknown' (no outcome). ``retry_ms`` sums the time from each send's first attempt to its last.
    """
    return summarise_retries(read_table(spark, data_dir, "send_attempts"))


def worker_send_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure send concurrency on each worker.

    Returns the peak concurrent attempts, ``busy_ms`` (at least one active) and ``shared_ms`` (at least two active) per
    worker and day. A high ratio of ``shared_ms`` to ``busy_ms`` indicates network contention between tasks.
    """
    return measure_overlap(read_table(spark, data_dir, "send_attempts"))


def batch_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the micro-batches that took longer to send than their batch duration.

    ``elapsed_ms`` is the time from a batch's first attempt to the end of its last, whose source is ``last_topic`` and
    ``last_partition``. A high ``max_attempt_no`` suggests the overrun was caused by retries rather than volume.
    """
    return find_overruns(
        *read_tables(
            spark, data_dir, "send_attempts", "mirror_jobs", "consumer_settings"
        )
    )
