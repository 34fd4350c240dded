"""Lag and retention risk metrics for each consumer group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from logmirror.functions.aggregates import total
from logmirror.functions.clock import DAY_MS, HOUR_MS, period_start, plus_millis
from logmirror.mirroring.offsets import unread_records
from logmirror.operators.joins import join_lookup
from logmirror.operators.positions import latest_commits, get_partition_bounds
from logmirror.operators.scans import (
    with_running_aggregates,
    slice_by_value,
    slice_with_skew_check,
    cumulative_scan,
)
from logmirror.schemas import GROUP_PARTITION_KEYS, PARTITION_KEYS
from logmirror.sources.tables import read_tables

RETENTION_MS = 7 * DAY_MS


def _non_negative_diff(higher: Column, lower: Column) -> Column:
    """Return ``higher - lower`` clamped to a minimum of 0, or null if either is null."""
    return when(higher < lower, 0).otherwise(higher - lower)


def compute_current_lag(
    commits: DataFrame, watermarks: DataFrame, log: DataFrame
) -> DataFrame:
    """Compute each group's backlog per partition in offsets and records, and count the offsets that expired unread."""
    committed_offsets = latest_commits(commits)
    backlog = (
        unread_records(log, committed_offsets)
        .groupBy(GROUP_PARTITION_KEYS)
        .agg(
            count("*").alias("n_pending"),
            total("nbytes").alias("pending_bytes"),
            F.min("arrived_at").alias("oldest_pending_at"),
        )
    )
    current_offset = coalesce("next_offset", "start_offset")
    lags = committed_offsets.join(
        get_partition_bounds(watermarks), PARTITION_KEYS, "left"
    ).select(
        *GROUP_PARTITION_KEYS,
        "next_offset",
        _non_negative_diff(col("end_offset"), current_offset).alias("offset_lag"),
        _non_negative_diff(col("start_offset"), current_offset).alias(
            "expired_offsets"
        ),
    )
    return lags.join(backlog, GROUP_PARTITION_KEYS, "left").fillna(
        0, ["n_pending", "pending_bytes"]
    )


def compute_hourly_lag(watermarks: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's lag at every poll of a partition's end offset, and aggregate it by hour.

    This is an as-of join: polls and commits are unioned into one timeline and the latest commit is forward-filled.
    """
    end_offsets = (
        watermarks.select(*PARTITION_KEYS, col("polled_at").alias("at"), "end_offset")
        .dropna()
        .distinct()
    )
    polls = join_lookup(
        end_offsets, commits.select(GROUP_PARTITION_KEYS).distinct(), PARTITION_KEYS
    )
    offset_updates = commits.groupBy(
        *GROUP_PARTITION_KEYS, col("committed_at").alias("at")
    ).agg(max_by("next_offset", "commit_id").alias("next_offset"))
    timeline = polls.unionByName(offset_updates, allowMissingColumns=True).withColumn(
        "is_poll", isnotnull("end_offset")
    )
    sort_keys = ["at", "is_poll"]
    sliced = slice_with_skew_check(
        timeline, GROUP_PARTITION_KEYS, sort_keys, unix_seconds("at")
    )
    last_commit = cumulative_scan(
        F.max, when(~col("is_poll"), struct("at", "next_offset"))
    )
    return (
        with_running_aggregates(
            sliced, GROUP_PARTITION_KEYS, sort_keys, commit=last_commit
        )
        .withColumn(
            "lag", _non_negative_diff(col("end_offset"), col("commit.next_offset"))
        )
        .filter(col("lag").isNotNull())
        .groupBy(*GROUP_PARTITION_KEYS, period_start("at", HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("n_polls"),
            F.max("lag").alias("max_lag"),
            max_by("lag", "at").alias("last_lag"),
        )
    )


def compute_required_read_rates(
    commits: DataFrame, log: DataFrame, retention_ms: int = RETENTION_MS
) -> DataFrame:
    """Compute the minimum constant rate that reads every pending record before it expires, per group and partition.

    Records are read in offset order, so the n-th requires a rate of n divided by its time to expiry. The log's latest
    arrival time is used as the current time. Partitions with no backlog are omitted.
    """
    now_us = log.agg(F.max(unix_micros("arrived_at"))).first()[0] or 0
    unread = slice_by_value(unread_records(log, latest_commits(commits)), "src_offset")
    expires_at = plus_millis("arrived_at", retention_ms)
    seconds_to_expiry = (unix_micros(expires_at) - now_us) / 1e6
    return (
        with_running_aggregates(
            unread,
            GROUP_PARTITION_KEYS,
            ["src_offset"],
            place=cumulative_scan(F.sum, lit(1)),
        )
        .groupBy(GROUP_PARTITION_KEYS)
        .agg(
            count("*").alias("n_pending"),
            count_if(seconds_to_expiry <= 0).alias("n_overdue"),
            F.min(expires_at).alias("first_expiry"),
            F.max(when(seconds_to_expiry > 0, col("place") / seconds_to_expiry)).alias(
                "needed_per_second"
            ),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's current backlog per partition.

    ``offset_lag`` is measured against the last polled end offset, and ``expired_offsets`` counts offsets that expired
    before the group read them. Offsets have gaps, so ``n_pending`` and ``pending_bytes`` give the actual backlog.
    """
    return compute_current_lag(
        *read_tables(
            spark, data_dir, "offset_commits", "partition_marks", "log_records"
        )
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's hourly lag per partition.

    Lag is the polled end offset minus the committed offset as of that poll. Returns the maximum and last lag for each
    hour. Polls at which the group had no committed offset are excluded.
    """
    return compute_hourly_lag(
        *read_tables(spark, data_dir, "partition_marks", "offset_commits")
    )


def retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the read rate each consumer group needs to avoid data loss under the log's seven-day retention.

    ``needed_per_second`` is the per-partition rate, and therefore a lower bound for any rate limit. ``n_overdue``
    counts records already past retention, which the log may delete at any time.
    """
    return compute_required_read_rates(
        *read_tables(spark, data_dir, "offset_commits", "log_records")
    )
