"""End-to-end delivery latency from the log to the hub."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from logmirror.functions.clock import MINUTE_MS, millis_between, plus_millis, utc_day
from logmirror.operators.joins import no_broadcast
from logmirror.operators.records import get_first_deliveries
from logmirror.operators.scans import (
    before,
    whole_group_scan,
    with_running_aggregates,
    slice_by_value,
    slice_evenly,
    cumulative_scan,
)
from logmirror.schemas import OFFSET_FIRST_KEYS, PARTITION_KEYS, RECORD_KEYS
from logmirror.sources.tables import read_tables

PERCENTILES = (50, 95, 99)
OVERDUE_MS = 2 * MINUTE_MS


def join_delivery_times(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the log arrival time and first hub delivery time for each group and delivered record."""
    records = log.select(*RECORD_KEYS, "arrived_at").dropDuplicates(OFFSET_FIRST_KEYS)
    return get_first_deliveries(deliveries).join(
        no_broadcast(records), OFFSET_FIRST_KEYS
    )


def compute_latency_percentiles(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute exact nearest-rank latency percentiles per group, topic and day from a histogram with 1 ms buckets."""
    keys = ["group_id", "topic", "arrived_day"]
    histogram = (
        join_delivery_times(log, deliveries)
        .withColumns(
            {
                "arrived_day": utc_day("arrived_at"),
                "ms": millis_between("arrived_at", "enqueued_at"),
            }
        )
        .groupBy(*keys, "ms")
        .count()
    )
    ranked = with_running_aggregates(
        slice_by_value(histogram, "ms"),
        keys,
        ["ms"],
        rank=cumulative_scan(F.sum, "count"),
        size=whole_group_scan(F.sum, "count"),
    )
    percentiles = (
        F.min(when(100 * col("rank") >= percentile * col("size"), col("ms"))).alias(
            f"p{percentile}_ms"
        )
        for percentile in PERCENTILES
    )
    return ranked.groupBy(keys).agg(
        F.sum("count").alias("n_records"), *percentiles, F.max("ms").alias("max_ms")
    )


def find_stalls(
    log: DataFrame, deliveries: DataFrame, overdue_ms: int = OVERDUE_MS
) -> DataFrame:
    """Find contiguous intervals in which a group had at least one record pending for longer than ``overdue_ms``."""
    sort_keys = ["due_at", *PARTITION_KEYS]
    overdue_intervals = (
        join_delivery_times(log, deliveries)
        .withColumn("due_at", plus_millis("arrived_at", overdue_ms))
        .filter(col("enqueued_at") > col("due_at"))
        .groupBy("group_id", *sort_keys)
        .agg(F.max("enqueued_at").alias("cleared_at"), count("*").alias("n_records"))
    )
    with_prior_max_end = with_running_aggregates(
        slice_evenly(overdue_intervals, ["group_id"], sort_keys),
        ["group_id"],
        sort_keys,
        reach=before(F.max, "cleared_at"),
    )
    new_stall_start = when(
        isnull("reach") | (col("due_at") > col("reach")), col("due_at")
    )
    return (
        with_running_aggregates(
            with_prior_max_end,
            ["group_id"],
            sort_keys,
            stall_start=cumulative_scan(F.max, new_stall_start),
        )
        .groupBy("group_id", "stall_start")
        .agg(
            F.max("cleared_at").alias("stall_end"),
            F.sum("n_records").alias("n_records"),
            count_distinct(*PARTITION_KEYS).alias("n_partitions"),
        )
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure end-to-end latency per group, topic and day.

    Latency is the time from a record's arrival in the log to its first delivery, and can be negative due to clock skew.
    The percentiles are exact. Undelivered records are excluded.
    """
    return compute_latency_percentiles(
        *read_tables(spark, data_dir, "log_records", "hub_deliveries")
    )


def mirror_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a mirror lagged by more than two minutes.

    A stall lasts while any record that the group later delivered is overdue. ``n_partitions`` distinguishes a
    mirror-wide outage from a single stuck partition.
    """
    return find_stalls(*read_tables(spark, data_dir, "log_records", "hub_deliveries"))
