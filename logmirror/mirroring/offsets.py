"""Offset tracking for mirrors: batch offset ranges, committable offsets and unread records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from logmirror.functions.clock import period_start
from logmirror.operators.joins import join_lookup, salted_join
from logmirror.operators.positions import is_unread, latest_commits
from logmirror.operators.records import (
    get_offset_ranges,
    get_first_deliveries,
    get_row_sizes,
)
from logmirror.operators.scans import (
    aggregate_below_offsets,
    with_running_aggregates,
    slice_by_value,
    cumulative_scan,
)
from logmirror.schemas import (
    BATCH_MS,
    GROUP_PARTITION_KEYS,
    GROUP_RECORD_KEYS,
    PARTITION_KEYS,
)
from logmirror.session import materialize
from logmirror.sources.tables import read_table, read_tables


def batch_ranges(log: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Return the offset range per micro-batch and partition, batching records by arrival time."""
    batched = log.withColumn("batch_start", period_start("arrived_at", batch_ms))
    return get_offset_ranges(batched, ["batch_start", *PARTITION_KEYS])


def unread_records(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each consumer group's distinct unread records in the partitions listed for it in ``positions``."""
    joined = join_lookup(
        get_row_sizes(log, "arrived_at"),
        positions.select(*GROUP_PARTITION_KEYS, "next_offset"),
        PARTITION_KEYS,
    )
    return (
        joined.filter(is_unread())
        .select(*GROUP_RECORD_KEYS, "arrived_at", "nbytes")
        .distinct()
    )


def resume_points(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each group's ``next_offset`` for every partition of the topics it has committed to, or null if it has none."""
    positions = materialize(latest_commits(commits))
    subscribed = (
        log.select(PARTITION_KEYS)
        .distinct()
        .join(positions.select("group_id", "topic").distinct(), "topic")
    )
    return subscribed.join(positions, GROUP_PARTITION_KEYS, "left")


def positions_after_batches(deliveries: DataFrame) -> DataFrame:
    """Return the committable offset per group and partition after each batch is written. Offsets never decrease.

    ``written_at`` is the time by which the batch and all delivered records below that offset had reached the hub.
    """
    batches = deliveries.groupBy(*GROUP_PARTITION_KEYS, "batch_id").agg(
        (F.max("src_offset") + 1).alias("reached"),
        F.max("enqueued_at").alias("batch_end"),
    )
    sliced = slice_by_value(batches, "batch_id")
    offsets = materialize(
        with_running_aggregates(
            sliced,
            GROUP_PARTITION_KEYS,
            ["batch_id"],
            src_offset=cumulative_scan(F.max, "reached"),
        )
    )
    delivery_times = aggregate_below_offsets(
        get_first_deliveries(deliveries),
        offsets,
        GROUP_PARTITION_KEYS,
        enqueued_at=F.max,
    )
    return salted_join(offsets, delivery_times, GROUP_RECORD_KEYS).select(
        *GROUP_PARTITION_KEYS,
        "batch_id",
        col("src_offset").alias("next_offset"),
        greatest("batch_end", "enqueued_at").alias("written_at"),
    )


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset range of every five-second batch in every partition.

    Records are batched by arrival time. ``until_offset`` is the offset the batch would commit. ``n_records`` is smaller
    than the range when offsets have gaps.
    """
    return batch_ranges(read_table(spark, data_dir, "log_records"))


def resume_from_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records each consumer group would read if it resumed now. Partitions without a commit are read in full.

    Returns one row per group and record at or above the group's latest committed offset, with its arrival time and size.
    A group reads every partition of the topics it has committed to.
    """
    log, commits = read_tables(spark, data_dir, "log_records", "offset_commits")
    return unread_records(log, resume_points(log, commits))


def committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset a consumer group can commit after each written batch, and the earliest safe commit time.

    Returns one row per group, partition and batch in the deliveries. ``next_offset`` is safe to commit from
    ``written_at`` onward, once the batch and all delivered records below that offset have reached the hub.
    """
    return positions_after_batches(read_table(spark, data_dir, "hub_deliveries"))
