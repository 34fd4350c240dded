"""Cut consumers over from the source log to the hubs without missing any records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, zeroifnull

from logmirror.functions.aggregates import earliest_delivery
from logmirror.operators.joins import join_lookup
from logmirror.operators.positions import is_unread, offset_at
from logmirror.schemas import PARTITION_KEYS, RECORD_KEYS
from logmirror.sinks.folders import run_folder
from logmirror.sinks.tables import SnapshotTable
from logmirror.sources.tables import read_tables

DEFAULT_CUTOVER_TIME = datetime(2025, 3, 8, tzinfo=UTC)
HUB_PARTITION_KEYS = ["hub_name", "hub_partition"]
START_POSITIONS_SCHEMA = (
    "hub_name string, hub_partition int, start_delivery_id bigint, start_at timestamp, "
    "n_skipped bigint, n_needed bigint, n_already_read bigint, n_duplicates bigint"
)


def hub_starts(deliveries: DataFrame, positions: DataFrame) -> DataFrame:
    """Translate a consumer's source ``positions`` into a start position and delivery counts per hub partition.

    The consumer needs each hub's first delivery of every unread record, so it starts at the earliest of those.
    """
    projected = deliveries.select(
        *HUB_PARTITION_KEYS, *RECORD_KEYS, "enqueued_at", "delivery_id"
    )
    with_positions = join_lookup(projected, positions, PARTITION_KEYS, "left")
    first_delivery = earliest_delivery("hub_partition").alias("first")
    needed_deliveries = (
        with_positions.filter(is_unread())
        .groupBy(*RECORD_KEYS, "hub_name")
        .agg(first_delivery)
    )
    start_positions = needed_deliveries.select("hub_name", "first.*").groupBy(
        HUB_PARTITION_KEYS
    )
    start_positions = start_positions.agg(
        earliest_delivery().alias("start"), count("*").alias("n_needed")
    )
    at_or_after_start = (
        struct("enqueued_at", "delivery_id") >= col("start")
    ).eqNullSafe(True)
    n_needed = zeroifnull("n_needed")
    return (
        join_lookup(with_positions, start_positions, HUB_PARTITION_KEYS, "left")
        .groupBy(*HUB_PARTITION_KEYS, "start", "n_needed")
        .agg(
            count_if(~at_or_after_start).alias("n_skipped"),
            count_if(at_or_after_start & ~is_unread()).alias("n_already_read"),
            count_if(at_or_after_start & is_unread()).alias("n_unread"),
        )
        .select(
            *HUB_PARTITION_KEYS,
            col("start.delivery_id").alias("start_delivery_id"),
            col("start.enqueued_at").alias("start_at"),
            "n_skipped",
            n_needed.alias("n_needed"),
            "n_already_read",
            (col("n_unread") - n_needed).alias("n_duplicates"),
        )
    )


def consumer_cutover(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutover_at: datetime = DEFAULT_CUTOVER_TIME,
) -> DataFrame:
    """Write and return each hub partition's start position for a consumer that leaves the source at ``cutover_at``.

    ``n_skipped`` counts deliveries before the start position. Of the rest, ``n_needed`` are new to the consumer,
    ``n_already_read`` were consumed from the source, and ``n_duplicates`` are redeliveries of needed records. A null
    start position means that the hub partition has no needed deliveries.
    """
    log, deliveries = read_tables(spark, data_dir, "log_records", "hub_deliveries")
    table = SnapshotTable(
        run_folder(spark, work_dir) / "hub-starts", START_POSITIONS_SCHEMA
    )
    table.write(
        hub_starts(
            deliveries,
            log.groupBy(PARTITION_KEYS).agg(offset_at(cutover_at).alias("next_offset")),
        )
    )
    return table.read()
