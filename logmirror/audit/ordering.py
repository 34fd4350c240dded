"""Measure how well the mirror preserves source ordering and key affinity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    last,
    lead,
    struct,
    when,
)

from logmirror.functions.aggregates import earliest_delivery
from logmirror.functions.clock import millis_between
from logmirror.functions.codecs import lower_hex
from logmirror.operators.joins import no_broadcast
from logmirror.operators.records import get_first_deliveries
from logmirror.operators.scans import (
    SLICE_COLUMN,
    before,
    with_running_aggregates,
    slice_by_value,
)
from logmirror.schemas import GROUP_PARTITION_KEYS, OFFSET_FIRST_KEYS, RECORD_KEYS
from logmirror.sources.tables import read_table, read_tables


def find_out_of_order_offsets(deliveries: DataFrame) -> DataFrame:
    """Count, per group and partition, the offsets that were first delivered after a higher offset."""
    first_deliveries = get_first_deliveries(deliveries).withColumn(
        "highest_first", bitwise_not("src_offset")
    )
    sliced = slice_by_value(first_deliveries, "highest_first")
    is_out_of_order = col("overtaken_at") < col("enqueued_at")
    return (
        with_running_aggregates(
            sliced,
            GROUP_PARTITION_KEYS,
            ["highest_first"],
            overtaken_at=before(F.min, "enqueued_at"),
        )
        .groupBy(GROUP_PARTITION_KEYS)
        .agg(
            count("*").alias("n_records"),
            count_if(is_out_of_order).alias("n_overtaken"),
            F.min(when(is_out_of_order, col("src_offset"))).alias(
                "first_overtaken_offset"
            ),
            F.max(
                when(is_out_of_order, millis_between("overtaken_at", "enqueued_at"))
            ).alias("max_delay_ms"),
        )
    )


def measure_key_partition_spread(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Count distinct hub partitions and partition switches among first deliveries, per group and source key.

    Switches are counted within offset slices and then across slice boundaries, so a hot key is spread over tasks.
    """
    group_cols = ["record_key", *GROUP_PARTITION_KEYS]
    destination = col("place")
    first_destinations = deliveries.groupBy(*OFFSET_FIRST_KEYS, "group_id").agg(
        earliest_delivery(struct("hub_name", "hub_partition").alias("place"))[
            "place"
        ].alias("place")
    )
    keyed_records = (
        log.filter(col("record_key").isNotNull())
        .select(*RECORD_KEYS, "record_key")
        .dropDuplicates(OFFSET_FIRST_KEYS)
    )
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy("src_offset")
    slice_stats = (
        slice_by_value(
            first_destinations.join(no_broadcast(keyed_records), OFFSET_FIRST_KEYS),
            "src_offset",
        )
        .withColumns(
            {
                "came_from": lag(destination).over(slice_window),
                "goes_to": lead(destination).over(slice_window),
            }
        )
        .groupBy(*group_cols, SLICE_COLUMN, destination)
        .agg(
            count("*").alias("n_records"),
            count_if(col("came_from") != destination).alias("n_inside"),
            bool_or(isnull("came_from")).alias("opens_slice"),
            bool_or(isnull("goes_to")).alias("closes_slice"),
        )
    )
    prior_slices_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    previous_destination = last(
        when(col("closes_slice"), destination), ignorenulls=True
    ).over(prior_slices_window)
    return (
        slice_stats.withColumn(
            "crossed", col("opens_slice") & (previous_destination != destination)
        )
        .groupBy(group_cols)
        .agg(
            F.sum("n_records").alias("n_records"),
            count_distinct(destination).alias("n_places"),
            (F.sum("n_inside") + count_if("crossed")).alias("n_switches"),
        )
        .select(
            *GROUP_PARTITION_KEYS,
            lower_hex("record_key").alias("key_hex"),
            "n_records",
            "n_places",
            "n_switches"
        )
    )


def delivery_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each partition's records first reached the hub in offset order.

    For each group and partition, returns the number of out-of-order offsets, the lowest such offset and the maximum
    delay. That delay is how long a consumer must buffer records to restore the order.
    """
    return find_out_of_order_offsets(read_table(spark, data_dir, "hub_deliveries"))


def key_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each source key is spread across hub partitions.

    Events have no partition key, so consumers cannot rely on per-key ordering. For each group, partition and key,
    ``n_places`` counts distinct hub partitions and ``n_switches`` counts partition changes between consecutive records.
    """
    return measure_key_partition_spread(
        *read_tables(spark, data_dir, "hub_deliveries", "log_records")
    )
