"""Load analysis: source partition skew and peak hub ingress."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from logmirror.functions.aggregates import total
from logmirror.functions.clock import floor_div
from logmirror.functions.codecs import byte_length, lower_hex
from logmirror.operators.records import get_record_sizes
from logmirror.schemas import PARTITION_KEYS
from logmirror.sources.tables import read_table, read_tables

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600


def partition_loads(log: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each partition's bytes relative to the topic mean, and its most frequent key. Includes empty partitions."""
    key_stats = (
        get_record_sizes(log, "record_key")
        .groupBy(*PARTITION_KEYS, "record_key")
        .agg(count("*").alias("n_records"), F.sum("nbytes").alias("n_bytes"))
    )
    ranked_key = struct((-col("n_records")).alias("rank"), "record_key")
    partition_stats = (
        key_stats.unionByName(
            watermarks.select(PARTITION_KEYS).distinct(), allowMissingColumns=True
        )
        .groupBy(PARTITION_KEYS)
        .agg(
            total("n_records").alias("n_records"),
            total("n_bytes").alias("n_bytes"),
            F.min(when(col("record_key").isNotNull(), ranked_key)).alias("top"),
        )
    )
    return partition_stats.select(
        *PARTITION_KEYS,
        "n_records",
        "n_bytes",
        try_divide("n_bytes", avg("n_bytes").over(Window.partitionBy("topic"))).alias(
            "load_ratio"
        ),
        lower_hex("top.record_key").alias("top_key_hex"),
        coalesce(-col("top.rank"), lit(0)).alias("top_key_records"),
    )


def ingress_peaks(deliveries: DataFrame) -> DataFrame:
    """Compute ingress totals, per-second peaks and the sliding one-minute peak for each hub and hour.

    The last 59 seconds of each hour are replicated into the next, so the sliding window can be partitioned by hour.
    """
    per_second = deliveries.groupBy(
        "hub_name", unix_seconds("enqueued_at").alias("second")
    ).agg(count("*").alias("events"), total(byte_length("body")).alias("bytes"))
    event_hour = floor_div(col("second"), HOUR_SECONDS)
    lookback_seconds = MINUTE_SECONDS - 1
    hour_buckets = sequence(
        event_hour, floor_div(col("second") + lookback_seconds, HOUR_SECONDS)
    )
    minute_window = (
        Window.partitionBy("hub_name", "hour")
        .orderBy("second")
        .rangeBetween(-lookback_seconds, Window.currentRow)
    )
    peaks = (
        per_second.withColumn("hour", explode(hour_buckets))
        .withColumn("minute_bytes", F.sum("bytes").over(minute_window))
        .filter(col("hour") == event_hour)
        .groupBy("hub_name", "hour")
        .agg(
            F.sum("events").alias("n_events"),
            F.sum("bytes").alias("n_bytes"),
            F.max("events").alias("peak_second_events"),
            F.max("bytes").alias("peak_second_bytes"),
            F.max("minute_bytes").alias("peak_minute_bytes"),
        )
    )
    hour_start = timestamp_seconds(col("hour") * HOUR_SECONDS)
    return peaks.withColumn("hour", hour_start).withColumnRenamed("hour", "hour_start")


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and hot keys for each topic.

    A mirror's throughput is limited by its largest partition. ``load_ratio`` is a partition's bytes divided by the
    topic mean, and ``top_key_hex`` is its most frequent key.
    """
    return partition_loads(
        *read_tables(spark, data_dir, "log_records", "partition_marks")
    )


def hub_ingress_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingress capacity each hub required per hour.

    For each hub and hour, returns total events and bytes (including duplicates), peak events and bytes per second, and
    peak bytes over any 60-second window ending in that hour.
    """
    return ingress_peaks(read_table(spark, data_dir, "hub_deliveries"))
