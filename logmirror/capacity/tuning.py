"""Data-driven tuning of mirror settings: batch duration, packet limit, compression and framing overhead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from logmirror.functions.aggregates import total
from logmirror.functions.clock import SECOND_MS, ceil_div, period_index
from logmirror.functions.codecs import byte_length
from logmirror.functions.compression import gzip_length
from logmirror.operators.joins import no_broadcast
from logmirror.operators.packing import compute_packet_spans
from logmirror.operators.records import (
    get_record_sizes,
    ensure_parallelism,
    drop_tombstones,
)
from logmirror.operators.scans import groups_fit_in_task
from logmirror.schemas import MAX_PACKET_BYTES, PARTITION_KEYS
from logmirror.sources.tables import read_table, read_tables

BATCH_SECONDS = (5, 60, 3_600)
PACKET_LIMITS = (16_384, MAX_PACKET_BYTES, 1_048_576)
SIZE_CLASSES = (0, 128, 1_024, 16_384, MAX_PACKET_BYTES + 1)


def compare_packing(
    log: DataFrame,
    batch_seconds: Sequence[int] = BATCH_SECONDS,
    packet_limits: Sequence[int] = PACKET_LIMITS,
) -> DataFrame:
    """Compute packet count, mean fill ratio and oversize event count per batch duration, packet limit and topic."""
    keys = ["batch", "batch_seconds", *PARTITION_KEYS]

    def with_batch(df: DataFrame) -> DataFrame:
        trials = df.withColumn("batch_seconds", explode(lit(list(batch_seconds))))
        return trials.withColumn(
            "batch",
            period_index("arrived_at", col("batch_seconds").cast("bigint") * SECOND_MS),
        )

    events = with_batch(get_record_sizes(drop_tombstones(log), "arrived_at"))
    spans = compute_packet_spans(
        events,
        keys,
        packet_limits,
        short_groups=groups_fit_in_task(with_batch(log), keys),
    )
    within_limit = col("n_bytes") <= col("max_bytes")
    return (
        spans.groupBy(
            "batch_seconds", col("max_bytes").cast("int").alias("max_bytes"), "topic"
        )
        .agg(
            count_if(within_limit & col("opens_packet")).alias("n_packets"),
            count_if(~within_limit).alias("n_oversize"),
            total(when(within_limit, col("n_bytes"))).alias("packed_bytes"),
        )
        .withColumn(
            "mean_fill", try_divide("packed_bytes", col("n_packets") * col("max_bytes"))
        )
    )


def gzip_sizes(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``nbytes``, ``gzip_bytes`` (compressed individually) and ``columns`` for each non-tombstone record."""
    return get_record_sizes(
        ensure_parallelism(drop_tombstones(log)),
        gzip_length("record_value").alias("gzip_bytes"),
        *columns,
    )


def savings_by_size(
    log: DataFrame, size_classes: Sequence[int] = SIZE_CLASSES
) -> DataFrame:
    """Sum bytes before and after per-event gzip by topic and size class. A ratio above 1 means gzip adds bytes."""
    size_class = array_max(
        array(*(when(col("nbytes") >= min_size, min_size) for min_size in size_classes))
    )
    return (
        gzip_sizes(log)
        .groupBy("topic", size_class.alias("size_class"))
        .agg(
            count("*").alias("n_events"),
            F.sum("nbytes").alias("plain_bytes"),
            F.sum("gzip_bytes").alias("gzip_bytes"),
        )
        .withColumn("ratio", try_divide("gzip_bytes", "plain_bytes"))
    )


def measure_framing(attempts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Measure framing overhead (packet bytes minus body bytes) per group, over sends fully delivered exactly once.

    ``event_overhead`` is the mode of the per-event overhead, which is robust to corrupt bodies. Set it on a job to
    keep its packets within the hub's limit. ``n_agreeing`` is the number of sends with that overhead.
    """
    keys = ["send_id", "group_id"]
    packets = attempts.groupBy(keys).agg(
        F.max("n_events").alias("n_events"), F.max("n_bytes").alias("n_bytes")
    )
    delivered = deliveries.groupBy(keys).agg(
        count("*").alias("n_held"), total(byte_length("body")).alias("body_bytes")
    )
    framing = col("n_bytes") - col("body_bytes")
    overhead_counts = (
        packets.join(no_broadcast(delivered), keys)
        .filter(col("n_events") == col("n_held"))
        .groupBy("group_id", ceil_div(framing, col("n_held")).alias("overhead"))
        .agg(
            count("*").alias("sends"),
            F.sum("n_events").alias("events"),
            F.sum(framing).alias("framing"),
        )
    )
    return overhead_counts.groupBy("group_id").agg(
        F.sum("sends").alias("n_sends"),
        F.sum("events").alias("n_events"),
        F.sum("framing").alias("framing_bytes"),
        F.max(struct("sends", "overhead"))["overhead"].alias("event_overhead"),
        F.max("sends").alias("n_agreeing"),
    )


def packing_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three batch durations and three packet limits on the stored log.

    Returns the packet count, ``mean_fill`` and oversize event count per combination and topic. Longer batches
    improve packet utilisation at the cost of latency.
    """
    return compare_packing(read_table(spark, data_dir, "log_records"))


def compression_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gzip savings by topic and event size.

    ``size_class`` is the lower bound of a value size bucket. Events are compressed individually, so small ones grow
    and their ``ratio`` exceeds 1.
    """
    return savings_by_size(read_table(spark, data_dir, "log_records"))


def framing_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the protocol bytes that each event adds to a packet.

    Returns the ``event_overhead`` to set on each group's job, and the number of fully delivered sends that match it.
    """
    return measure_framing(
        *read_tables(spark, data_dir, "send_attempts", "hub_deliveries")
    )
