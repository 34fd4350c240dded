"""Pack log records into size-limited packets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, substring

from logmirror.functions.clock import period_start
from logmirror.functions.codecs import byte_length, lower_hex
from logmirror.functions.compression import gzip_round_trip
from logmirror.operators.packing import pack, compute_packet_spans
from logmirror.operators.records import (
    get_record_sizes,
    ensure_parallelism,
    drop_tombstones,
)
from logmirror.operators.scans import groups_fit_in_task
from logmirror.schemas import BATCH_MS, MAX_PACKET_BYTES, PARTITION_KEYS, RECORD_KEYS
from logmirror.sources.tables import read_table


def pack_backlog(log: DataFrame, max_bytes: int = MAX_PACKET_BYTES) -> DataFrame:
    """Assign each record to a packet, packing each partition's full backlog in order."""
    packed = pack(
        get_record_sizes(drop_tombstones(log)),
        PARTITION_KEYS,
        max_bytes,
        short_groups=groups_fit_in_task(log, PARTITION_KEYS),
    )
    return packed.withColumn("oversize", col("nbytes") > max_bytes)


def pack_compressed_backlog(
    log: DataFrame, max_bytes: int = MAX_PACKET_BYTES
) -> DataFrame:
    """Pack like :func:`pack_backlog` but by gzipped size, adding each body's decompressed length and MD5."""
    bodies = ensure_parallelism(drop_tombstones(log)).select(
        *RECORD_KEYS, gzip_round_trip("record_value").alias("gzip")
    )
    events = bodies.select(
        *RECORD_KEYS,
        byte_length("gzip.content").alias("plain_bytes"),
        md5("gzip.content").alias("plain_md5"),
        lower_hex(substring("gzip.body", 1, 3)).alias("magic"),
        byte_length("gzip.body").alias("nbytes"),
    )
    distinct_events = events.distinct().withColumn(
        "oversize", col("nbytes") > max_bytes
    )
    return pack(
        distinct_events,
        PARTITION_KEYS,
        max_bytes,
        short_groups=groups_fit_in_task(log, PARTITION_KEYS),
    )


def list_sends(
    log: DataFrame, batch_ms: int = BATCH_MS, max_bytes: int = MAX_PACKET_BYTES
) -> DataFrame:
    """Return one row per packet, packing each micro-batch of each partition independently."""
    keys = ["batch_start", *PARTITION_KEYS]
    batched = log.withColumn("batch_start", period_start("arrived_at", batch_ms))
    events = get_record_sizes(drop_tombstones(batched), "batch_start")
    return (
        compute_packet_spans(
            events, keys, [max_bytes], short_groups=groups_fit_in_task(batched, keys)
        )
        .groupBy(*keys, "packet_id")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("first.src_offset").alias("first_offset"),
            F.max("last.src_offset").alias("last_offset"),
        )
        .withColumn("oversize", col("n_bytes") > max_bytes)
    )


def pack_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each partition's full backlog.

    Returns the size and ``packet_id`` (zero-based per partition) of each non-tombstone record. An ``oversize`` event
    gets its own packet.
    """
    return pack_backlog(read_table(spark, data_dir, "log_records"))


def pack_gzip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gzip every value and pack each partition's full backlog by compressed size.

    ``nbytes`` is the compressed size, which determines ``oversize`` and ``packet_id``. ``magic``, ``plain_bytes`` and
    ``plain_md5`` show that each body is valid gzip and decompresses to the original value.
    """
    return pack_compressed_backlog(read_table(spark, data_dir, "log_records"))


def packet_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the packets a mirror would send with five-second batches.

    Returns one row per packet, with its event count, size, and first and last offsets. Packet IDs are zero-based per
    batch and partition. The hub would reject an ``oversize`` packet.
    """
    return list_sends(read_table(spark, data_dir, "log_records"))


def oversize_events(
    spark: SparkSession, data_dir: str, max_bytes: int = MAX_PACKET_BYTES
) -> DataFrame:
    """List the records that exceed the packet size limit. Each would fail a mirror under the default policy.

    Returns one row per oversized record. ``excess_bytes`` is the number of bytes over the limit.
    """
    sizes = get_record_sizes(read_table(spark, data_dir, "log_records"), "arrived_at")
    return sizes.filter(col("nbytes") > max_bytes).withColumn(
        "excess_bytes", col("nbytes") - max_bytes
    )
