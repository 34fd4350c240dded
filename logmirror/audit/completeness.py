"""Check that every record was delivered. The log and deliveries are compared as offset bitmaps, not row by row."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, isnull, when

from logmirror.functions.aggregates import total
from logmirror.functions.bitmaps import below, bit_mask, count_offsets, clear_bits
from logmirror.operators.joins import join_lookup
from logmirror.operators.positions import (
    get_committed_positions,
    latest_commits,
    get_partition_bounds,
)
from logmirror.operators.records import (
    build_offset_bitmaps,
    get_row_sizes,
    filter_by_offset_bitmaps,
    drop_tombstones,
)
from logmirror.schemas import (
    GROUP_PARTITION_KEYS,
    GROUP_RECORD_KEYS,
    MAX_PACKET_BYTES,
    PARTITION_KEYS,
    PARTITION_FIELDS,
)
from logmirror.session import materialize
from logmirror.sinks.folders import run_folder
from logmirror.sinks.tables import SnapshotTable
from logmirror.sources.tables import read_tables

SUMMARY_SCHEMA = f"group_id string, {PARTITION_FIELDS}, word bigint, delivered bigint"


def _subtract_offsets(
    bitmaps: DataFrame, records: DataFrame, keys: list[str]
) -> DataFrame:
    """Clear the offsets of ``records`` from ``bitmaps`` and drop any bitmap words that become zero."""
    joined = bitmaps.join(
        build_offset_bitmaps(records, keys, name="removed"), [*keys, "word"], "left"
    )
    remaining = joined.select(
        *keys, "word", clear_bits(col("bits"), col("removed")).alias("bits")
    )
    return remaining.filter(col("bits") != 0)


def find_committed_undelivered(
    log: DataFrame, deliveries: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return log rows below a group's committed offset that it never delivered, tagged with its ``group_id``."""
    with_positions = join_lookup(
        build_offset_bitmaps(log, PARTITION_KEYS),
        get_committed_positions(commits),
        PARTITION_KEYS,
    )
    committed_bitmaps = with_positions.withColumn(
        "bits", below(col("bits"), col("word"), col("next_offset"))
    )
    return filter_by_offset_bitmaps(
        log, _subtract_offsets(committed_bitmaps, deliveries, GROUP_PARTITION_KEYS)
    ).drop("word")


def find_missing_records(
    log: DataFrame,
    deliveries: DataFrame,
    commits: DataFrame,
    max_bytes: int = MAX_PACKET_BYTES,
) -> DataFrame:
    """Return at-least-once delivery violations. ``reason`` distinguishes lost records from undeliverable ones."""
    missing = find_committed_undelivered(
        get_row_sizes(log, "arrived_at"), deliveries, commits
    ).distinct()
    reason = (
        when(isnull("nbytes"), "null_value")
        .when(col("nbytes") > max_bytes, "oversize")
        .otherwise("lost")
    )
    return missing.select(
        *GROUP_RECORD_KEYS, "arrived_at", "nbytes", reason.alias("reason")
    )


def reconcile(log: DataFrame, deliveries: DataFrame, commits: DataFrame) -> DataFrame:
    """Reconcile record and delivery counts for each group and partition that has commits or deliveries."""
    positions = latest_commits(commits).select(*GROUP_PARTITION_KEYS, "next_offset")
    group_partitions = positions.join(
        deliveries.select(GROUP_PARTITION_KEYS).distinct(), GROUP_PARTITION_KEYS, "full"
    )
    log_bitmaps = join_lookup(
        build_offset_bitmaps(log, PARTITION_KEYS, name="logged"),
        group_partitions,
        PARTITION_KEYS,
    )
    committed_bitmaps = log_bitmaps.withColumn(
        "due", below(col("logged"), col("word"), col("next_offset"))
    )
    delivery_bitmaps = build_offset_bitmaps(
        deliveries.groupBy(GROUP_RECORD_KEYS).count(),
        GROUP_PARTITION_KEYS,
        bit_or(when(col("count") > 1, bit_mask(col("src_offset")))).alias("repeated"),
        F.sum("count").alias("n_deliveries"),
        name="delivered",
    )
    agg_cols = ("next_offset", "logged", "due", "delivered", "repeated", "n_deliveries")
    merged_bitmaps = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [committed_bitmaps, delivery_bitmaps, positions],
        )
        .groupBy(*GROUP_PARTITION_KEYS, "word")
        .agg(*(F.max(name).alias(name) for name in agg_cols))
    )
    in_log = col("logged")
    delivered = col("delivered")
    repeated = col("repeated")
    return merged_bitmaps.groupBy(GROUP_PARTITION_KEYS).agg(
        F.max("next_offset").alias("next_offset"),
        count_offsets(in_log).alias("n_records"),
        count_offsets(in_log.bitwiseAND(clear_bits(delivered, repeated))).alias(
            "n_once"
        ),
        count_offsets(in_log.bitwiseAND(repeated)).alias("n_repeated"),
        count_offsets(clear_bits(col("due"), delivered)).alias("n_missing"),
        count_offsets(clear_bits(clear_bits(in_log, col("due")), delivered)).alias(
            "n_pending"
        ),
        count_offsets(clear_bits(delivered, in_log)).alias("n_orphans"),
        total("n_deliveries").alias("n_deliveries"),
    )


def classify_orphan_deliveries(
    deliveries: DataFrame, log: DataFrame, watermarks: DataFrame, formats: DataFrame
) -> DataFrame:
    """Count deliveries whose source record is missing from the log, grouped by the most likely reason."""
    orphan_bitmaps = _subtract_offsets(
        build_offset_bitmaps(deliveries, PARTITION_KEYS), log, PARTITION_KEYS
    )
    orphans = (
        filter_by_offset_bitmaps(deliveries.select(GROUP_RECORD_KEYS), orphan_bitmaps)
        .groupBy(GROUP_RECORD_KEYS)
        .count()
    )
    partitions = get_partition_bounds(watermarks).join(
        formats.select("topic", "compacted"), "topic", "left"
    )
    reason = (
        when(isnull("start_offset"), "unknown_partition")
        .when(col("src_offset") < col("start_offset"), "expired")
        .when(col("src_offset") >= col("end_offset"), "beyond_end")
        .when(col("compacted"), "compacted")
        .otherwise("unexplained")
    )
    return (
        join_lookup(orphans, partitions, PARTITION_KEYS, "left")
        .groupBy(*GROUP_PARTITION_KEYS, reason.alias("reason"))
        .agg(
            F.sum("count").alias("n_deliveries"),
            count("*").alias("n_offsets"),
            F.min("src_offset").alias("min_offset"),
            F.max("src_offset").alias("max_offset"),
        )
    )


def summarise_deliveries(deliveries: DataFrame) -> DataFrame:
    """Build the summary sent from the hub's site to the log's site: a few bits per delivered offset and no payloads.

    Offsets are nearly consecutive, so a bitmap is smaller than a Bloom filter, and it has no false positives.
    """
    return build_offset_bitmaps(
        deliveries, GROUP_PARTITION_KEYS, name="delivered"
    ).sortWithinPartitions(*GROUP_PARTITION_KEYS, "word")


def count_undelivered_from_summary(log: DataFrame, summary: DataFrame) -> DataFrame:
    """Count undelivered non-tombstone records per group and topic, using only ``summary`` from the hub side."""
    log_bitmaps = materialize(
        build_offset_bitmaps(drop_tombstones(log), PARTITION_KEYS)
    )
    topic_counts = log_bitmaps.groupBy("topic").agg(
        count_offsets("bits").alias("n_records")
    )
    return (
        summary.join(log_bitmaps, [*PARTITION_KEYS, "word"], "left")
        .groupBy("group_id", "topic")
        .agg(
            count_offsets(col("bits").bitwiseAND(col("delivered"))).alias("n_delivered")
        )
        .join(topic_counts, "topic", "left")
        .fillna(0, "n_records")
        .withColumn("approx_undelivered", col("n_records") - col("n_delivered"))
        .select("group_id", "topic", "n_records", "approx_undelivered")
    )


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that a group has committed but never delivered.

    Each row violates the at-least-once delivery guarantee. ``reason`` is 'null_value' or 'oversize' if the record was
    undeliverable, and 'lost' otherwise.
    """
    return find_missing_records(
        *read_tables(spark, data_dir, "log_records", "hub_deliveries", "offset_commits")
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source log, hub deliveries and commit log for each group and partition.

    Every record is counted in one of ``n_once``, ``n_repeated``, ``n_missing`` (committed but undelivered) or
    ``n_pending``. ``n_orphans`` counts delivered offsets that are not in the log.
    """
    return reconcile(
        *read_tables(spark, data_dir, "log_records", "hub_deliveries", "offset_commits")
    )


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify delivered events that have no matching source record.

    Returns one row per group, partition and ``reason``. 'expired' and 'compacted' result from normal log retention and
    compaction. 'beyond_end', 'unknown_partition' and 'unexplained' suggest data loss in the log.
    """
    tables = read_tables(
        spark,
        data_dir,
        "hub_deliveries",
        "log_records",
        "partition_marks",
        "topic_formats",
    )
    return classify_orphan_deliveries(*tables)


def approx_missing_screen(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a compact delivery summary and count undelivered records by comparing the log against it.

    Useful when the log and hub are at different sites, since only the summary is transferred. Returns one row per group
    and topic. The summary is a bitmap, so ``approx_undelivered`` is exact despite its name.
    """
    log, deliveries = read_tables(spark, data_dir, "log_records", "hub_deliveries")
    summary_table = SnapshotTable(
        run_folder(spark, work_dir) / "delivery-summary", SUMMARY_SCHEMA
    )
    summary_table.write(summarise_deliveries(deliveries))
    return count_undelivered_from_summary(log, summary_table.read())
