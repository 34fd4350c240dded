"""Recover each consumer group's resume offsets and replay ranges from hub deliveries, without using its commits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, bit_count, col, count, least, max_by, when

from logmirror.functions.bitmaps import (
    below,
    count_offsets,
    lowest_offset,
    bitmap_to_offsets,
    clear_bits,
)
from logmirror.operators.joins import join_lookup
from logmirror.operators.records import (
    deliverable,
    build_offset_bitmaps,
    get_row_sizes,
    filter_by_offset_bitmaps,
)
from logmirror.operators.scans import (
    before,
    whole_group_scan,
    with_running_aggregates,
    slice_by_value,
)
from logmirror.schemas import (
    GROUP_PARTITION_KEYS,
    GROUP_RECORD_KEYS,
    PARTITION_KEYS,
    POSITION_FIELDS,
)
from logmirror.session import materialize
from logmirror.sinks.folders import run_folder
from logmirror.sinks.tables import SnapshotTable
from logmirror.sources.tables import read_tables

RECOVERED_SCHEMA = (
    f"group_id string, {POSITION_FIELDS}, high_offset bigint, n_redelivered bigint"
)


def _build_delivered_bitmaps(deliveries: DataFrame) -> DataFrame:
    """Build each group's ``delivered`` offset bitmaps, materialized so the much larger input is scanned only once."""
    return materialize(
        build_offset_bitmaps(deliveries, GROUP_PARTITION_KEYS, name="delivered")
    )


def _build_coverage_bitmaps(log: DataFrame, delivered: DataFrame) -> DataFrame:
    """Build bitmaps of ``deliverable`` offsets and their ``undelivered`` subset for each partition a group consumes."""
    bitmaps = build_offset_bitmaps(deliverable(log), PARTITION_KEYS, name="deliverable")
    return (
        join_lookup(
            bitmaps, delivered.select(GROUP_PARTITION_KEYS).distinct(), PARTITION_KEYS
        )
        .join(delivered, [*GROUP_PARTITION_KEYS, "word"], "left")
        .withColumn("undelivered", clear_bits(col("deliverable"), col("delivered")))
        .drop("delivered")
    )


def find_undelivered_ranges(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each group's maximal ranges of deliverable but undelivered records. Only a delivered record splits a range.

    This is a gaps-and-islands query: records share a range exactly when the same number of delivered records precede them.
    """
    coverage = _build_coverage_bitmaps(log, _build_delivered_bitmaps(deliveries))
    bitmaps = coverage.withColumn(
        "done", clear_bits(col("deliverable"), col("undelivered"))
    )
    n_delivered = bit_count("done")
    aggregates = {
        "n_earlier": before(F.sum, n_delivered),
        "n_all": whole_group_scan(F.sum, n_delivered),
    }
    with_counts = with_running_aggregates(
        slice_by_value(bitmaps, "word"), GROUP_PARTITION_KEYS, ["word"], **aggregates
    )
    undelivered = with_counts.filter(col("undelivered") != 0).select(
        *GROUP_PARTITION_KEYS,
        "word",
        col("undelivered").alias("bits"),
        "done",
        "n_earlier",
        "n_all",
    )
    range_id = col("n_earlier") + bit_count(
        below(col("done"), col("word"), col("src_offset"))
    )
    records = filter_by_offset_bitmaps(get_row_sizes(log), undelivered).select(
        *GROUP_RECORD_KEYS, "nbytes", range_id.alias("run"), "n_all"
    )
    return (
        records.distinct()
        .groupBy(*GROUP_PARTITION_KEYS, "run")
        .agg(
            F.min("src_offset").alias("from_offset"),
            (F.max("src_offset") + 1).alias("until_offset"),
            count("*").alias("n_records"),
            F.sum("nbytes").alias("n_bytes"),
            (col("run") == F.max("n_all")).alias("is_tail"),
        )
        .drop("run")
    )


def compute_safe_positions(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute, per group and partition, the highest ``next_offset`` that skips no deliverable record on resume.

    ``high_offset`` is the highest delivered offset plus one. ``n_redelivered`` counts the records that would be resent.
    """
    delivered = _build_delivered_bitmaps(deliveries)
    first_gaps = (
        _build_coverage_bitmaps(log, delivered)
        .groupBy(GROUP_PARTITION_KEYS)
        .agg(F.min(lowest_offset(col("undelivered"), col("word"))).alias("first_gap"))
    )
    bits = col("delivered")
    first_gap = col("first_gap")
    redelivered_bits = when(
        first_gap.isNotNull(), clear_bits(bits, below(bits, col("word"), first_gap))
    )
    high_offset = array_max(bitmap_to_offsets(col("last_bits"), col("last_word"))) + 1
    return (
        join_lookup(delivered, first_gaps, GROUP_PARTITION_KEYS, "left")
        .groupBy(*GROUP_PARTITION_KEYS, "first_gap")
        .agg(
            F.max("word").alias("last_word"),
            max_by(bits, "word").alias("last_bits"),
            count_offsets(redelivered_bits).alias("n_redelivered"),
        )
        .withColumn("high_offset", high_offset)
        .withColumn("next_offset", least("first_gap", "high_offset"))
        .select(*GROUP_PARTITION_KEYS, "next_offset", "high_offset", "n_redelivered")
    )


def replay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of offset ranges to replay in order to deliver all outstanding records.

    Returns one row per group, partition and undelivered range; ``until_offset`` is exclusive. A range marked
    ``is_tail`` is ordinary backlog. Any other range is a gap followed by delivered records.
    """
    return find_undelivered_ranges(
        *read_tables(spark, data_dir, "log_records", "hub_deliveries")
    )


def recover_positions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild every group's positions and write them to a table. A group's rows can be passed to ``Mirror.begin_at``.

    Use this after losing a checkpoint or commit log. ``high_offset`` follows the highest delivered offset, but resuming
    there would skip earlier gaps. Resuming at ``safe_offset`` loses no data and redelivers ``n_redelivered`` records.
    """
    table = SnapshotTable(
        run_folder(spark, work_dir) / "recovered-positions", RECOVERED_SCHEMA
    )
    table.write(
        compute_safe_positions(
            *read_tables(spark, data_dir, "log_records", "hub_deliveries")
        )
    )
    safe_offset = col("next_offset").alias("safe_offset")
    return table.read().select(
        *GROUP_PARTITION_KEYS, "high_offset", safe_offset, "n_redelivered"
    )
