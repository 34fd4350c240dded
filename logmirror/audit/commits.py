"""Check that consumer groups commit offsets only after writing, and that committed offsets never decrease."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack

from logmirror.functions.clock import millis_between
from logmirror.operators.joins import join_lookup, salted_join
from logmirror.operators.records import get_first_deliveries, get_row_sizes
from logmirror.operators.scans import (
    aggregate_below_offsets,
    slice_evenly,
    with_previous_row,
)
from logmirror.schemas import GROUP_PARTITION_KEYS, PARTITION_KEYS, RECORD_KEYS
from logmirror.session import materialize
from logmirror.sources.tables import read_tables


def _distinct_offset_commits(commits: DataFrame) -> DataFrame:
    offset_commits = commits.filter(col("next_offset").isNotNull())
    return offset_commits.select(
        "commit_id", *GROUP_PARTITION_KEYS, "next_offset", "committed_at"
    ).distinct()


def find_early_commits(commits: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return commits made before ``written_at``, the latest first-delivery time of any offset below the commit."""
    offset_commits = _distinct_offset_commits(commits)
    first_deliveries = get_first_deliveries(deliveries).withColumnRenamed(
        "enqueued_at", "written_at"
    )
    bounds = offset_commits.withColumnRenamed("next_offset", "src_offset")
    write_times = aggregate_below_offsets(
        first_deliveries, bounds, GROUP_PARTITION_KEYS, written_at=F.max
    )
    return (
        salted_join(
            offset_commits,
            write_times.withColumnRenamed("src_offset", "next_offset"),
            ["next_offset", *GROUP_PARTITION_KEYS],
        )
        .filter(col("written_at") > col("committed_at"))
        .select(
            *offset_commits.columns,
            "written_at",
            millis_between("committed_at", "written_at").alias("early_ms")
        )
    )


def find_rewinds(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Return commits that rewind the committed offset, with the number of records and bytes each one replays.

    Replay size is the difference of two cumulative sums, so overlapping rewinds do not multiply the work. Only the
    offset range spanned by a partition's rewinds is aggregated.
    """
    order_cols = ["committed_at", "commit_id"]
    sliced = slice_evenly(
        _distinct_offset_commits(commits), GROUP_PARTITION_KEYS, order_cols
    )
    rewinds = materialize(
        with_previous_row(sliced, GROUP_PARTITION_KEYS, order_cols, "next_offset")
        .withColumn("previous_offset", col("previous.next_offset"))
        .filter(col("next_offset") < col("previous_offset"))
        .select(
            "commit_id",
            *GROUP_PARTITION_KEYS,
            "committed_at",
            "previous_offset",
            "next_offset"
        )
    )
    signed_offsets = stack(
        lit(2), "previous_offset", lit(1), "next_offset", lit(-1)
    ).alias("src_offset", "sign")
    endpoints = rewinds.select("*", signed_offsets)
    offset_ranges = rewinds.groupBy(PARTITION_KEYS).agg(
        F.min("next_offset").alias("low"), F.max("previous_offset").alias("high")
    )
    in_range = col("src_offset").between(col("low"), col("high"))
    rows_in_range = join_lookup(
        get_row_sizes(log), offset_ranges, PARTITION_KEYS
    ).filter(in_range)
    records = (
        rows_in_range.select(*RECORD_KEYS, col("nbytes").alias("n_bytes"))
        .distinct()
        .withColumn("n_records", lit(1))
    )
    running_totals = aggregate_below_offsets(
        records, endpoints, PARTITION_KEYS, n_records=F.sum, n_bytes=F.sum
    )
    return (
        endpoints.join(running_totals, RECORD_KEYS)
        .groupBy(rewinds.columns)
        .agg(
            *(
                F.sum(col("sign") * col(name)).alias(name)
                for name in ("n_records", "n_bytes")
            )
        )
    )


def early_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List commits made before their writes completed, where a crash would have lost records.

    ``written_at`` is the latest first-delivery time of any offset below the commit, and ``early_ms`` is the time from
    the commit to ``written_at``.
    """
    return find_early_commits(
        *read_tables(spark, data_dir, "offset_commits", "hub_deliveries")
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offset rewinds and the size of each resulting replay.

    Returns one row per commit below the previously committed offset, ``previous_offset``. ``n_records`` and ``n_bytes``
    measure the log between the two offsets. Offset deletions are ignored.
    """
    return find_rewinds(*read_tables(spark, data_dir, "offset_commits", "log_records"))
