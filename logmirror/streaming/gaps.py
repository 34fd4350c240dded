"""Detect gaps in each partition's offsets, which indicate lost or compacted source data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    isnull,
    lag,
    lit,
    nvl,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from logmirror.functions.bitmaps import bitmap_to_offsets, clear_bits
from logmirror.operators.joins import Lookup
from logmirror.operators.records import build_offset_bitmaps
from logmirror.operators.scans import before, with_running_aggregates, slice_by_value
from logmirror.schemas import (
    PARTITION_KEYS,
    PARTITION_FIELDS,
    RECORD_KEYS,
    STATE_BLOCK_SHIFT,
)
from logmirror.session import materialize
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import BlockTable, drop_withdrawn
from logmirror.sources.tables import stream_table
from logmirror.streaming.runner import StreamJob

# Sentinel bounds for a section's two open-ended gaps: below its lowest seen offset and above its highest.
MIN_OFFSET = -(2**63) + 1
MAX_OFFSET = 2**63 - 1
SECTION_KEYS = [*PARTITION_KEYS, "section"]
GAP_COLUMNS = [*SECTION_KEYS, "gap_from", "gap_until", "resumed_at"]


def find_offset_runs(records: DataFrame) -> DataFrame:
    """Return runs of consecutive offsets, from ``first`` to ``last``. Runs are split at bitmap word boundaries."""
    bits, word = col("bits"), col("word")
    run_starts = bitmap_to_offsets(clear_bits(bits, shiftleft(bits, 1)), word)
    run_ends = bitmap_to_offsets(clear_bits(bits, shiftrightunsigned(bits, 1)), word)
    runs = inline(arrays_zip(run_starts, run_ends)).alias("first", "last")
    return build_offset_bitmaps(records, SECTION_KEYS).select(*SECTION_KEYS, runs)


def fill_gaps(gaps: DataFrame, runs: DataFrame) -> DataFrame:
    """Subtract ``runs`` from ``gaps``. A remaining gap that now ends at a run has no ``resumed_at`` yet.

    The runs and the two offsets bordering each gap are treated as ranges of seen offsets. A single scan computes, for
    each range, the highest preceding seen offset and the highest end of any gap that starts before it.
    """
    offset_before = col("gap_from") - 1
    offset_after = col("gap_until")
    lower_bounds = gaps.select(
        *SECTION_KEYS,
        offset_before.alias("first"),
        offset_before.alias("last"),
        offset_after.alias("opens_until"),
    )
    upper_bounds = gaps.select(
        *SECTION_KEYS,
        offset_after.alias("first"),
        offset_after.alias("last"),
        "resumed_at",
    )
    seen_ranges = (
        runs.unionByName(lower_bounds, allowMissingColumns=True)
        .unionByName(upper_bounds, allowMissingColumns=True)
        .groupBy(*SECTION_KEYS, "first")
        .agg(
            *(F.max(name).alias(name) for name in ("last", "opens_until", "resumed_at"))
        )
    )
    running_aggs = {
        "previous": before(F.max, "last"),
        "reach": before(F.max, "opens_until"),
    }
    return (
        with_running_aggregates(
            slice_by_value(seen_ranges, "first"),
            SECTION_KEYS,
            ["first"],
            **running_aggs,
        )
        .withColumns({"gap_from": col("previous") + 1, "gap_until": col("first")})
        .filter(
            (col("gap_from") < col("gap_until")) & (col("gap_until") <= col("reach"))
        )
        .select(GAP_COLUMNS)
    )


def with_resumed_at(gaps: DataFrame, records: DataFrame) -> DataFrame:
    """Fill null ``resumed_at`` values in the materialized ``gaps`` with the arrival time of the record after the gap."""
    needs_timestamp = isnull("resumed_at") & (col("gap_until") < MAX_OFFSET)
    gap_lookup = Lookup(
        gaps.filter(needs_timestamp).drop("resumed_at"), [*SECTION_KEYS, "gap_until"]
    )
    timestamped_gaps = gap_lookup.join(
        records.withColumnsRenamed(
            {"src_offset": "gap_until", "arrived_at": "resumed_at"}
        )
    )
    return gaps.filter(~needs_timestamp).union(
        timestamped_gaps.select(GAP_COLUMNS).distinct()
    )


class GapMonitor(StreamJob):
    """Maintains a table of missing offset ranges. A batch replaces only the gaps that it changes.

    Each partition's offsets are split into independently tracked sections, so a batch reads only the sections it has
    records in. Gaps between sections are derived from each section's open-ended gaps.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        gap_fields = (
            "section bigint, gap_from bigint, gap_until bigint, resumed_at timestamp"
        )
        self.table = BlockTable(
            folder / "gaps",
            f"{PARTITION_FIELDS}, {gap_fields}, withdrawn boolean",
            xxhash64(*SECTION_KEYS),
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *RECORD_KEYS,
            "arrived_at",
            shiftright("src_offset", STATE_BLOCK_SHIFT).alias("section"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        runs = materialize(find_offset_runs(batch_df))
        old_gaps = materialize(self._gaps_around(runs))
        new_gaps = with_resumed_at(materialize(fill_gaps(old_gaps, runs)), batch_df)
        deltas = new_gaps.withColumn("vote", lit(1)).union(
            old_gaps.withColumn("vote", lit(-1))
        )
        changed_gaps = (
            deltas.groupBy(GAP_COLUMNS)
            .agg(F.sum("vote").alias("vote"))
            .filter(col("vote") != 0)
        )
        # Write each section's changes to one file, so a crash cannot retract a gap without adding its remainder.
        self.table.append(
            changed_gaps.withColumn("withdrawn", col("vote") < 0), whole_blocks=True
        )

    def _gaps_around(self, runs: DataFrame) -> DataFrame:
        """Return the stored gaps for the sections in ``runs``. A new section starts as a single unbounded gap."""
        stored_gaps = drop_withdrawn(self.table.touched_by(runs))
        gaps = (
            runs.select(SECTION_KEYS).distinct().join(stored_gaps, SECTION_KEYS, "left")
        )
        bound_cols = {
            "gap_from": nvl("gap_from", lit(MIN_OFFSET)),
            "gap_until": nvl("gap_until", lit(MAX_OFFSET)),
        }
        return gaps.withColumns(bound_cols).select(GAP_COLUMNS)

    def gaps(self) -> DataFrame:
        """Return the gaps between seen offsets. ``resumed_at`` is the arrival time of the record after the gap."""
        stored_gaps = drop_withdrawn(self.table.read())
        is_open = (col("gap_from") == MIN_OFFSET) | (col("gap_until") == MAX_OFFSET)
        # When open-ended gaps are sorted, a section's lower gap directly follows the previous section's upper gap.
        prev_gap_from = lag("gap_from").over(
            Window.partitionBy(PARTITION_KEYS).orderBy("section", "gap_from")
        )
        boundary_gaps = stored_gaps.filter(is_open).withColumn(
            "gap_from", prev_gap_from
        )
        all_gaps = stored_gaps.filter(~is_open).union(
            boundary_gaps.filter(
                col("gap_until").between(col("gap_from") + 1, MAX_OFFSET - 1)
            )
        )
        n_offsets = (col("gap_until") - col("gap_from")).alias("n_offsets")
        return all_gaps.select(
            *PARTITION_KEYS, "gap_from", "gap_until", n_offsets, "resumed_at"
        )


def stream_offset_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the log and return the offset gaps that no later row has filled.

    A gap covers ``[gap_from, gap_until)``, and ``resumed_at`` is the arrival time of the record at ``gap_until``. In a
    non-compacted topic, a gap may indicate data loss.
    """
    monitor = GapMonitor(run_folder(spark, work_dir))
    monitor.drain(stream_table(spark, data_dir, "log_records"))
    return monitor.gaps()
