"""Backfill a historical range of the log in a batch job, without changing any consumer group's positions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from logmirror.operators.events import EventConfig
from logmirror.operators.joins import Lookup
from logmirror.operators.outcomes import OUTCOME_COLUMNS, count_outcomes
from logmirror.schemas import PARTITION_KEYS, PARTITION_FIELDS
from logmirror.sinks.delivery import Sender
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.hubs import QUARANTINE_SCHEMA, TableHub
from logmirror.sinks.tables import AppendTable
from logmirror.sources.tables import read_table

DEFAULT_START = datetime(2025, 3, 4, tzinfo=UTC)
DEFAULT_END = datetime(2025, 3, 8, tzinfo=UTC)


class BackfillOutput:
    """Output tables of a backfill: the offset ranges read, packed events partitioned by topic, and a quarantine."""

    def __init__(self, folder: Folder):
        self.ranges = AppendTable(
            folder / "ranges",
            f"{PARTITION_FIELDS}, from_offset bigint, until_offset bigint",
        )
        self.hub = TableHub(folder, "hub-backfill", folder_per="topic")
        self.quarantine = AppendTable(folder / "quarantine", QUARANTINE_SCHEMA)

    def report(self) -> DataFrame:
        counts = count_outcomes(self.hub.read(), self.quarantine.read(), repeats=False)
        return (
            self.ranges.read()
            .join(counts, PARTITION_KEYS, "left")
            .fillna(0, OUTCOME_COLUMNS)
            .drop("n_read")
        )


def resolve_offset_ranges(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Resolve ``start`` and ``end`` to the lowest offset created at or after each timestamp, per partition.

    Partitions with no records since ``start`` are omitted. Those with none since ``end`` are read to their end offset.
    """
    start_offset, end_offset = (
        F.min(when(col("created_at") >= lit(ts), col("src_offset")))
        for ts in (start, end)
    )
    until_offset = coalesce(end_offset, F.max("src_offset") + 1)
    return (
        log.groupBy(PARTITION_KEYS)
        .agg(start_offset.alias("from_offset"), until_offset.alias("until_offset"))
        .dropna()
    )


def backfill(
    log: DataFrame,
    start: datetime,
    end: datetime,
    folder: Folder,
    config: EventConfig = EventConfig(),
) -> BackfillOutput:
    """Send each record in the offset ranges for ``start`` to ``end`` once.

    The output is staged, then published in full as the ``backfill`` subfolder of ``folder``, replacing any earlier run.
    """
    with (folder / "backfill").replaced() as staging_folder:
        output = BackfillOutput(staging_folder)
        output.ranges.write(resolve_offset_ranges(log, start, end))
        log_with_ranges = Lookup(output.ranges.read(), PARTITION_KEYS).join(log)
        in_range = col("src_offset").between(
            col("from_offset"), col("until_offset") - 1
        )
        sender = Sender(output.hub, output.quarantine, "backfill", rules=config)
        sender.send_records(log_with_ranges.filter(in_range).select(log.columns))
    return BackfillOutput(folder / "backfill")


def mirror_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Backfill the stored log from ``start`` to ``end``, and report each partition's offset range and outcome.

    The bounds are producer timestamps, resolved to offsets. Every record in that offset range is sent once, regardless
    of its own timestamp. Events are partitioned by topic, and those that cannot be sent are quarantined.
    """
    return backfill(
        read_table(spark, data_dir, "log_records"),
        start,
        end,
        run_folder(spark, work_dir),
    ).report()
