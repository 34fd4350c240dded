"""Idempotent streaming upserts into keyed tables, unaffected by row order, duplicates or replayed batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, md5

from logmirror.functions.clock import period_index
from logmirror.functions.codecs import byte_length, lower_hex
from logmirror.operators.joins import no_broadcast
from logmirror.operators.positions import latest_commits
from logmirror.operators.records import filter_by_topics, drop_tombstones
from logmirror.schemas import (
    OFFSET_FIRST_KEYS,
    PARTITION_KEYS,
    POSITION_FIELDS,
    RECORD_KEYS,
    RECORD_FIELDS,
    STATE_BLOCK_MS,
)
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import BlockTable, UpsertTable
from logmirror.sources.replay import Replay, batch_by_rows
from logmirror.sources.tables import read_table, stream_table
from logmirror.streaming.runner import (
    RESTART_TEST_BATCHES,
    StreamJob,
    run_with_crash_and_restart,
)


class RecordTable(StreamJob):
    """Store each record's value in ``table`` exactly once by inserting only records that are not already present.

    Duplicates of a record have the same arrival time, so each batch is deduplicated only against the time blocks it
    overlaps.
    """

    def __init__(self, folder: Folder, block_ms: int = STATE_BLOCK_MS):
        super().__init__(folder)
        schema = f"{RECORD_FIELDS}, arrived_at timestamp, body binary"
        self.table = BlockTable(
            folder / "records", schema, period_index("arrived_at", block_ms)
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return drop_tombstones(stream).select(
            *RECORD_KEYS, "arrived_at", col("record_value").alias("body")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        existing_keys = self.table.touched_by(batch).select(RECORD_KEYS)
        self.table.append(
            batch.dropDuplicates(OFFSET_FIRST_KEYS).join(
                no_broadcast(existing_keys), OFFSET_FIRST_KEYS, "left_anti"
            )
        )


def newest_per_key(records: DataFrame) -> DataFrame:
    """Return the record with the highest offset for each key in each partition."""
    return records.groupBy("record_key", *PARTITION_KEYS).agg(
        F.max("src_offset").alias("src_offset"),
        max_by("record_value", "src_offset").alias("record_value"),
    )


class LatestValues(StreamJob):
    """Maintain the latest value per key. Tombstones are retained so an older record cannot restore a deleted key."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = f"{RECORD_FIELDS}, record_key binary, record_value binary"
        self.table = UpsertTable(folder / "values", schema, newest_per_key)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("record_key").isNotNull()).select(
            self.table.schema.names
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def current(self) -> DataFrame:
        return drop_tombstones(self.table.read())


class CurrentPositions(StreamJob):
    """Maintain each consumer group's committed offsets.

    Tombstones are retained so an older commit cannot restore a deleted offset.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = f"group_id string, {POSITION_FIELDS}, commit_id bigint, committed_at timestamp"
        self.table = UpsertTable(folder / "positions", schema, latest_commits)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def current(self) -> DataFrame:
        return self.table.read().filter(col("next_offset").isNotNull())


def mirror_idempotent_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the log into a deduplicated table, replaying one batch during the run, and return the table.

    Unlike a hub, the table can be checked for existing records before each write, so it holds every non-tombstone
    record exactly once, regardless of size.
    """
    job = RecordTable(run_folder(spark, work_dir))
    log_records = read_table(spark, data_dir, "log_records")
    run_with_crash_and_restart(
        job,
        Replay(log_records, batch_by_rows(RESTART_TEST_BATCHES), job.folder / "source"),
    )
    stored = job.table.read()
    return stored.select(
        *RECORD_KEYS,
        "arrived_at",
        byte_length("body").alias("nbytes"),
        md5("body").alias("body_md5"),
    )


def latest_value_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the compacted topics into a table of latest values and return the keys that are not deleted.

    Within a partition, the record with the highest offset is kept for each key, and a tombstone deletes the key. Each
    row contains the latest record's offset, size and MD5.
    """
    compacted_topics = read_table(spark, data_dir, "topic_formats").filter("compacted")
    job = LatestValues(run_folder(spark, work_dir))
    job.drain(
        filter_by_topics(stream_table(spark, data_dir, "log_records"), compacted_topics)
    )
    return job.current().select(
        *PARTITION_KEYS,
        lower_hex("record_key").alias("key_hex"),
        "src_offset",
        byte_length("record_value").alias("nbytes"),
        md5("record_value").alias("value_md5"),
    )


def stream_committed_offsets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the commit log into a table and return the current committed offsets.

    The latest commit is kept for each group and partition, even if its offset is lower. A null offset deletes the
    entry.
    """
    job = CurrentPositions(run_folder(spark, work_dir))
    job.drain(stream_table(spark, data_dir, "offset_commits"))
    return job.current()
