"""Hub consumers for the two steps that a mirror leaves to downstream jobs: decompression and deduplication."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, md5, octet_length, when

from logmirror.functions.compression import gunzip_digest, gunzip_rows, has_gzip_magic
from logmirror.schemas import GROUP_RECORD_KEYS, PARTITION_FIELDS, TABLES
from logmirror.session import run_concurrently
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import AppendTable
from logmirror.sources.replay import Replay, batch_by_rows
from logmirror.sources.tables import read_table, stream_table
from logmirror.streaming.runner import (
    RESTART_TEST_BATCHES,
    StreamJob,
    run_with_crash_and_restart,
)
from logmirror.streaming.seen import SeenOffsets


class GzipConsumer(StreamJob):
    """Decompresses a hub's events into ``events``. Invalid events are written unchanged to ``quarantine``.

    Payloads over 4 MiB are split into several rows, numbered by ``chunk_no``, so a large payload cannot fail the job.
    """

    def __init__(self, folder: Folder, hub_name: str):
        super().__init__(folder)
        self.hub_name = hub_name
        schema = f"{TABLES['hub_deliveries']}, status string"
        self.events = AppendTable(
            folder / "events",
            f"{schema}, chunk_no int, plain_bytes bigint, plain_md5 string",
        )
        self.quarantine = AppendTable(folder / "quarantine", schema)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("hub_name") == self.hub_name)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        fields = {
            "body": "bytes",
            "chunk_no": "number",
            "plain_bytes": "of.nbytes",
            "plain_md5": "of.md5",
        }
        valid_df = gunzip_rows(batch_df).withColumns(
            {name: col(f"chunk.{field}") for name, field in fields.items()}
        )
        error_status = (
            when(isnull("body") | (octet_length("body") == 0), "no_body")
            .when(~has_gzip_magic("body"), "not_gzip")
            .otherwise("corrupt")
        )
        invalid_df = batch_df.filter(isnull(gunzip_digest("body"))).withColumn(
            "status", error_status
        )
        writes = (
            (self.events, valid_df.withColumn("status", lit("ok"))),
            (self.quarantine, invalid_df),
        )
        run_concurrently(
            batch_df.sparkSession,
            [partial(table.write, df, self.label(batch_id)) for table, df in writes],
        )


class ExactlyOnceFeed(StreamJob):
    """Appends each record to ``feed`` once per group, regardless of late or duplicate deliveries.

    No watermark is set, because it would let late duplicates through.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.feed = AppendTable(folder / "feed", TABLES["hub_deliveries"])
        self.seen = SeenOffsets(folder / "seen", f"group_id string, {PARTITION_FIELDS}")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.seen.admit(batch_df) as first_deliveries:
            self.feed.write(first_deliveries, once_for=self.label(batch_id))


def consume_gzip_hub(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    hub_name: str = "hub-gzip",
) -> DataFrame:
    """Consume a gzip-compressed hub and return the status of each delivery.

    ``status`` is 'ok', with the decompressed size and MD5, or one of 'no_body', 'not_gzip' and 'corrupt'. Invalid
    bodies are quarantined and never fail the job.
    """
    consumer = GzipConsumer(run_folder(spark, work_dir), hub_name)
    consumer.drain(stream_table(spark, data_dir, "hub_deliveries"))
    events = consumer.events.read().filter(col("chunk_no") == 0)
    consumed = events.unionByName(consumer.quarantine.read(), allowMissingColumns=True)
    key_property = col("properties")["key"].alias("key_property")
    return consumed.select(
        "delivery_id", "status", "plain_bytes", "plain_md5", key_property
    )


def stream_dedupe_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the deliveries across a simulated crash and restart, and return the exactly-once feed.

    The feed has one row per group and record, emitted by the first batch that contains it. ``delivery_id`` identifies
    the delivery that was kept.
    """
    job = ExactlyOnceFeed(run_folder(spark, work_dir))
    deliveries = read_table(spark, data_dir, "hub_deliveries")
    run_with_crash_and_restart(
        job,
        Replay(deliveries, batch_by_rows(RESTART_TEST_BATCHES), job.folder / "source"),
    )
    return job.feed.read().select(
        *GROUP_RECORD_KEYS, "delivery_id", md5("body").alias("body_md5")
    )
