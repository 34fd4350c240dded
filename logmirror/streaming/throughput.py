"""Streaming aggregation of throughput per topic and hour of producer time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull

from logmirror.functions.aggregates import total
from logmirror.functions.clock import HOUR_MS, MINUTE_MS, period_start, plus_millis
from logmirror.functions.codecs import byte_length
from logmirror.schemas import PARTITION_FIELDS, RECORD_KEYS
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import UpsertTable
from logmirror.sources.tables import stream_table
from logmirror.streaming.runner import StreamJob
from logmirror.streaming.seen import SeenOffsets

GRACE_MS = 10 * MINUTE_MS
COUNTERS = ("n_records", "n_bytes", "n_tombstones", "n_late")


def _sum_hourly_counts(hours: DataFrame) -> DataFrame:
    return hours.groupBy("topic", "hour_start").agg(
        *(F.sum(name).alias(name) for name in COUNTERS)
    )


class HourlyThroughput(StreamJob):
    """Aggregate deduplicated records into ``hours``. No watermark is used, as producer clocks can be off by days."""

    def __init__(self, folder: Folder, grace_ms: int = GRACE_MS):
        super().__init__(folder)
        self.grace_ms = grace_ms
        schema = ", ".join(
            [
                "topic string, hour_start timestamp",
                *(f"{name} bigint" for name in COUNTERS),
            ]
        )
        self.hours = UpsertTable(folder / "hours", schema, _sum_hourly_counts)
        self.seen = SeenOffsets(folder / "seen", PARTITION_FIELDS)

    def select(self, stream: DataFrame) -> DataFrame:
        hour_start = period_start(coalesce("created_at", "arrived_at"), HOUR_MS)
        return stream.select(
            *RECORD_KEYS,
            hour_start.alias("hour_start"),
            byte_length("record_value").alias("nbytes"),
            (
                col("arrived_at") > plus_millis(hour_start, HOUR_MS + self.grace_ms)
            ).alias("late"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with self.seen.admit(batch) as new_records:
            batch_counts = new_records.groupBy("topic", "hour_start").agg(
                count("*").alias("n_records"),
                total("nbytes").alias("n_bytes"),
                count_if(isnull("nbytes")).alias("n_tombstones"),
                count_if("late").alias("n_late"),
            )
            self.hours.upsert(batch_counts, once_for=self.label(batch_id))


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the log and return record, byte, tombstone and late-arrival counts per topic and hour.

    Each record is counted once, in the hour of its producer time, falling back to its arrival time. A record is late
    if it arrived more than ten minutes after the end of that hour.
    """
    job = HourlyThroughput(run_folder(spark, work_dir))
    job.drain(stream_table(spark, data_dir, "log_records"))
    return job.hours.read()
