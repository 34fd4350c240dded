"""Track each hub's per-minute ingress from its stream, to show when it needs more capacity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, window

from logmirror.functions.aggregates import total
from logmirror.functions.codecs import byte_length
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import UpsertTable
from logmirror.sources.tables import stream_table
from logmirror.streaming.runner import StreamJob

# Per-minute limits of one hub capacity unit: 1,000 events or 1 MiB per second, whichever is reached first.
EVENTS_PER_CAPACITY_UNIT = 60 * 1_000
BYTES_PER_CAPACITY_UNIT = 60 << 20

MINUTE_SCHEMA = (
    "hub_name string, minute_start timestamp, n_events bigint, n_bytes bigint"
)


def _get_latest_totals(minutes: DataFrame) -> DataFrame:
    """Return the latest totals per hub and minute. Totals never decrease, so the maximum is the latest."""
    totals = (F.max(name).alias(name) for name in ("n_events", "n_bytes"))
    return minutes.groupBy("hub_name", "minute_start").agg(*totals)


class IngressMonitor(StreamJob):
    """Aggregates all deliveries, including duplicates, into one-minute windows and upserts the windows that change.

    By default Spark keeps every window open, so no delivery is missed. That costs 1,440 state rows per hub per day.
    A ``watermark_delay`` such as ``"2 hours"`` bounds the state, but may drop deliveries that are later than that.
    """

    output_mode = "update"

    def __init__(self, folder: Folder, watermark_delay: str | None = None):
        super().__init__(folder)
        self.lateness = watermark_delay
        self.minutes = UpsertTable(
            folder / "minutes", MINUTE_SCHEMA, _get_latest_totals
        )

    def select(self, stream: DataFrame) -> DataFrame:
        if self.lateness:
            stream = stream.withWatermark("enqueued_at", self.lateness)
        windows = stream.groupBy("hub_name", window("enqueued_at", "1 minute"))
        return windows.agg(
            count("*").alias("n_events"), total(byte_length("body")).alias("n_bytes")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.minutes.upsert(batch_df.withColumn("minute_start", col("window.start")))

    def usage(self) -> DataFrame:
        """Return the per-minute totals and the capacity ``units`` they consumed."""
        units = greatest(
            col("n_events") / EVENTS_PER_CAPACITY_UNIT,
            col("n_bytes") / BYTES_PER_CAPACITY_UNIT,
        )
        return self.minutes.read().withColumn("units", units)


def stream_hub_ingress(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the deliveries and return each hub's capacity usage per minute.

    A hub throttles its producers once ``units`` exceeds its provisioned capacity.
    """
    monitor = IngressMonitor(run_folder(spark, work_dir))
    monitor.drain(stream_table(spark, data_dir, "hub_deliveries"))
    return monitor.usage()
