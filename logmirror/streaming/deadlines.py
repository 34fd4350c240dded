"""Alert on records that missed their delivery deadline by correlating the log and hub streams."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, sequence

from logmirror.functions.clock import MINUTE_MS, floor_div, period_index, plus_millis
from logmirror.functions.codecs import byte_length
from logmirror.operators.joins import no_broadcast
from logmirror.operators.records import subscribe, drop_tombstones
from logmirror.schemas import (
    OFFSET_FIRST_KEYS,
    RECORD_KEYS,
    RECORD_FIELDS,
    STATE_BLOCK_MS,
)
from logmirror.session import cached
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import BlockTable, drop_withdrawn
from logmirror.sources.tables import stream_table
from logmirror.streaming.runner import StreamJob

WATCHED_TOPICS = ("device.telemetry", "account.profiles")


def union_arrivals_and_deliveries(
    log: DataFrame, deliveries: DataFrame, group_id: str, topics: Sequence[str]
) -> DataFrame:
    """Union log arrivals (``arrived_at``) and a group's hub deliveries (``enqueued_at``) into one stream."""
    arrivals = drop_tombstones(log).select(
        *RECORD_KEYS, "arrived_at", byte_length("record_value").alias("nbytes")
    )
    group_deliveries = deliveries.filter(col("group_id") == group_id).select(
        *RECORD_KEYS, "enqueued_at"
    )
    return subscribe(
        arrivals.unionByName(group_deliveries, allowMissingColumns=True), topics
    )


class DeadlineMonitor(StreamJob):
    """Consumes :func:`union_arrivals_and_deliveries` and tracks records not delivered within ``allowance_ms``.

    A watermarked join would drop late rows and raise false alerts. Here either side may arrive first, with any delay:
    an alert stays open until an on-time delivery is seen, and delivery times are stored for records read later.
    Time is bucketed into periods of ``allowance_ms``. A record's window spans the end of one period and the start of
    the next, so only its first and last delivery per period matter, and a batch reads only the blocks it touches.
    """

    def __init__(
        self,
        folder: Folder,
        allowance_ms: int = MINUTE_MS,
        block_ms: int = STATE_BLOCK_MS,
    ):
        super().__init__(folder)
        self.allowance_ms = allowance_ms
        key_fields = f"{RECORD_FIELDS}, period bigint"
        block = floor_div(col("period") * allowance_ms, block_ms)
        self.delivered = BlockTable(
            folder / "delivered",
            f"{key_fields}, first_at timestamp, last_at timestamp",
            block,
        )
        alert_schema = f"{key_fields}, arrived_at timestamp, deadline timestamp, nbytes bigint, withdrawn boolean"
        self.table = BlockTable(folder / "alerts", alert_schema, block)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "period",
            period_index(coalesce("arrived_at", "enqueued_at"), self.allowance_ms),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            lookup_periods = batch_df.select(
                explode(sequence(col("period") - 1, col("period") + 1)).alias("period")
            )
            new_deliveries = (
                batch_df.filter(isnotnull("enqueued_at"))
                .groupBy(*RECORD_KEYS, "period")
                .agg(
                    F.min("enqueued_at").alias("first_at"),
                    F.max("enqueued_at").alias("last_at"),
                )
            )
            self.delivered.append(new_deliveries)
            new_records = (
                batch_df.filter(isnotnull("arrived_at"))
                .drop("enqueued_at")
                .dropDuplicates(OFFSET_FIRST_KEYS)
                .withColumns(
                    {
                        "deadline": plus_millis("arrived_at", self.allowance_ms),
                        "withdrawn": lit(False),
                    }
                )
            )
            new_alerts = _join_on_time_deliveries(
                new_records, self.delivered.touched_by(lookup_periods), "left_anti"
            )
            resolved_alerts = _join_on_time_deliveries(
                drop_withdrawn(self.table.touched_by(lookup_periods)),
                new_deliveries,
                "left_semi",
            )
            self.table.append(
                new_alerts.unionByName(
                    resolved_alerts.withColumn("withdrawn", lit(True))
                )
            )

    def alerts(self, now: datetime | None = None) -> DataFrame:
        """Return records with no on-time delivery. On a live stream, pass ``now`` to exclude those not yet due."""
        open_alerts = drop_withdrawn(self.table.read()).select(
            *RECORD_KEYS, "arrived_at", "deadline", "nbytes"
        )
        return (
            open_alerts
            if now is None
            else open_alerts.filter(col("deadline") < lit(now))
        )


def _join_on_time_deliveries(
    records: DataFrame, deliveries: DataFrame, how: str
) -> DataFrame:
    key_conditions = [
        col(f"record.{name}") == col(f"delivery.{name}") for name in OFFSET_FIRST_KEYS
    ]
    first_on_time, last_on_time = (
        col(name).between(col("arrived_at"), col("deadline"))
        for name in ("first_at", "last_at")
    )
    return records.alias("record").join(
        no_broadcast(deliveries).alias("delivery"),
        [*key_conditions, first_on_time | last_on_time],
        how,
    )


def stream_delivery_deadline(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    group_id: str = "mirror-core",
    topics: Sequence[str] = WATCHED_TOPICS,
) -> DataFrame:
    """Monitor one group and return the records that it did not mirror within a minute.

    A non-tombstone record is reported unless it has a delivery between its ``arrived_at`` and its ``deadline``. The
    final result does not depend on the order in which the two streams are read.
    """
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("log_records", "hub_deliveries")
    )
    monitor = DeadlineMonitor(run_folder(spark, work_dir))
    monitor.drain(union_arrivals_and_deliveries(*streams, group_id, topics))
    return monitor.alerts()
