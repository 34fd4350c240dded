"""Detect throttling episodes, which indicate that a hub lacks capacity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    sequence,
    when,
)

from logmirror.functions.clock import MINUTE_MS, floor_div, period_index, plus_millis
from logmirror.operators.joins import Lookup, join_lookup
from logmirror.schemas import STATE_BLOCK_MS
from logmirror.session import materialize
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import BlockTable, SnapshotTable
from logmirror.sources.tables import stream_table
from logmirror.streaming.runner import StreamJob

EPISODE_GAP_MS = 5 * MINUTE_MS
ATTEMPT_SCHEMA = "group_id string, period bigint, send_id bigint, attempt_no int, started_at timestamp, n_bytes bigint"
EPISODE_SCHEMA = (
    "group_id string, first_at timestamp, last_at timestamp, n_attempts bigint, n_sends bigint, "
    "refused_bytes bigint, max_attempt_no int"
)


class ThrottleMonitor(StreamJob):
    """Sessionize each group's throttled attempts into ``episodes``, splitting on gaps longer than ``pause_ms``.

    Attempts are bucketed into periods of ``pause_ms``. All attempts in a period belong to the same episode, so
    sessionization runs over periods (288 per day per group by default) instead of individual attempts. A late attempt
    can merge two episodes, so each batch recomputes the episodes that overlap or are adjacent to its periods, reading
    only the blocks that hold their attempts. Other episodes are left unchanged.
    """

    def __init__(
        self,
        folder: Folder,
        pause_ms: int = EPISODE_GAP_MS,
        block_ms: int = STATE_BLOCK_MS,
    ):
        super().__init__(folder)
        self.pause_ms = pause_ms
        block_index = floor_div(col("period") * pause_ms, block_ms)
        self.throttled = BlockTable(folder / "throttled", ATTEMPT_SCHEMA, block_index)
        self.episodes = SnapshotTable(folder / "episodes", EPISODE_SCHEMA)

    def select(self, stream: DataFrame) -> DataFrame:
        throttled = stream.filter(col("outcome") == "busy")
        return throttled.withColumn(
            "period", period_index("started_at", self.pause_ms)
        ).select(self.throttled.schema.names)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        join_keys = ["group_id", "period"]
        self.throttled.append(batch)
        new_periods = materialize(batch.select(join_keys).distinct())
        first_period, last_period = (
            period_index(name, self.pause_ms) for name in ("first_at", "last_at")
        )
        existing = self.episodes.read()
        padded_periods = existing.withColumn(
            "period", explode(sequence(first_period - 1, last_period + 1))
        )
        matched = Lookup(new_periods, join_keys).join(padded_periods, "left_semi")
        affected = materialize(
            matched.select("group_id", "first_at", "last_at").distinct()
        )
        periods = new_periods.union(
            affected.select("group_id", explode(sequence(first_period, last_period)))
        )
        recomputed = self._episodes_of(
            Lookup(periods, join_keys).join(
                self.throttled.touched_by(periods), "left_semi"
            )
        )
        self.episodes.write(
            existing.join(affected, ["group_id", "first_at"], "left_anti").unionByName(
                recomputed
            )
        )

    def _episodes_of(self, attempts: DataFrame) -> DataFrame:
        period_window = Window.partitionBy("group_id").orderBy("period")
        continues_episode = col("earliest") <= plus_millis(
            lag("latest").over(period_window), self.pause_ms
        )
        periods = (
            attempts.groupBy("group_id", "period")
            .agg(
                F.min("started_at").alias("earliest"),
                F.max("started_at").alias("latest"),
            )
            .withColumn(
                "opening", when(~continues_episode.eqNullSafe(True), col("earliest"))
            )
            .select(
                "group_id",
                "period",
                F.max("opening").over(period_window).alias("first_at"),
            )
        )
        return (
            join_lookup(attempts.distinct(), periods, ["group_id", "period"])
            .groupBy("group_id", "first_at")
            .agg(
                F.max("started_at").alias("last_at"),
                count("*").alias("n_attempts"),
                count_distinct("send_id").alias("n_sends"),
                F.sum("n_bytes").alias("refused_bytes"),
                F.max("attempt_no").alias("max_attempt_no"),
            )
        )


def stream_throttle_episodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the send attempts and return each group's throttling episodes.

    An episode ends after five minutes without a throttled attempt. Its duration, ``refused_bytes`` and
    ``max_attempt_no`` indicate the size of the hub's capacity shortfall.
    """
    monitor = ThrottleMonitor(run_folder(spark, work_dir))
    monitor.drain(stream_table(spark, data_dir, "send_attempts"))
    return monitor.episodes.read()
