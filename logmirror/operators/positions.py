"""Consumer group positions and partition start and end offsets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from logmirror.operators.joins import Lookup
from logmirror.schemas import GROUP_PARTITION_KEYS, PARTITION_KEYS


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit for each group and partition, by commit time rather than by offset.

    A null ``next_offset`` in the result means that the position was deleted.
    """
    latest = F.max(struct("committed_at", "commit_id", "next_offset")).alias("latest")
    return (
        commits.groupBy(GROUP_PARTITION_KEYS)
        .agg(latest)
        .select(
            *GROUP_PARTITION_KEYS,
            "latest.next_offset",
            "latest.commit_id",
            "latest.committed_at"
        )
    )


def get_committed_positions(commits: DataFrame) -> DataFrame:
    """Return ``next_offset`` for every group and partition with a committed position."""
    return (
        latest_commits(commits)
        .filter(col("next_offset").isNotNull())
        .select(*GROUP_PARTITION_KEYS, "next_offset")
    )


def get_positions_for_group(commits: DataFrame, group_id: str) -> DataFrame:
    """Return ``next_offset`` for each partition where the group has a committed position."""
    return get_committed_positions(commits.filter(col("group_id") == group_id)).drop(
        "group_id"
    )


def get_partition_bounds(watermarks: DataFrame) -> DataFrame:
    """Return each partition's ``start_offset`` and ``end_offset`` from the latest poll that reported both."""
    return (
        watermarks.dropna(subset=["start_offset", "end_offset"])
        .groupBy(PARTITION_KEYS)
        .agg(
            *(
                max_by(bound, "polled_at").alias(bound)
                for bound in ("start_offset", "end_offset")
            )
        )
    )


def get_polled_end_positions(
    watermarks: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each partition's latest polled end offset as ``next_offset``, ignoring polls after ``as_of`` if given."""
    valid_polls = watermarks.filter(col("end_offset").isNotNull())
    if as_of is not None:
        valid_polls = valid_polls.filter(col("polled_at") <= lit(as_of))
    return valid_polls.groupBy(PARTITION_KEYS).agg(
        max_by("end_offset", "polled_at").alias("next_offset")
    )


def get_stored_end_positions(log: DataFrame) -> DataFrame:
    """Return each partition's highest stored offset plus one as ``next_offset``."""
    return log.groupBy(PARTITION_KEYS).agg(
        (F.max("src_offset") + 1).alias("next_offset")
    )


def offset_at(timestamp: datetime) -> Column:
    """Aggregate a partition to its lowest offset that arrived at or after ``timestamp``, or its end offset if none."""
    candidate_offset = when(col("arrived_at") >= lit(timestamp), col("src_offset"))
    return coalesce(F.min(candidate_offset), F.max("src_offset") + 1)


def is_unread() -> Column:
    """Return a predicate that is true if ``src_offset`` is at or above ``next_offset``, or there is no position."""
    return coalesce(col("src_offset") >= col("next_offset"), lit(True))


def resume_from(log: DataFrame, positions: Lookup) -> DataFrame:
    """Keep rows at or above their partition's ``next_offset``. Partitions without a position are kept in full."""
    return positions.join(log, "left").filter(is_unread()).drop("next_offset")
