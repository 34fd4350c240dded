"""Assign packet ids to a batch of events without sorting the event bodies.

Packet spans are computed from event sizes alone and joined back to the events. If the spans are small enough to
broadcast, the bodies are not shuffled. Otherwise they are shuffled once, in blocks of bounded size.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    struct,
)

from logmirror.operators.joins import measure_size_bytes
from logmirror.operators.packing import compute_packet_spans
from logmirror.schemas import GROUP_PARTITION_KEYS
from logmirror.session import SizeThresholds, cached

ROW_TAG = "row_tag"
ORDER_COLUMNS = ("src_offset", ROW_TAG)

# Events join to spans on a block of 4,096 offsets and, when duplicates cause skew, also on a lane of 16,384 input rows.
BLOCK_SHIFT = 12
LANE_SHIFT = 14
SKEWED_WORD_ROWS = 1_024

# Upper bound on the in-memory size of a span, excluding its group id and topic.
SPAN_BYTES = 160


class BatchStats(NamedTuple):
    """Batch statistics that :func:`in_packets` uses to choose an execution strategy.

    Attributes:
        n_events: total number of events.
        most_events, most_bytes: maximum event count and byte total of any partition.
        densest_rows: maximum row count in a 64-offset range. More than 64 indicates duplicate records.
        longest_name: maximum combined length of a group id and topic, in bytes.
    """

    n_events: int
    most_events: int
    most_bytes: int
    densest_rows: int
    longest_name: int


def tag_rows(records: DataFrame) -> DataFrame:
    """Add a unique row id so that every duplicate is sent. Apply before any shuffle to keep ids stable on retry."""
    return records.withColumn(ROW_TAG, monotonically_increasing_id())


@contextmanager
def in_packets(
    events: DataFrame, sizes: DataFrame, shape: BatchStats, max_bytes: int
) -> Iterator[DataFrame]:
    """Yield ``events`` with a ``packet_id`` computed from ``sizes``, starting at 0 in each group and partition."""
    if shape.most_bytes <= max_bytes:
        # Fast path, typical when the mirror is not lagging: each partition's events fit in a single packet.
        yield events.withColumn("packet_id", lit(0).cast("bigint"))
        return

    thresholds = SizeThresholds.of(events.sparkSession)
    buckets = {"block": shiftright("src_offset", BLOCK_SHIFT)}
    if shape.densest_rows > SKEWED_WORD_ROWS:
        buckets["lane"] = shiftright(ROW_TAG, LANE_SHIFT)
    events = events.withColumns(buckets)
    join_keys = [*buckets, *GROUP_PARTITION_KEYS]
    short_groups = shape.most_events <= thresholds.task_rows
    spans = compute_packet_spans(
        sizes.withColumns(buckets),
        GROUP_PARTITION_KEYS,
        [max_bytes],
        ORDER_COLUMNS,
        short_groups,
        within=list(buckets),
    )
    spans = spans.select(*join_keys, "packet_id", "first", "last")

    # Spans never outnumber events, so a small batch's spans can be broadcast without measuring them.
    if shape.n_events * (SPAN_BYTES + shape.longest_name) <= thresholds.broadcast_bytes:
        yield _join_spans(events, broadcast(spans), join_keys)
        return
    with cached(spans):
        strategy = (
            "broadcast"
            if measure_size_bytes(spans) <= thresholds.broadcast_bytes
            else "shuffle_hash"
        )
        yield _join_spans(events, spans.hint(strategy), join_keys)


def _join_spans(events: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_conditions = [col(f"event.{name}") == col(f"span.{name}") for name in keys]
    in_span = struct(*ORDER_COLUMNS).between(col("first"), col("last"))
    packet_id = coalesce(
        "packet_id", raise_error("the batch changed while it was being packed")
    )
    joined = events.alias("event").join(
        spans.alias("span"), [*key_conditions, in_span], "left"
    )
    return joined.select("event.*", packet_id.alias("packet_id"))
