"""Backpressure: model how a per-partition limit on records per micro-batch affects traffic bursts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_millis

from logmirror.functions.clock import floor_div, period_index
from logmirror.operators.scans import (
    SLICE_COLUMN,
    before,
    with_running_aggregates,
    slice_by_value,
    cumulative_scan,
)
from logmirror.schemas import BATCH_MS, PARTITION_KEYS, RECORD_KEYS
from logmirror.sources.tables import read_table

RECORDS_PER_BATCH = 10
MAX_WAIT_BATCHES = 12


def _with_rank_and_ready_batch(log: DataFrame, batch_ms: int) -> DataFrame:
    """Add each record's ``rank`` in its partition and ``ready``, the batch by which it and all lower offsets arrived."""
    records = log.select(
        *RECORD_KEYS, period_index("arrived_at", batch_ms).alias("arrival")
    ).distinct()
    sliced = slice_by_value(records, "src_offset")
    return with_running_aggregates(
        sliced,
        PARTITION_KEYS,
        ["src_offset"],
        rank=before(F.sum, lit(1)),
        ready=cumulative_scan(F.max, "arrival"),
    )


def schedule_records(
    log: DataFrame, limit: int = RECORDS_PER_BATCH, batch_ms: int = BATCH_MS
) -> DataFrame:
    """Assign records to batches in offset order, with at most ``limit`` records per partition in each batch.

    The slots of batch b start at b * limit. A record gets the slot after its predecessor's or the first slot of its
    ready batch, whichever is later. This recurrence reduces to the record's rank plus a running maximum, which avoids
    simulating the queue sequentially.
    """
    slot_shift = cumulative_scan(F.max, col("ready") * limit - col("rank"))
    scheduled = with_running_aggregates(
        _with_rank_and_ready_batch(log, batch_ms),
        PARTITION_KEYS,
        ["src_offset"],
        head_start=slot_shift,
    )
    batch_index = floor_div(col("rank") + col("head_start"), limit)
    return scheduled.select(
        *RECORD_KEYS,
        timestamp_millis(batch_index * batch_ms).alias("batch_start"),
        (batch_index - col("ready")).alias("waited_batches"),
    )


def find_min_rate_limits(
    log: DataFrame, max_wait_batches: int = MAX_WAIT_BATCHES, batch_ms: int = BATCH_MS
) -> DataFrame:
    """Find each partition's minimum rate limit such that no record waits more than ``max_wait_batches`` batches.

    A limit is sufficient if the records in every range of batches can be processed within that range plus the allowed
    wait. This bounds the slope between two points on the cumulative count, and the steepest slope lies between convex
    hull vertices. Each time slice of a partition is therefore solved independently and emits only its hull vertices,
    which a second pass uses to check ranges that span slices.
    """
    batch_stats = (
        _with_rank_and_ready_batch(log, batch_ms)
        .groupBy(*PARTITION_KEYS, "ready")
        .agg(
            F.min("rank").alias("n_before"),
            (F.max("rank") + 1).alias("n_records"),
            count("*").alias("peak_ready"),
        )
        .withColumn("min_limit", lit(1).cast("bigint"))
    )

    def find_min_limit(points: pa.Table) -> pa.Table:
        return _bisect_min_limit(points, max_wait_batches)

    sliced = slice_by_value(batch_stats, "ready")
    schema = sliced.schema.toNullable()
    hull_vertices = sliced.groupBy(*PARTITION_KEYS, SLICE_COLUMN).applyInArrow(
        find_min_limit, schema
    )
    partition_limits = hull_vertices.groupBy(PARTITION_KEYS).applyInArrow(
        find_min_limit, schema
    )
    agg_exprs = (
        F.max(name).alias(name) for name in ("n_records", "peak_ready", "min_limit")
    )
    return partition_limits.groupBy(PARTITION_KEYS).agg(*agg_exprs)


def _bisect_min_limit(points: pa.Table, max_wait_batches: int) -> pa.Table:
    """Binary search for the minimum limit over all ranges of ``points``. Return their hull vertices with that limit."""
    points = points.sort_by("ready")
    ready, n_before, n_records = (
        points[name].to_numpy() for name in ("ready", "n_before", "n_records")
    )
    elapsed = ready - ready[0]
    peak = points["peak_ready"].to_numpy().max()
    low = points["min_limit"].to_numpy().max()
    high = peak
    while low < high:
        limit = (low + high) // 2
        backlog = (
            n_records
            - limit * elapsed
            - np.minimum.accumulate(n_before - limit * elapsed)
        )
        low, high = (
            (low, limit)
            if backlog.max() <= limit * (max_wait_batches + 1)
            else (limit + 1, high)
        )
    vertices = points.take(
        sorted({*_upper_hull(elapsed, n_records), *_upper_hull(elapsed, -n_before)})
    )
    result_cols = {
        "peak_ready": np.full(len(vertices), peak),
        "min_limit": np.full(len(vertices), low),
    }
    return pa.table(dict(zip(vertices.column_names, vertices.columns)) | result_cols)


def _upper_hull(xs: np.ndarray, ys: np.ndarray) -> list[int]:
    """Return the vertex indices of the upper convex hull. Points must be sorted by ascending ``xs``."""
    x, y, hull = xs.tolist(), ys.tolist(), []

    def is_clockwise_turn(left: int, middle: int, right: int) -> bool:
        return (y[middle] - y[left]) * (x[right] - x[left]) > (y[right] - y[left]) * (
            x[middle] - x[left]
        )

    for i in range(len(x)):
        while len(hull) > 1 and not is_clockwise_turn(hull[-2], hull[-1], i):
            hull.pop()
        hull.append(i)
    return hull


def rate_limited_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every record to a five-second batch under a limit of ten records per partition.

    Records over the limit carry over to the next batch. For each record, ``batch_start`` is the start of its assigned
    batch, and ``waited_batches`` is the number of batches since it first became available to read.
    """
    return schedule_records(read_table(spark, data_dir, "log_records"))


def smallest_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each partition's minimum rate limit that drains every burst within a minute.

    ``min_limit`` is that limit in records per five-second batch. ``peak_ready`` is the largest batch size with no rate
    limit applied.
    """
    return find_min_rate_limits(read_table(spark, data_dir, "log_records"))
