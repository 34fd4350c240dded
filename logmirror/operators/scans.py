"""Running sums, minima and maxima (prefix scans) within groups of any size.

A plain window function processes each group in a single task. Here each group is split into contiguous, ordered
slices that are scanned independently. A second scan over one summary row per slice computes each slice's carry-in.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from logmirror.operators.joins import no_broadcast
from logmirror.session import SizeThresholds, materialize

SLICE_COLUMN = "scan_slice"
SLICE_SHIFT = 16

AggregateFunction = Callable[[Column | str], Column]

_COMBINE = {
    F.sum: lambda carry, local: coalesce(carry, lit(0)) + coalesce(local, lit(0)),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class Scan:
    """An aggregate ``fold`` (``F.sum``, ``F.min`` or ``F.max``) of ``value`` from a group's start to ``last_row``."""

    fold: AggregateFunction
    value: Column | str
    last_row: int


def before(agg_func: AggregateFunction, value: Column | str) -> Scan:
    """Define an exclusive scan over the preceding rows. For the first row, a sum is 0 and a min or max is null."""
    return Scan(agg_func, value, Window.currentRow - 1)


def cumulative_scan(agg_func: AggregateFunction, value: Column | str) -> Scan:
    """Define an inclusive scan over the current row and all preceding rows."""
    return Scan(agg_func, value, Window.currentRow)


def whole_group_scan(agg_func: AggregateFunction, value: Column | str) -> Scan:
    """Define an aggregate over each row's entire group."""
    return Scan(agg_func, value, Window.unboundedFollowing)


def groups_fit_in_task(rows: DataFrame, keys: Sequence[Column | str]) -> bool:
    """Return whether every group of ``keys`` is small enough for a single task. Reads only the key columns."""
    max_group_rows = (
        rows.groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .agg(F.max("n_rows"))
        .first()[0]
    )
    return (max_group_rows or 0) <= SizeThresholds.of(rows.sparkSession).task_rows


def slice_by_value(rows: DataFrame, position: Column | str) -> DataFrame:
    """Bucket rows into slices of 65,536 consecutive values of an integer ``position``, such as an offset.

    This needs no extra pass, and bounds the rows per slice as long as positions are unique within a group. It also
    bounds a group's summary rows, to about 15,000 per billion positions spanned.
    """
    # A nullable slice column would get a null filter in only one of the scan's two passes, preventing shuffle reuse.
    return rows.withColumn(
        SLICE_COLUMN, coalesce(shiftright(position, SLICE_SHIFT), lit(0))
    )


def slice_evenly(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into slices of roughly equal size regardless of skew. Each is one sorted Spark partition.

    Range boundaries are sampled, so the result is materialized to keep them the same in every later pass.
    """
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return materialize(ordered.withColumn(SLICE_COLUMN, spark_partition_id()))


def slice_with_skew_check(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], position: Column | str
) -> DataFrame:
    """Slice by a possibly non-unique ``position``, falling back to even slices if any is too large for a task."""
    sliced = slice_by_value(rows, position)
    return (
        sliced
        if groups_fit_in_task(sliced, [*keys, SLICE_COLUMN])
        else slice_evenly(rows, keys, order)
    )


def with_running_aggregates(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **scans: Scan
) -> DataFrame:
    """Add one column per scan to sliced rows. ``keys`` must not be null, and ``order`` must have no ties."""
    slice_keys = [*keys, SLICE_COLUMN]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)

    local, carry, combined = {}, {}, {}
    for name, scan in scans.items():
        if scan.last_row == Window.unboundedFollowing:
            carry[name] = scan.fold(name).over(
                group_window.rowsBetween(Window.unboundedPreceding, scan.last_row)
            )
        else:
            local[name] = scan.fold(scan.value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, scan.last_row)
            )
            carry[f"carried_{name}"] = scan.fold(name).over(
                group_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            combined[name] = _COMBINE[scan.fold](f"carried_{name}", name)

    summaries = sliced.groupBy(slice_keys).agg(
        *(scan.fold(scan.value).alias(name) for name, scan in scans.items())
    )
    carry_ins = summaries.select(
        *slice_keys, *(value.alias(name) for name, value in carry.items())
    )
    return (
        sliced.withColumns(local)
        .join(no_broadcast(carry_ins), slice_keys)
        .withColumns(combined)
        .select(*sliced.columns, *scans)
    )


def with_previous_row(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` columns and ``columns`` (null for the first row)."""
    return with_running_aggregates(
        sliced, keys, order, previous=before(F.max, struct(*order, *columns))
    )


def aggregate_below_offsets(
    rows: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    **agg_funcs: AggregateFunction,
) -> DataFrame:
    """For each distinct ``src_offset`` in ``bounds``, aggregate the named columns over the group's rows below it.

    Bounds and rows are unioned into one scan, so the cost grows with the sum of their sizes rather than the product.
    """
    probes = (
        bounds.select(*keys, "src_offset").distinct().withColumn("is_row", lit(False))
    )
    merged = rows.withColumn("is_row", lit(True)).unionByName(
        probes, allowMissingColumns=True
    )
    scans = {
        f"below_{name}": before(agg_func, name) for name, agg_func in agg_funcs.items()
    }
    scanned = with_running_aggregates(
        slice_by_value(merged, "src_offset"), keys, ["src_offset", "is_row"], **scans
    )
    result_columns = (col(f"below_{name}").alias(name) for name in agg_funcs)
    return scanned.filter(~col("is_row")).select(*keys, "src_offset", *result_columns)
