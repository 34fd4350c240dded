"""Replay a stored table as a stream with controlled batch boundaries, without copying its rows.

A file stream can only split batches at file boundaries. This module streams a small table of bounds instead, and each
batch reads its row ranges directly from the source files.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from logmirror.functions.clock import DAY_MS, ceil_div, floor_div, period_index
from logmirror.operators.joins import Lookup, join_lookup
from logmirror.schemas import PARTITION_KEYS
from logmirror.sinks.folders import Folder
from logmirror.sinks.tables import Transform, VersionStore, read_parquet_dirs
from logmirror.sources.tables import get_max_batch_bytes, build_file_filter


class BatchingStrategy(NamedTuple):
    """Defines how rows are assigned to batches.

    ``assign`` adds an integer ``batch_no``, which must be non-decreasing in ``position`` for each file and ``keys``.
    In addition to the table's columns, it may use ``file``, ``file_bytes``, ``file_time`` and ``row_no``.
    """

    assign: Transform
    position: str
    keys: Sequence[str] = ()


def batch_by_day() -> BatchingStrategy:
    """Batch by UTC arrival date, numbering batches by days since the epoch."""
    return BatchingStrategy(
        lambda df: df.withColumn("batch_no", period_index("arrived_at", DAY_MS)),
        "arrived_at",
    )


def batch_by_offsets(
    assign_batches: Callable[..., DataFrame], *args
) -> BatchingStrategy:
    """Batch by per-partition offset ranges, as numbered by ``assign_batches(df, *args)``."""
    return BatchingStrategy(
        lambda df: assign_batches(df, *args), "src_offset", PARTITION_KEYS
    )


def batch_by_rows(n_batches: int) -> BatchingStrategy:
    """Split rows evenly, oldest file first, into ``n_batches`` batches, or more if needed to fit the cluster."""
    return BatchingStrategy(
        partial(_assign_equal_batches, n_batches=n_batches), "row_no"
    )


def _assign_equal_batches(rows: DataFrame, n_batches: int) -> DataFrame:
    global_window = Window.partitionBy(lit(0))
    min_batches = ceil_div(
        F.sum("file_bytes").over(global_window), get_max_batch_bytes(rows.sparkSession)
    )
    file_stats = rows.groupBy("file", "file_bytes", "file_time").count()
    file_stats = file_stats.select(
        "file",
        (
            F.sum("count").over(global_window.orderBy("file_time", "file"))
            - col("count")
        ).alias("rows_before"),
        F.sum("count").over(global_window).alias("n_rows"),
        greatest(
            least(min_batches, count("*").over(global_window)), lit(n_batches)
        ).alias("n_batches"),
    )
    batch_no = floor_div(
        (col("rows_before") + col("row_no")) * col("n_batches"), col("n_rows")
    )
    return join_lookup(rows, file_stats, ["file"]).withColumn("batch_no", batch_no)


class Replay:
    """Streams a Parquet ``table`` with exactly one micro-batch per ``batch_no`` of ``strategy``, in ascending order.

    Each batch's bounds have their own directory, which is released to the stream only after the previous batch is
    written. A new replay on the same ``folder`` resumes where the last one ended and adds batches for any new files.

    Attributes:
        stream: the stream of bounds, one batch at a time. :meth:`rows` resolves them to table rows.
        numbers: the ``batch_no`` of each batch, indexed by batch id.
    """

    def __init__(self, table: DataFrame, strategy: BatchingStrategy, folder: Folder):
        self._columns = table.columns
        self._cut = strategy
        self._written = folder / "written"
        metadata_fields = {
            "file": "file_path",
            "file_bytes": "file_size",
            "file_time": "file_modification_time",
        }
        self._located = table.withColumns(
            {
                name: col(f"_metadata.{field}")
                for name, field in (metadata_fields | {"row_no": "row_index"}).items()
            }
        )
        bound_cols = (col(strategy.position).alias(name) for name in ("low", "high"))
        schema = self._located.select("file", *strategy.keys, *bound_cols).schema

        stored_bounds = read_parquet_dirs(
            folder.spark, schema, folder.glob("version-*")
        )
        with VersionStore(folder).drafted() as staging_dir:
            batches = strategy.assign(
                self._located.filter(~build_file_filter(stored_bounds))
            ).groupBy("batch_no", "file", *strategy.keys)
            bounds = batches.agg(
                F.min(strategy.position).alias("low"),
                F.max(strategy.position).alias("high"),
            )
            bounds.write.partitionBy("batch_no").parquet((staging_dir / "waiting").path)
            (staging_dir / "released").create()

        path_parts = (
            path.rsplit("/", 2) for path in folder.glob("version-*/*/batch_no=*")
        )
        self._batches = sorted(
            (version_path, int(name.partition("=")[2]))
            for version_path, _, name in path_parts
        )
        self.numbers = [batch_no for _, batch_no in self._batches]
        reader = folder.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        self.stream = reader.parquet(f"{folder.path}/version-*/released")

    def rows(self, bounds: DataFrame) -> DataFrame:
        """Return the table rows for one batch of :attr:`stream`, opening only the files that contain them."""
        joined = Lookup(bounds, ["file", *self._cut.keys]).join(
            self._located.filter(build_file_filter(bounds))
        )
        return joined.filter(
            col(self._cut.position).between(col("low"), col("high"))
        ).select(self._columns)

    def mark_written(self, batch_id: int) -> None:
        (self._written / str(batch_id)).create()

    def release_next(self, max_batch_no: float) -> None:
        """Release the first unwritten batch to the stream, unless its ``batch_no`` exceeds ``max_batch_no``."""
        batch_id = len(self._written.glob("*"))
        for version_path, batch_no in self._batches[batch_id : batch_id + 1]:
            version_dir = Folder(self._written.spark, version_path)
            partition_name = f"batch_no={batch_no}"
            if (
                batch_no <= max_batch_no
                and (version_dir / "waiting" / partition_name).exists()
            ):
                (version_dir / "waiting" / partition_name).move_to(
                    version_dir / "released" / partition_name
                )
