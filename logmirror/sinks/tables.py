"""Parquet tables that commit by adding directories, so a crash never leaves a partial write.

Plain Parquet has no atomic append and no MERGE. These classes provide both to ``foreachBatch`` jobs by writing to a
hidden staging directory and renaming it, so the package needs no table format beyond Spark itself.
"""

import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bool_or, col
from pyspark.sql.types import StructType

from logmirror.session import SizeThresholds
from logmirror.sinks.folders import Folder

RETAINED_VERSIONS = 5
MAX_CHANGE_SETS = 100

# Use small row groups, check sizes frequently, and disable dictionary encoding for payload columns.
PAYLOAD_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 10,
    "parquet.page.size.row.check.max": 100,
    "parquet.enable.dictionary#body": False,
    "parquet.enable.dictionary#record_value": False,
}

Transform = Callable[[DataFrame], DataFrame]


def get_payload_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer tuned for payloads of any size. By default, writers and readers buffer thousands of rows."""
    return df.write.options(**PAYLOAD_OPTIONS)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_dirs(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Recursively read the Parquet files under ``paths``, or return an empty DataFrame if there are no paths."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


class AppendTable:
    """An append-only table with one directory per write. Supports concurrent writers.

    ``once_for`` is an optional idempotency key: only the first write with a given key is committed.

    Attributes:
        kept_writes: if set, how many of its own writes this instance retains. The oldest are deleted first.
    """

    def __init__(self, folder: Folder, schema: str, folder_per: str | None = None):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.folder_per = folder_per
        self.kept_writes: int | None = None
        self._written: deque[Folder] = deque()

    def write(self, df: DataFrame, once_for: str | None = None) -> None:
        part_dir = self._part(once_for)
        if not part_dir.exists():
            with part_dir.drafted() as staging_dir:
                self._save(df, staging_dir)
            self._expire_before(part_dir)

    def read(self, idempotency_key: str | None = None) -> DataFrame:
        """Read all rows, or only those written with ``idempotency_key``."""
        return self._read(
            self.folder if idempotency_key is None else self._part(idempotency_key)
        )

    def was_written(self, once_for: str) -> bool:
        return self._part(once_for).exists()

    def n_writes(self) -> int:
        return len(self.folder.glob("part-*"))

    def _part(self, idempotency_key: str | None) -> Folder:
        return self.folder / f"part-{idempotency_key or uuid.uuid4().hex}"

    def _expire_before(self, latest_part: Folder) -> None:
        if self.kept_writes is not None:
            self._written.append(latest_part)
            while len(self._written) > self.kept_writes:
                self._written.popleft().discard()

    def _read(self, folder: Folder) -> DataFrame:
        return read_parquet_dirs(
            folder.spark, self.schema, [folder.path] if folder.exists() else []
        )

    def _save(self, df: DataFrame, folder: Folder) -> None:
        df = df.select(self.schema.names)
        if self.folder_per:
            # Keep the column in the data files too: partition paths cannot distinguish an empty string from null.
            partition_col = f"by_{self.folder_per}"
            get_payload_writer(
                df.withColumn(partition_col, col(self.folder_per))
            ).partitionBy(partition_col).parquet(folder.path)
        else:
            get_payload_writer(df).parquet(folder.path)


class VersionStore:
    """Sequentially numbered version directories. Supports one writer at a time."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written: list[Folder] = []

    def latest(self) -> Folder | None:
        paths = self.folder.glob("version-*")
        return Folder(self.folder.spark, paths[-1]) if paths else None

    @contextmanager
    def drafted(self) -> Iterator[Folder]:
        """Yield a staging directory, and commit it as the next version if the ``with`` block succeeds."""
        latest = self.latest()
        version_number = int(latest.name.removeprefix("version-")) + 1 if latest else 0
        version_dir = self.folder / f"version-{version_number:012d}"
        with version_dir.drafted() as staging_dir:
            yield staging_dir
            if version_dir.exists():
                raise RuntimeError(f"another writer has changed {self.folder.path}")
        self._written.append(version_dir)

    def prune(self, needed: Sequence[str] = ()) -> None:
        """Delete this writer's old versions unless named in ``needed``. The latest few are kept for active readers."""
        for version_dir in [
            version
            for version in self._written[:-RETAINED_VERSIONS]
            if version.name not in needed
        ]:
            version_dir.discard()
            self._written.remove(version_dir)


class SnapshotTable:
    """A table that is fully overwritten by each write."""

    def __init__(self, folder: Folder, schema: str):
        self.versions = VersionStore(folder)
        self.schema = StructType.fromDDL(schema)

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def write(self, df: DataFrame) -> None:
        with self.versions.drafted() as staging_dir:
            get_payload_writer(df.select(self.schema.names)).parquet(staging_dir.path)
        self.versions.prune()

    def read(self) -> DataFrame:
        latest = self.versions.latest()
        return read_parquet_dirs(
            self.versions.folder.spark, self.schema, [latest.path] if latest else []
        )


class UpsertTable:
    """A keyed table in which ``merge`` reduces all rows written for a key to at most one current row.

    A small table is merged and rewritten on every upsert. A large one stores change sets next to its base and compacts
    them once they reach half its size, so the cost per batch scales with the batch rather than the table. The result
    of ``merge`` must not depend on row order.
    """

    def __init__(self, folder: Folder, schema: str, merge: Transform):
        self.versions = VersionStore(folder)
        self.schema = StructType.fromDDL(schema)
        self.merge = merge

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        """Return the current rows, merging any uncompacted change sets on read."""
        layer_paths = self._layers()
        df = read_parquet_dirs(self.versions.folder.spark, self.schema, layer_paths)
        return self.merge(df).select(self.schema.names) if len(layer_paths) > 1 else df

    def upsert(self, changes: DataFrame, once_for: str | None = None) -> None:
        """Merge ``changes`` into the table, unless the latest upsert used the same idempotency key ``once_for``.

        The key makes replays safe when ``merge`` is not idempotent, for example when it sums counts.
        """
        latest = self.versions.latest()
        marker_name = f"_for-{once_for}"
        if once_for and latest and (latest / marker_name).exists():
            return
        spark = self.versions.folder.spark
        layer_paths = self._layers()
        base_bytes, *change_bytes = [
            Folder(spark, path).size() for path in layer_paths
        ] or [0]
        df = changes.select(self.schema.names)
        layer_name = "changes"
        cheap_to_rewrite = base_bytes <= max(
            SizeThresholds.of(spark).rewrite_bytes, 2 * sum(change_bytes)
        )
        if cheap_to_rewrite or len(change_bytes) >= MAX_CHANGE_SETS:
            df = self.merge(
                df.union(read_parquet_dirs(spark, self.schema, layer_paths))
            )
            layer_name = "base"
        with self.versions.drafted() as staging_dir:
            get_payload_writer(df).parquet((staging_dir / layer_name).path)
            if once_for:
                (staging_dir / marker_name).create()
        self.versions.prune(needed=[path.split("/")[-2] for path in layer_paths])

    def _layers(self) -> list[str]:
        """Return the paths of the latest base and all subsequent change sets."""
        paths = self.versions.folder.glob("version-*/{base,changes}")
        return paths[
            max(
                (i for i, path in enumerate(paths) if path.endswith("/base")), default=0
            ) :
        ]


class BlockTable:
    """Streaming state stored as plain Parquet, partitioned by an integer ``block`` such as a time or offset range.

    A batch lists and reads only the blocks it touches, regardless of history size. Appends are not atomic and may be
    retried after a crash, so duplicate rows must be harmless.
    """

    def __init__(self, folder: Folder, schema: str, block: Column):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._block = block

    def append(self, df: DataFrame, whole_blocks: bool = False) -> None:
        """Append ``df`` without a shuffle, or as one file per block if ``whole_blocks`` (for blocks of bounded size)."""
        output_df = df.select(*self.schema.names, self._block.alias("block"))
        if whole_blocks:
            output_df = output_df.repartition(
                self.folder.spark.sparkContext.defaultParallelism, "block"
            )
        get_payload_writer(output_df).mode("append").partitionBy("block").parquet(
            self.folder.path
        )

    def read(self) -> DataFrame:
        return read_parquet_dirs(
            self.folder.spark,
            self.schema,
            [self.folder.path] if self.folder.exists() else [],
        )

    def touched_by(self, df: DataFrame) -> DataFrame:
        """Read only the stored blocks that the rows of ``df`` map to."""
        blocks = (
            df.select(self._block).distinct().collect() if self.folder.exists() else []
        )
        folders = (self.folder / f"block={block}" for (block,) in blocks)
        return read_parquet_dirs(
            self.folder.spark,
            self.schema,
            [folder.path for folder in folders if folder.exists()],
        )


def drop_withdrawn(df: DataFrame) -> DataFrame:
    """Return the distinct active rows of a :class:`BlockTable`. A row ever marked ``withdrawn`` stays retracted."""
    key_cols = [name for name in df.columns if name != "withdrawn"]
    return (
        df.groupBy(key_cols)
        .agg(bool_or("withdrawn").alias("withdrawn"))
        .filter(~col("withdrawn"))
    )
