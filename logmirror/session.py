"""Spark session setup, size thresholds, and helpers for checkpointing, caching and running concurrent actions."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, Self, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 16

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A stream may run for months, so let Spark clean up checkpoint files that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column slows down the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class SizeThresholds(NamedTuple):
    """Thresholds above which jobs switch to their large-data plans. Each is configured as ``spark.logmirror.NAME``.

    Attributes:
        broadcast_bytes: maximum size of a broadcast.
        task_rows: maximum number of rows from one group that a single task processes.
        batch_bytes_per_core: bytes of a stored table that a micro-batch reads per cluster core.
        rewrite_bytes: maximum size at which a keyed table is fully rewritten on every change.
        listed_topics: maximum number of topic names to inline in a filter.
    """

    broadcast_bytes: int = 64 << 20
    task_rows: int = 1 << 20
    batch_bytes_per_core: int = 256 << 20
    rewrite_bytes: int = 32 << 20
    listed_topics: int = 10_000

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        defaults = cls._field_defaults.items()
        return cls(
            *(
                int(spark.conf.get(f"spark.logmirror.{name}", str(default)))
                for name, default in defaults
            )
        )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Settings not specified here come from ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.config(map=SESSION_DEFAULTS | dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without one; it gets a temporary folder, which is deleted when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="logmirror-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage. The result and its partitioning survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. If one fails, the others finish before its error is raised."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
