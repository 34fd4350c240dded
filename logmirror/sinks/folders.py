"""Folder utilities for the cluster's shared file system."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from logmirror.session import get_checkpoint_dir

MAX_SEGMENT_LENGTH = 200
MAX_ALLOCATION_ATTEMPTS = 1_000


def to_path_segment(name: str) -> str:
    """Escape ``name`` for use in a path or glob, or hash it if the result is too long. Distinct names stay distinct."""
    escaped = re.sub(
        r"[^A-Za-z0-9._-]",
        lambda match: "".join(f"+{byte:02X}" for byte in match[0].encode()),
        name,
    )
    return (
        escaped
        if len(escaped) <= MAX_SEGMENT_LENGTH
        else f"++{hashlib.sha256(name.encode()).hexdigest()}"
    )


class Folder:
    """A path on any Hadoop-compatible file system. Like streaming checkpoints, it relies on atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the cluster's default file system."""
        return self._files.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match ``pattern``."""
        matches = self._files.globStatus((self / pattern)._hadoop_path)
        return sorted(status.getPath().toString() for status in matches or [])

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not exist yet."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet table here and read it back. Unlike a checkpoint, this allows column pruning."""
        df.write.parquet((self / name).path)
        return self.spark.read.schema(df.schema).parquet((self / name).path)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist yet."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def drafted(self) -> Iterator["Folder"]:
        """Yield a hidden sibling staging folder. On success, rename it to this path unless the path already exists."""
        staging = self._hidden_sibling("draft")
        staging._made_here = True
        try:
            yield staging
            if not self.exists():
                staging.move_to(self)
                staging._made_here, self._made_here = False, True
        finally:
            staging.discard()

    @contextmanager
    def replaced(self) -> Iterator["Folder"]:
        """Like :meth:`drafted`, but replace any existing folder, moving it to a hidden path instead of deleting it."""
        with self.drafted() as staging:
            yield staging
            if self.exists():
                self.move_to(self._hidden_sibling("superseded"))

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a temporary subfolder that is deleted on exit."""
        folder = self / f"scratch-{uuid.uuid4().hex}"
        folder._made_here = True
        try:
            yield folder
        finally:
            folder.discard()

    def _hidden_sibling(self, prefix: str) -> "Folder":
        return Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_{prefix}-{uuid.uuid4().hex}"
        )

    def discard(self) -> None:
        """Delete the folder if this instance created it; otherwise do nothing."""
        if self._made_here:
            self._files.delete(self._hadoop_path, True)
            self._made_here = False


def run_folder(spark: SparkSession, work_dir: str | None = None) -> Folder:
    """Return a job's checkpoint and output folder: ``work_dir``, or a new folder under the checkpoint directory."""
    return Folder(
        spark, work_dir or f"{get_checkpoint_dir(spark)}/logmirror-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Return a context manager for a temporary folder under the checkpoint directory, deleted on exit."""
    return Folder(spark, get_checkpoint_dir(spark)).scratch()


def allocate_ids(counter: Folder, n_ids: int) -> int:
    """Reserve ``n_ids`` consecutive ids, unique across callers and runs, and return the first.

    The next free id is stored as a folder name, so only one concurrent caller's rename succeeds. The others retry.
    """
    for attempts_left in reversed(range(MAX_ALLOCATION_ATTEMPTS)):
        with suppress(*(OSError, Py4JJavaError, IndexError) if attempts_left else ()):
            if not counter.exists():
                with Folder(counter.spark, counter.path).drafted() as staging:
                    (staging / "next-0").create()
            first_id = int(counter.glob("next-*")[-1].rpartition("-")[2])
            (counter / f"next-{first_id}").move_to(
                counter / f"next-{first_id + max(1, n_ids)}"
            )
            return first_id
