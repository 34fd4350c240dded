"""Shared infrastructure for streaming jobs: checkpointing, micro-batch processing and run modes."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logmirror.sinks.folders import Folder
from logmirror.sources.replay import Replay

BatchHook = Callable[[int], None]

RESTART_TEST_BATCHES = 3
"""The minimum batch count that leaves a committed batch before a simulated crash and an unread batch after it."""


def carry_on(batch_id: int) -> None:
    """No-op batch hook."""


class StreamJob(ABC):
    """Base class for jobs that write a stream in micro-batches. Spark commits a batch only after its write returns.

    ``midway`` is a pre-commit hook, called with the batch id after the batch is written. If it raises, the job stops
    without committing. Batch errors are re-raised directly, not wrapped in ``StreamingQueryException``.
    """

    interval_ms = 0
    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder
        self.checkpoint = folder / "checkpoint"
        self._failure: Exception | None = None

    def select(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``, where filters can still be pushed down to the source."""
        return stream

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`select` output. After a crash it is called again with the same batch."""

    def run_batch(self, batch_df: DataFrame, batch_id: int, midway: BatchHook) -> None:
        self.write(batch_df, batch_id)
        midway(batch_id)

    def label(self, batch_id: int) -> str:
        """Return the batch's idempotency key, which is stable across replays and unique across checkpoints."""
        return f"{self.folder.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Run in the background, triggering a batch every ``interval_ms`` until stopped."""
        process_batch = partial(self.run_batch, midway=carry_on)
        return self._start(
            self.select(stream),
            process_batch,
            processingTime=f"{self.interval_ms} milliseconds",
        )

    def wait_for(self, query: StreamingQuery) -> None:
        """Block until one of this job's queries, ``query``, terminates."""
        with self._watching(query):
            query.awaitTermination()

    def drain(self, stream: DataFrame, midway: BatchHook = carry_on) -> None:
        """Resume from the checkpoint, process all currently available data, and return."""
        self.wait_for(
            self._start(
                self.select(stream),
                partial(self.run_batch, midway=midway),
                availableNow=True,
            )
        )

    def play(
        self,
        replay: Replay,
        midway: BatchHook = carry_on,
        last_number: float = math.inf,
    ) -> None:
        """Resume from the checkpoint and process the batches of ``replay`` one at a time, up to ``last_number``."""

        def process_batch(bounds: DataFrame, batch_id: int) -> None:
            self.run_batch(self.select(replay.rows(bounds)), batch_id, midway)
            replay.mark_written(batch_id)
            replay.release_next(last_number)

        replay.release_next(last_number)
        query = self._start(replay.stream, process_batch, processingTime="0 seconds")
        with self._watching(query):
            query.processAllAvailable()

    def _start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        **trigger,
    ) -> StreamingQuery:
        def process_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
            try:
                process_batch(batch_df, batch_id)
            except Exception as error:
                self._failure = error
                raise

        self._failure = None
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint.path)
        return (
            writer.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(process_and_capture_error)
            .start()
        )

    @contextmanager
    def _watching(self, query: StreamingQuery) -> Iterator[None]:
        try:
            yield
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None
        finally:
            query.stop()


class SimulatedCrash(Exception):
    """Raised between a batch's write and its commit to simulate a worst-case crash."""


def crash_in_batch(target_batch_id: int) -> BatchHook:
    """Return a ``midway`` hook that raises :class:`SimulatedCrash` in the given batch."""

    def crash_hook(batch_id: int) -> None:
        if batch_id == target_batch_id:
            raise SimulatedCrash(f"stopped midway through batch {batch_id}, as planned")

    return crash_hook


def run_with_crash_and_restart(job: StreamJob, replay: Replay) -> None:
    """Run a job on ``replay``, crash it before its second batch commits, then restart it and run to completion."""
    try:
        job.play(replay, crash_in_batch(1))
    except SimulatedCrash:
        job.play(replay)
