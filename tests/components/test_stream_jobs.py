"""Tests for streaming monitors and consumers with late data, duplicates and a crash in every micro-batch."""

import gzip
import hashlib
import threading
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from logmirror.schemas import STATE_BLOCK_SHIFT
from logmirror.sources.tables import stream_table
from logmirror.streaming.consumers import (
    ExactlyOnceFeed,
    GzipConsumer,
    consume_gzip_hub,
)
from logmirror.streaming.deadlines import DeadlineMonitor, union_arrivals_and_deliveries
from logmirror.streaming.gaps import GapMonitor
from logmirror.streaming.ingress import IngressMonitor
from logmirror.streaming.runner import SimulatedCrash, StreamJob, crash_in_batch
from logmirror.streaming.throttling import ThrottleMonitor
from logmirror.streaming.throughput import HourlyThroughput
from logmirror.streaming.upserts import CurrentPositions, LatestValues, RecordTable
from tests.support import add_file, at, record, collect_row_counts


def make_stream(folder, table_name, *batches):
    for rows in batches:
        add_file(f"{folder.path}-input", table_name, rows)
    return stream_table(
        folder.spark, f"{folder.path}-input", table_name, files_per_batch=1
    )


def collect_batch_states(job_factory, stream, n_batches, read_state):
    """Return the sorted rows of ``read_state`` after each batch.

    Every batch is written, interrupted by a simulated crash and replayed by a new job instance.
    """
    states = []
    for batch_id in range(n_batches):
        with pytest.raises(SimulatedCrash):
            job_factory().drain(stream, crash_in_batch(batch_id))
        states.append(sorted(collect_row_counts(read_state(job_factory())).elements()))
    job_factory().drain(stream)
    assert (
        sorted(collect_row_counts(read_state(job_factory())).elements()) == states[-1]
    )
    return states


def test_storage_failure_propagates_to_spark_and_caller(folder, tmp_path):
    class FailingJob(StreamJob):
        def write(self, batch_df, batch_id):
            batch_df.write.parquet(str(tmp_path / "not-a-folder" / "table"))

    (tmp_path / "not-a-folder").touch()
    job = FailingJob(folder)
    query = job.start(make_stream(folder, "log_records", [record(0)]))
    with pytest.raises(StreamingQueryException, match="not-a-folder"):
        query.awaitTermination()
    with pytest.raises(Py4JJavaError, match="not-a-folder"):
        job.wait_for(query)


def test_stopping_job_mid_batch_does_not_raise(folder):
    batch_started = threading.Event()

    class SlowJob(StreamJob):
        def write(self, batch_df, batch_id):
            batch_started.set()
            folder.spark._jvm.Thread.sleep(60_000)

    job = SlowJob(folder)
    query = job.start(make_stream(folder, "log_records", [record(0)]))
    assert batch_started.wait(120)
    query.stop()
    job.wait_for(query)
    assert not job.checkpoint.glob("commits/0")


def test_late_rows_split_and_close_gaps(folder):
    stream = make_stream(
        folder,
        "log_records",
        *(map(record, offsets) for offsets in ([10, 15], [12, 7, 15], [11, 17])),
    )
    states = collect_batch_states(
        lambda: GapMonitor(folder),
        stream,
        3,
        lambda job: job.gaps().select("gap_from", "gap_until"),
    )
    assert states == [
        [(11, 15)],
        [(8, 10), (11, 12), (13, 15)],
        [(8, 10), (13, 15), (16, 17)],
    ]


def test_detects_gaps_across_state_blocks_without_false_gaps_at_boundaries(folder):
    block_size = 1 << STATE_BLOCK_SHIFT
    stream = make_stream(
        folder,
        "log_records",
        map(record, [block_size - 1, 5 * block_size]),
        map(record, [block_size, 3 * block_size]),
    )
    GapMonitor(folder).drain(stream)
    gaps = sorted(
        collect_row_counts(GapMonitor(folder).gaps().select("gap_from", "gap_until"))
    )
    assert gaps == [
        (block_size + 1, 3 * block_size),
        (3 * block_size + 1, 5 * block_size),
    ]


@pytest.mark.parametrize(
    ("kind", "table"),
    [
        (RecordTable, "log_records"),
        (HourlyThroughput, "log_records"),
        (GapMonitor, "log_records"),
        (DeadlineMonitor, "log_records"),
        (ExactlyOnceFeed, "hub_deliveries"),
        (ThrottleMonitor, "send_attempts"),
    ],
)
def test_batch_with_late_row_skips_intermediate_state_blocks(folder, kind, table):
    def run_batch(*days):
        attempt = {"group_id": "g", "attempt_no": 0, "n_bytes": 1, "outcome": "busy"}
        timestamps = [
            dict.fromkeys(["arrived_at", "started_at"], at(days=day, hours=1))
            for day in days
        ]
        rows = [
            record(day << STATE_BLOCK_SHIFT, send_id=day, **attempt, **time_fields)
            for day, time_fields in zip(days, timestamps)
        ]
        stream = make_stream(folder, table, rows)
        if kind is DeadlineMonitor:
            stream = union_arrivals_and_deliveries(
                stream, make_stream(folder, "hub_deliveries", []), "g", ["t"]
            )
        kind(folder).drain(stream)
        return set(Path(folder.path).glob("*/block=*/*.parquet"))

    oldest_files = run_batch(0)
    intermediate_files = run_batch(1, 2, 3, 4) - oldest_files
    assert len(intermediate_files) >= 4
    # Intentionally corrupt these files so that the batch fails if it reads any of them.
    for file in intermediate_files:
        file.write_bytes(b"unreadable")
    run_batch(5, 0)


def test_late_attempt_merges_two_throttling_episodes(folder):
    def make_busy_attempt(minute):
        attempt = {
            "group_id": "g",
            "send_id": 1,
            "attempt_no": minute,
            "n_bytes": 1,
            "outcome": "busy",
        }
        return attempt | {"started_at": at(minutes=minute)}

    def read_episodes(job):
        return job.episodes.read().select("first_at", "n_attempts", "n_sends")

    stream = make_stream(
        folder,
        "send_attempts",
        [make_busy_attempt(0), make_busy_attempt(10), make_busy_attempt(30)],
        [make_busy_attempt(5), make_busy_attempt(10)],
    )
    assert collect_batch_states(
        lambda: ThrottleMonitor(folder), stream, 2, read_episodes
    ) == [
        [(at(0), 1, 1), (at(minutes=10), 1, 1), (at(minutes=30), 1, 1)],
        [(at(0), 3, 1), (at(minutes=30), 1, 1)],
    ]


def test_only_on_time_delivery_clears_alert_regardless_of_batch_order(folder):
    def make_delivery(offset, seconds):
        return record(offset, group_id="g", enqueued_at=at(seconds))

    log_stream = make_stream(
        folder, "log_records", [record(0), record(1)], [record(2), record(3), record(0)]
    )
    hub_stream = make_stream(
        folder,
        "hub_deliveries",
        [make_delivery(2, 0), make_delivery(3, -1)],
        [make_delivery(0, 60), make_delivery(1, 61)],
    )
    stream = union_arrivals_and_deliveries(log_stream, hub_stream, "g", ["t"])
    states = collect_batch_states(
        lambda: DeadlineMonitor(folder),
        stream,
        2,
        lambda job: job.alerts().select("src_offset"),
    )
    assert states == [[(0,), (1,)], [(1,), (3,)]]
    assert DeadlineMonitor(folder).alerts(now=at(30)).isEmpty()


def test_throughput_counts_late_and_duplicate_records_once(folder):
    late_record = record(1, b"abc", created_at=at(5), arrived_at=at(days=3))
    stream = make_stream(
        folder,
        "log_records",
        [record(0), record(0)],
        [record(0), late_record, record(64, None)],
    )
    states = collect_batch_states(
        lambda: HourlyThroughput(folder), stream, 2, lambda job: job.hours.read()
    )
    assert states == [[("t", at(0), 1, 1, 0, 0)], [("t", at(0), 3, 4, 1, 1)]]


@pytest.mark.parametrize(("lateness", "n_events"), [(None, 2), ("1 hour", 1)])
def test_ingress_counts_late_delivery_unless_it_exceeds_allowed_lateness(
    folder, lateness, n_events
):
    batches = (
        [record(0, hub_name="hub", enqueued_at=at(hours=hour))] for hour in (0, 5, 5, 0)
    )
    stream = make_stream(folder, "hub_deliveries", *batches)

    def read_usage(job):
        return job.usage().select("minute_start", "n_events")

    assert collect_batch_states(
        lambda: IngressMonitor(folder, lateness), stream, 4, read_usage
    )[-1] == [(at(0), n_events), (at(hours=5), 2)]


def test_feed_emits_record_only_in_first_batch_containing_it(folder):
    first_batch = [record(5, group_id="g", delivery_id=9)]
    second_batch = [
        record(5, group_id="g", delivery_id=1),
        record(5, group_id="h", delivery_id=2),
    ]
    stream = make_stream(folder, "hub_deliveries", first_batch, second_batch)
    states = collect_batch_states(
        lambda: ExactlyOnceFeed(folder),
        stream,
        2,
        lambda job: job.feed.read().select("delivery_id"),
    )
    assert states == [[(9,)], [(2,), (9,)]]


def test_record_table_deduplicates_on_write(folder):
    stream = make_stream(
        folder,
        "log_records",
        [record(1), record(1)],
        [record(1), record(0), record(2, None)],
    )
    states = collect_batch_states(
        lambda: RecordTable(folder),
        stream,
        2,
        lambda job: job.table.read().select("src_offset"),
    )
    assert states == [[(1,)], [(0,), (1,)]]


def test_older_record_does_not_overwrite_tombstone(folder):
    batches = (
        [record(offset, value, record_key=b"")]
        for offset, value in [(1, b""), (3, None), (2, b"old")]
    )
    stream = make_stream(folder, "log_records", *batches)
    states = collect_batch_states(
        lambda: LatestValues(folder),
        stream,
        3,
        lambda job: job.current().select("record_value"),
    )
    assert states == [[(b"",)], [], []]


def test_latest_commit_applies_even_if_it_rewinds_or_deletes_offset(folder):
    commits = [(1, 50), (2, 20), (4, None), (3, 70)]
    batches = (
        [record(0, group_id="g", commit_id=n, committed_at=at(n), next_offset=offset)]
        for n, offset in commits
    )
    stream = make_stream(folder, "offset_commits", *batches)
    states = collect_batch_states(
        lambda: CurrentPositions(folder),
        stream,
        4,
        lambda job: job.current().select("next_offset"),
    )
    assert states == [[(50,)], [(20,)], [], []]


def test_gzip_consumer_preserves_properties_and_quarantines_original_bytes(folder):
    body = gzip.compress(b"content")
    # The second body is intentionally truncated.
    events = [
        record(0, body=payload, hub_name="hub", properties={"a": "1"})
        for payload in (body, body[:-1])
    ]
    stream = make_stream(
        folder, "hub_deliveries", [*events, record(1, body=body, hub_name="other")]
    )

    def read_outputs(job):
        combined_df = job.events.read().unionByName(
            job.quarantine.read(), allowMissingColumns=True
        )
        return combined_df.selectExpr("status", "body", "properties.a")

    assert collect_batch_states(
        lambda: GzipConsumer(folder, "hub"), stream, 1, read_outputs
    ) == [[("corrupt", body[:-1], "1"), ("ok", b"content", "1")]]
    assert GzipConsumer(folder, "hub").quarantine.read().count() == 1


def test_gzip_consumer_handles_gigabytes_of_decompressed_data(spark, tmp_path):
    content = bytes(250_000_000)
    body = gzip.compress(content)
    add_file(
        tmp_path,
        "hub_deliveries",
        [record(n, delivery_id=n, hub_name="hub-gzip", body=body) for n in range(9)],
    )
    consumed_df = consume_gzip_hub(spark, str(tmp_path)).select(
        "status", "plain_bytes", "plain_md5"
    )
    assert collect_row_counts(consumed_df) == {
        ("ok", len(content), hashlib.md5(content).hexdigest()): 9
    }
