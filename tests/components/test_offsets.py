"""Tests for offsets, commits and decoding, with hand-computed expected results."""

from logmirror.audit.commits import find_early_commits
from logmirror.mirroring.decoding import decode_long
from logmirror.mirroring.offsets import committed_offsets, resume_from_committed
from logmirror.monitoring.sends import batch_overruns
from logmirror.sources.tables import read_table
from tests.support import at, record, collect_row_counts, write_tables


def test_commit_waits_for_late_delivery_of_lower_offset(spark, tmp_path):
    sent = [(0, 0, 1), (1, 0, 50), (2, 1, 10), (3, 2, 60), (0, 3, 70)]
    deliveries = [
        record(offset, group_id="g", batch_id=batch, enqueued_at=at(time))
        for offset, batch, time in sent
    ]
    commits = committed_offsets(
        spark, write_tables(tmp_path, hub_deliveries=deliveries)
    )
    expected = [(0, 2, at(50)), (1, 3, at(50)), (2, 4, at(60)), (3, 4, at(70))]
    assert (
        sorted(
            collect_row_counts(commits.select("batch_id", "next_offset", "written_at"))
        )
        == expected
    )


def test_committed_offsets_are_never_flagged_as_early(spark, sample):
    commits = committed_offsets(spark, sample).withColumnsRenamed(
        {"batch_id": "commit_id", "written_at": "committed_at"}
    )
    assert find_early_commits(
        commits, read_table(spark, sample, "hub_deliveries")
    ).isEmpty()


def test_partition_without_commits_is_read_from_earliest_offset(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        log_records=[
            record(4),
            record(5),
            record(7, src_partition=1),
            record(9, topic="other"),
        ],
        offset_commits=[
            record(0, group_id="g", commit_id=1, next_offset=5, committed_at=at())
        ],
    )
    unread = resume_from_committed(spark, data_dir).select(
        "group_id", "topic", "src_partition", "src_offset"
    )
    assert sorted(collect_row_counts(unread)) == [("g", "t", 0, 5), ("g", "t", 1, 7)]


def test_key_and_value_are_decoded_and_flagged_by_their_own_formats(spark, tmp_path):
    encoded_long = (7).to_bytes(8)
    data_dir = write_tables(
        tmp_path,
        log_records=[
            record(0, b"short", record_key=b"short"),
            record(1, encoded_long),
            record(2, encoded_long, record_key=b"name", topic="named"),
            record(3, b"text", record_key=encoded_long, topic="numbered"),
        ],
        topic_formats=[
            {"topic": "t", "key_format": "long", "value_format": "long"},
            {"topic": "named", "key_format": "string", "value_format": "long"},
            {"topic": "numbered", "key_format": "long"},
        ],
    )
    assert sorted(
        collect_row_counts(decode_long(spark, data_dir).drop("topic", "src_partition"))
    ) == [
        (0, None, None, True, True),
        (1, None, 7, False, False),
        (2, None, 7, False, False),
        (3, 7, None, False, False),
    ]


def test_batch_overruns_resolves_group_id_from_consumer_settings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        send_attempts=[
            record(
                0,
                group_id="g",
                batch_id=3,
                attempt_no=0,
                started_at=at(),
                duration_ms=6_000,
            )
        ],
        mirror_jobs=[{"job_id": 1, "batch_duration": "5s", "settings_name": "own"}],
        consumer_settings=[
            {"settings_name": "own", "setting": "group.id", "setting_value": "g"}
        ],
    )
    overruns = batch_overruns(spark, data_dir).select(
        "group_id", "batch_id", "elapsed_ms"
    )
    assert collect_row_counts(overruns) == {("g", 3, 6_000): 1}
