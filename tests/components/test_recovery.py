"""Tests for recovery job outputs and rerun behavior."""

import gzip
import random
from pathlib import Path

from logmirror.mirroring.decoding import decode_json_records
from logmirror.recovery.backfill import backfill
from logmirror.recovery.resend import oversize_redrive, repair_missing_deliveries
from logmirror.schemas import MAX_PACKET_BYTES
from logmirror.sinks.hubs import TableHub
from logmirror.sinks.tables import SnapshotTable
from tests.support import (
    assert_packed_greedily,
    at,
    make_df,
    record,
    collect_dicts,
    collect_row_counts,
    write_tables,
)


def offsets(df):
    return sorted(row["src_offset"] for row in collect_dicts(df))


def test_backfill_partitions_by_topic_and_overwrites_on_rerun(spark, folder):
    creation_times = [at(0), at(10), None, at(-99), at(20), at(10)]
    records = [
        record(offset, created_at=timestamp, topic=t)
        for t in "tT"
        for offset, timestamp in enumerate(creation_times)
    ]
    log_df = make_df(spark, "log_records", 2 * records)
    first_run = backfill(log_df, at(10), at(20), folder)
    assert offsets(first_run.hub.read()) == [1, 1, 2, 2, 3, 3]
    assert {path.name for path in Path(folder.path).rglob("by_*")} == {
        "by_topic=t",
        "by_topic=T",
    }
    assert offsets(backfill(log_df, at(20), at(30), folder).hub.read()) == [4, 4, 5, 5]
    all_files_df = (
        spark.read.schema("src_offset bigint")
        .option("recursiveFileLookup", True)
        .parquet(folder.path)
    )
    assert offsets(all_files_df.dropna()) == [4, 4, 5, 5]


def test_oversize_redrive_is_idempotent(spark, folder, tmp_path):
    random_bytes = random.Random(6).randbytes(MAX_PACKET_BYTES + 1)
    values = [
        bytes(MAX_PACKET_BYTES),
        random_bytes,
        *3 * [random_bytes[:100_000] + bytes(MAX_PACKET_BYTES)],
    ]
    data_dir = write_tables(
        tmp_path, log_records=2 * [record(*item) for item in enumerate(values)]
    )
    first_report, second_report = (
        collect_row_counts(oversize_redrive(spark, data_dir, folder.path))
        for _ in range(2)
    )
    hub = TableHub(folder / "hubs", "hub-gzip")
    assert first_report == second_report and len(first_report) == 4
    assert (offsets(hub.read()), hub.table.n_writes()) == ([2, 3, 4], 1)
    assert_packed_greedily(collect_dicts(hub.read()), MAX_PACKET_BYTES)


def test_repair_sends_once_per_group_and_is_idempotent(spark, folder, tmp_path):
    commit = record(0, next_offset=4, committed_at=at())
    data_dir = write_tables(
        tmp_path,
        log_records=[
            record(0),
            record(1),
            record(1),
            record(2, None),
            record(3, bytes(MAX_PACKET_BYTES + 1)),
            record(4),
        ],
        hub_deliveries=[record(0, group_id="g")],
        offset_commits=[
            commit | {"commit_id": commit_id, "group_id": group_id}
            for commit_id, group_id in enumerate("gh")
        ],
    )
    for _ in range(2):
        report = collect_row_counts(
            repair_missing_deliveries(spark, data_dir, folder.path)
        )
        assert report == {("g", "t", 0, 2, 1, 1, 1): 1, ("h", "t", 0, 3, 2, 2, 1): 1}
    sent_df = (
        TableHub(folder / "hubs", "hub-repair").read().select("group_id", "src_offset")
    )
    assert collect_row_counts(sent_df) == {("g", 1): 1, ("h", 0): 1, ("h", 1): 1}


def test_malformed_json_is_quarantined_with_original_bytes(spark, folder, tmp_path):
    # The last value is intentionally malformed.
    values = [b'{"cart":"a","currency":"EUR","lines":[]}', None, b'{"cart":\xff']
    data_dir = write_tables(
        tmp_path, log_records=[record(*item) for item in enumerate(values)]
    )
    decode_json_records(spark, data_dir, folder.path, topic="t")
    assert collect_row_counts(
        SnapshotTable(folder / "quarantine", "record_value binary").read()
    ) == {(values[2],): 1}
