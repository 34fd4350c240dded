"""Test the invariants of streaming jobs whose exact output depends on micro-batch boundaries."""

import base64
import gzip
import json
from collections import Counter

from logmirror.schemas import MAX_PACKET_BYTES
from tests.support import (
    assert_same_rows,
    parametrize_job,
    group_rows_by,
    md5,
    place,
    read_stored_records,
    read_stored_rows,
)


def fits(row):
    return (
        row["record_value"] is not None and len(row["record_value"]) <= MAX_PACKET_BYTES
    )


@parametrize_job("mirror_restart")
def test_restart_delivers_at_least_once_and_replays_about_one_batch(result, data_dir):
    rows = [
        (*place(row), md5(row["record_value"]))
        for row in read_stored_rows(data_dir, "log_records")
        if fits(row)
    ]
    assert_same_rows(
        result.drop_columns("deliveries"),
        [(*row, count) for row, count in Counter(rows).items()],
    )
    assert all(
        row["source_rows"] <= row["deliveries"] <= 2 * row["source_rows"]
        for row in result.to_pylist()
    )
    assert 0.25 < sum(result["deliveries"].to_pylist()) / len(rows) - 1 < 0.4


@parametrize_job("mirror_forced_auto_commit")
def test_auto_commit_loses_exactly_the_interrupted_batch(result, data_dir):
    partitions = group_rows_by(
        read_stored_records(data_dir).values(), "topic", "src_partition"
    )
    (job,) = [
        row
        for row in read_stored_rows(data_dir, "mirror_jobs")
        if row["forced"] and row["settings_name"] == "eager"
    ]
    expected = []
    for partition, records in partitions.items():
        if partition[0] in job["topics"].split(","):
            batch_size = -(-len(records) // 3)
            processed = records[:batch_size] + records[2 * batch_size :]
            n_delivered = sum(map(fits, processed))
            counts = (
                len(records),
                n_delivered,
                len(processed) - n_delivered,
                len(records) - len(processed),
            )
            expected.append(
                (job["job_id"], *partition, *counts, records[-1]["src_offset"] + 1)
            )
    assert_same_rows(result, expected)


@parametrize_job("stream_dedupe_deliveries")
def test_dedup_keeps_one_source_delivery_per_group_and_record(result, data_dir):
    deliveries = read_stored_rows(data_dir, "hub_deliveries")
    assert_same_rows(
        result.select(range(4)), {(row["group_id"], *place(row)) for row in deliveries}
    )
    source_rows = {
        (row["group_id"], *place(row), row["delivery_id"], md5(row["body"]))
        for row in deliveries
    }
    assert {tuple(row.values()) for row in result.to_pylist()} <= source_rows
