"""Tests for mirroring a stored log across runs: new files, topic changes, triggers and auditable tables."""

import time

import pyarrow.parquet as pq
import pytest
from logmirror.catalog import table_jobs
from logmirror.cli import main
from logmirror.mirroring.submitted import mirror_configured_jobs
from logmirror.sinks.hubs import TableHub
from logmirror.sources.tables import read_table
from tests.components.test_live import JOB
from tests.support import add_file, at, record, collect_row_counts, write_tables


def get_sent_offsets(mirror):
    return sorted(
        collect_row_counts(mirror.hub.read().select("topic", "src_offset")).elements()
    )


def test_submitted_jobs_share_stream_and_new_job_receives_backlog(
    spark, folder, tmp_path
):
    job = JOB | {"topics": "t", "settings_name": None}
    data_dir = write_tables(
        tmp_path, log_records=[record(0), record(1)], mirror_jobs=[job | {"job_id": 1}]
    )
    mirror_configured_jobs(spark, data_dir, folder.path)
    add_file(data_dir, "mirror_jobs", [job | {"job_id": 2}])
    mirror_configured_jobs(spark, data_dir, folder.path)
    assert collect_row_counts(
        TableHub(folder / "hubs", "hub").read().select("job_name")
    ) == {("job-1",): 2, ("job-2",): 2}
    assert not folder.glob("mirror-*/checkpoint*")


def from_the_end():
    return {"auto.offset.reset": "latest"}


def test_mirror_starting_at_latest_offset_sends_only_new_records(folder, tmp_path):
    command = [
        "mirror",
        "--duration",
        "5s",
        "--topics",
        "t",
        "--hub-name",
        "hub",
        "--group-id",
        "g",
    ]
    command += [
        "--settings",
        f"{__name__}:from_the_end",
        "--data-dir",
        str(tmp_path),
        "--work-dir",
        folder.path,
    ]
    for offsets, expected in [([0, 1], {}), ([2], {(2,): 1})]:
        add_file(tmp_path, "log_records", map(record, offsets))
        assert main(command) == 0
        assert (
            collect_row_counts(
                TableHub(folder / "hubs", "hub").read().select("src_offset")
            )
            == expected
        )
