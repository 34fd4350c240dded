"""End-to-end CLI tests, from argument parsing to exit code."""

import gzip

import pyarrow.parquet as pq
import pytest

from logmirror.catalog import table_jobs
from logmirror.cli import EXIT_HALTED, EXIT_REFUSED, duration, main
from logmirror.sinks.hubs import TableHub
from tests.support import record, collect_dicts, write_tables

MIRROR_ARGS = [
    "mirror",
    "--duration",
    "5s",
    "--topics",
    "t,u",
    "--hub-name",
    "hub",
    "--group-id",
    "g",
]


def test_duration_accepts_unit_aliases_and_requires_a_unit():
    assert [duration(text) for text in ("1.5s", "2 minutes", "500 millis")] == [
        "1500ms",
        "120000ms",
        "500ms",
    ]
    assert (
        main([*MIRROR_ARGS, "--duration", "5", "--data-dir", "unread"]) == EXIT_REFUSED
    )


@pytest.mark.parametrize(
    ("more", "message"),
    [([], "connection string"), (["--hub-conn", "x"], "no_zookeeper")],
)
def test_rejects_invalid_live_job(capsys, more, message):
    assert main(MIRROR_ARGS + more) == EXIT_REFUSED
    assert message in capsys.readouterr().err


def test_stored_log_mirror_halts_on_oversize_event_and_resumes_with_compression(
    folder, tmp_path, capsys
):
    data_dir = write_tables(tmp_path, log_records=[record(7, bytes(500))])
    command = [
        *MIRROR_ARGS,
        "--data-dir",
        data_dir,
        "--work-dir",
        folder.path,
        "--max-bytes",
        "100",
    ]
    assert main(command) == EXIT_HALTED
    assert "t/0/7 is too big" in capsys.readouterr().err
    assert main([*command, "--compression", "gzip"]) == 0
    assert [
        gzip.decompress(row["body"])
        for row in collect_dicts(TableHub(folder / "hubs", "hub").read())
    ] == [bytes(500)]


def test_run_writes_job_result_as_parquet(folder, tmp_path):
    data_dir = write_tables(tmp_path, log_records=[record(7), record(9)])
    assert (
        main(["run", "offset_ranges", "--data-dir", data_dir, "--output", folder.path])
        == 0
    )
    (row,) = pq.read_table(folder.path).to_pylist()
    assert (row["from_offset"], row["until_offset"], row["n_records"]) == (7, 10, 2)


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == table_jobs().keys()
