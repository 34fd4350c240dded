import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest

from logmirror.catalog import table_jobs
from logmirror.session import build_session
from logmirror.sinks.folders import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import make_isolated_session, write_tables

# Lower all size thresholds so that small tables exercise the code paths for large and skewed data.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
    "spark.logmirror.broadcast_bytes": "0",
    "spark.logmirror.task_rows": "3",
    "spark.logmirror.batch_bytes_per_core": "1",
    "spark.logmirror.rewrite_bytes": "0",
    "spark.logmirror.listed_topics": "1",
}
CONCURRENT_JOBS = 3

# On tiny tables, runtime is dominated by compilation and the subprocess Hadoop spawns for each local file it writes.
LOW_OVERHEAD_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with an unusual time zone and tiny Arrow batches to expose any dependence on either."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            **LOW_OVERHEAD_CONF,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    return make_isolated_session(spark, LARGE_DATA_CONF)


@pytest.fixture(params=["spark", "as_if_large"])
def either_scale(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "work"))


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def smallest_sample():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_sample():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        n_files=3,
        **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def job_runs(request):
    """Start a background run for each job and dataset whose ``result`` is needed by a selected test.

    Jobs run concurrently because a single job leaves cores idle. The edge-case dataset (``awkward``) always uses
    ``LARGE_DATA_CONF``.
    """
    jobs, futures = table_jobs(), {}

    def run_job(job, session, data_dir):
        return jobs[job](session, data_dir).toArrow()

    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        cases = (
            test.callspec.params
            for test in request.session.items
            if "result" in test.fixturenames
        )
        for job, dataset in dict.fromkeys(
            (case["job"], case["dataset"]) for case in cases
        ):
            session = request.getfixturevalue(
                "as_if_large" if dataset == "awkward" else "spark"
            )
            with suppress(pytest.skip.Exception):
                futures[job, dataset] = pool.submit(
                    run_job, job, session, request.getfixturevalue(dataset)
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, job, dataset, data_dir):
    """Return the output of ``job`` on ``dataset`` as an Arrow table."""
    return job_runs[job, dataset].result()


@pytest.fixture
def data_dir(request, dataset):
    return request.getfixturevalue(dataset)
