"""Run all submitted jobs over a single shared read of a stored log."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from logmirror.functions.codecs import byte_length
from logmirror.functions.compression import gunzip_digest
from logmirror.plans.submissions import Submission, job_name, validate_submissions
from logmirror.schemas import RECORD_KEYS
from logmirror.sinks.folders import run_folder
from logmirror.sinks.hubs import HUB_SCHEMA, QUARANTINE_SCHEMA
from logmirror.sinks.tables import read_parquet_dirs
from logmirror.sources.tables import read_tables
from logmirror.streaming.mirror import Mirror
from logmirror.streaming.stored_log import StoredLogReader


def _validation_results(submissions: list[Submission]) -> pa.Table:
    return pa.table(
        {
            "job_name": pa.array(
                [job_name(job.job_id) for job in submissions], pa.string()
            ),
            "job_id": pa.array([job.job_id for job in submissions], pa.int64()),
            "status": pa.array(
                [job.refusal or "ran" for job in submissions], pa.string()
            ),
            "effective_group": pa.array(
                [job.effective_group for job in submissions], pa.string()
            ),
        }
    )


def _count_handled_events(spark: SparkSession, mirrors: list[Mirror]) -> DataFrame:
    """Count each job's distinct delivered or quarantined records with non-null values and sum their uncompressed bytes."""
    hub_paths = {
        mirror.hub.table.folder.path
        for mirror in mirrors
        if mirror.hub.table.folder.exists()
    }
    quarantine_paths = [
        mirror.quarantine.folder.path
        for mirror in mirrors
        if mirror.quarantine.folder.exists()
    ]
    is_compressed = col("job_name").isin(
        [mirror.plan.name for mirror in mirrors if mirror.plan.rules.compression]
    )
    sent = read_parquet_dirs(spark, HUB_SCHEMA, sorted(hub_paths))
    uncompressed = sent.filter(~is_compressed).select(
        "job_name", *RECORD_KEYS, "nbytes"
    )
    decompressed = sent.filter(is_compressed).select(
        "job_name", *RECORD_KEYS, gunzip_digest("body")["nbytes"]
    )
    quarantined = read_parquet_dirs(spark, QUARANTINE_SCHEMA, quarantine_paths)
    return (
        uncompressed.union(decompressed)
        .union(
            quarantined.select("job_name", *RECORD_KEYS, byte_length("record_value"))
        )
        .distinct()
        .groupBy("job_name")
        .agg(count("nbytes").alias("n_events"), F.sum("nbytes").alias("plain_bytes"))
    )


def mirror_configured_jobs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reject invalid submitted jobs, run the valid ones against their hubs, and return one summary row per job.

    ``status`` is 'ran' or the job's first validation error, and ``effective_group`` is its group ID after config
    overrides. ``n_events`` and ``plain_bytes`` are the count and uncompressed size of its distinct delivered or
    quarantined records with non-null values. Offsets are tracked per job, even when jobs share a group ID.
    """
    submissions = validate_submissions(
        *read_tables(spark, data_dir, "mirror_jobs", "consumer_settings")
    )
    folder = run_folder(spark, work_dir)
    mirrors = [Mirror(job.plan, folder) for job in submissions if job.plan]
    if mirrors:
        StoredLogReader(mirrors, folder / "reader", data_dir).catch_up()
    job_statuses = spark.createDataFrame(_validation_results(submissions))
    return (
        job_statuses.join(_count_handled_events(spark, mirrors), "job_name", "left")
        .drop("job_name")
        .fillna(0)
    )
