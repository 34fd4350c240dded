"""Fault-injection scenarios that check a mirror's delivery guarantees on a given log when a batch fails."""

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, lit, md5

from logmirror.audit.mirrors import audit_mirror
from logmirror.errors import UndeliverableRecord
from logmirror.operators.backlog import split_at_instants, split_backlog
from logmirror.operators.events import SET_ASIDE
from logmirror.operators.joins import no_broadcast
from logmirror.operators.outcomes import OUTCOME_COLUMNS, count_outcomes
from logmirror.operators.records import get_offset_ranges, subscribe
from logmirror.plans.jobs import ALL_TOPICS, MirrorJob, plan_job
from logmirror.plans.submissions import Submission, validate_submissions
from logmirror.schemas import (
    OFFSET_FIRST_KEYS,
    PARTITION_KEYS,
    PARTITION_FIELDS,
    RECORD_KEYS,
)
from logmirror.session import materialize
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import create_empty_df
from logmirror.sources.replay import (
    Replay,
    batch_by_day,
    batch_by_offsets,
    batch_by_rows,
)
from logmirror.sources.tables import read_table, read_tables
from logmirror.streaming.mirror import Mirror
from logmirror.streaming.runner import (
    RESTART_TEST_BATCHES,
    SimulatedCrash,
    run_with_crash_and_restart,
    crash_in_batch,
)

AUDIT_CUTOFFS = (datetime(2025, 3, 5, tzinfo=UTC), datetime(2025, 3, 8, tzinfo=UTC))
LOSS_SCHEMA = (
    f"job_id bigint, {PARTITION_FIELDS}, n_records bigint, n_delivered bigint, n_set_aside bigint, "
    "n_lost bigint, next_offset bigint"
)


def mirror_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Crash a mirror between writing and committing its second batch, restart it, and count deliveries per record.

    Delivery is at-least-once: records in the interrupted batch are delivered twice, and those in committed batches once.
    """
    folder = run_folder(spark, work_dir)
    mirror = Mirror(
        plan_job(MirrorJob(ALL_TOPICS, "hub-main", "mirror-restart", policy=SET_ASIDE)),
        folder,
    )
    log = read_table(spark, data_dir, "log_records")
    run_with_crash_and_restart(
        mirror, Replay(log, batch_by_rows(RESTART_TEST_BATCHES), folder / "source")
    )

    sent = (
        mirror.hub.read()
        .select(*RECORD_KEYS, md5("body").alias("md5"))
        .groupBy(OFFSET_FIRST_KEYS)
    )
    received = sent.agg(F.min("md5").alias("body_md5"), count("*").alias("deliveries"))
    log_counts = log.groupBy(OFFSET_FIRST_KEYS).agg(count("*").alias("source_rows"))
    return received.join(no_broadcast(log_counts), OFFSET_FIRST_KEYS).select(
        *RECORD_KEYS, "body_md5", "source_rows", "deliveries"
    )


def mirror_self_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Crash a mirror before its second commit and restart it, auditing its tables after the crash and after recovery.

    Returns one row per ``phase`` ('stopped' or 'finished') and partition. The final audit reports the interrupted batch
    as duplicates; no records are lost, committed early or delivered out of order.
    """
    folder = run_folder(spark, work_dir)
    log = read_table(spark, data_dir, "log_records")
    job = MirrorJob(
        ALL_TOPICS, "hub-main", "mirror-audited", policy=SET_ASIDE, drop_repeats=True
    )
    mirror = Mirror(plan_job(job), folder)
    batches = Replay(
        log, batch_by_offsets(split_at_instants, AUDIT_CUTOFFS), folder / "source"
    )

    def audit(phase: str) -> DataFrame:
        tables = mirror.hub.read(), mirror.quarantine.read(), mirror.commits.read()
        return audit_mirror(log, *tables).select(lit(phase).alias("phase"), "*")

    with suppress(SimulatedCrash):
        mirror.play(
            batches,
            crash_in_batch(batches.numbers.index(1) if 1 in batches.numbers else -1),
            last_number=1,
        )
    crash_audit = materialize(audit("stopped"))
    mirror.play(batches)
    return crash_audit.union(audit("finished"))


def mirror_oversize_halt(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the log in daily batches under the default policy, and report where an oversized event fails the job.

    The failed batch commits no offsets and fails again on restart, so all records from that day onward are blocked.
    """
    folder = run_folder(spark, work_dir)
    log = read_table(spark, data_dir, "log_records")
    mirror = Mirror(
        plan_job(MirrorJob(ALL_TOPICS, "hub-main", "mirror-strict", drop_repeats=True)),
        folder,
    )
    daily_batches = Replay(log, batch_by_day(), folder / "source")
    failed_day = (
        daily_batches.numbers[mirror.commits.n_writes()]
        if _halts_after_restart(mirror, daily_batches)
        else None
    )

    committed = (
        mirror.commits.read()
        .groupBy(PARTITION_KEYS)
        .agg(F.sum("n_records").alias("n_committed"))
    )
    return (
        get_offset_ranges(log)
        .join(committed, PARTITION_KEYS, "left")
        .fillna(0, "n_committed")
        .join(mirror.positions(), PARTITION_KEYS, "left")
        .select(
            *PARTITION_KEYS,
            date_from_unix_date(lit(failed_day).cast("int")).alias("failed_day"),
            "next_offset",
            "n_committed",
            (col("n_records") - col("n_committed")).alias("n_blocked"),
        )
    )


def _halts_after_restart(mirror: Mirror, replay: Replay) -> bool:
    """Replay all batches with one supervisor-style restart. Return True if an undeliverable record fails both attempts."""
    for _ in range(2):
        with suppress(UndeliverableRecord):
            mirror.play(replay)
            return False
    return True


def mirror_forced_auto_commit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure the data loss from a single crash for each submitted job with forced auto-commit.

    Each job reads its topics in three batches and crashes after committing the second but before writing it. On restart
    it resumes from the last committed offset, so that batch is lost with no indication in the commit log.
    """
    folder = run_folder(spark, work_dir)
    log, jobs, settings = read_tables(
        spark, data_dir, "log_records", "mirror_jobs", "consumer_settings"
    )
    auto_commit_jobs = [
        job
        for job in validate_submissions(jobs, settings)
        if job.plan and job.plan.commits_first
    ]
    loss_reports = (_crash_after_commit(job, log, folder) for job in auto_commit_jobs)
    return reduce(
        DataFrame.unionByName, loss_reports, create_empty_df(spark, LOSS_SCHEMA)
    )


def _crash_after_commit(job: Submission, log: DataFrame, folder: Folder) -> DataFrame:
    records = subscribe(log, job.plan.job.topics)
    mirror = Mirror(
        replace(job.plan, job=replace(job.plan.job, drop_repeats=True)), folder
    )
    batch_strategy = batch_by_offsets(split_backlog, RESTART_TEST_BATCHES)
    run_with_crash_and_restart(
        mirror, Replay(records, batch_strategy, folder / f"backlog-{job.job_id}")
    )

    sent = mirror.hub.read().filter(col("job_name") == job.plan.name)
    return (
        get_offset_ranges(records)
        .join(count_outcomes(sent, mirror.quarantine.read()), PARTITION_KEYS, "left")
        .fillna(0, OUTCOME_COLUMNS)
        .join(mirror.positions(), PARTITION_KEYS, "left")
        .withColumns(
            {
                "job_id": lit(job.job_id).cast("bigint"),
                "n_lost": col("n_records") - col("n_read"),
            }
        )
        .select(
            "job_id",
            *PARTITION_KEYS,
            "n_records",
            "n_delivered",
            "n_set_aside",
            "n_lost",
            "next_offset",
        )
    )
