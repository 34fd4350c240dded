"""Validate jobs submitted through the ``mirror_jobs`` and ``consumer_settings`` tables."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from logmirror.errors import JobRefused
from logmirror.operators.adapters import tagged, verbatim
from logmirror.operators.events import SET_ASIDE
from logmirror.plans.jobs import MirrorJob, MirrorPlan, overlay_settings, plan_job

# Submitted jobs are restricted to this allowlist and can never specify code to import.
ALLOWED_ADAPTERS = {"default": verbatim, "tagged": tagged}

# A stored log is copied verbatim from its earliest offset, so these settings keep their defaults for such jobs.
FIXED_SETTINGS = ("key.deserializer", "value.deserializer", "auto.offset.reset")


@dataclass(frozen=True)
class Submission:
    """The validation result for a submitted job: its ``plan``, or the rejection reason in ``refusal``."""

    job_id: int
    effective_group: str | None
    plan: MirrorPlan | None = None
    refusal: str | None = None


def job_name(job_id: int) -> str:
    """Return a name that uniquely identifies a submitted job, even among jobs that share a group id."""
    return f"job-{job_id}"


def validate_submissions(
    jobs: DataFrame,
    settings: DataFrame,
    fixed_settings: Collection[str] = FIXED_SETTINGS,
) -> list[Submission]:
    """Merge and validate each job's settings, ignoring overrides of ``fixed_settings``. Does not read the log."""
    settings_by_name = defaultdict(dict)
    for row in settings.toLocalIterator():
        settings_by_name[row.settings_name][row.setting] = (
            None if row.setting in fixed_settings else row.setting_value
        )
    return [
        _validate_submission(row, dict(settings_by_name))
        for row in jobs.toLocalIterator()
    ]


def _validate_submission(row: Row, settings_by_name: dict[str, dict]) -> Submission:
    job = MirrorJob(
        topics=row.topics.split(",") if row.topics else [],
        hub_name=row.hub_name,
        group_id=row.group_id,
        batch_duration=row.batch_duration,
        adapter=row.adapter_name,
        compression=row.compression,
        settings=row.settings_name,
        hub_conn=row.hub_conn,
        broker_list=row.broker_list,
        zookeeper=row.zookeeper,
        force=bool(row.forced),
        policy=SET_ASIDE,
        name=job_name(row.job_id),
    )
    group_id = overlay_settings(job, settings_by_name.get(row.settings_name, {})).get(
        "group.id"
    )
    try:
        plan = plan_job(
            job,
            live=True,
            allowed_settings=settings_by_name,
            allowed_adapters=ALLOWED_ADAPTERS,
        )
    except JobRefused as error:
        return Submission(row.job_id, group_id, refusal=error.status)
    return Submission(row.job_id, group_id, plan)
