"""Audit a single mirror using its hub table, quarantine table and commit log."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logmirror.audit.commits import find_early_commits
from logmirror.audit.completeness import find_committed_undelivered, reconcile
from logmirror.audit.ordering import find_out_of_order_offsets
from logmirror.functions.aggregates import total
from logmirror.operators.records import get_offset_ranges
from logmirror.schemas import GROUP_RECORD_KEYS, PARTITION_KEYS, RECORD_KEYS


def audit_mirror(
    log: DataFrame, deliveries: DataFrame, quarantine: DataFrame, commits: DataFrame
) -> DataFrame:
    """Reconcile each partition's records against one group's tables and count delivery guarantee violations.

    Delivered records count as ``n_once`` or ``n_repeated``. Undelivered records below ``next_offset`` count as
    ``n_set_aside`` (quarantined) or ``n_lost``, and the rest as ``n_pending``. In a healthy mirror, ``n_lost``,
    ``n_early_commits`` and ``n_overtaken`` are all zero.
    """
    processed = deliveries.select(GROUP_RECORD_KEYS).union(
        quarantine.select(GROUP_RECORD_KEYS)
    )
    lost = find_committed_undelivered(log.select(RECORD_KEYS), processed, commits)
    metrics = [
        get_offset_ranges(log).select(*PARTITION_KEYS, "n_records"),
        reconcile(log, deliveries, commits).select(
            *PARTITION_KEYS, "next_offset", "n_once", "n_repeated", "n_missing"
        ),
        get_offset_ranges(lost).select(
            *PARTITION_KEYS, col("n_records").alias("n_lost")
        ),
        find_early_commits(commits, deliveries).select(
            *PARTITION_KEYS, lit(1).alias("n_early_commits")
        ),
        find_out_of_order_offsets(deliveries).select(*PARTITION_KEYS, "n_overtaken"),
    ]
    by_partition = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metrics
    ).groupBy(PARTITION_KEYS)
    return by_partition.agg(
        F.max("next_offset").alias("next_offset"),
        *(total(name).alias(name) for name in ("n_once", "n_repeated")),
        (
            total("n_records")
            - total("n_once")
            - total("n_repeated")
            - total("n_missing")
        ).alias("n_pending"),
        (total("n_missing") - total("n_lost")).alias("n_set_aside"),
        *(
            total(name).alias(name)
            for name in ("n_lost", "n_early_commits", "n_overtaken")
        ),
    )
