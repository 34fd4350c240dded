"""Reconcile the mirrors' logged send attempts with the events stored in the hubs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from logmirror.functions.aggregates import total
from logmirror.sources.tables import read_tables

SEND_KEYS = ["send_id", "group_id"]
COUNT_COLUMNS = ["n_acknowledged", "n_in_doubt", "n_accepted"]


def reconcile_sends(attempts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count sends per group and ``verdict``, with totals of acknowledged, in-doubt and accepted events.

    An attempt that timed out or has no outcome is in doubt: its packet may still have been delivered. Verdicts:

    - ``unlogged``: the hub has events for a send with no logged attempt.
    - ``short``: the hub has fewer events than it acknowledged, so some were lost.
    - ``never_arrived``: no events were acknowledged or delivered.
    - ``as_acknowledged``: the hub has exactly as many events as it acknowledged.
    - ``arrived_in_doubt``: in-doubt attempts account for the surplus. Retrying these attempts causes duplicates.
    - ``surplus``: the hub has more events than all attempts can account for.
    """
    outcome = col("outcome")
    n_events = col("n_events")
    logged_counts = (
        attempts.select(*SEND_KEYS, "attempt_no", "outcome", "n_events")
        .distinct()
        .groupBy(SEND_KEYS)
        .agg(
            total(when(outcome == "ok", n_events)).alias("n_acknowledged"),
            total(when(outcome.isNull() | (outcome == "timeout"), n_events)).alias(
                "n_in_doubt"
            ),
        )
    )
    accepted_counts = deliveries.groupBy(SEND_KEYS).agg(count("*").alias("n_accepted"))
    surplus = coalesce("n_accepted", lit(0)) - col("n_acknowledged")
    verdict = (
        when(isnull("n_acknowledged"), "unlogged")
        .when(surplus < 0, "short")
        .when(isnull("n_accepted"), "never_arrived")
        .when(surplus == 0, "as_acknowledged")
        .when(surplus <= col("n_in_doubt"), "arrived_in_doubt")
        .otherwise("surplus")
    )
    return (
        logged_counts.join(accepted_counts, SEND_KEYS, "full")
        .groupBy("group_id", verdict.alias("verdict"))
        .agg(
            count("*").alias("n_sends"),
            *(total(name).alias(name) for name in COUNT_COLUMNS)
        )
    )


def send_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acknowledged and stored event counts for each send.

    Returns one row per group and verdict (see :func:`reconcile_sends`). A 'short' send indicates data loss in the hub.
    """
    return reconcile_sends(
        *read_tables(spark, data_dir, "send_attempts", "hub_deliveries")
    )
