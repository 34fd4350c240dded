"""Summarize a job's delivery outcomes from its hub and quarantine tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, when

from logmirror.functions.aggregates import total
from logmirror.schemas import PARTITION_KEYS

OUTCOME_COLUMNS = ["n_read", "n_delivered", "delivered_bytes", "n_set_aside"]


def outcomes(sent: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Union the hub and quarantine rows. ``reason`` is null for delivered rows."""
    return sent.unionByName(quarantined, allowMissingColumns=True)


def count_outcomes(
    sent: DataFrame,
    quarantined: DataFrame,
    keys: Sequence[str] = PARTITION_KEYS,
    repeats: bool = True,
) -> DataFrame:
    """Aggregate distinct records by ``keys`` into ``n_read``, ``n_delivered``, ``delivered_bytes`` and ``n_set_aside``.

    If the job processes each record only once, pass ``repeats=False`` to skip the deduplication shuffle.
    """
    delivered = col("delivered")
    rows = outcomes(sent, quarantined).select(
        *keys, "src_offset", "nbytes", isnull("reason").alias("delivered")
    )
    records = rows.distinct() if repeats else rows
    return records.groupBy(*keys).agg(
        count("*").alias("n_read"),
        count_if(delivered).alias("n_delivered"),
        total(when(delivered, col("nbytes"))).alias("delivered_bytes"),
        count_if(~delivered).alias("n_set_aside"),
    )
