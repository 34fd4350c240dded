"""Aggregate expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def earliest_delivery(*columns: Column | str) -> Column:
    """Return the earliest delivery as a struct of ``enqueued_at``, ``delivery_id`` (tie-breaker) and ``columns``."""
    return F.min(struct("enqueued_at", "delivery_id", *columns))
