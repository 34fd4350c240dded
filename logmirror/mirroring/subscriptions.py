"""Pre-run analysis of each submitted job's topic subscriptions, micro-batch load and target hub."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    lit,
    md5,
    split,
    when,
)

from logmirror.functions.aggregates import total
from logmirror.functions.clock import duration_millis, period_index
from logmirror.operators.joins import Lookup
from logmirror.operators.records import get_row_sizes, filter_by_topics, drop_tombstones
from logmirror.schemas import PARTITION_KEYS, RECORD_KEYS
from logmirror.sinks.hubs import hub_connection_string
from logmirror.sources.tables import read_tables


def listed_topics(jobs: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each job's comma-separated topics into one row per distinct, non-empty name. Names are not trimmed."""
    topic_names = array_remove(array_distinct(split("topics", ",")), "")
    return jobs.select("job_id", explode(topic_names).alias("topic"), *columns)


def _subscribed_sizes(log: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return filter_by_topics(get_row_sizes(log, "arrived_at"), subscriptions).distinct()


def size_subscriptions(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Compute partition, record and byte counts and the time range per job and topic. Empty topics get zero counts."""
    subscriptions = listed_topics(jobs)
    partition_stats = (
        _subscribed_sizes(log, subscriptions)
        .groupBy(PARTITION_KEYS)
        .agg(
            count("*").alias("n_records"),
            total("nbytes").alias("value_bytes"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    topic_stats = partition_stats.groupBy("topic").agg(
        count("*").alias("n_partitions"),
        F.sum("n_records").alias("n_records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max("last_arrived_at").alias("last_arrived_at"),
    )
    return (
        subscriptions.join(topic_stats, "topic", "left")
        .fillna(0)
        .select("job_id", *topic_stats.columns)
    )


def peak_batch_loads(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each job's peak records, bytes and partitions per micro-batch, or nulls if its duration is invalid."""
    jobs_with_interval = jobs.withColumn(
        "interval_ms", duration_millis("batch_duration")
    )
    subscriptions = listed_topics(
        jobs_with_interval.filter(col("interval_ms").isNotNull()), "interval_ms"
    )
    records = Lookup(subscriptions, ["topic"]).join(
        _subscribed_sizes(log, subscriptions)
    )
    peaks = (
        records.groupBy(
            "job_id",
            period_index("arrived_at", col("interval_ms")).alias("batch"),
            *PARTITION_KEYS,
        )
        .agg(count("*").alias("records"), total("nbytes").alias("bytes"))
        .groupBy("job_id", "batch")
        .agg(
            F.sum("records").alias("records"),
            F.sum("bytes").alias("bytes"),
            count("*").alias("partitions"),
        )
        .groupBy("job_id")
        .agg(
            count("*").alias("n_batches"),
            *(
                F.max(metric).alias(f"peak_{metric}")
                for metric in ("records", "bytes", "partitions")
            ),
        )
    )
    default_load = when(col("interval_ms").isNotNull(), 0)
    load_columns = (
        coalesce(name, default_load).alias(name) for name in peaks.columns[1:]
    )
    return jobs_with_interval.join(peaks, "job_id", "left").select(
        "job_id", "interval_ms", *load_columns
    )


def route_records(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each job's records with the job's target hub connection string. Record keys are not forwarded."""
    targets = listed_topics(
        jobs, hub_connection_string("hub_conn", "hub_name").alias("target")
    ).dropna()
    body_hashes = drop_tombstones(log).select(
        *RECORD_KEYS, md5("record_value").alias("body_md5")
    )
    routed = Lookup(targets, ["topic"]).join(
        filter_by_topics(body_hashes, targets).distinct()
    )
    return routed.select(
        "job_id",
        *RECORD_KEYS,
        "target",
        lit(None).cast("string").alias("partition_key"),
        "body_md5",
    )


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data volume that each submitted job's subscription would read.

    Returns one row per job and subscribed topic. Names are matched exactly, so a misspelt or whitespace-padded name
    appears as an empty topic.
    """
    return size_subscriptions(
        *read_tables(spark, data_dir, "mirror_jobs", "log_records")
    )


def batch_duration_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each submitted job's peak micro-batch load, for cluster sizing.

    Returns each job's ``interval_ms``, its number of non-empty batches, and the maximum records, bytes and partitions
    per batch. All are null if the batch duration cannot be parsed.
    """
    return peak_batch_loads(*read_tables(spark, data_dir, "mirror_jobs", "log_records"))


def target_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each submitted job's events to its target hub.

    Returns one row per job and non-tombstone record. All of a job's topics share one ``target``, and ``partition_key``
    is always null. ``target`` contains the connection string, so the result is as sensitive as the jobs table.
    """
    return route_records(*read_tables(spark, data_dir, "mirror_jobs", "log_records"))
