"""Duplicates from at-least-once delivery: deduplication, root causes, and the errors of body-only deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, md5, when

from logmirror.functions.aggregates import earliest_delivery, total
from logmirror.functions.clock import millis_between
from logmirror.functions.codecs import byte_length, fingerprint
from logmirror.operators.scans import slice_with_skew_check, with_previous_row
from logmirror.schemas import GROUP_PARTITION_KEYS, GROUP_RECORD_KEYS, OFFSET_FIRST_KEYS
from logmirror.sources.tables import read_table


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery and the delivery count per group and record, whether or not the body is intact."""
    return (
        deliveries.groupBy(*OFFSET_FIRST_KEYS, "group_id")
        .agg(
            earliest_delivery(md5("body").alias("body_md5")).alias("first"),
            count("*").alias("n_deliveries"),
        )
        .select(
            *GROUP_RECORD_KEYS,
            "first.delivery_id",
            "first.enqueued_at",
            "first.body_md5",
            "n_deliveries",
        )
    )


def classify_duplicates(deliveries: DataFrame) -> DataFrame:
    """Classify duplicates as retries or replays by comparing their send and batch IDs with the previous delivery's."""
    order_cols = ["src_offset", "enqueued_at", "delivery_id"]
    delivery_sizes = deliveries.select(
        *GROUP_PARTITION_KEYS,
        *order_cols,
        "send_id",
        "batch_id",
        byte_length("body").alias("nbytes"),
    )
    sliced = slice_with_skew_check(
        delivery_sizes, GROUP_PARTITION_KEYS, order_cols, "src_offset"
    )
    cause = (
        when(col("send_id") == col("previous.send_id"), "send_retry")
        .when(col("batch_id") == col("previous.batch_id"), "task_retry")
        .otherwise("batch_replay")
    )
    return (
        with_previous_row(
            sliced, GROUP_PARTITION_KEYS, order_cols, "send_id", "batch_id"
        )
        .filter(col("src_offset") == col("previous.src_offset"))
        .groupBy("group_id", "topic", cause.alias("cause"))
        .agg(
            count("*").alias("n_duplicates"),
            count_distinct("src_partition", "src_offset").alias("n_records"),
            total("nbytes").alias("wasted_bytes"),
            F.max(millis_between("previous.enqueued_at", "enqueued_at")).alias(
                "max_delay_ms"
            ),
        )
    )


def count_body_dedup_errors(deliveries: DataFrame) -> DataFrame:
    """Count, per hub, the records lost or still duplicated if a consumer keeps only the first delivery of each body."""
    with_bodies = deliveries.filter(col("body").isNotNull())
    input_counts = (
        with_bodies.groupBy("hub_name", *GROUP_RECORD_KEYS)
        .count()
        .groupBy("hub_name")
        .agg(F.sum("count").alias("n_deliveries"), count("*").alias("n_records"))
    )
    deduped_counts = (
        with_bodies.groupBy(fingerprint("body"), "hub_name")
        .agg(earliest_delivery(*GROUP_RECORD_KEYS).alias("first"))
        .groupBy("hub_name", *(f"first.{name}" for name in GROUP_RECORD_KEYS))
        .count()
        .groupBy("hub_name")
        .agg(
            F.sum("count").alias("n_kept"),
            count("*").alias("n_survivors"),
            count_if(col("count") > 1).alias("n_kept_again"),
        )
    )
    n_lost = (col("n_records") - col("n_survivors")).alias("n_lost")
    return input_counts.join(deduped_counts, "hub_name").select(
        *input_counts.columns, "n_kept", n_lost, "n_kept_again"
    )


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries to one event per group and source record.

    The earliest delivery is kept, with the MD5 of its body. ``n_deliveries`` is the record's total delivery count.
    """
    return first_deliveries(read_table(spark, data_dir, "hub_deliveries"))


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate counts and overhead by cause: send retry, task retry or batch replay.

    A duplicate is a 'send_retry' if it has the same ``send_id`` as the previous delivery, a 'task_retry' if only the
    ``batch_id`` matches, and a 'batch_replay' otherwise. Returns wasted bytes and maximum delay per group, topic and
    cause. The maximum delay is the deduplication window a consumer needs.
    """
    return classify_duplicates(read_table(spark, data_dir, "hub_deliveries"))


def body_dedupe_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false positives and false negatives of body-only deduplication, to show why events need a source ID.

    For each hub, ``n_lost`` records would be dropped because another record has the same body, and ``n_kept_again``
    would remain duplicated because their deliveries have different bodies.
    """
    return count_body_dedup_errors(read_table(spark, data_dir, "hub_deliveries"))
