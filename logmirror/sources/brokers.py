"""Read the live source log through Spark's Kafka connector (package ``spark-sql-kafka-0-10``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from logmirror.plans.jobs import MirrorPlan
from logmirror.schemas import HEADERS_TYPE

SOURCE_FORMAT = "kafka"
LOG_APPEND_TIME = 1

# Settings handled by the mirror itself. The connector either rejects or ignores them.
RESERVED_SETTINGS = (
    "auto.commit.interval.ms",
    "auto.offset.reset",
    "enable.auto.commit",
    "group.id",
    "key.deserializer",
    "value.deserializer",
    "zookeeper",
)


def build_source_options(plan: MirrorPlan) -> dict[str, str]:
    """Build a job's Kafka connector options. Settings unknown to the mirror, such as TLS, are passed through."""
    job = plan.job
    options = {
        f"kafka.{name}": str(value)
        for name, value in plan.settings.items()
        if name not in RESERVED_SETTINGS
    }
    options |= (
        {"subscribePattern": ".*"}
        if job.topics is None
        else {"subscribe": ",".join(dict.fromkeys(job.topics))}
    )
    options |= {
        "startingOffsets": job.starting_offsets or plan.settings["auto.offset.reset"],
        "includeHeaders": "true",
    }
    if job.max_batch_records:
        options["maxOffsetsPerTrigger"] = str(job.max_batch_records)
    if job.max_task_records:
        options["maxRecordsPerPartition"] = str(job.max_task_records)
    return options


def as_log_records(messages: DataFrame) -> DataFrame:
    """Map Kafka rows to the ``log_records`` schema. A message has one timestamp: CreateTime or LogAppendTime."""
    return messages.select(
        "topic",
        col("partition").alias("src_partition"),
        col("offset").alias("src_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("headers").cast(HEADERS_TYPE),
        when(col("timestampType") != LOG_APPEND_TIME, col("timestamp")).alias(
            "created_at"
        ),
        col("timestamp").alias("arrived_at"),
    )


def read_kafka_stream(spark: SparkSession, plan: MirrorPlan) -> DataFrame:
    """Read the job's topics as a single stream of log records."""
    return as_log_records(
        spark.readStream.format(SOURCE_FORMAT)
        .options(**build_source_options(plan))
        .load()
    )
