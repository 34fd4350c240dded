"""Restore a lost source log from hub deliveries, which may be duplicated, compressed or corrupt."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, md5, struct, when

from logmirror.audit.payloads import GZIP_HUBS, fingerprint_deliveries
from logmirror.functions.aggregates import earliest_delivery, total
from logmirror.functions.codecs import byte_length
from logmirror.functions.compression import MAX_CHUNK_BYTES, gunzip_rows
from logmirror.operators.joins import Lookup, no_broadcast
from logmirror.schemas import HEADERS_TYPE, OFFSET_FIRST_KEYS, RECORD_KEYS
from logmirror.session import materialize, run_concurrently
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import get_payload_writer
from logmirror.sources.tables import read_table


def select_majority_values(fingerprints: DataFrame) -> DataFrame:
    """Select each record's ``winner``: the first delivery of its most frequent payload. Ties go to the earliest."""
    keyed_delivery = when(
        isnotnull("key_text"), struct("enqueued_at", "delivery_id", "key_text")
    )
    versions = fingerprints.groupBy(*OFFSET_FIRST_KEYS, "actual").agg(
        count("*").alias("n_copies"),
        earliest_delivery().alias("first"),
        F.min(keyed_delivery).alias("keyed"),
    )
    is_readable = isnotnull("actual")
    sort_key = struct(
        (-col("n_copies")).alias("rarity"),
        "first.enqueued_at",
        "first.delivery_id",
        "actual",
    )
    return versions.groupBy(OFFSET_FIRST_KEYS).agg(
        total(when(is_readable, col("n_copies"))).alias("n_copies"),
        count("actual").alias("n_versions"),
        F.min("keyed")["key_text"].alias("key_text"),
        F.min(when(is_readable, sort_key)).alias("winner"),
    )


def _build_restored_log(
    deliveries: DataFrame, majority: DataFrame, gzip_hubs: tuple[str, ...]
) -> DataFrame:
    selected = deliveries.join(
        no_broadcast(majority.select("winner.delivery_id", "key_text")), "delivery_id"
    )
    is_gzip = col("hub_name").isin(list(gzip_hubs))
    columns = [*RECORD_KEYS, "key_text", "enqueued_at"]
    decompressed = gunzip_rows(
        selected.filter(is_gzip).select(*columns, "body"), MAX_CHUNK_BYTES
    ).select(*columns, "chunk.bytes")
    return (
        selected.filter(~is_gzip)
        .select(*columns, "body")
        .union(decompressed)
        .select(
            *RECORD_KEYS,
            col("key_text").cast("binary").alias("record_key"),
            col("body").alias("record_value"),
            lit(None).cast(HEADERS_TYPE).alias("headers"),
            lit(None).cast("timestamp").alias("created_at"),
            col("enqueued_at").alias("arrived_at"),
        )
    )


def restore_log(
    deliveries: DataFrame, folder: Folder, gzip_hubs: tuple[str, ...] = GZIP_HUBS
) -> DataFrame:
    """Replace ``folder`` with a data folder holding the restored ``log_records``, and return each record's vote summary.

    Deliveries that are unreadable or differ from the majority are written unchanged to its ``quarantine`` table.
    Payloads are compared by SHA-256, so bodies are shuffled only for the write.
    """
    key_text = col("properties")["key"].alias("key_text")
    fingerprints = materialize(
        fingerprint_deliveries(deliveries, gzip_hubs, "enqueued_at", key_text)
    )
    majority = materialize(select_majority_values(fingerprints))
    conflicts = materialize(
        majority.filter(col("n_versions") > 1).select(
            *RECORD_KEYS, col("winner.actual").alias("won")
        )
    )
    mismatched = (
        Lookup(conflicts, RECORD_KEYS)
        .pick(fingerprints)
        .filter(col("actual") != col("won"))
    )
    rejected_ids = mismatched.select("delivery_id").union(
        fingerprints.filter(isnull("actual")).select("delivery_id")
    )
    tables = {
        "log_records": _build_restored_log(deliveries, majority, gzip_hubs),
        "quarantine": Lookup(materialize(rejected_ids), ["delivery_id"]).pick(
            deliveries
        ),
    }
    with folder.replaced() as staging:
        writes = [
            partial(get_payload_writer(df).parquet, f"{staging.path}/{name}.parquet")
            for name, df in tables.items()
        ]
        run_concurrently(folder.spark, writes)
    return majority.drop("winner")


def restore_log_from_hubs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the mirrored topics from hub deliveries alone, as a log that a mirror can read, and report on each record.

    ``status`` is 'restored' if all readable copies agree, 'disputed' if resolved by majority vote, and 'unrecoverable'
    if no copy is readable. Size and MD5 are read back from the new log. Keys are recovered only where an adapter stored
    them as an event property.
    """
    folder = run_folder(spark, work_dir) / "restored"
    vote_summary = restore_log(read_table(spark, data_dir, "hub_deliveries"), folder)
    restored = read_table(spark, folder.path, "log_records").select(
        *RECORD_KEYS,
        byte_length("record_value").alias("nbytes"),
        md5("record_value").alias("value_md5"),
    )
    n_versions = col("n_versions")
    status = (
        when(n_versions == 0, "unrecoverable")
        .when(n_versions == 1, "restored")
        .otherwise("disputed")
    )
    return vote_summary.join(no_broadcast(restored), OFFSET_FIRST_KEYS, "left").select(
        *RECORD_KEYS,
        status.alias("status"),
        "n_copies",
        "n_versions",
        "key_text",
        "nbytes",
        "value_md5",
    )
