"""Dry-run adapters and compression over a full log to preview a mirror's events without sending them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, isnotnull, map_entries, md5, size

from logmirror.functions.compression import gunzip_digest
from logmirror.operators.adapters import (
    Adapter,
    Record,
    RecordAdapter,
    json_envelope,
    verbatim,
    with_headers,
)
from logmirror.operators.events import EventConfig, to_events
from logmirror.operators.records import ensure_parallelism, drop_tombstones
from logmirror.plans.plugins import resolve_adapter
from logmirror.schemas import RECORD_KEYS
from logmirror.sources.tables import read_table


def preview_events(log: DataFrame, adapter: Adapter, *properties: str) -> DataFrame:
    """Apply ``adapter`` and return the body size, body MD5 and requested properties for each input row."""
    config = EventConfig(adapter)
    events = to_events(ensure_parallelism(log) if config.uses_python else log, config)
    property_cols = (col("properties")[name].alias(name) for name in properties)
    return events.select(
        *RECORD_KEYS, "nbytes", md5("body").alias("body_md5"), *property_cols
    )


def key_bar_value(record: Record) -> tuple[bytes, dict[str, str]]:
    """Convert a record to a ``key|value`` body, with the producer timestamp as a property."""
    properties = (
        {} if record.created_ms is None else {"created_ms": str(record.created_ms)}
    )
    return (record.key or b"") + b"|" + (record.value or b""), properties


def properties_after_compression(log: DataFrame) -> DataFrame:
    """Return one row per event and property after mapping headers to properties and a gzip round trip of the body."""
    records = drop_tombstones(log).filter(size("headers") > 0)
    events = to_events(
        ensure_parallelism(records), EventConfig(with_headers, compression="gzip")
    )
    received = events.select(
        *RECORD_KEYS,
        map_entries("properties").alias("entries"),
        gunzip_digest("body")["md5"].alias("plain_md5")
    )
    # With a non-outer inline, Spark would evaluate every map twice just to filter out the empty ones.
    entries = inline_outer("entries").alias("property_name", "property_value")
    return (
        received.distinct()
        .select(*RECORD_KEYS, entries, "plain_md5")
        .filter(isnotnull("property_name"))
    )


def adapter_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the default adapter, which forwards values verbatim.

    Returns the body size and MD5 for each log row, including duplicates. Both are null for a tombstone.
    """
    return preview_events(read_table(spark, data_dir, "log_records"), verbatim)


def adapter_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the column adapter that wraps key and value in JSON.

    Returns the envelope size and MD5 for each log row, so the Base64 overhead can be measured before running a
    mirror.
    """
    return preview_events(
        read_table(spark, data_dir, "log_records"), json_envelope, "source"
    )


def adapter_by_name(
    spark: SparkSession,
    data_dir: str,
    name: str = "logmirror.operators.adapters:tagged",
) -> DataFrame:
    """Preview an adapter imported by its ``module:attribute`` name.

    Returns the body size and MD5 for each log row, plus the ``origin`` and ``key`` properties if set.
    """
    adapter = resolve_adapter(name)
    return preview_events(
        read_table(spark, data_dir, "log_records"), adapter, "origin", "key"
    )


def adapter_function(
    spark: SparkSession, data_dir: str, function: RecordAdapter = key_bar_value
) -> DataFrame:
    """Preview a Python adapter function that is called with one full record at a time.

    Each log row produces exactly one event. A missing or non-serializable function is rejected before the log is
    read. An exception raised by the function fails the job.
    """
    adapter = resolve_adapter(function)
    return preview_events(
        read_table(spark, data_dir, "log_records"), adapter, "created_ms"
    )


def event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that record headers reach the consumer as properties, even when bodies are compressed.

    Returns one row per record and property; ``plain_md5`` is the MD5 of the decompressed body. A header value that is
    not valid UTF-8 becomes a null property. Records without properties are omitted.
    """
    return properties_after_compression(read_table(spark, data_dir, "log_records"))
