"""Decode topics into the typed keys and values used by adapters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    char_length,
    col,
    isnull,
    lit,
    octet_length,
    transform,
    try_add,
    try_multiply,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from logmirror.functions.codecs import big_endian_long, is_utf8, utf8_text
from logmirror.functions.strict_json import decode_json
from logmirror.operators.events import decode
from logmirror.operators.joins import Lookup
from logmirror.operators.records import ensure_parallelism, subscribe, filter_by_topics
from logmirror.schemas import RECORD_KEYS, RECORD_FIELDS
from logmirror.session import cached
from logmirror.sinks.folders import Folder, run_folder
from logmirror.sinks.tables import SnapshotTable
from logmirror.sources.tables import read_table, read_tables

CHECKOUT_LINE_SCHEMA = StructType().add("qty", "long").add("cents", "long")
CHECKOUT_SCHEMA = (
    StructType()
    .add("cart", "string")
    .add("currency", "string")
    .add("lines", ArrayType(CHECKOUT_LINE_SCHEMA))
)


def _distinct_contents(log: DataFrame) -> DataFrame:
    return log.select(*RECORD_KEYS, "record_key", "record_value").distinct()


def decode_text_records(log: DataFrame, formats: DataFrame) -> DataFrame:
    """Decode records from text topics as UTF-8, replacing invalid bytes with U+FFFD and adding validity flags."""
    records = filter_by_topics(log, formats.filter(col("value_format") == "string"))
    decoded = decode(_distinct_contents(records), utf8_text, utf8_text)
    return decoded.select(
        *RECORD_KEYS,
        col("key").alias("key_text"),
        col("value").alias("value_text"),
        is_utf8(col("record_key")).alias("key_valid"),
        is_utf8(col("record_value")).alias("value_valid"),
        char_length("value").cast("bigint").alias("value_chars"),
    )


def decode_long_records(log: DataFrame, formats: DataFrame) -> DataFrame:
    """Decode keys and values that their topic declares as 64-bit integers, flagging those with an invalid length."""
    is_long_by_field = {
        field: col(f"{field}_format").eqNullSafe("long") for field in ("key", "value")
    }
    formats = formats.filter(
        is_long_by_field["key"] | is_long_by_field["value"]
    ).select("topic", "key_format", "value_format")
    decoded_cols, error_flags = [], []
    for field, is_long in is_long_by_field.items():
        data = when(is_long, col(f"record_{field}"))
        decoded_cols.append(big_endian_long(data).alias(f"{field}_long"))
        error_flags.append(
            (data.isNotNull() & (octet_length(data) != 8)).alias(f"bad_{field}")
        )
    records = Lookup(formats, ["topic"]).join(filter_by_topics(log, formats))
    return records.select(*RECORD_KEYS, *decoded_cols, *error_flags).distinct()


def store_json_records(log: DataFrame, schema: StructType, folder: Folder) -> DataFrame:
    """Parse values as JSON using ``schema``, then write and return a table with ``status`` and ``value`` columns.

    Malformed records are also written to a quarantine table with their original bytes.
    """
    table = SnapshotTable(
        folder / "decoded",
        f"{RECORD_FIELDS}, status string, value struct<{schema.toDDL()}>",
    )
    quarantine = SnapshotTable(
        folder / "quarantine",
        f"{RECORD_FIELDS}, record_key binary, record_value binary",
    )
    status = (
        when(isnull("record_value"), "null_value")
        .when(isnull("value"), "malformed")
        .otherwise("ok")
    )
    parsed = _distinct_contents(ensure_parallelism(log)).withColumn(
        "value", decode_json(col("record_value"), schema)
    )
    with cached(parsed.withColumn("status", status)) as decoded:
        quarantine.write(decoded.filter(col("status") == "malformed"))
        table.write(decoded)
    return table.read()


def _total_cents(line_items: Column) -> Column:
    """Sum quantity times price using decimal arithmetic, so overflow yields null only if the total exceeds 64 bits."""
    decimal_type = "decimal(38,0)"
    amounts = transform(
        line_items,
        lambda item: try_multiply(item["qty"].cast(decimal_type), item["cents"]),
    )
    return aggregate(amounts, lit(0).cast(decimal_type), try_add).try_cast("bigint")


def decode_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topics declared as text.

    Returns each record's key and value as an adapter receives them, without trimming or normalisation. ``key_valid``
    and ``value_valid`` are false where invalid bytes were replaced, and ``value_chars`` counts code points.
    """
    return decode_text_records(
        *read_tables(spark, data_dir, "log_records", "topic_formats")
    )


def decode_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topics declared as 64-bit integers.

    Only keys and values declared as ``long`` are decoded. ``bad_key`` and ``bad_value`` flag those that are non-null
    but not eight bytes long, which would cause a typed mirror to reject the record.
    """
    return decode_long_records(
        *read_tables(spark, data_dir, "log_records", "topic_formats")
    )


def decode_json_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: str = "shop.checkouts",
) -> DataFrame:
    """Decode a checkout topic into a nested struct, compute each cart's total, and quarantine malformed records.

    ``status`` is 'ok', 'null_value' or 'malformed'; the decoded columns are populated only for 'ok' records.
    Malformed values are quarantined with their original bytes.
    """
    log = subscribe(read_table(spark, data_dir, "log_records"), [topic])
    return store_json_records(log, CHECKOUT_SCHEMA, run_folder(spark, work_dir)).select(
        *RECORD_KEYS,
        "status",
        "value.cart",
        "value.currency",
        array_size("value.lines").cast("bigint").alias("n_lines"),
        _total_cents(col("value.lines")).alias("total_cents"),
    )
