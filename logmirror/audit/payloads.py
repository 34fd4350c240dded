"""Validate hub payloads against the source log, and log records against their declared formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    stack,
    substring,
    when,
)

from logmirror.functions.bitmaps import bit_mask, count_offsets
from logmirror.functions.codecs import byte_length, fingerprint, violates_format
from logmirror.functions.compression import gunzip_digest
from logmirror.operators.joins import Lookup, join_lookup, no_broadcast, salted_join
from logmirror.operators.records import build_offset_bitmaps
from logmirror.schemas import (
    GROUP_RECORD_KEYS,
    OFFSET_FIRST_KEYS,
    PARTITION_KEYS,
    RECORD_KEYS,
)
from logmirror.session import materialize
from logmirror.sources.tables import read_tables

GZIP_HUBS = ("hub-gzip",)
RECORD_PARTS = ("key", "value")
TYPED_FORMATS = ("string", "long")


def fingerprint_deliveries(
    deliveries: DataFrame, gzip_hubs: tuple[str, ...], *extra_cols: Column | str
) -> DataFrame:
    """Return each payload's length and fingerprint, plus ``extra_cols``. Only gzip bodies are processed in Python."""
    is_gzipped = col("hub_name").isin(list(gzip_hubs))
    common_cols = [
        "delivery_id",
        *GROUP_RECORD_KEYS,
        isnotnull("body").alias("has_body"),
        *extra_cols,
    ]
    plain = deliveries.filter(~is_gzipped).select(
        *common_cols,
        byte_length("body").alias("actual_bytes"),
        fingerprint("body").alias("actual"),
    )
    decompressed = deliveries.filter(is_gzipped).withColumn(
        "content", gunzip_digest("body")
    )
    return plain.union(
        decompressed.select(*common_cols, "content.nbytes", "content.sha256")
    )


def compare_payloads(
    deliveries: DataFrame, log: DataFrame, gzip_hubs: tuple[str, ...] = GZIP_HUBS
) -> DataFrame:
    """Return deliveries whose payload differs from the source record's value, with the type of mismatch.

    The join carries SHA-256 fingerprints instead of payloads. The source value is only needed when a payload is too
    short, to distinguish truncation from modification. A second scan of the log keeps just those records.
    """
    source_fingerprints = log.select(
        *RECORD_KEYS,
        byte_length("record_value").alias("expected_bytes"),
        fingerprint("record_value").alias("expected"),
    )
    payload_matches = when(col("has_body"), col("actual") == col("expected")).otherwise(
        isnull("expected")
    )
    joined = salted_join(
        fingerprint_deliveries(deliveries, gzip_hubs),
        source_fingerprints.distinct(),
        OFFSET_FIRST_KEYS,
    )
    mismatches = materialize(
        joined.filter(~payload_matches.eqNullSafe(True)).drop("expected")
    )

    payload_keys = [*RECORD_KEYS, "actual_bytes", "actual"]
    short_payloads = (
        mismatches.filter(col("actual_bytes") < col("expected_bytes"))
        .select(payload_keys)
        .distinct()
    )
    prefix_matches = fingerprint(
        substring("record_value", 1, col("actual_bytes").cast("int"))
    ) == col("actual")
    source_values = Lookup(
        materialize(short_payloads.select(RECORD_KEYS).distinct()), RECORD_KEYS
    ).pick(log.select(*RECORD_KEYS, "record_value"))
    truncated = short_payloads.join(
        no_broadcast(source_values.dropDuplicates(OFFSET_FIRST_KEYS)), OFFSET_FIRST_KEYS
    ).filter(prefix_matches)
    mismatch_type = (
        when(~col("has_body"), "null_body")
        .when(isnull("actual"), "unreadable")
        .when(col("is_cut"), "truncated")
        .otherwise("different")
    )
    return join_lookup(
        mismatches,
        truncated.select(*payload_keys, lit(True).alias("is_cut")),
        payload_keys,
        "left",
    ).select(
        "delivery_id",
        *GROUP_RECORD_KEYS,
        mismatch_type.alias("problem"),
        "expected_bytes",
        "actual_bytes",
    )


def check_formats(log: DataFrame, formats: DataFrame) -> DataFrame:
    """Count, per topic, the keys and values that are null, empty or invalid for their declared format."""
    declared_formats = formats.select(
        "topic", *(f"{part}_format" for part in RECORD_PARTS)
    )
    stack_exprs = []
    for part in RECORD_PARTS:
        data = col(f"record_{part}")
        declared_format = col(f"{part}_format")
        stack_exprs += [
            lit(part),
            when(declared_format.isin(*TYPED_FORMATS), declared_format).otherwise(
                "bytes"
            ),
            octet_length(data),
            violates_format(data, declared_format),
        ]
    unpivoted = (
        Lookup(declared_formats, ["topic"])
        .join(log, "left")
        .select(
            *RECORD_KEYS,
            "arrived_at",
            stack(lit(len(RECORD_PARTS)), *stack_exprs).alias(
                "side", "declared_format", "nbytes", "bad"
            ),
        )
    )
    checks = {
        "n_null": isnull("nbytes"),
        "n_empty": col("nbytes") == 0,
        "n_bad": col("bad"),
    }
    bitmaps = build_offset_bitmaps(
        unpivoted,
        [*PARTITION_KEYS, "side", "declared_format"],
        *(
            bit_or(when(condition, bit_mask(col("src_offset")))).alias(name)
            for name, condition in checks.items()
        ),
        F.min(when(col("bad"), col("arrived_at"))).alias("first_bad_at"),
        name="n_records",
    )
    return bitmaps.groupBy("topic", "side", "declared_format").agg(
        *(count_offsets(name).alias(name) for name in ("n_records", *checks)),
        F.min("first_bad_at").alias("first_bad_at"),
    )


def payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries whose body does not match the source value.

    Bodies from gzip hubs are decompressed first. ``problem`` is 'null_body', 'unreadable' (corrupt gzip), 'truncated'
    or 'different'. Deliveries whose record is no longer in the log cannot be checked and are excluded.
    """
    return compare_payloads(
        *read_tables(spark, data_dir, "hub_deliveries", "log_records")
    )


def deserializer_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every topic against its declared formats to catch records a typed mirror would fail to deserialize.

    Returns two rows per topic, one for keys and one for values. ``n_bad`` counts records that violate
    ``declared_format``, and ``first_bad_at`` is when the first one arrived. Missing or unknown formats default to bytes.
    """
    return check_formats(*read_tables(spark, data_dir, "log_records", "topic_formats"))
