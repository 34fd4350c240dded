"""Filter, deduplicate and measure source records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, octet_length

from logmirror.functions.bitmaps import (
    bit_mask,
    count_offsets,
    contains_offset,
    bitmap_to_offsets,
    word_index,
)
from logmirror.functions.codecs import byte_length
from logmirror.operators.joins import Lookup, apply_bloom_filter
from logmirror.schemas import (
    GROUP_RECORD_KEYS,
    MAX_PACKET_BYTES,
    PARTITION_KEYS,
    RECORD_KEYS,
)
from logmirror.session import SizeThresholds, materialize


def subscribe(log: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter a batch or streaming DataFrame to the given topics. None selects all topics."""
    return log if topics is None else log.filter(col("topic").isin(list(topics)))


def filter_by_topics(log: DataFrame, topics: DataFrame) -> DataFrame:
    """Keep rows whose topic appears in ``topics``. A short list becomes a predicate pushed down to the scan."""
    topic_names = topics.select("topic").filter(col("topic").isNotNull())
    max_topics = SizeThresholds.of(log.sparkSession).listed_topics
    topic_rows = topic_names.take(max_topics + 1)
    if len(topic_rows) > max_topics:
        return Lookup(topic_names.distinct(), ["topic"]).join(log, "left_semi")
    return subscribe(log, sorted({row.topic for row in topic_rows}))


def drop_tombstones(log: DataFrame) -> DataFrame:
    """Drop tombstones (records with a null value)."""
    return log.filter(col("record_value").isNotNull())


def deliverable(log: DataFrame, max_bytes: int = MAX_PACKET_BYTES) -> DataFrame:
    """Keep rows that can be sent verbatim and uncompressed: those with a non-null value of at most ``max_bytes``."""
    return log.filter(octet_length("record_value") <= max_bytes)


def get_row_sizes(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``RECORD_KEYS``, ``nbytes`` (null for tombstones) and ``columns``.

    Apply before a join to avoid shuffling record values.
    """
    return log.select(
        *RECORD_KEYS, byte_length("record_value").alias("nbytes"), *columns
    )


def get_record_sizes(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return :func:`get_row_sizes` deduplicated to one row per record."""
    return get_row_sizes(log, *columns).distinct()


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest ``enqueued_at`` for each group and delivered record."""
    return deliveries.groupBy(GROUP_RECORD_KEYS).agg(
        F.min("enqueued_at").alias("enqueued_at")
    )


def ensure_parallelism(
    rows: DataFrame, keys: Sequence[Column | str] = RECORD_KEYS
) -> DataFrame:
    """Repartition an input with too few splits so expensive per-row work uses all cores. Large inputs are unchanged.

    Apply before any shuffle: getting the partition count of a shuffled DataFrame would trigger the shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def build_offset_bitmaps(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, name: str = "bits"
) -> DataFrame:
    """Encode the offsets in each group of ``keys`` as rows of a ``word`` index and a bitmap column called ``name``."""
    grouped = rows.groupBy(*keys, word_index("src_offset").alias("word"))
    return grouped.agg(bit_or(bit_mask(col("src_offset"))).alias(name), *aggregates)


def filter_by_offset_bitmaps(
    rows: DataFrame, bitmaps: DataFrame, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Keep rows whose offset is set in the ``bits`` of ``bitmaps``, adding the matching bitmap row's other columns.

    If the bitmaps are too large to broadcast, a Bloom filter drops most unmatched rows before the shuffle.
    """
    lookup = Lookup(materialize(bitmaps), [*keys, "word"])
    if not lookup.is_small:
        offsets = explode(bitmap_to_offsets(col("bits"), col("word"))).alias(
            "src_offset"
        )
        rows = apply_bloom_filter(
            rows, lookup.table.select(*keys, offsets), [*keys, "src_offset"]
        )
    joined = lookup.join(rows.withColumn("word", word_index("src_offset")))
    return joined.filter(contains_offset(col("bits"), col("src_offset"))).drop("bits")


def get_offset_ranges(
    rows: DataFrame, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Return ``from_offset``, ``until_offset`` (exclusive) and ``n_records`` (distinct offset count) by ``keys``."""
    bitmaps = build_offset_bitmaps(
        rows,
        keys,
        F.min("src_offset").alias("lowest"),
        F.max("src_offset").alias("highest"),
    )
    return bitmaps.groupBy(*keys).agg(
        F.min("lowest").alias("from_offset"),
        (F.max("highest") + 1).alias("until_offset"),
        count_offsets("bits").alias("n_records"),
    )
