"""Single-pass log profiling. Each task shuffles one small, mergeable sketch per topic instead of its rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from logmirror.functions.clock import utc_day
from logmirror.functions.codecs import byte_length, lower_hex
from logmirror.operators.records import drop_tombstones
from logmirror.schemas import MAX_PACKET_BYTES
from logmirror.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error below 1%.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# With this many counters, the frequent-items sketch's error is below 0.1% of the row count.
TRACKED_KEYS = 6_144

SIZE_PERCENTILES = (50, 90, 99)
HOT_KEY_THRESHOLD = 0.015


def _drop_null_keys(log: DataFrame) -> DataFrame:
    return log.filter(col("record_key").isNotNull())


def estimate_distinct_keys(log: DataFrame) -> DataFrame:
    """Estimate distinct keys per topic and UTC day, and merge the daily sketches for the period 'all'."""
    # Hash the keys first because the sketch ignores empty values.
    daily_sketches = (
        _drop_null_keys(log)
        .groupBy("topic", utc_day("arrived_at").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("record_key"), REGISTER_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("topic", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_keys"),
        )
    )


def estimate_size_quantiles(
    log: DataFrame, max_bytes: int = MAX_PACKET_BYTES
) -> DataFrame:
    """Estimate value size percentiles per topic, along with the exact maximum size and oversize count."""
    nbytes = byte_length("record_value")
    topic_stats = (
        drop_tombstones(log)
        .groupBy("topic")
        .agg(
            count("*").alias("n_rows"),
            F.max(nbytes).alias("max_bytes"),
            count_if(nbytes > max_bytes).alias("n_oversize"),
            percentile_approx(
                nbytes, [pct / 100 for pct in SIZE_PERCENTILES], RANK_ACCURACY
            ).alias("sizes"),
        )
    )
    percentiles = {
        f"p{pct}_bytes": col("sizes")[i] for i, pct in enumerate(SIZE_PERCENTILES)
    }
    return topic_stats.withColumns(percentiles).drop("sizes")


def estimate_hot_keys(
    log: DataFrame, threshold: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the keys whose estimated fraction of their topic's keyed rows is at least ``threshold``."""
    # Upper bound on the number of keys that can reach the threshold, allowing for sketch error.
    max_hot_keys = 2 * math.ceil(1 / threshold)
    top_keys = call_function(
        "approx_top_k", lower_hex("record_key"), lit(max_hot_keys), lit(TRACKED_KEYS)
    )
    return (
        _drop_null_keys(log)
        .groupBy("topic")
        .agg(count("*").alias("topic_rows"), top_keys.alias("leaders"))
        .select(
            "topic", "topic_rows", inline("leaders").alias("key_hex", "approx_rows")
        )
        .filter(col("approx_rows") >= threshold * col("topic_rows"))
        .select("topic", "key_hex", "topic_rows", "approx_rows")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's key cardinality to check whether its load can be balanced.

    Returns one row per topic and UTC day, plus one per topic with ``period`` 'all'. ``n_rows`` is exact, and
    ``approx_keys`` is typically within 1%.
    """
    return estimate_distinct_keys(read_table(spark, data_dir, "log_records"))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how close each topic's value sizes are to the packet limit.

    Returns the estimated median, 90th and 99th percentile value size per topic, along with the exact maximum size and
    number of oversize values.
    """
    return estimate_size_quantiles(read_table(spark, data_dir, "log_records"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's hot keys, including all with at least 2% of its keyed rows and none below 1%.

    Records with the same key share a partition, so a hot key overloads one mirror task. ``approx_rows`` is the key's
    estimated row count out of ``topic_rows``.
    """
    return estimate_hot_keys(read_table(spark, data_dir, "log_records"))
