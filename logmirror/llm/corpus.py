"""Shared helpers for corpus operators: reading text and assigning stable row keys."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from logmirror.session import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENTS_PER_SUMMARY = 100_000
SERIAL_BITS = 33
"""Number of low bits in ``monotonically_increasing_id`` that hold the row number within a partition."""


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the table ``{name}.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    """Return the UTF-8 bytes of ``text``, treating null as empty."""
    return null_to_empty(text).cast("binary")


def count_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing Spark from recomputing ``value`` per element if ``func`` iterates an array."""
    return transform(array(value), func)[0]


def n_summary_tasks(spark: SparkSession, n_documents: int) -> int:
    """Choose how many tasks build fixed-size document summaries, keeping tasks few but cheap to retry."""
    return max(
        spark.sparkContext.defaultParallelism, n_documents // DOCUMENTS_PER_SUMMARY
    )


def keyed(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Wrap each input row in a ``row`` struct and add a unique bigint ``key`` that preserves id order.

    The struct prevents name collisions between input and operator columns. Unique, non-null ids are used directly as
    keys; checking this costs one pass over the id column. Otherwise rows are numbered by id (nulls last), then by
    content, so each duplicate row counts as a separate document and keys are deterministic across runs.
    """
    packed = df.select(
        col(id_column).cast("bigint").alias("key"), struct("*").alias("row")
    )
    if (
        packed.groupBy("key")
        .count()
        .filter(col("key").isNull() | (col("count") > 1))
        .isEmpty()
    ):
        return packed

    # The input partition id is in the sort key only so that duplicates of one row can span several range partitions.
    sort_keys = [col("key").asc_nulls_last(), "content", "origin"]
    tagged = packed.withColumns(
        {"content": xxhash64(col("row").cast("string")), "origin": spark_partition_id()}
    )
    ordered = tagged.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = materialize(
        ordered.select(monotonically_increasing_id().alias("serial"), "row")
    )
    partition_id = shiftright("serial", SERIAL_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    key = lit(list(offsets))[partition_id] + col("serial") % (1 << SERIAL_BITS)
    return numbered.select(key.alias("key"), "row")


def restore_input_columns(df: DataFrame, **results: Column | str) -> DataFrame:
    """Unpack the input columns wrapped by :func:`keyed` and add ``results``, replacing columns of the same name."""
    result_columns = {
        name: col(value) if isinstance(value, str) else value
        for name, value in results.items()
    }
    names = (
        name.lower() if name.lower() in result_columns else name
        for name in df.schema["row"].dataType.names
    )
    columns = {name: col("row")[name] for name in names} | result_columns
    return df.select(*(value.alias(name) for name, value in columns.items()))
