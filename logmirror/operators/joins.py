"""Join helpers that broadcast based on measured size and salt hot keys in shuffle joins."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from logmirror.functions.aggregates import total
from logmirror.functions.bitmaps import bit_mask
from logmirror.functions.clock import ceil_div
from logmirror.session import SizeThresholds, materialize

MAX_SALTED_KEYS = 100_000
ROW_OVERHEAD = 32
FIELD_BYTES = 8
BLOOM_WORD_BYTES = 64
MIN_BLOOM_WORDS = 1024


def _get_leaf_fields(column: Column, dtype: DataType) -> list[tuple[Column, DataType]]:
    if isinstance(dtype, StructType):
        return [
            leaf
            for field in dtype
            for leaf in _get_leaf_fields(column[field.name], field.dataType)
        ]
    if (
        isinstance(dtype, AtomicType)
        or isinstance(dtype, ArrayType)
        and isinstance(dtype.elementType, NumericType)
    ):
        return [(column, dtype)]
    raise TypeError(
        "tables with maps, or with arrays of anything but numbers, cannot be measured"
    )


def measure_size_bytes(rows: DataFrame) -> int:
    """Return the approximate size of ``rows`` in a hash table, measured from the data rather than plan statistics."""
    leaves = [
        leaf
        for field in rows.schema
        for leaf in _get_leaf_fields(rows[field.name], field.dataType)
    ]
    string_bytes = (
        total(octet_length(col))
        for col, dtype in leaves
        if isinstance(dtype, (StringType, BinaryType))
    )
    array_bytes = (
        total(array_size(col)) * FIELD_BYTES
        for col, dtype in leaves
        if isinstance(dtype, ArrayType)
    )
    n_rows, *variable_bytes = rows.agg(count("*"), *string_bytes, *array_bytes).first()
    return n_rows * (ROW_OVERHEAD + FIELD_BYTES * len(leaves)) + sum(variable_bytes)


def no_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark broadcasts neither side. Use when both tables grow with the log.

    Spark estimates from file sizes, and millions of offsets and timestamps can compress enough to look broadcastable.
    """
    return rows.hint("merge")


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the ``rows`` whose keys are in ``build_side``, plus a few false positives, without shuffling ``rows``.

    The Bloom filter is a table of 64-bit words that fits the broadcast threshold regardless of the number of keys.
    Key types must match on both sides. With ``how="left_anti"``, return the complementary rows.
    """
    n_words = max(
        MIN_BLOOM_WORDS,
        SizeThresholds.of(rows.sparkSession).broadcast_bytes // BLOOM_WORD_BYTES,
    )
    hashed = xxhash64(*keys)
    word = pmod(shiftright(hashed, 18), n_words)
    bits = (
        bit_mask(hashed)
        .bitwiseOR(bit_mask(shiftright(hashed, 6)))
        .bitwiseOR(bit_mask(shiftright(hashed, 12)))
    )
    bloom_filter = build_side.groupBy(word.alias("screen_word")).agg(
        bit_or(bits).alias("screen_bits")
    )
    might_contain = (word == F.col("screen_word")) & (
        F.col("screen_bits").bitwiseAND(bits) == bits
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


class Lookup:
    """A stored or cached lookup table, usually small (such as positions per partition), for joining to large tables.

    Its size is measured once. If it fits the broadcast threshold, the large side is not shuffled. Otherwise a shuffle
    join is used and hot keys are salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self.is_small = (
            measure_size_bytes(table)
            <= SizeThresholds.of(table.sparkSession).broadcast_bytes
        )

    def renamed(self, **renames: str) -> "Lookup":
        """Return a copy with the given columns renamed, reusing the size measurement."""
        other = copy.copy(self)
        other.table, other.keys = self.table.withColumnsRenamed(renames), [
            renames.get(key, key) for key in self.keys
        ]
        return other

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table. Supports inner, left, left_semi and left_anti joins."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        if rows.isStreaming:
            # A stream's keys cannot be counted in advance, so skip salting.
            return rows.join(no_broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Run a selective inner join. For a large lookup, a Bloom filter avoids shuffling most unmatched ``rows``."""
        return self.join(
            rows if self.is_small else apply_bloom_filter(rows, self.table, self.keys)
        )

    def omit(self, rows: DataFrame) -> DataFrame:
        """Anti-join, the complement of :meth:`pick`. For a large lookup, reads ``rows`` twice but shuffles few."""
        if self.is_small:
            return self.join(rows, "left_anti")
        false_positives = self.join(
            apply_bloom_filter(rows, self.table, self.keys), "left_anti"
        )
        return false_positives.unionByName(
            apply_bloom_filter(rows, self.table, self.keys, "left_anti")
        )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup`` and join it to ``rows`` as a :class:`Lookup`."""
    return Lookup(materialize(lookup), keys).join(rows, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that mitigates skew by salting each hot key of ``rows`` in proportion to its row count.

    A key is hot if it exceeds the per-task row threshold. The threshold is raised so that at most
    :data:`MAX_SALTED_KEYS` keys qualify, which bounds their broadcast. Only their ``lookup`` rows are replicated.
    The salt derives from row content and input partition id, so it is stable on retry and still spreads identical rows.
    """
    keys = list(keys)
    task_rows = SizeThresholds.of(rows.sparkSession).task_rows
    counts = materialize(
        rows.groupBy(keys)
        .agg(count("*").alias("n_rows"))
        .filter(F.col("n_rows") > task_rows)
    )
    n_hot_rows = counts.agg(total("n_rows")).first()[0]
    if not n_hot_rows:
        return rows.join(no_broadcast(lookup), keys, how)
    threshold = max(task_rows, n_hot_rows // MAX_SALTED_KEYS)
    hot_keys = counts.filter(F.col("n_rows") > threshold).select(
        *keys, ceil_div(F.col("n_rows"), threshold).alias("salts")
    )
    broadcast_keys = broadcast(hot_keys)
    n_salts = coalesce("salts", lit(1))
    hash_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, BinaryType)
    ]
    salt = pmod(F.hash(*hash_columns).cast("bigint") + spark_partition_id(), n_salts)
    salted = (
        rows.join(broadcast_keys, keys, "left").withColumn("salt", salt).drop("salts")
    )
    replicated = (
        lookup.join(broadcast_keys, keys, "left")
        .withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
        .drop("salts")
    )
    return salted.join(no_broadcast(replicated), [*keys, "salt"], how).drop("salt")
