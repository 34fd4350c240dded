"""Join candidate pairs to their texts for comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    first,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from logmirror.operators.joins import Lookup
from logmirror.session import materialize


def join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate ``pairs`` (``key``, ``other``) and add ``text`` and ``other_text`` from ``texts``.

    ``texts`` (``key``, ``text``) is scanned once, and only texts referenced by a pair are shuffled. A single ``other``
    may account for most pairs, so its pairs are salted into as many buckets as there are shuffle partitions, and its
    text is replicated to each bucket.
    """
    n_salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = (
        struct(col(side).alias("key"), lit(side == "other").alias("is_other"))
        for side in ("key", "other")
    )
    lookup_keys = pairs.select(
        "other", pmod(xxhash64("key"), n_salts).alias("part"), inline(array(*sides))
    )
    joined = Lookup(materialize(lookup_keys.distinct()), ["key"]).pick(
        texts.select("key", "text")
    )
    other_first_window = Window.partitionBy("other", "part").orderBy(desc("is_other"))
    other_text = first("text").over(
        other_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_other_text = joined.withColumn("other_text", other_text)
    return with_other_text.filter("NOT is_other").select(
        "key", "other", "text", "other_text"
    )
