"""Weighted source mixing, where a document may belong to multiple sources.

Document sizes are aggregated by membership pattern, and a minimum-cost flow allocates each pattern to the source
quotas (see ``quota_flow``). A pattern's documents form a sequence ordered by a seeded hash, the sample key
(``ticket``), and repeated once per epoch. Each source is assigned one contiguous segment of that sequence. A segment
reduces to two sample key cutoffs, so each document's copy count is computed independently, without sorting any source.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from logmirror.functions.aggregates import total
from logmirror.llm.corpus import count_words, keyed, restore_input_columns
from logmirror.llm.quota_flow import (
    Pattern,
    Source,
    solve_quota_flow,
    allocate_budget,
    source_order,
)
from logmirror.operators.joins import salted_join
from logmirror.session import SizeThresholds, materialize

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]
JoinFn = Callable[..., DataFrame]

SAMPLE_KEY_BUCKET_SHIFT = 50
STEPS_PER_EPOCH = 8
BYTES_PER_SEGMENT = 200
SEGMENT_SCHEMA = (
    "pattern array<string>, source string, source_size bigint, target double, "
    "begin struct<epochs: bigint, rest: bigint>, end struct<epochs: bigint, rest: bigint>"
)


def _plan_segments(
    pattern_sizes: dict[Pattern, int], weights: Weights, scale: float, max_epochs: int
) -> list[tuple]:
    """Return one ``SEGMENT_SCHEMA`` row per pattern and source, with the bounds of that source's segment."""
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=source_order))
    caps = {source: max_epochs * size for source, size in source_sizes.items()}
    targets = allocate_budget(scale * sum(pattern_sizes.values()), weights, caps)
    quotas = {source: round(target) for source, target in targets.items()}
    allocations = defaultdict(
        Counter, solve_quota_flow(pattern_sizes, quotas, max_epochs, STEPS_PER_EPOCH)
    )

    segments = []
    for pattern, size in pattern_sizes.items():
        end = 0
        for source in pattern:
            begin = end
            end = end + allocations[source][pattern]
            bounds = divmod(begin, size or 1), divmod(end, size or 1)
            segments.append(
                (list(pattern), source, source_sizes[source], targets[source], *bounds)
            )
    return segments


def _choose_join_strategy(spark: SparkSession, segments: list[tuple]) -> JoinFn:
    """Choose the join for a table with at most one row per segment: broadcast if small enough, otherwise salted."""
    if (
        sum(BYTES_PER_SEGMENT + len(ascii(segment[:2])) for segment in segments)
        > SizeThresholds.of(spark).broadcast_bytes
    ):
        return salted_join
    return lambda df, lookup_df, keys, how="inner": df.join(
        broadcast(lookup_df), keys, how
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, remainders: DataFrame, join_fn: JoinFn
) -> DataFrame:
    """For each ``pattern`` and ``rest``, find the cutoff (``last_ticket``) whose cumulative size is nearest ``rest``.

    Cumulative sums over 16,384 sample key buckets locate the cutoff, so only the documents in that bucket are sorted.
    """

    def find_boundary(df: DataFrame, order_col: str, offset: Column) -> DataFrame:
        running_total = offset + F.sum("size").over(
            Window.partitionBy("pattern", "rest").orderBy(order_col)
        )
        offset_df = df.withColumn("before", running_total - col("size"))
        return offset_df.filter(
            (col("before") < col("rest")) & (col("rest") <= col("before") + col("size"))
        )

    doc_sizes = doc_sizes.withColumn(
        "bucket", shiftright("ticket", SAMPLE_KEY_BUCKET_SHIFT)
    )
    buckets = join_fn(
        doc_sizes.groupBy("pattern", "bucket").agg(F.sum("size").alias("size")),
        remainders,
        ["pattern"],
    )
    bucket_docs = join_fn(
        doc_sizes,
        find_boundary(buckets, "bucket", lit(0)).drop("size"),
        ["pattern", "bucket"],
    )
    boundaries = find_boundary(bucket_docs, "ticket", col("before"))
    overshoots = 2 * (col("rest") - col("before")) < col("size")
    return boundaries.groupBy("pattern", "rest").agg(
        F.min(col("ticket") - overshoots.cast("int")).alias("last_ticket")
    )


def _read_count_at(bound: Column) -> Column:
    """Return how many times a document occurs in its pattern's repeated sequence up to ``bound``."""
    return bound["epochs"] + when(col("ticket") <= bound["last_ticket"], 1).otherwise(0)


def _with_draws(
    documents: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    sources: Callable[[Column], Column] = lambda row: array(row["source"]),
    size: Callable[[Column], Column] = lambda row: count_words(row["text"]),
) -> DataFrame:
    spark = documents.sparkSession
    memberships = coalesce(sources(col("row")).cast("array<string>"), array())
    rows = keyed(documents).select(
        "row",
        sort_array(array_distinct(memberships)).alias("pattern"),
        greatest(size(col("row")).cast("bigint"), lit(0)).alias("size"),
        xxhash64(lit(seed), "key").bitwiseOR(1).alias("ticket"),
    )
    doc_sizes = materialize(rows.drop("row"))
    sums = (
        (tuple(pattern), amount)
        for pattern, amount in doc_sizes.groupBy("pattern").agg(total("size")).collect()
    )
    pattern_sizes = dict(
        sorted(sums, key=lambda item: list(map(source_order, item[0])))
    )

    segment_rows = _plan_segments(pattern_sizes, weights, scale, max_epochs)
    segments = spark.createDataFrame(segment_rows, SEGMENT_SCHEMA)
    join_fn = _choose_join_strategy(spark, segment_rows)
    cutoffs = materialize(
        _find_sampling_cutoffs(
            doc_sizes, segments.select("pattern", "end.rest").distinct(), join_fn
        )
    )
    for bound in ("begin", "end"):
        segments = join_fn(
            segments.withColumn("rest", col(bound)["rest"]),
            cutoffs,
            ["pattern", "rest"],
            "left",
        )
        segments = segments.withColumn(
            bound, struct(f"{bound}.epochs", "last_ticket")
        ).drop("last_ticket")
    segment = struct("source", "source_size", "target", "begin", "end")
    plans = segments.groupBy("pattern").agg(
        sort_array(collect_list(segment)).alias("stretches")
    )

    def with_copy_count(segment: Column) -> Column:
        copies = _read_count_at(segment["end"]) - _read_count_at(segment["begin"])
        return segment.withField("copies", copies).dropFields("begin", "end")

    draws = transform(coalesce("stretches", array()), with_copy_count)
    mix_plan = join_fn(rows, plans, ["pattern"], "left").withColumn("draws", draws)
    return mix_plan.withColumn(
        "copies",
        aggregate("draws.copies", lit(0).cast("bigint"), lambda acc, x: acc + x),
    )


def plan_mix(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Compute how many times to sample each document so that each source is within one document of its target size.

    Args:
        weights: a mapping from source to weight, or a function that builds one from the sources found (sorted, nulls
            last). Null is treated as a regular source. A source without a weight gets no quota.
        options: any of

            - ``scale``: the size of the mix as a multiple of the total input size. Defaults to 1.
            - ``max_epochs``: the maximum number of times a document is sampled. Defaults to 2. Each target is capped
              at this multiple of its source's size, and the excess is redistributed to the other sources by weight.
              If overlapping sources cannot all reach their targets within this limit, the total is maximized.
            - ``seed``: the sampling seed. The same seed and rows produce the same mix, regardless of partitioning.
            - ``sources``: a function from the row struct to its array of sources. Defaults to the ``source`` column.
              A document with a null or empty array is never sampled.
            - ``size``: a function from the row struct to its size. Defaults to the word count. Null counts as 0.

    Returns every input row with ``size``, ``copies`` and ``draws`` added, overwriting existing columns with those
    names. ``draws`` holds ``source``, ``source_size``, ``target`` and ``copies`` for each of the document's sources.
    Documents are never split. Duplicate rows and rows with a null id are sampled independently. A few statistics per
    membership pattern are collected to the driver and broadcast, so sources should have low cardinality: datasets or
    domains rather than individual pages.
    """
    return restore_input_columns(
        _with_draws(documents, weights, **options),
        size="size",
        copies="copies",
        draws="draws",
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mix planned by :func:`plan_mix`, emitting each input row unchanged once per sampled copy."""
    mix_plan = _with_draws(documents, weights, **options)
    return restore_input_columns(
        mix_plan.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )
