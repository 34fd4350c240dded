"""Near-duplicate vector detection using nearest-neighbour descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated into one weighted node. Each node's neighbour list is seeded from random-hyperplane
orderings, then refined iteratively by comparing each node's neighbours pairwise. A list doubles in capacity when it
fills with links (pairs that meet the cosine threshold). If it saturates at maximum capacity, the search expands to the
node's whole component, where links are counted in tiles to avoid materializing every pair of a near-duplicate cluster.
Finally, recall is measured by brute-force search on a sample, and the search repeats with more orderings if too low.
"""

import math
import warnings
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from logmirror.functions.aggregates import total
from logmirror.functions.clock import ceil_div
from logmirror.llm.components import (
    connected_components,
    with_component,
    with_component_id,
    with_first_occurrence,
)
from logmirror.llm.corpus import keyed
from logmirror.llm.neighbour_blocks import (
    NNDescentConfig,
    split_by_space,
    propose_neighbours,
    tree_codes,
    unit_vectors,
)
from logmirror.operators.joins import Lookup, join_lookup, no_broadcast
from logmirror.session import materialize

TILE_NODES = 1024
CANDIDATE_SCHEMA = "key bigint, other bigint, cosine double"
LINK_COUNT_SCHEMA = "key bigint, n_links bigint"


class NearDuplicates(NamedTuple):
    """Deduplication results with one row per vector, and the recall measured on the audit sample."""

    vectors: DataFrame
    recall: float


class NeighbourGraph:
    """Tracks neighbour lists and bridge edges for ``nodes`` (``key``, ``space``, ``vector``, ``weight``)."""

    def __init__(self, nodes: DataFrame, descent: NNDescentConfig):
        self.nodes, self.descent = nodes, descent
        self._vectors = Lookup(nodes.select("key", "vector", "weight"), ["key"])
        self._is_link = col("cosine") >= descent.threshold
        self._round = 0
        self.lists = nodes.sparkSession.createDataFrame(
            [], f"{CANDIDATE_SCHEMA}, round int"
        ).limit(0)
        self._bridges = self.lists.select("key", "other")

    def seed(self, trees: range) -> None:
        """Seed the lists from nearby nodes in each tree's ordering. Range partitioning splits spaces of any size."""
        nodes = self.nodes.drop("weight")
        encode = partial(tree_codes, trees=trees, seed=self.descent.seed)
        encoded = nodes.mapInArrow(
            encode, f"{nodes.schema.toDDL()}, tree bigint, code bigint"
        )
        cells = encoded.select(
            concat_ws(" ", "tree", "space").alias("cell"), "code", "key", "vector"
        )
        sort_keys = ["cell", "code", "key"]
        self._absorb(
            cells.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            self.descent.block,
        )

    def descend(self) -> None:
        """Compare neighbours of neighbours until a round's relative gain in links is at most ``min_gain``."""
        max_cell_size = 1 + self.descent.capacities[-1] + self.descent.neighbours
        n_links = self.lists.filter(self._is_link).count()
        while True:
            members = self._vectors.join(self._neighbourhoods()).drop("weight")
            self._absorb(
                members.repartition("cell").sortWithinPartitions("cell", "key"),
                max_cell_size,
            )
            prev_n_links = n_links
            n_links = self.lists.filter(self._is_link).count()
            if n_links <= prev_n_links * (1 + self.descent.min_gain):
                return

    def _neighbourhoods(self) -> DataFrame:
        """Group each node, its neighbours and a sample of its reverse neighbours into a ``cell``, if any are new.

        Sampling takes the nearest reverse neighbour per hash bucket, which runs before the shuffle even for hub nodes.
        """
        bucket = pmod(xxhash64("key", lit(self._round)), self.descent.neighbours)
        sampled = self.lists.groupBy("other", bucket).agg(
            F.max(struct("cosine", "key", "round")).alias("nearest")
        )
        reverse_neighbours = sampled.select("other", "nearest.key", "nearest.round")
        entries = self.lists.select("key", "other", "round").union(reverse_neighbours)
        neighbourhoods = entries.groupBy(col("key").alias("cell")).agg(
            collect_set("other").alias("others"), F.max("round").alias("round")
        )
        members = explode(array_append("others", col("cell"))).alias("key")
        return neighbourhoods.filter(col("round") == self._round).select(
            "cell", members
        )

    def _absorb(self, cells: DataFrame, block: int) -> None:
        """Compare vectors within each of the sorted ``cells`` and merge the candidates into the neighbour lists."""
        self._round += 1
        candidates = cells.mapInArrow(
            partial(propose_neighbours, block=block, descent=self.descent),
            CANDIDATE_SCHEMA,
        )
        pairs = candidates.groupBy(
            "key", "other", col("cosine").isNull().alias("is_bridge")
        )
        edges = materialize(pairs.agg(F.max("cosine").alias("cosine")))
        self._bridges = self._bridges.union(
            edges.filter("is_bridge").select("key", "other")
        )
        entries = self.lists.union(
            edges.filter("NOT is_bridge").select(
                "key", "other", "cosine", lit(self._round)
            )
        )
        entries = entries.groupBy("key", "other").agg(
            F.max("cosine").alias("cosine"), F.min("round").alias("round")
        )

        by_key = Window.partitionBy("key")
        capacities = self.descent.capacities
        ranked = entries.withColumn(
            "rank", row_number().over(by_key.orderBy(desc("cosine"), "other"))
        )
        top_k = ranked.filter(col("rank") <= capacities[-1]).withColumn(
            "n_links", count_if(self._is_link).over(by_key)
        )
        unsaturated = (
            when(col("n_links") < capacity, capacity) for capacity in capacities
        )
        pruned = top_k.filter(
            col("rank") <= coalesce(*unsaturated, lit(capacities[-1]))
        )
        self.lists = materialize(pruned.select(self.lists.columns))

    def links(self) -> tuple[DataFrame, Lookup]:
        """Return the weighted link count of each node that has links, and the connected components."""
        components = connected_components(self._bridges.distinct())
        links = self.lists.filter(self._is_link).withColumn(
            "n_listed", count("*").over(Window.partitionBy("key"))
        )
        is_saturated = col("n_listed") == self.descent.capacities[-1]
        # An unsaturated node's list holds all of its links. Only links between two saturated nodes can be missing.
        unsaturated = links.filter(~is_saturated)
        symmetric = (
            unsaturated.select("key", "other")
            .union(unsaturated.select("other", "key"))
            .distinct()
        )
        weighted = (
            self._vectors.renamed(key="other")
            .join(symmetric)
            .select("key", col("weight").alias("n_links"))
        )
        saturated = with_component(
            self._vectors.join(links.filter(is_saturated).select("key").distinct()),
            components,
        )
        counts = weighted.union(
            _count_within_components(saturated, self.descent.threshold)
        )
        return (
            materialize(counts.groupBy("key").agg(F.sum("n_links").alias("n_links"))),
            components,
        )


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _count_within_components(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return ``LINK_COUNT_SCHEMA`` rows that sum to each node's weighted link count among its component's ``nodes``.

    Core nodes, those within half the threshold angle of the component's centroid, are all linked to each other and
    need no pairwise comparison. The remaining (rim) nodes are compared against the whole component in tiles.
    """
    nodes = materialize(nodes.withColumn("norm", sqrt(_dot("vector", "vector"))))
    values = nodes.select(
        "component", "norm", posexplode("vector").alias("axis", "value")
    )
    means = values.groupBy("component", "axis").agg(
        avg(try_divide("value", "norm")).alias("mean")
    )
    centroid = sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre")
    centroid_cosine = try_divide(
        _dot("vector", "centre"), col("norm") * sqrt(_dot("centre", "centre"))
    )
    in_core = coalesce(
        centroid_cosine.between(math.cos(math.acos(threshold) / 2) + 1e-9, 1 + 1e-9),
        lit(False),
    )
    with_centroid = join_lookup(
        nodes, means.groupBy("component").agg(centroid), ["component"]
    )
    nodes = materialize(
        with_centroid.select(
            "component", "key", "vector", "weight", in_core.alias("in_core")
        )
    )

    in_core = col("in_core")
    component_stats = nodes.groupBy("component").agg(
        total(when(in_core, col("weight"))).alias("core_weight"),
        ceil_div(count_if(in_core), TILE_NODES).alias("n_core_tiles"),
        ceil_div(count_if(~in_core), TILE_NODES).alias("n_rim_tiles"),
    )
    nodes = join_lookup(nodes, component_stats, ["component"])
    n_rim_tiles = col("n_rim_tiles")
    rim_tile = pmod(xxhash64("key"), n_rim_tiles)
    core_tile = n_rim_tiles + pmod(xxhash64("key"), "n_core_tiles")
    n_other_tiles = n_rim_tiles + when(in_core, 0).otherwise(col("n_core_tiles"))
    tiled = nodes.filter(n_rim_tiles > 0).select(
        "component",
        "key",
        "vector",
        "weight",
        when(in_core, core_tile).otherwise(rim_tile).alias("tile"),
        explode(sequence(lit(0).cast("bigint"), n_other_tiles - 1)).alias("met_tile"),
    )

    def count_links(pair: pa.Table) -> pa.Table:
        keys, weights, tile, other_tile = (
            pair[name].to_numpy() for name in ("key", "weight", "tile", "met_tile")
        )
        normalized = unit_vectors(pair["vector"].combine_chunks())
        linked = (normalized @ normalized.T >= threshold) & (
            other_tile[:, None] == tile
        )
        np.fill_diagonal(linked, False)
        return pa.table({"key": keys, "n_links": linked @ weights})

    tile_pairs = tiled.groupBy(
        "component", least("tile", "met_tile"), greatest("tile", "met_tile")
    )
    core_counts = nodes.filter(in_core).select(
        "key", col("core_weight") - col("weight")
    )
    return tile_pairs.applyInArrow(count_links, LINK_COUNT_SCHEMA).union(core_counts)


def _sample_exact_link_counts(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Compute weighted link counts (``n_true``) by brute force for a bounded sample, omitting nodes with no links."""
    sample = (
        nodes.sort(xxhash64("key", lit(descent.seed)))
        .limit(descent.audit_queries)
        .toArrow()
    )
    spaces = split_by_space(sample.combine_chunks().to_batches())
    queries = {
        space: (batch["key"].to_numpy(), unit_vectors(batch["vector"]))
        for space, batch in spaces
    }
    broadcast_queries = nodes.sparkSession.sparkContext.broadcast(queries)

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, batch in split_by_space(batches):
            if space in broadcast_queries.value:
                query_keys, query_vectors = broadcast_queries.value[space]
                for start in range(0, len(batch), TILE_NODES):
                    tile = batch.slice(start, TILE_NODES)
                    linked = (
                        query_vectors @ unit_vectors(tile["vector"]).T
                        >= descent.threshold
                    )
                    linked &= query_keys[:, None] != tile["key"].to_numpy()
                    yield pa.record_batch(
                        {
                            "key": query_keys,
                            "n_links": linked @ tile["weight"].to_numpy(),
                        }
                    )

    counts = nodes.mapInArrow(count_links, LINK_COUNT_SCHEMA).filter(col("n_links") > 0)
    return materialize(counts.groupBy("key").agg(F.sum("n_links").alias("n_true")))


def _with_space_and_fingerprint(embeddings: DataFrame) -> DataFrame:
    """Add ``space`` (dimension and label) and ``fingerprint``, which is null for rows that cannot be linked."""
    keyed_df = keyed(embeddings.select("vec_id", "label", "embedding"), "vec_id")
    vector = col("row.embedding")
    label = col("row.label")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    fingerprint = struct(
        *(xxhash64(lit(half), label, vector).alias(half) for half in ("high", "low"))
    )
    return keyed_df.select(
        "key",
        col("row.vec_id").cast("bigint").alias("vec_id"),
        concat_ws(" ", array_size(vector), label.cast("string")).alias("space"),
        vector.alias("vector"),
        when(label.isNotNull() & is_valid, fingerprint).alias("fingerprint"),
    )


def group_similar_vectors(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> NearDuplicates:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity of at least ``descent.threshold``.

    Pairs below the threshold are never linked; the audited recall estimates the fraction of qualifying pairs found.
    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are never linked. Repeated rows are linked like any other duplicates, and other
    columns are not read.

    The result has one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id; null
    only if all are null) and ``kept``, which is true for one row per component.
    """
    df = with_first_occurrence(
        materialize(_with_space_and_fingerprint(embeddings)), col("key")
    )
    distinct = df.filter(col("fingerprint").isNotNull() & (col("key") == col("first")))
    nodes = materialize(
        distinct.select("key", "space", "vector", col("n_copies").alias("weight"))
    )
    graph = NeighbourGraph(nodes, descent)
    exact = _sample_exact_link_counts(nodes, descent)
    trees = range(descent.n_trees)
    for _ in range(descent.max_passes):
        graph.seed(trees)
        graph.descend()
        counts, components = graph.links()
        node_recall = coalesce("n_links", lit(0)) / col("n_true")
        recall = (
            exact.join(no_broadcast(counts), "key", "left")
            .agg(coalesce(avg(node_recall), lit(1.0)))
            .first()[0]
        )
        if recall >= descent.min_recall:
            break
        trees = range(trees.stop, trees.stop + 2 * len(trees))
    else:
        warnings.warn(
            f"the audited recall is only {recall:.3f} after {descent.max_passes} passes",
            stacklevel=2,
        )

    members = with_component(
        df.select("key", "vec_id", "first", "n_copies"), components, "first"
    )
    members = with_component_id(
        Lookup(counts, ["key"]).renamed(key="first").join(members, "left"), "vec_id"
    )
    n_links = col("n_copies") - 1 + coalesce("n_links", lit(0))
    return NearDuplicates(
        members.select("vec_id", n_links.alias("n_links"), "component_id", "kept"),
        recall,
    )
