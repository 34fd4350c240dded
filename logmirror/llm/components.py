"""Group rows into exact duplicates or connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from logmirror.operators.joins import Lookup, join_lookup
from logmirror.session import materialize


def with_first_occurrence(df: DataFrame, position: Column) -> DataFrame:
    """Add ``first`` (the minimum ``position``) and ``n_copies`` (the row count) for each ``fingerprint``.

    Rows with a null fingerprint are treated as unique. Groups of any size are partially aggregated before the shuffle.
    """
    groups = df.groupBy("fingerprint").agg(
        F.min(position).alias("first"), count("*").alias("n_copies")
    )
    joined = join_lookup(
        df, groups.filter(col("n_copies") > 1), ["fingerprint"], "left"
    )
    return joined.withColumns(
        {"first": coalesce("first", position), "n_copies": coalesce("n_copies", lit(1))}
    )


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [greatest(src, dst).alias("key"), least(src, dst).alias("other")]


def connected_components(links: DataFrame) -> Lookup:
    """Map each ``key`` in the edge list ``links`` (``key``, ``other``) to its smallest connected key, ``component``.

    The smallest key of each component is omitted. In each iteration, a node's smallest neighbour is its parent. The
    edge to the parent is redirected to the grandparent, and every other edge to the parents of its endpoints. The edge
    count never grows and path lengths halve, converging to one star per component. Each iteration is checkpointed.
    """
    key, other = col("key"), col("other")
    edges = materialize(links.filter(key != other).select(_orient_edge(key, other)))
    while True:
        parents = Lookup(
            materialize(edges.groupBy("key").agg(F.min("other").alias("parent"))),
            ["key"],
        )
        with_parents = parents.renamed(key="other", parent="other_parent").join(
            parents.join(edges), "left"
        )
        new_src = when(other == col("parent"), key).otherwise(col("parent"))
        new_dst = coalesce("other_parent", other)
        new_edges = with_parents.filter(new_src != new_dst).select(
            _orient_edge(new_src, new_dst)
        )
        if not with_parents.filter(
            (other != new_dst) | (new_src != key) & (new_src != new_dst)
        ).count():
            return parents.renamed(parent="component")
        edges = materialize(new_edges.distinct())


def with_component(df: DataFrame, components: Lookup, key: str = "key") -> DataFrame:
    """Add the ``component`` of each row's ``key``. A key with no edges is its own component."""
    return (
        components.renamed(key=key)
        .join(df, "left")
        .withColumn("component", coalesce("component", key))
    )


def with_component_id(df: DataFrame, id_column: str) -> DataFrame:
    """Flag the row whose ``key`` equals its ``component`` as ``kept``, and use its id as the ``component_id``."""
    df = materialize(df).withColumn("kept", col("key") == col("component"))
    groups = df.groupBy("component").agg(
        F.min(id_column).alias("smallest_id"), count("*").alias("n_rows")
    )
    joined = join_lookup(
        df, groups.filter(col("n_rows") > 1).drop("n_rows"), ["component"], "left"
    )
    return joined.withColumn("component_id", coalesce("smallest_id", id_column)).drop(
        "smallest_id"
    )
