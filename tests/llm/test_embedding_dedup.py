import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logmirror.llm import embedding_dedup, jobs
from logmirror.llm.embedding_dedup import NeighbourGraph, group_similar_vectors
from logmirror.llm.neighbour_blocks import NNDescentConfig
from tests.llm.support import collect_tuples, sort_by_id, find_component_roots

VECTOR_TYPE = pa.list_(pa.float32())
EMBEDDING_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "embedding": VECTOR_TYPE,
        "label": pa.int32(),
        "key": pa.string(),
    }
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def brute_force_groups(rows):
    rows = sort_by_id(rows)
    unit_vectors = {
        node: np.array(vector) / math.hypot(*vector)
        for node, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    edges = [
        (src, dst)
        for src, src_vec in unit_vectors.items()
        for dst, dst_vec in unit_vectors.items()
        if src != dst
        and rows[src][2] == rows[dst][2]
        and len(src_vec) == len(dst_vec)
        and src_vec @ dst_vec >= 0.98
    ]
    degrees = Counter(src for src, _ in edges)
    roots = find_component_roots(len(rows), edges)
    return Counter(
        (rows[node][0], degrees[node], rows[root][0], node == root)
        for node, root in enumerate(roots)
    )


def make_cluster(rng, size, stddev):
    return list(rng.standard_normal(24) + stddev * rng.standard_normal((size, 24)))


def test_pairs_chains_and_dense_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_NODES", 30)
    rng = np.random.default_rng(1)
    vectors = (
        make_cluster(rng, 120, 0.03)
        + make_cluster(rng, 150, 0.11)
        + make_cluster(rng, 20, 0.12)
        + make_cluster(rng, 200, 100)
    )
    vectors += [vector for _ in range(30) for vector in make_cluster(rng, 2, 0.14)]
    vectors += [
        np.r_[math.cos(0.15 * step), math.sin(0.15 * step), np.zeros(22)]
        for step in range(12)
    ]
    vectors += vectors[100:140] + vectors[119:121] * 10
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.astype(np.float32).tolist(), int(vec_id % 9 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    groups = group_similar_vectors(embeddings(spark, rows), NNDescentConfig(block=128))
    assert Counter(collect_tuples(groups.vectors)) == brute_force_groups(rows)
    assert groups.recall == 1


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (None, [2.0**120, 0.0], 1),
        (None, [0.0, 1.0], 1),
    ]
    assert Counter(
        collect_tuples(group_similar_vectors(embeddings(spark, rows)).vectors)
    ) == brute_force_groups(rows)


def test_empty_input_returns_no_rows_and_full_recall(spark):
    groups = group_similar_vectors(embeddings(spark, []))
    assert (groups.vectors.count(), groups.recall) == (0, 1)


def test_nn_descent_finds_edges_missed_by_seeding(spark):
    rng = np.random.default_rng(2)
    vectors = [
        vector.tolist() for _ in range(15) for vector in make_cluster(rng, 9, 0.03)
    ]
    rows = [(key, "one space", vector, 1) for key, vector in enumerate(vectors)]
    nodes_df = spark.createDataFrame(
        rows, "key bigint, space string, vector array<double>, weight bigint"
    ).checkpoint()
    graph = NeighbourGraph(nodes_df, NNDescentConfig(block=2))
    graph.seed(range(3))
    n_seeded_edges = graph.lists.filter("cosine >= 0.98").count()
    graph.descend()
    assert (
        n_seeded_edges < 15 * 9 * 6
        and graph.lists.filter("cosine >= 0.98").count() == 15 * 9 * 8
    )


def test_audit_warns_on_low_recall(spark):
    vectors = np.random.default_rng(3).standard_normal((200, 24))
    low_recall_config = NNDescentConfig(
        threshold=0.4, n_trees=1, block=2, min_gain=1000, max_passes=1
    )
    with pytest.warns(UserWarning, match="recall"):
        groups = group_similar_vectors(
            embeddings(spark, [(n, row.tolist(), 0) for n, row in enumerate(vectors)]),
            low_recall_config,
        )
    assert 0 < groups.recall < 0.9


def test_similar_vectors_job_matches_brute_force(spark, sample):
    rows = collect_tuples(
        spark.read.parquet(f"{sample}/embeddings.parquet"),
        "vec_id",
        "embedding",
        "label",
    )
    assert Counter(
        collect_tuples(jobs.similar_vectors(spark, sample).drop("audited_recall"))
    ) == brute_force_groups(rows)
