"""Executor-side steps of NN-Descent: compare vectors within blocks of bounded size."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logmirror.llm.arrays import changes

CODE_BITS = 62


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-Descent.

    Attributes:
        threshold: minimum cosine similarity for an edge between two vectors.
        neighbours: initial neighbour list capacity. It doubles whenever every entry meets the threshold.
        doublings: maximum doublings per list. A list that is still saturated is expanded to its connected component.
        n_trees: number of random-hyperplane orderings that seed the first pass. Doubles with each further pass.
        block: number of consecutive vectors in an ordering that are compared with each other.
        min_gain: minimum relative increase in edges per iteration for the descent to continue.
        audit_queries: number of sampled vectors whose edges are counted by brute force to estimate recall.
        min_recall: mean recall per audit query at which the search stops.
        max_passes: maximum number of passes. If recall is still too low, it is reported with a warning.
        seed: random seed for the hyperplanes and the samples.
    """

    threshold: float = 0.98
    neighbours: int = 6
    doublings: int = 2
    n_trees: int = 10
    block: int = 256
    min_gain: float = 0.001
    audit_queries: int = 2048
    min_recall: float = 0.98
    max_passes: int = 4
    seed: int = 0

    @property
    def capacities(self) -> list[int]:
        return [self.neighbours << doubling for doubling in range(self.doublings + 1)]


def unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_value_runs(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[object, slice]]:
    """Return the value and row slice of each run of consecutive equal values in ``column``."""
    encoded = batch[column].dictionary_encode()
    starts = np.flatnonzero(changes(encoded.indices.to_numpy()))
    return zip(
        batch[column].take(starts).to_pylist(),
        map(slice, starts.tolist(), [*starts[1:].tolist(), len(batch)]),
    )


def split_by_space(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Group each batch by ``space`` and yield ``(space, rows)`` pairs."""
    for batch in batches:
        batch = batch.sort_by("space")
        yield from (
            (space, batch[rows]) for space, rows in iter_value_runs(batch, "space")
        )


def tree_codes(
    batches: Iterable[pa.RecordBatch], trees: range, seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per tree, with its random-hyperplane hash for that tree as ``code``."""
    for _, rows in split_by_space(batches):
        vectors = unit_vectors(rows["vector"])
        for tree in trees:
            planes = np.random.default_rng([seed, tree]).standard_normal(
                (vectors.shape[1], CODE_BITS)
            )
            codes = (vectors @ planes > 0) @ (1 << np.arange(CODE_BITS))
            yield rows.append_column(
                "tree", pa.array(np.full(len(rows), tree))
            ).append_column("code", pa.array(codes))


def _iter_cell_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys and unit vectors of each ``cell`` run in blocks of up to ``block_size``, overlapping by half."""
    current_cell = keys = vectors = None
    for batch in batches:
        batch_keys = batch["key"].to_numpy()
        batch_vectors = batch["vector"]
        for cell, rows in iter_value_runs(batch, "cell"):
            if cell == current_cell:
                keys = np.append(keys, batch_keys[rows])
                vectors = np.vstack((vectors, unit_vectors(batch_vectors[rows])))
            else:
                if keys is not None:
                    yield keys, vectors
                current_cell = cell
                keys = batch_keys[rows]
                vectors = unit_vectors(batch_vectors[rows])
            while len(keys) > block_size:
                yield keys[:block_size], vectors[:block_size]
                keys = keys[block_size // 2 :]
                vectors = vectors[block_size // 2 :]
    if keys is not None:
        yield keys, vectors


def _component_roots(keys: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest key in each key's connected component within a block."""
    roots = keys
    while not np.array_equal(
        roots, new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ):
        roots = new_roots
    return roots


def _generate_candidates(
    keys: np.ndarray, vectors: np.ndarray, descent: NNDescentConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    adjacency = cosines >= descent.threshold
    capacities = np.array(descent.capacities)
    capacity = np.minimum(
        capacities[np.searchsorted(capacities[:-1], adjacency.sum(axis=1), "right")],
        len(keys) - 1,
    )
    row, rank = np.nonzero(np.arange(capacity.max()) < capacity[:, None])
    column = np.argsort(-cosines, axis=1)[row, rank]
    yield keys[row], keys[column], cosines[row, column]
    if adjacency.any():
        roots = _component_roots(keys, adjacency)
        is_non_root = roots != keys
        yield keys[is_non_root], roots[is_non_root], np.full(is_non_root.sum(), np.nan)


def propose_neighbours(
    batches: Iterable[pa.RecordBatch], block: int, descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's nearest neighbours within its blocks as ``key``, ``other`` and ``cosine``.

    Rows with a null cosine connect a vector to the root of its connected component in the block. They preserve
    connectivity when a neighbour list is too short to hold all of a vector's edges.
    """
    buffer, n_buffered = [], 0

    def build_batch() -> pa.RecordBatch:
        columns = (
            pa.array(np.concatenate(chunks), from_pandas=True)
            for chunks in zip(*buffer)
        )
        return pa.record_batch(list(columns), names=["key", "other", "cosine"])

    for keys, vectors in _iter_cell_blocks(batches, block):
        buffer += _generate_candidates(keys, vectors, descent)
        n_buffered += len(keys)
        if n_buffered > 8192:
            yield build_batch()
            buffer, n_buffered = [], 0
    if buffer:
        yield build_batch()
