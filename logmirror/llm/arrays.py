"""Vectorised building blocks for tasks that work on Arrow batches of texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
"""2**64 divided by the golden ratio: the usual odd multiplier of Fibonacci hashing."""


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive spans starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def span_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive spans, the number of its span."""
    return np.repeat(np.arange(len(lengths)), lengths)


def span_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sums of integer ``values`` between consecutive ``offsets``; 0 for an empty span."""
    return np.diff(lengths_to_offsets(values)[offsets])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed permutation of 64-bit integers, with the shifts and multipliers of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position up to the end, the eight bytes from there as one integer. Zeros follow the data."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same in every process."""
    n_chunks = np.maximum(1, (lengths + 7) >> 3)
    skipped = 8 * ranges(0, n_chunks)
    left = (np.repeat(lengths, n_chunks) - skipped).astype(np.uint64)
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    chunks = (
        sliding_uint64(data)[np.repeat(starts, n_chunks) + skipped]
        & masks[np.minimum(left, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + left * GOLDEN_GAMMA), lengths_to_offsets(n_chunks)[:-1]
    )


class Texts(NamedTuple):
    """Byte strings laid end to end: number ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """A view of an Arrow string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.offsets[:-1], self.lengths)

    def runs(self, inside: np.ndarray) -> "Spans":
        """The maximal runs of bytes that are marked ``inside``. None crosses from one text into the next."""
        continued = np.zeros(len(inside) + 1, bool)
        continued[1:-1] = inside[1:] & inside[:-1]
        continued[self.offsets] = False
        starts = np.flatnonzero(inside & ~continued[:-1])
        ends = np.flatnonzero(inside & ~continued[1:]) + 1
        return Spans(starts, ends - starts, np.searchsorted(starts, self.offsets))

    def words(self) -> "Spans":
        """The runs of bytes other than ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )


class Spans(NamedTuple):
    """Parts of :class:`Texts`, in order. Those of text ``i`` are numbers ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """``values`` cut into one list between each two consecutive ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Whole rows with about ``n_bytes`` in their column ``text``, so that a task's working arrays stay small."""
    for batch in batches:
        firsts = np.flatnonzero(
            changes(Texts.of(batch["text"]).offsets[:-1] // n_bytes)
        )
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            rows = batch.slice(first, end - first)
            yield rows, Texts.of(rows["text"])
