"""Build the suffix array of a collection of short strings column by column, using sequential spill files.

Each iteration prepends one symbol to every string and merges the new suffixes into the collection's Burrows-Wheeler
transform (BWT) and longest common prefix (LCP) array. Both are streamed in chunks from the previous iteration's files
to new ones. See Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT
of string collections" (2013), and Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large
collections of strings" (2016).
"""

import uuid
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs

from logmirror.llm.arrays import Texts, lengths_to_offsets

CHUNK_ROWS = 1 << 17


class SuffixIndex(NamedTuple):
    """Sorted suffixes, empty ones first, each with its string index, start offset and LCP with the previous suffix."""

    strings: np.ndarray
    starts: np.ndarray
    lcp: np.ndarray


class _Suffixes(NamedTuple):
    """One suffix per string, with its row index and its LCP with the previous and next rows."""

    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _SuffixExtender:
    """Scans one iteration's BWT and LCP chunks to compute the insertion row of each string's next longer suffix.

    That suffix's neighbours derive from the nearest preceding and following rows with the same BWT symbol. Its LCP with
    each neighbour is one plus the minimum LCP over the range between the rows.
    """

    def __init__(self, n_strings: int, n_symbols: int, max_lcp: int):
        self.longest = max_lcp
        self.rank, self.above, self.below = np.zeros((3, n_strings), np.int64)
        self.seen = np.zeros(n_symbols, np.int64)
        self.smallest_since = np.full(n_symbols, -1)
        self.waiting = np.full(n_symbols, -1)

    def see(
        self,
        bwt: np.ndarray,
        lcp: np.ndarray,
        is_new: np.ndarray,
        positions: np.ndarray,
        string_ids: np.ndarray,
    ):
        """Process the next chunk, which holds the newly inserted suffixes of ``string_ids`` at ascending ``positions``."""
        lcp = np.append(lcp, lcp.dtype.type(self.longest))
        by_symbol = np.argsort(bwt, kind="stable")
        ends = np.searchsorted(
            bwt, np.arange(len(self.seen), dtype=bwt.dtype), "right", by_symbol
        )
        starts = np.append(0, ends[:-1])
        present = np.flatnonzero(ends > starts)

        pending = present[self.waiting[present] >= 0]
        head_min = self._smallest(
            lcp, np.zeros_like(pending), by_symbol[starts[pending]] + 1
        )
        self.below[self.waiting[pending]] = 1 + np.minimum(
            head_min, self.smallest_since[pending]
        )
        self.waiting[present] = -1

        slots = np.flatnonzero(is_new.take(by_symbol))
        slots = slots[np.argsort(by_symbol[slots])]
        symbols = bwt[positions]
        is_first = slots == starts[symbols]
        is_last = slots == ends[symbols] - 1
        min_above = self._smallest(
            lcp, np.where(is_first, 0, by_symbol[slots - 1] + 1), positions + 1
        )
        min_below = self._smallest(lcp, positions + 1, by_symbol[slots + ~is_last] + 1)
        self.rank[string_ids] = self.seen[symbols] + slots - starts[symbols]
        self.above[string_ids] = 1 + np.where(
            is_first, np.minimum(min_above, self.smallest_since[symbols]), min_above
        )
        self.below[string_ids] = np.where(is_last, 0, 1 + min_below)
        self.waiting[symbols[is_last]] = string_ids[is_last]

        self.seen += ends - starts
        self.smallest_since = np.minimum(self.smallest_since, lcp.min())
        tail_starts = by_symbol[ends[present] - 1] + 1
        self.smallest_since[present] = self._smallest(
            lcp, tail_starts, np.full_like(tail_starts, len(bwt))
        )

    def next_suffixes(self, symbols: np.ndarray) -> _Suffixes:
        """Return the suffixes formed by prepending ``symbols``. Row indices start after the empty suffixes."""
        rows = lengths_to_offsets(self.seen)[symbols] + self.rank
        return _Suffixes(
            rows,
            np.minimum(self.above, self.longest),
            np.minimum(self.below, self.longest),
        )

    @staticmethod
    def _smallest(lcp: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # ``reduceat`` also reduces the gaps between consecutive ranges. Reversing the ranges makes those gaps empty.
        bounds = np.column_stack((starts, ends))[::-1].ravel()
        return np.minimum.reduceat(lcp, bounds)[::2][::-1].astype(np.int64)


def _merge_chunk(
    source: pa.NativeFile, is_old: np.ndarray, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    chunk = np.empty(len(is_old), values.dtype)
    chunk[is_old] = np.frombuffer(
        source.read((len(is_old) - len(positions)) * values.itemsize), values.dtype
    )
    chunk[positions] = values
    return chunk


def _insert_suffixes(
    files: list[pa.NativeFile],
    n_rows: int,
    suffixes: _Suffixes,
    symbols: np.ndarray,
    extender: _SuffixExtender,
    chunk_rows: int,
) -> None:
    """Copy the BWT and LCP from the first two ``files`` to the last two, inserting ``suffixes`` at their rows."""
    old_bwt, old_lcp, new_bwt, new_lcp = files
    order = np.argsort(suffixes.rows)
    rows = suffixes.rows[order]
    above = suffixes.above.astype(np.min_scalar_type(extender.longest))
    for low in range(0, n_rows, chunk_rows):
        high = min(low + chunk_rows, n_rows)
        before_low, start, before_high, end = np.searchsorted(
            rows, [low - 1, low, high - 1, high]
        )
        ids = order[start:end]
        positions = rows[start:end] - low
        is_old = np.ones(high - low, bool)
        is_old[positions] = False
        bwt = _merge_chunk(old_bwt, is_old, positions, symbols[ids])
        lcp = _merge_chunk(old_lcp, is_old, positions, above[ids])
        lcp[rows[before_low:before_high] + 1 - low] = suffixes.below[
            order[before_low:before_high]
        ]
        new_bwt.write(bwt)
        new_lcp.write(lcp)
        extender.see(bwt, lcp, ~is_old, positions, ids)


def build_suffix_index(
    texts: Texts, max_lcp: int, spill_uri: str, chunk_rows: int = CHUNK_ROWS
) -> SuffixIndex:
    """Build a suffix index over one or more ``texts``, capping LCP values at ``max_lcp``.

    Spill files are written to a temporary directory under ``spill_uri``, which is deleted afterwards.
    """
    used = np.bincount(texts.data, minlength=256) > 0
    n_symbols = int(used.sum()) + 1
    encoded = np.cumsum(used).astype(np.min_scalar_type(n_symbols - 1))[texts.data]
    # Columns are processed right to left, so longer strings are added first. Symbol 0 is the start-of-string sentinel.
    by_length = np.argsort(-texts.lengths, kind="stable")
    text_offsets = texts.offsets[by_length]
    columns = list(enumerate(np.cumsum(np.bincount(texts.lengths)[::-1])[::-1]))[::-1]

    fs, spill_root = pa.fs.FileSystem.from_uri(spill_uri)
    spill_dir = f"{spill_root}/columns-{uuid.uuid4().hex}"
    fs.create_dir(spill_dir)
    try:
        suffixes, n_rows, paths = _Suffixes(*np.zeros((3, 0), np.int64)), 0, []
        for column, n_strings in columns:
            new_string_ids = np.arange(len(suffixes.rows), n_strings)
            lcps = (
                np.append(side, np.zeros_like(new_string_ids))
                for side in (suffixes.above, suffixes.below)
            )
            suffixes = _Suffixes(
                np.append(suffixes.rows + n_strings, new_string_ids), *lcps
            )
            symbols = (
                encoded[text_offsets[:n_strings] + column - 1]
                if column
                else np.zeros(n_strings, encoded.dtype)
            )
            extender, n_rows = (
                _SuffixExtender(n_strings, n_symbols, max_lcp),
                n_rows + n_strings,
            )
            old_paths, paths = paths, [
                f"{spill_dir}/{column}.bwt",
                f"{spill_dir}/{column}.lcp",
            ]
            with ExitStack() as stack:
                sources = [
                    stack.enter_context(fs.open_input_stream(path))
                    for path in old_paths
                ]
                targets = [
                    stack.enter_context(fs.open_output_stream(path)) for path in paths
                ]
                files = (sources or [pa.BufferReader(b"")] * 2) + targets
                _insert_suffixes(files, n_rows, suffixes, symbols, extender, chunk_rows)
            for path in old_paths:
                fs.delete_file(path)
            suffixes = extender.next_suffixes(symbols)
        with fs.open_input_stream(paths[0]) as bwt_file, fs.open_input_stream(
            paths[1]
        ) as lcp_file:
            bwt = np.frombuffer(bwt_file.read(), encoded.dtype)
            lcp = np.frombuffer(lcp_file.read(), np.min_scalar_type(max_lcp))
    finally:
        fs.delete_dir(spill_dir)

    # The LF mapping links each suffix to the next longer one. Follow it from each empty suffix to visit all suffixes.
    lf_mapping, string_ids, starts = np.empty((3, n_rows), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(n_rows)
    rows = np.zeros(0, np.int64)
    for column, n_strings in columns:
        rows = np.append(lf_mapping[rows], np.arange(len(rows), n_strings))
        string_ids[rows], starts[rows] = by_length[:n_strings], column
    return SuffixIndex(string_ids, starts, lcp)
