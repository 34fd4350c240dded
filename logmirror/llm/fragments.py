"""Split texts into overlapping fragments so that identical byte windows fall in fragments with the same anchor.

A window's anchor is its minimizer (the smallest hash among its n-grams), so it depends only on the window's bytes.
A fragment is a run of consecutive windows that share an anchor.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from logmirror.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    changes,
    sliding_uint64,
    span_indices,
    ranges,
    mix64,
)

WINDOWS_AT_ONCE = 1 << 16


class Fragments(NamedTuple):
    """Fragment spans in ``Texts.data``, their anchors, and whether each fragment may contain duplicate windows."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def _expand_windows(
    values: np.ndarray, span: int, width: int, merge: Callable[..., np.ndarray]
) -> np.ndarray:
    """Expand sliding-window aggregates from ``span`` to ``width`` positions by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = merge(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _iter_fragment_blocks(
    texts: Texts, window: int, gram: int, most_windows: int
) -> Iterator[Fragments]:
    grams_per_window = window - gram + 1
    boundaries = np.concatenate((texts.offsets, texts.offsets - window + 1))
    for offset in range(0, len(texts.data) - window + 1, WINDOWS_AT_ONCE):
        data = texts.data[offset : offset + WINDOWS_AT_ONCE + window - 1]
        base_grams, span = (
            (sliding_uint64(data)[: len(data) - 7], 8)
            if gram >= 8
            else (data.astype(np.uint64), 1)
        )
        hashes = _expand_windows(base_grams * GOLDEN_GAMMA, span, gram, _combine_hashes)
        minima = _expand_windows(hashes, 1, grams_per_window, np.minimum)

        is_start = changes(minima)
        is_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + len(minima))]
            - offset
        ] = True
        # Unless a copy of the minimizer enters or leaves, its position differs in each window, so no two are equal.
        repeats = np.append(
            False,
            (hashes[: len(minima) - 1] == minima[1:])
            | (hashes[grams_per_window:] == minima[1:]),
        )
        starts = np.flatnonzero(is_start)
        n_windows = np.diff(starts, append=len(minima))
        periodic = np.logical_or.reduceat(repeats & ~is_start, starts)

        in_one_text = (
            offset + starts + window
            <= texts.offsets[np.searchsorted(texts.offsets, offset + starts, "right")]
        )
        n_fragments = np.where(in_one_text, -(-n_windows // most_windows), 0)
        run_ids = span_indices(n_fragments)
        offsets_in_run = ranges(0, n_fragments) * most_windows
        lengths = (
            np.minimum(n_windows[run_ids] - offsets_in_run, most_windows) + window - 1
        )
        anchors = mix64(minima[starts[run_ids]]).view(np.int64)
        yield Fragments(
            offset + starts[run_ids] + offsets_in_run,
            lengths,
            anchors,
            periodic[run_ids],
        )


def cut_fragments(texts: Texts, window: int, gram: int, most_windows: int) -> Fragments:
    """Split texts into fragments of at most ``most_windows`` windows, covering each ``window``-byte window once."""
    empty = Fragments(*np.zeros((3, 0), np.int64), np.zeros(0, bool))
    return Fragments(
        *map(
            np.concatenate,
            zip(empty, *_iter_fragment_blocks(texts, window, gram, most_windows)),
        )
    )
