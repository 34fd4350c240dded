"""Greedy packing over an array of event sizes. ``operators.packing`` runs it inside Spark tasks.

Loops iterate per packet rather than per event: each packet boundary is found by binary search over the prefix sums.
"""

from typing import NamedTuple, Self

import numpy as np


class PacketState(NamedTuple):
    """The fill in bytes and the ID of the currently open packet."""

    fill: int
    packet_id: int

    @classmethod
    def fresh(cls, limit: int) -> Self:
        """Return a group's initial state: an over-limit sentinel packet, so that any event opens packet 0."""
        return cls(limit + 1, -1)


class SliceOutcome(NamedTuple):
    """The packet state transition for a slice of events, as a step function of the open packet's initial fill.

    Each step applies from its ``entry_fill`` up to the next. Initial fills that produce the same packet boundaries
    share a step, so there are few steps once the slice is longer than a packet.
    """

    entry_fill: np.ndarray
    exit_fill: np.ndarray
    n_opened: np.ndarray

    @classmethod
    def from_any_fill(cls, limit: int) -> Self:
        """Return the outcome of an empty slice for every initial fill from 0 to ``limit + 1``."""
        fills = np.arange(limit + 2, dtype=np.int64)
        return cls(fills, fills, np.zeros_like(fills))

    @classmethod
    def from_group_start(cls, limit: int) -> Self:
        """Return the outcome of an empty slice at the start of a group."""
        fills = np.array([PacketState.fresh(limit).fill], np.int64)
        return cls(fills, fills, np.zeros_like(fills))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(*np.frombuffer(data, np.int64).reshape(3, -1))

    def to_bytes(self) -> bytes:
        return np.stack(self).tobytes()

    def followed_by(self, sizes: np.ndarray, limit: int) -> Self:
        """Return the outcome after appending events with the given ``sizes`` to this slice."""
        prefix_sums = _prefix_sums(sizes)
        next_starts = _next_packet_starts(prefix_sums, limit)
        starts, inverse = np.unique(
            _first_overflow_index(prefix_sums, limit - self.exit_fill),
            return_inverse=True,
        )
        last_start = starts.copy()
        n_packets = np.zeros_like(starts)
        while (active := starts < len(sizes)).any():
            last_start[active] = starts[active]
            n_packets += active
            starts[active] = next_starts[starts[active]]
        fill = prefix_sums[-1] + np.where(
            n_packets[inverse] > 0, -prefix_sums[last_start[inverse]], self.exit_fill
        )
        n_opened = self.n_opened + n_packets[inverse]
        is_new_step = np.append(True, (np.diff(fill) != 0) | (np.diff(n_opened) != 0))
        return self._make(
            [self.entry_fill[is_new_step], fill[is_new_step], n_opened[is_new_step]]
        )

    def apply(self, state: PacketState) -> PacketState:
        step = np.searchsorted(self.entry_fill, state.fill, side="right") - 1
        return PacketState(self.exit_fill[step], state.packet_id + self.n_opened[step])


def packet_ids(
    sizes: np.ndarray, group_starts: np.ndarray, limit: int, state: PacketState
) -> tuple[np.ndarray, np.ndarray, PacketState]:
    """Pack consecutive groups in one vectorised pass. The first resumes from ``state``; the others start at packet 0.

    Returns each event's packet ID, whether it opens that packet, and the state after the last event.
    """
    prefix_sums = _prefix_sums(sizes)
    group_ends = np.append(group_starts[1:], len(sizes))
    next_starts = _next_packet_starts(prefix_sums, limit)
    is_start = np.zeros(len(sizes), bool)
    starts = np.append(
        _first_overflow_index(prefix_sums, limit - state.fill), group_starts[1:]
    )
    ends = group_ends
    while (active := starts < ends).any():
        is_start[starts[active]] = True
        starts = next_starts[starts[active]]
        ends = ends[active]

    n_opened = np.cumsum(is_start)
    ids = n_opened - np.repeat(
        np.append(-state.packet_id, n_opened[group_starts[1:]]),
        group_ends - group_starts,
    )
    fill = prefix_sums[-1] + (
        -prefix_sums[np.flatnonzero(is_start)[-1]] if is_start.any() else state.fill
    )
    return ids, is_start, PacketState(fill, ids[-1])


def _prefix_sums(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative bytes before each event, followed by the total."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _first_overflow_index(
    prefix_sums: np.ndarray, capacity: np.ndarray | int
) -> np.ndarray:
    """Return the index of the first event at which the cumulative size exceeds ``capacity`` bytes."""
    return np.searchsorted(prefix_sums[1:], capacity, side="right")


def _next_packet_starts(prefix_sums: np.ndarray, limit: int) -> np.ndarray:
    """For each event, return the start index of the next packet, assuming that the event opens a packet."""
    return np.maximum(
        _first_overflow_index(prefix_sums, prefix_sums[:-1] + limit),
        np.arange(1, len(prefix_sums)),
    )
