"""Greedy, order-preserving (next-fit) packing of events into size-bounded packets.

An event is added to the current packet if the total stays within the limit, and otherwise starts a new one, so an
oversize event gets its own packet. Each decision depends on all earlier ones, but a partition can be far too large
for one task, so the work is split into three steps:

1. Sort the events and split them into even slices. A slice depends on earlier slices only through the fill level of
   the open packet, so each slice computes its outcome for every possible fill level, as a compact step function.
2. Apply the step functions of a group's slices in order to get each slice's actual entry state.
3. Assign packet ids within each slice, starting from that state.

The result matches a single sequential pass. Groups known to be small need only the last step. Every step streams
over Arrow batches without holding a group in memory. Pass event sizes, not bodies; keys must not be null.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from logmirror.functions.greedy import PacketState, SliceOutcome, packet_ids
from logmirror.operators.scans import SLICE_COLUMN, slice_evenly
from logmirror.schemas import MAX_PACKET_BYTES, PARTITION_KEYS

Batches = Iterator[pa.RecordBatch]

ENTRY_STATES_COLUMN = "entry_states"
SPAN_FIELDS = "max_bytes bigint, packet_id bigint, opens_packet boolean, n_events bigint, n_bytes bigint"


def pack(
    events: DataFrame,
    keys: Sequence[str] = PARTITION_KEYS,
    max_bytes: int = MAX_PACKET_BYTES,
    order: Sequence[str] = ("src_offset",),
    short_groups: bool = False,
) -> DataFrame:
    """Add ``packet_id``, starting at 0 in each group of ``keys``. Events must have a non-null ``nbytes``.

    Set ``short_groups`` only after checking that every group fits in a single task.
    """
    assign_ids = partial(
        pack_sorted, kept=events.columns, keys=list(keys), limit=max_bytes
    )
    sorted_events = _sort_with_entry_states(
        events, list(keys), [max_bytes], order, short_groups
    )
    return sorted_events.mapInArrow(
        assign_ids, f"{events.schema.toDDL()}, packet_id bigint"
    )


def compute_packet_spans(
    events: DataFrame,
    keys: Sequence[str] = PARTITION_KEYS,
    limits: Sequence[int] = (MAX_PACKET_BYTES,),
    order: Sequence[str] = ("src_offset",),
    short_groups: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Pack events for each of ``limits`` using a single sort, and return compact spans instead of one row per event.

    Each row is a span of consecutive events in one packet; ``first`` and ``last`` are structs of the ``order`` columns.
    A packet has multiple spans if it crosses a task or Arrow batch boundary, or if the ``within`` columns change.
    ``opens_packet`` is true for its first span.
    """
    sizes = events.select(*keys, *within, *order, "nbytes")
    order_type = f"struct<{sizes.select(*order).schema.toNullable().toDDL()}>"
    schema = f"{sizes.select(*keys, *within).schema.toDDL()}, {SPAN_FIELDS}, first {order_type}, last {order_type}"
    build_spans = partial(
        _describe_spans,
        keys=list(keys),
        within=list(within),
        order=list(order),
        limits=limits,
    )
    return _sort_with_entry_states(
        sizes, list(keys), limits, order, short_groups
    ).mapInArrow(build_spans, schema)


def _sort_with_entry_states(
    events: DataFrame,
    keys: list[str],
    limits: Sequence[int],
    order: Sequence[str],
    short_groups: bool,
) -> DataFrame:
    """Steps 1 and 2. Sort the events and attach the packet states carried over from each preceding slice."""
    if short_groups:
        return events.repartition(*keys).sortWithinPartitions(*keys, *order)
    sliced = slice_evenly(events, keys, order)
    sizes = sliced.select(*keys, SLICE_COLUMN, "nbytes")
    outcome_schema = f"{sizes.drop('nbytes').schema.toDDL()}, outcomes array<binary>"
    entry_states = (
        sizes.mapInArrow(
            partial(_summarise_slice, keys=keys, limits=limits), outcome_schema
        )
        .repartition(*keys)
        .sortWithinPartitions(*keys, SLICE_COLUMN)
        .mapInArrow(
            partial(_propagate_slice_states, keys=keys, limits=limits),
            f"{SLICE_COLUMN} int, {ENTRY_STATES_COLUMN} binary",
        )
    )
    # Only a slice's first group can continue from an earlier slice, so at most one small row per slice is broadcast.
    return sliced.join(broadcast(entry_states), SLICE_COLUMN, "left")


def _detect_changes(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in ``columns``. The first element is always true."""
    changed = np.zeros(len(batch), bool)
    changed[0] = True
    for column in batch.select(columns).columns:
        changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return changed


def _take_row(batch: pa.RecordBatch, index: int, columns: list[str]) -> pa.RecordBatch:
    return batch.select(columns).take([index])


def _summarise_slice(
    batches: Batches, keys: list[str], limits: Sequence[int]
) -> Batches:
    """Step 1. Emit the outcomes of a slice's last group, and an empty-outcome row for its first group if different."""
    slice_keys = [*keys, SLICE_COLUMN]
    first_group = last_group = None
    for batch in filter(len, batches):
        if first_group is None:
            first_group = last_group = _take_row(batch, 0, slice_keys)
            outcomes = [SliceOutcome.from_any_fill(limit) for limit in limits]
        tail = batch.slice(np.flatnonzero(_detect_changes(batch, keys))[-1])
        if not last_group.equals(current_group := _take_row(tail, 0, slice_keys)):
            last_group = current_group
            outcomes = [SliceOutcome.from_group_start(limit) for limit in limits]
        sizes = tail["nbytes"].to_numpy()
        outcomes = [
            outcome.followed_by(sizes, limit)
            for outcome, limit in zip(outcomes, limits)
        ]
    if first_group is not None:
        list_type = pa.list_(pa.binary())
        yield last_group.append_column(
            "outcomes",
            pa.array([[outcome.to_bytes() for outcome in outcomes]], list_type),
        )
        if first_group is not last_group:
            yield first_group.append_column("outcomes", pa.array([[]], list_type))


def _propagate_slice_states(
    batches: Batches, keys: list[str], limits: Sequence[int]
) -> Batches:
    """Step 2. Emit the entry states of each slice that continues a group."""
    last_group, states = None, []
    for batch in batches:
        slice_ids, entry_states = [], []
        for summary in batch.to_pylist():
            if last_group == (current_group := [summary[key] for key in keys]):
                slice_ids.append(summary[SLICE_COLUMN])
                entry_states.append(np.array(states, np.int64).tobytes())
            else:
                last_group, states = current_group, [
                    PacketState.fresh(limit) for limit in limits
                ]
            states = [
                SliceOutcome.from_bytes(blob).apply(state)
                for blob, state in zip(summary["outcomes"], states)
            ]
        yield pa.record_batch(
            {
                SLICE_COLUMN: pa.array(slice_ids, pa.int32()),
                ENTRY_STATES_COLUMN: pa.array(entry_states, pa.binary()),
            }
        )


def _iter_packed_batches(
    batches: Batches, keys: list[str], limits: Sequence[int]
) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """Step 3. Yield each batch and limit with the events' packet ids and a mask of events that start a packet."""
    last_group = None
    for batch in filter(len, batches):
        if (
            last_group is None
            and ENTRY_STATES_COLUMN in batch.column_names
            and (blob := batch[ENTRY_STATES_COLUMN][0].as_py())
        ):
            states = [
                PacketState(*state)
                for state in np.frombuffer(blob, np.int64).reshape(-1, 2)
            ]
        elif last_group is None or not last_group.equals(_take_row(batch, 0, keys)):
            states = [PacketState.fresh(limit) for limit in limits]
        last_group = _take_row(batch, len(batch) - 1, keys)
        sizes = batch["nbytes"].to_numpy()
        group_starts = np.flatnonzero(_detect_changes(batch, keys))
        for i, limit in enumerate(limits):
            ids, opens_packet, states[i] = packet_ids(
                sizes, group_starts, limit, states[i]
            )
            yield batch, limit, ids, opens_packet


def pack_sorted(
    batches: Batches, kept: list[str], keys: list[str], limit: int
) -> Batches:
    """Yield the ``kept`` columns plus ``packet_id`` for a task's Arrow batches, which must be grouped and sorted."""
    for batch, _, ids, _ in _iter_packed_batches(batches, keys, [limit]):
        yield batch.select(kept).append_column("packet_id", pa.array(ids))


def _describe_spans(
    batches: Batches,
    keys: list[str],
    within: list[str],
    order: list[str],
    limits: Sequence[int],
) -> Batches:
    for batch, limit, ids, opens_packet in _iter_packed_batches(batches, keys, limits):
        starts = np.flatnonzero(opens_packet | _detect_changes(batch, within))
        ends = np.append(starts[1:], len(batch))
        order_values = batch.select(order).to_struct_array()
        spans = {
            "max_bytes": np.full(len(starts), limit, np.int64),
            "packet_id": ids[starts],
            "opens_packet": opens_packet[starts],
            "n_events": ends - starts,
            "n_bytes": np.add.reduceat(
                batch["nbytes"].to_numpy(), starts, dtype=np.int64
            ),
            "first": order_values.take(starts),
            "last": order_values.take(ends - 1),
        }
        yield pa.record_batch(
            {name: batch[name].take(starts) for name in keys + within} | spans
        )
