"""Tests that packing matches a single sequential pass, however events are split across tasks and Arrow batches."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logmirror.functions.greedy import PacketState, SliceOutcome, packet_ids
from logmirror.operators.packing import pack, compute_packet_spans
from logmirror.operators.scans import SLICE_COLUMN, slice_evenly
from logmirror.schemas import PARTITION_KEYS
from tests.support import (
    assert_packed_greedily,
    greedy_packets,
    group_rows_by,
    collect_dicts,
)

LIMIT = 10
CASES = {
    "exact fit": ([4, 6, 1], [0, 0, 1]),
    "one byte over": ([5, 6], [0, 1]),
    "oversize first": ([11, 3], [0, 1]),
    "oversize between": ([3, 11, 3], [0, 1, 2]),
    "oversize last": ([3, 11], [0, 1]),
    "oversize twice": ([11, 12, 3], [0, 1, 2]),
    "empty joins a full packet": ([10, 0, 1], [0, 0, 1]),
    "empty never joins an oversize one": ([0, 11, 0, 0], [0, 1, 2, 2]),
    "single": ([10], [0]),
}

stretches = st.lists(
    st.lists(st.integers(0, LIMIT + 2), min_size=1, max_size=12), min_size=1, max_size=6
)
deterministic_settings = settings(
    deadline=None,
    derandomize=True,
    max_examples=300,
    suppress_health_check=[HealthCheck.too_slow],
)


def make_events_df(spark, sizes_by_topic):
    rows = [
        {
            "topic": topic,
            "src_partition": 0,
            "src_offset": index**3 - 50,
            "nbytes": size,
        }
        for topic, sizes in sizes_by_topic.items()
        for index, size in enumerate(sizes)
    ]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(2)
    event_counts = {"a": 5, "b": 1, "hot": 4_000, "steady": 2_500, "x": 300, "y": 2}
    return {
        topic: rng.choices([7] if topic == "steady" else range(130), k=n)
        for topic, n in event_counts.items()
    }


@pytest.mark.parametrize("short_groups", [True, False])
def test_pack_handles_size_limit_edge_cases(as_if_large, short_groups):
    events = make_events_df(
        as_if_large, {name: sizes for name, (sizes, _) in CASES.items()}
    )
    packed = group_rows_by(
        collect_dicts(
            pack(events, max_bytes=LIMIT, short_groups=short_groups).orderBy(
                "src_offset"
            )
        ),
        "topic",
    )
    assert {name: [row["packet_id"] for row in packed[name,]] for name in CASES} == {
        name: expected_ids for name, (_, expected_ids) in CASES.items()
    }


@pytest.mark.parametrize("limit", [100, 5_000, 200_000])
def test_partition_split_across_tasks_matches_sequential_packing(
    as_if_large, skewed, limit
):
    rows = collect_dicts(pack(make_events_df(as_if_large, skewed), max_bytes=limit))
    assert len(rows) == sum(map(len, skewed.values()))
    assert_packed_greedily(rows, limit)


def test_hot_partition_is_split_across_tasks(as_if_large, skewed):
    sliced = slice_evenly(
        make_events_df(as_if_large, skewed), PARTITION_KEYS, ["src_offset"]
    )
    assert max(
        row["count"] for row in sliced.groupBy(SLICE_COLUMN).count().collect()
    ) < 0.7 * len(skewed["hot"])


def test_span_totals_match_packets_for_each_limit(as_if_large, skewed):
    limits = [100, 5_000]
    spans = collect_dicts(
        compute_packet_spans(make_events_df(as_if_large, skewed), limits=limits)
    )
    span_totals = {
        packet: [
            sum(span[name] for span in packet_spans)
            for name in ("opens_packet", "n_events", "n_bytes")
        ]
        for packet, packet_spans in group_rows_by(
            spans, "max_bytes", "topic", "packet_id"
        ).items()
    }
    sizes_by_packet = {}
    for limit in limits:
        for topic, sizes in skewed.items():
            for size, packet in zip(sizes, greedy_packets(sizes, limit)):
                sizes_by_packet.setdefault((limit, topic, packet), []).append(size)
    assert span_totals == {
        packet: [1, len(sizes), sum(sizes)] for packet, sizes in sizes_by_packet.items()
    }


@deterministic_settings
@given(stretches)
def test_adjacent_groups_are_packed_independently(groups):
    starts = np.cumsum([0, *map(len, groups)])
    ids, _, _ = packet_ids(
        np.concatenate(groups), starts[:-1], LIMIT, PacketState.fresh(LIMIT)
    )
    assert [ids[start:end].tolist() for start, end in pairwise(starts)] == [
        greedy_packets(g, LIMIT) for g in groups
    ]


@deterministic_settings
@given(stretches, st.integers(0, LIMIT + 5))
def test_slice_outcome_predicts_final_state_for_any_initial_fill(batches, initial_fill):
    outcome = SliceOutcome.from_any_fill(LIMIT)
    for sizes in batches:
        outcome = SliceOutcome.from_bytes(
            outcome.followed_by(np.array(sizes), LIMIT).to_bytes()
        )
    sizes = [initial_fill, *np.concatenate(batches)]
    packets = greedy_packets(sizes, LIMIT)
    final_fill = sum(
        size for size, packet in zip(sizes, packets) if packet == packets[-1]
    )
    assert outcome.apply(PacketState(initial_fill, 0)) == (final_fill, packets[-1])
