import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest

from logmirror.llm import jobs
from logmirror.llm.bin_plan import UnpackedItems, extract_dominant_bins, plan_bins
from logmirror.llm.pretokens import tokenizer_file
from logmirror.llm.sequence_packing import assemble_sequences, pack_documents
from tests.llm.support import (
    collect_tuples,
    documents,
    make_edge_case_rows,
    read_stored_documents,
)
from tests.llm.test_token_counts import library

TOKENIZER = "byte_bpe_50k.json"


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins, found by exhaustive search."""

    @cache
    def search(n_placed, residuals):
        if n_placed == len(lengths):
            return len(residuals)
        length = lengths[n_placed]
        choices = [
            (*residuals[:i], free - length, *residuals[i + 1 :])
            for i, free in enumerate(residuals)
            if free >= length
        ]
        return min(
            search(n_placed + 1, tuple(sorted(state)))
            for state in [*choices, (*residuals, capacity - length)]
        )

    return search(0, ())


def best_fit_bin_count(lengths, capacity):
    residuals = []
    for length in sorted(lengths, reverse=True):
        if not any(free >= length for free in residuals):
            residuals.append(capacity)
        residuals[
            residuals.index(min(free for free in residuals if free >= length))
        ] -= length
    return len(residuals)


def assert_contiguous(placements, capacity):
    """Assert that (bin, offset, length) placements are contiguous and within capacity, and return the bin count."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        assert offset == sum(bins[bin_id]) <= capacity - length
        bins[bin_id].append(length)
    assert list(bins) == list(range(len(bins)))
    return len(bins)


def reference_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array([*library(TOKENIZER)(text or ""), 0], "<u4")
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, bin_sizes = random.Random(0), Counter()
    for _ in range(400):
        lengths = sorted(
            (
                rng.randint(rng.choice([2, 6, 7]), rng.choice([14, 30]))
                for _ in range(9)
            ),
            reverse=True,
        )
        unpacked = UnpackedItems(Counter(lengths))
        fixed_bins = list(extract_dominant_bins(unpacked, 30))
        bin_sizes.update(len(content) for content, _ in fixed_bins)
        assert sum(n for _, n in fixed_bins) + optimal_bin_count(
            list(unpacked.counts.elements()), 30
        ) == optimal_bin_count(lengths, 30)
    assert set(bin_sizes) == {1, 2, 3}


def test_plan_matches_reduction_followed_by_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(100):
        counts = Counter(
            {
                rng.randint(1, rng.choice([9, 50])): rng.randint(1, 25)
                for _ in range(rng.randrange(12))
            }
        )
        items = [(run, i) for run in plan_bins(counts, 50) for i in range(run.n_items)]
        ranks = sorted((run.length, run.first_rank + i) for run, i in items)
        assert ranks == [
            (length, rank)
            for length in sorted(counts)
            for rank in range(counts[length])
        ]
        placements = [
            (
                run.first_bin + i // run.per_bin,
                run.first_offset + i % run.per_bin * run.length,
                run.length,
            )
            for run, i in items
        ]
        unpacked = UnpackedItems(counts)
        n_fixed = sum(n_bins for _, n_bins in extract_dominant_bins(unpacked, 50))
        assert assert_contiguous(placements, 50) == n_fixed + best_fit_bin_count(
            unpacked.counts.elements(), 50
        )


def test_plan_size_is_bounded_for_trillions_of_items():
    rng = random.Random(2)
    assert (
        len(
            plan_bins(
                {length: rng.randrange(10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_packing_round_trips_edge_cases_and_empty_input(as_if_large, rows):
    packed_df = pack_documents(
        documents(as_if_large, rows, clashing=True),
        tokenizer_file(TOKENIZER),
        capacity=100,
    )
    pieces = collect_tuples(packed_df)
    assert Counter(piece[:5] for piece in pieces) == Counter(
        reference_pieces(rows, 100)
    )
    assert_contiguous(
        [(sequence, offset, length) for *_, length, _, sequence, offset in pieces], 100
    )
    for sequence, ids, doc_ids, offsets in collect_tuples(
        assemble_sequences(packed_df)
    ):
        seq_pieces = sorted(
            (piece for piece in pieces if piece[5] == sequence),
            key=lambda piece: piece[6],
        )
        assert (ids, doc_ids) == (
            b"".join(piece[4] for piece in seq_pieces),
            [piece[0] for piece in seq_pieces],
        )
        assert offsets == list(
            accumulate((piece[3] for piece in seq_pieces[:-1]), initial=0)
        )


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, sample):
    pieces = collect_tuples(jobs.packed_pieces(spark, sample))
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(read_stored_documents(sample), 2048)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = [piece[3] for piece in pieces]
    n_sequences = assert_contiguous(
        [(sequence, offset, length) for *_, length, _, sequence, offset in pieces], 2048
    )
    assert n_sequences <= min(
        best_fit_bin_count(lengths, 2048), 1.01 * sum(lengths) / 2048
    )
