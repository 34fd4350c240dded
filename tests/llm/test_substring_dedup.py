import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logmirror.llm import fragments, jobs
from logmirror.llm.arrays import Texts
from logmirror.llm.substring_dedup import remove_repeated_substrings
from logmirror.llm.suffix_index import build_suffix_index
from tests.llm.support import (
    collect_tuples,
    documents,
    apply_random_edits,
    numbered,
    make_edge_case_rows,
    random_text,
    read_stored_documents,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=25).map(bytes),
    min_size=1,
    max_size=8,
)


def brute_force_dedup_substrings(texts, length):
    """Yield the remaining bytes and removed spans of each text, finding duplicates by counting every window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        spans = []
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                begin = spans.pop()[0] if spans and spans[-1][1] >= start else start
                spans.append((begin, start + length))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        yield b"".join(
            text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
        ), tuple(spans)


def assert_dedup_matches_brute_force(spark, rows, length, **options):
    result_df = remove_repeated_substrings(
        documents(spark, rows, clashing=True), length, **options
    )
    result_rows = collect_tuples(
        result_df, "doc_id", "kept", "removed.start", "removed.end"
    )
    actual = Counter(
        (doc_id, deduped, tuple(zip(starts, ends)))
        for doc_id, deduped, starts, ends in result_rows
    )
    expected = brute_force_dedup_substrings([text for _, text, _ in rows], length)
    assert actual == Counter((row[0], *result) for row, result in zip(rows, expected))


def assert_index_matches_naive_sort(texts, max_lcp, spill_dir, chunk_rows):
    index = build_suffix_index(
        Texts.of(pa.array(texts)), max_lcp, str(spill_dir), chunk_rows
    )
    positions = list(zip(index.strings.tolist(), index.starts.tolist()))
    assert sorted(positions) == [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) + 1)
    ]
    suffixes = [texts[i][start:] for i, start in positions]
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert index.lcp.tolist() == [0, *expected_lcp]
    assert not list(spill_dir.iterdir())


@settings(deadline=None, max_examples=60)
@given(STRINGS, st.integers(1, 30), st.sampled_from([1, 3, 16, 1000]))
def test_suffix_index_matches_naive_sort(tmp_path_factory, texts, max_lcp, chunk_rows):
    assert_index_matches_naive_sort(
        texts, max_lcp, tmp_path_factory.mktemp("columns"), chunk_rows
    )


def test_suffix_index_handles_all_byte_values_and_long_prefixes(tmp_path):
    text = bytes(range(256)) + b"tail" * 10
    assert_index_matches_naive_sort([text, text, text[::-1]], 280, tmp_path, 500)


@settings(deadline=None)
@given(
    STRINGS,
    st.integers(1, 12),
    st.integers(0, 8),
    st.integers(1, 9),
    st.sampled_from([5, 1000]),
)
def test_fragments_cover_each_window_once_and_duplicates_share_an_anchor(
    texts, ngram_size, extra, max_windows, batch_size
):
    window_size = ngram_size + extra
    text_batch = Texts.of(pa.array(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fragments, "WINDOWS_AT_ONCE", batch_size)
        result = fragments.cut_fragments(
            text_batch, window_size, ngram_size, max_windows
        )
    starts, anchors = [], defaultdict(set)
    for start, length, anchor, periodic in zip(*result):
        window_starts = range(start, start + length - window_size + 1)
        windows = {
            text_batch.data[offset : offset + window_size].tobytes()
            for offset in window_starts
        }
        assert 0 < len(window_starts) <= max_windows and (
            periodic or len(windows) == len(window_starts)
        )
        starts += window_starts
        for window in windows:
            anchors[window].add(anchor)
    bounds = zip(text_batch.offsets, text_batch.offsets[1:])
    assert starts == [
        offset
        for begin, end in bounds
        for offset in np.arange(begin, end - window_size + 1)
    ]
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


@pytest.mark.parametrize("collection_size", [2048, 3], ids=["roomy", "crowded"])
def test_removes_shared_passages_duplicates_and_periodic_text(spark, collection_size):
    rng = random.Random(3)
    passage = random_text(rng, 40)
    base = random_text(rng, 120)
    texts = [
        f"{random_text(rng, rng.randrange(30))} {passage} {random_text(rng, rng.randrange(30))}"
        for _ in range(25)
    ]
    texts += [apply_random_edits(rng, base, n_edits) for n_edits in (0, 0, 1, 2, 5, 20)]
    texts += [
        "ab" * 25,
        "cd" * 25 + "c",
        "ef" * 26,
        "g" * 50,
        "h" * 51,
        "é" * 400,
        "1" * 30,
        "1" * 30,
        random_text(rng, 300),
    ]
    assert_dedup_matches_brute_force(
        spark, numbered(texts), 50, collection_size=collection_size
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(as_if_large, rows):
    assert_dedup_matches_brute_force(as_if_large, rows, 200)


def test_job_matches_brute_force(spark, sample):
    rows = read_stored_documents(sample)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text, _), (deduped, spans) in zip(
            rows, brute_force_dedup_substrings([text for _, text, _ in rows], 200)
        )
    ]
    assert sorted(collect_tuples(jobs.repeated_substrings(spark, sample))) == sorted(
        expected
    )
