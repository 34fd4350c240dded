import random
import re
from collections import Counter

import pytest

from logmirror.llm import jobs
from logmirror.llm.license_notices import NOTICES
from logmirror.llm.license_scan import ScanConfig, scan_licenses
from tests.llm.support import (
    collect_tuples,
    documents,
    apply_random_edits,
    numbered,
    make_edge_case_rows,
    random_text,
    read_stored_documents,
)

NOTICE_TEXTS = [
    (name, notice) for name, notices in NOTICES.items() for notice in notices
]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_matches(rows):
    notices = [(name, notice, shingles(notice)) for name, notice in NOTICE_TEXTS]
    docs = [(doc_id, shingles(text)) for doc_id, text, _ in rows]
    scored = (
        (doc_id, name, text, len(doc & notice) / len(notice))
        for doc_id, doc in docs
        for name, text, notice in notices
    )
    return Counter(row for row in scored if row[-1] >= 0.8)


def test_detects_notices_at_any_offset_despite_edits(spark):
    rng = random.Random(4)
    texts = [
        f"{random_text(rng, n_before)} {apply_random_edits(rng, notice, n_before % 3)} {random_text(rng, rng.choice([0, 1, 200]))}"
        for _, notice in NOTICE_TEXTS
        for n_before in range(21)
    ]
    rows = numbered(
        [*texts, "ALL\nRIGHTS, reserved!", "all rights", "All rights are reserved"]
    )
    expected = brute_force_matches(rows)
    assert any(containment < 1 for *_, containment in expected)
    assert Counter(collect_tuples(scan_licenses(documents(spark, rows)))) == expected


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + 2 * [(None, "CC BY 4.0", None)], []],
    ids=["odd", "empty"],
)
def test_handles_edge_cases_and_empty_input(as_if_large, rows):
    assert Counter(
        collect_tuples(scan_licenses(documents(as_if_large, rows, clashing=True)))
    ) == brute_force_matches(rows)


def test_job_matches_brute_force(spark, sample):
    expected = brute_force_matches(read_stored_documents(sample))
    assert (
        expected
        and Counter(collect_tuples(jobs.license_matches(spark, sample))) == expected
    )


def test_shorter_notices_use_more_bands_and_min_length_is_enforced(spark):
    config = ScanConfig()
    assert (1 - 1 / config.window) ** config.bands_for(1) <= config.miss_rate
    assert config.bands_for(100) < config.bands_for(5) < config.bands_for(1)
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), {"MIT": ["MIT License"]})
