import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logmirror.llm import jobs, line_dedup
from logmirror.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    collect_tuples,
    documents,
    apply_random_edits,
    sort_by_id,
    numbered,
    make_edge_case_rows,
    random_text,
    read_stored_documents,
    split_words,
)


def brute_force_dedup_lines(rows, percent=80):
    """Deduplicate lines by Jaccard similarity, comparing each with every earlier line that shares a word."""
    set_sizes, inverted_index = [], defaultdict(list)
    for doc_id, text, _ in sort_by_id(rows):
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            words = set(split_words(line))
            overlaps = Counter(
                line_id for word in words for line_id in inverted_index[word]
            )
            if any(
                100 * n >= percent * (len(words) + set_sizes[line_id] - n)
                for line_id, n in overlaps.items()
            ):
                removed.append(line_no)
            for word in words:
                inverted_index[word].append(len(set_sizes))
            set_sizes.append(len(words))
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, None if text is None else deduped_text, tuple(removed)


def outcomes(result_df):
    rows = collect_tuples(result_df, "doc_id", "text", "removed_lines")
    return Counter((doc_id, text, tuple(lines)) for doc_id, text, lines in rows)


def make_near_threshold_documents(rng):
    lines = [random_text(rng, rng.randint(1, 9), vocabulary=12) for _ in range(150)] + [
        "",
        " ",
        "a\tb\rc",
        "c b a",
        "C B A",
    ]
    for n_words in (5, 9, 10, 18, 45, 400):
        base = " ".join(f"b{n_words}-{i}" for i in range(n_words))
        lines += [
            apply_random_edits(rng, base, rng.randint(0, 1 + n_words // 7))
            for _ in range(25)
        ]
        lines += [
            " ".join(base.split()[: n_words * 4 // 5 - delta]) for delta in (0, 1)
        ]
    rng.shuffle(lines)
    return numbered(
        "\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)
    )


@pytest.mark.parametrize(("session", "percent"), [("spark", 80), ("as_if_large", 60)])
def test_removes_only_near_duplicates_of_earlier_lines(request, session, percent):
    rows = make_near_threshold_documents(random.Random(percent))
    result_df = remove_repeated_lines(
        documents(request.getfixturevalue(session), rows[::-1]), percent
    )
    assert outcomes(result_df) == Counter(brute_force_dedup_lines(rows, percent))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    df = documents(spark, rows, clashing=True)
    result_df = remove_repeated_lines(df)
    assert result_df.columns == [*df.columns, "removed_lines"]
    assert outcomes(result_df) == Counter(brute_force_dedup_lines(rows))


def test_job_matches_brute_force(spark, smallest_sample):
    expected = brute_force_dedup_lines(read_stored_documents(smallest_sample))
    assert outcomes(jobs.deduplicated_lines(spark, smallest_sample)) == Counter(
        expected
    )


def test_rarity_table_is_not_projected_as_a_column(spark, capsys):
    lines_df = spark.createDataFrame(
        [(0, 0, [1, 2])], "key bigint, line_no int, hashes array<int>"
    )
    line_dedup._summarize(lines_df, 16, 80).explain()
    assert "AS rarity_table" not in capsys.readouterr().out


def test_words_with_colliding_counters_get_distinct_tokens(spark):
    hashes = [[-(2**31)], [16], [32], [2**31 - 16], [16, 2**31 - 1]]
    rows = [(key, 0, line_hashes) for key, line_hashes in enumerate(hashes)]
    lines_df = spark.createDataFrame(rows, "key bigint, line_no int, hashes array<int>")
    *colliding, rare = (
        row.prefix[0]
        for row in line_dedup._summarize(lines_df, 16, 80).orderBy("key").collect()
    )
    assert len(set(colliding)) == 4
    assert rare < min(colliding)


def test_hash_and_counter_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_word_hash", lambda word: F.hash(word) % 37)
    rows = make_near_threshold_documents(random.Random(1))
    result_df = remove_repeated_lines(documents(spark, rows), counter_bits=2)
    assert outcomes(result_df) == Counter(brute_force_dedup_lines(rows))


def test_rejects_rarity_table_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="counter_bits"):
        remove_repeated_lines(
            documents(spark, []), counter_bits=line_dedup.MAX_COUNTER_BITS + 1
        )
