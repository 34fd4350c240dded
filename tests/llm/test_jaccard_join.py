import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from logmirror.llm import jobs
from logmirror.llm.components import connected_components
from logmirror.llm.jaccard_join import drop_similar_documents, group_similar_documents
from logmirror.llm.shingles import SimilarityConfig
from tests.llm.support import (
    collect_tuples,
    documents,
    apply_random_edits,
    sort_by_id,
    numbered,
    make_edge_case_rows,
    random_text,
    find_component_roots,
    read_stored_documents,
    split_words,
)

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def brute_force_groups(rows):
    rows, shingle_sets = sort_by_id(rows), []
    for _, text, _ in rows:
        words = split_words((text or "").translate(ASCII_LOWER))
        shingle_sets.append(
            {
                " ".join(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    edges = (
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[i] & shingle_sets[j]))
        and 100 * overlap >= 80 * len(shingle_sets[i] | shingle_sets[j])
    )
    roots = find_component_roots(len(rows), edges)
    return Counter(
        (rows[node][0], len(shingle_sets[node]), rows[root][0], node == root)
        for node, root in enumerate(roots)
    )


@pytest.mark.parametrize(("percent", "combination_size"), [(80, 2), (35, 3), (100, 2)])
def test_similar_sets_share_a_signature_covering_their_overlap(
    percent, combination_size
):
    rng = np.random.default_rng(0)
    config = SimilarityConfig(5, percent, combination_size)
    for _ in range(600):
        n_tokens = int(2 ** rng.uniform(0, 9))
        tokens = rng.integers(0, 2**63, n_tokens, np.uint64)
        n_rare = rng.integers(0, 1 + n_tokens // rng.integers(1, 9))
        # Tokens unique to one set mostly sort first, which is the worst case for prefix filtering.
        n_unshared = n_tokens * (100 - percent) // 100
        unshared = rng.choice(
            min(n_tokens, int(n_unshared * rng.uniform(1, 2))),
            n_unshared,
            replace=False,
        )
        signature_sets = []
        for missing in np.split(unshared, [rng.integers(0, n_unshared + 1)]):
            indices = np.delete(np.arange(n_tokens), missing)
            signatures, overlap_bounds = config.signatures(
                tokens[indices], int((indices < n_rare).sum())
            )
            signature_sets.append(
                set(signatures[overlap_bounds >= n_tokens - n_unshared])
            )
        assert signature_sets[0] & signature_sets[1]


def test_groups_match_brute_force(either_scale):
    rng = random.Random(5)
    passage = random_text(rng, 90)
    edit_chain = [random_text(rng, 300)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 5))
    texts = edit_chain + [
        f"{passage} {random_text(rng, rng.randrange(5, 40))}" for _ in range(60)
    ]
    for n_words in (30, 70, 260):
        base = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 1 + n_words // 35))
            for _ in range(40)
        ]
    texts += ["a b", "A\tB", "b a", "É", "é"]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "q r s t u v w",
        "q r s t u v w x",
    ]
    rng.shuffle(texts)
    rows = numbered(texts)
    assert Counter(
        collect_tuples(group_similar_documents(documents(either_scale, rows)))
    ) == brute_force_groups(rows)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    groups_df = group_similar_documents(documents(spark, rows, clashing=True))
    assert Counter(collect_tuples(groups_df)) == brute_force_groups(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    df = documents(
        spark,
        [
            (2, "a b", "x"),
            (1, "A b", "y"),
            (1, "A b", "y"),
            (3, None, None),
            (4, "", "z"),
        ],
        True,
    )
    deduped_df = drop_similar_documents(df)
    assert deduped_df.columns == df.columns
    assert sorted(collect_tuples(deduped_df, "doc_id", "source", "key")) == [
        (1, "y", "key"),
        (3, None, "key"),
        (4, "z", "key"),
    ]


def test_job_matches_brute_force(spark, smallest_sample):
    expected = brute_force_groups(read_stored_documents(smallest_sample))
    assert (
        Counter(collect_tuples(jobs.similar_documents(spark, smallest_sample)))
        == expected
    )


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    nodes = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], leaf) for leaf in nodes[61:90]),
        (nodes[95], nodes[95]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "key bigint, other bigint")
    ).table
    roots = find_component_roots(100, edges)
    assert dict(collect_tuples(components_df)) == {
        node: root for node, root in enumerate(roots) if node != root
    }
