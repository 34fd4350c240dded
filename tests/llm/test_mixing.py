import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import lit

from logmirror.llm import jobs
from logmirror.llm.mixing import mix_sources, plan_mix
from logmirror.llm.quota_flow import solve_quota_flow, allocate_budget
from tests.llm.support import (
    collect_tuples,
    documents,
    numbered,
    make_edge_case_rows,
    random_text,
    read_stored_documents,
    split_words,
)


def compute_expected_targets(sizes):
    """Allocate 1.5x the total size by weights 5, 2, 1, capping each source at 2x its size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        budget, uncapped = 1.5 * sum(sizes.values()) - sum(capped.values()), [
            s for s in sources if s not in capped
        ]
        targets = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= over_cap


def assert_near_targets(rows):
    """Assert that each source is sampled near its target, given (source, text, size, source_size, target, sampled) rows."""
    by_source = defaultdict(list)
    for source, text, size, *metrics in rows:
        assert size == len(split_words(text))
        by_source[source].append((size, *metrics))
    sizes = {
        source: sum(row[0] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        for size, source_size, row_target, sampled in by_source[source]:
            assert (source_size, row_target) == (
                sizes[source],
                pytest.approx(target),
            ) and sampled in (0, size, 2 * size)
        assert (
            abs(sum(row[-1] for row in by_source[source]) - target)
            <= (max(by_source[source])[0] + 1) / 2
        )


def test_allocation_skips_unweighted_or_empty_sources_and_redistributes_excess():
    targets = allocate_budget(
        100,
        {"a": 8, "b": 1, None: 1, "empty": 5},
        {"a": 20, "b": 30, None: 90, "c": 9, "empty": 0},
    )
    assert targets == {"a": 20, "b": 30, None: 50, "c": 0, "empty": 0}


def test_quota_flow_matches_brute_force_min_cost_max_flow():
    rng = random.Random(0)
    patterns = [("a", "b"), ("a",), ("b", "c"), ("c",)]
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in outflow) or any(
            inflow[s] > quotas[s] for s in inflow
        ):
            return -1, 0
        return sum(amounts), -sum(
            max(0, outflow[pattern] - sizes[pattern]) for pattern in outflow
        )

    for _ in range(12):
        sizes, quotas = {p: rng.randint(0, 2) for p in patterns}, {
            s: rng.randint(0, 4) for s in "abc"
        }
        flow = solve_quota_flow(sizes, quotas, max_epochs=2, steps_per_epoch=1)
        candidates = product(
            *(
                range(min(2 * sizes[pattern], quotas[source]) + 1)
                for pattern, source in arcs
            )
        )
        assert score_flow(
            [flow.get(source, {}).get(pattern, 0) for pattern, source in arcs]
        ) == max(map(score_flow, candidates))


def test_multi_source_documents_are_assigned_to_avoid_oversampling(spark):
    memberships = 100 * [["web"]] + 100 * [["web", "code", "web"]] + [[], None]
    df = spark.createDataFrame(
        list(enumerate(memberships)), "doc_id bigint, tags array<string>"
    )
    options = {
        "scale": 160 / 202,
        "sources": lambda row: row["tags"],
        "size": lambda row: lit(1),
    }
    plan_df = plan_mix(df, {"web": 1, "code": 1}, **options)
    draw_counts = Counter()
    for doc_id, copies, draws in collect_tuples(plan_df, "doc_id", "copies", "draws"):
        assert copies == sum(draw["copies"] for draw in draws) <= 1
        draw_counts.update(
            {(draw["source"], doc_id // 100): draw["copies"] for draw in draws}
        )
    assert draw_counts["code", 1] == draw_counts["web", 0] + draw_counts["web", 1] == 80


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(1)
    df = documents(
        spark,
        numbered(random_text(rng, rng.randrange(30)) for _ in range(200)),
        clashing=True,
    )

    def count_copies(input_df, seed):
        mixed_df = mix_sources(input_df, jobs.rotating_weights, scale=1.5, seed=seed)
        assert mixed_df.columns == df.columns
        return Counter(doc_id for (doc_id,) in collect_tuples(mixed_df, "doc_id"))

    planned_copies = +Counter(
        dict(
            collect_tuples(
                plan_mix(df, jobs.rotating_weights, scale=1.5), "doc_id", "copies"
            )
        )
    )
    assert planned_copies == count_copies(df.repartition(7), 0) != count_copies(df, 1)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + 99 * [(9, "one row many times", "t")], []],
    ids=["odd", "empty"],
)
def test_handles_edge_cases_and_empty_input(as_if_large, rows):
    plan_df = plan_mix(
        documents(as_if_large, rows, clashing=True), jobs.rotating_weights, scale=1.5
    )
    columns = [
        "source",
        "text",
        "size",
        "draws[0].source_size",
        "draws[0].target",
        "size * copies",
    ]
    actual = collect_tuples(plan_df.selectExpr(columns))
    assert len(actual) == len(rows)
    assert_near_targets(actual)


def test_job_samples_each_source_near_its_target(spark, sample):
    docs_by_id = {
        doc_id: (source, text) for doc_id, text, source in read_stored_documents(sample)
    }
    actual = collect_tuples(jobs.source_mix(spark, sample))
    assert sorted(row[0] for row in actual) == sorted(docs_by_id)
    assert_near_targets(
        [(*docs_by_id[doc_id], *metrics) for doc_id, *metrics in actual]
    )
