from collections import Counter

import pytest

import corpus_pipeline
from logmirror.llm.corpus import read_corpus
from tests.llm.support import (
    collect_tuples,
    documents,
    make_edge_case_rows,
    split_words,
)
from tests.llm.test_jaccard_join import brute_force_groups
from tests.llm.test_line_dedup import brute_force_dedup_lines
from tests.llm.test_sequence_packing import reference_pieces

COLUMNS = ("doc_id", "text", "source")


def assert_stage_invariants(dfs):
    """Validate each stage's output against its input, given the raw corpus followed by all stage outputs."""
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[1:-1])
    raw, filtered, line_deduped, doc_deduped, mixed = (
        collect_tuples(df, *COLUMNS) for df in dfs[:-1]
    )
    assert Counter(filtered) <= Counter(raw)
    line_results = brute_force_dedup_lines(filtered)
    expected_texts = [
        (doc_id, text)
        for doc_id, text, removed in line_results
        if split_words(text) or not removed
    ]
    assert Counter(row[:2] for row in line_deduped) == Counter(expected_texts)
    expected_ids = [
        doc_id
        for doc_id, _, _, is_canonical in brute_force_groups(line_deduped).elements()
        if is_canonical
    ]
    assert Counter(row[0] for row in doc_deduped) == Counter(expected_ids)
    assert Counter(mixed) <= Counter(2 * doc_deduped)
    assert Counter(piece[:5] for piece in collect_tuples(dfs[-1])) == Counter(
        reference_pieces(mixed, 2048)
    )


def test_pipeline_filters_mixes_and_packs_documents(
    spark, smallest_sample, folder, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "run_folder", lambda session: folder)
    packed_df = corpus_pipeline.run(spark, smallest_sample)
    stage_dfs = [
        spark.read.parquet((folder / name).path)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert_stage_invariants(
        [read_corpus(spark, smallest_sample), *stage_dfs, packed_df]
    )

    filtered_df, line_deduped_df, doc_deduped_df, mixed_df = stage_dfs
    labels = collect_tuples(
        read_corpus(spark, smallest_sample, "labels"), "doc_id", "quality"
    )
    retained_ids = collect_tuples(filtered_df, "doc_id")
    assert sum(
        ((doc_id,) in retained_ids) == quality for doc_id, quality in labels
    ) > 0.9 * len(labels)
    assert line_deduped_df.filter("n_chars != length(text)").isEmpty()
    n_words = [
        sum(len(split_words(text)) for (text,) in collect_tuples(df, "text"))
        for df in (doc_deduped_df, mixed_df)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.05)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_input(spark, folder, rows):
    folder.store(
        "labels.parquet",
        spark.createDataFrame([(3, 1), (None, None)], "doc_id bigint, quality int"),
    )
    dfs = [documents(spark, rows, clashing=True)]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(folder.store(name, stage(spark, dfs[-1], folder.path)))
    assert_stage_invariants(dfs)
