import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logmirror.llm import jobs
from logmirror.llm.arrays import Texts
from logmirror.llm.boosting import BoostingParams, fit_forest
from logmirror.llm.quality import fit_quality_model, filter_by_quality, score_quality
from logmirror.llm.text_statistics import FEATURES, text_statistics
from tests.llm.support import (
    collect_tuples,
    documents,
    make_edge_case_rows,
    table_to_tuples,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_are_independent_of_batching():
    texts = ["", "One two two.\nOne two two.", "ab", "", "cd", " \n ", "x y x y|"]
    batch_stats = text_statistics(Texts.of(pa.array(texts)))
    assert np.array_equal(
        batch_stats,
        np.vstack([text_statistics(Texts.of(pa.array([text]))) for text in texts]),
    )
    assert not batch_stats[0].any()
    features = dict(zip(FEATURES, batch_stats[1], strict=True))
    expected = {
        "n_words": 6,
        "n_lines": 2,
        "distinct_word_share": 0.5,
        "commonest_line_share": 1,
    }
    assert {name: features[name] for name in expected} == expected


def test_forest_learns_feature_interaction_and_matches_naive_tree_traversal():
    rows = np.random.default_rng(0).random((3_000, 4), np.float32)
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    forest = fit_forest(
        rows[:2_000], labels[:2_000].astype(float), BoostingParams(n_trees=30)
    )
    assert ((forest.probabilities(rows[2_000:]) >= 0.5) == labels[2_000:]).mean() > 0.98

    def predict_by_traversal(row):
        margin = forest.prior
        for features, thresholds, leaves in zip(*forest[:3]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probabilities(rows[:50]) == pytest.approx(
        [predict_by_traversal(row) for row in rows[:50]]
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_sample, tmp_path
):
    labels = dict(
        table_to_tuples(
            pq.read_table(
                f"{larger_sample}/labels.parquet", columns=["doc_id", "quality"]
            )
        )
    )
    scores = sorted(collect_tuples(jobs.quality_scores(spark, larger_sample)))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in scores
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scores
    )
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scores
        if is_held_out and doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in held_out.items()
                    if labels[doc_id] == label
                ]
            )
            > 0.95
        )

    flipped_labels = [label ^ (doc_id in held_out) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_sample}/documents.parquet")
    assert sorted(collect_tuples(jobs.quality_scores(spark, str(tmp_path)))) == scores


def test_scoring_and_filtering_agree_on_edge_case_rows_and_labels(spark):
    junk_rows = [(doc_id, "|||| " * doc_id, None) for doc_id in range(100, 110)]
    df = documents(spark, make_edge_case_rows() + junk_rows, clashing=True)
    edge_case_labels = [
        (3, 1),
        (3, 1),
        (3, 0),
        (7, 1),
        (None, 0),
        (8, None),
        (1, 5),
        (999, 0),
    ]
    model = fit_quality_model(
        df,
        spark.createDataFrame(
            edge_case_labels + [(row[0], 0) for row in junk_rows], LABELS_SCHEMA
        ),
    )
    scored = collect_tuples(score_quality(df, model), "text", "score", "predicted")
    assert len(scored) == df.count() and all(0 <= score <= 1 for _, score, _ in scored)
    assert len({score for text, score, _ in scored if not text}) == 1
    assert not any(
        predicted for text, _, predicted in scored if (text or "").startswith("|")
    )
    filtered_df = filter_by_quality(df, model)
    assert filtered_df.columns == df.columns and 0 < filtered_df.count() == sum(
        predicted for *_, predicted in scored
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), model).collect() == []
    assert set(
        collect_tuples(
            score_quality(documents(spark, make_edge_case_rows()), model),
            "score",
            "predicted",
        )
    ) == {(0.5, 1)}
