"""Tests that table writes are atomic and never delete data written by an earlier run."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from logmirror.session import materialize, get_checkpoint_dir, run_concurrently
from logmirror.sinks.folders import Folder, allocate_ids, to_path_segment, run_folder
from logmirror.sinks.tables import (
    RETAINED_VERSIONS,
    AppendTable,
    SnapshotTable,
    UpsertTable,
    VersionStore,
)
from logmirror.sources.replay import Replay, batch_by_rows
from logmirror.sources.tables import read_table
from logmirror.streaming.runner import StreamJob
from tests.support import add_file, record, collect_row_counts


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_keeps_only_first_write_per_idempotency_key(spark, folder):
    table = AppendTable(folder, "id bigint")
    assert ids(table.read()) == []
    for row_id, idempotency_key in [(0, "a"), (1, "a"), (2, "b"), (3, None), (3, None)]:
        table.write(spark.range(row_id, row_id + 1), once_for=idempotency_key)
    assert (ids(table.read()), ids(table.read("b"))) == ([0, 2, 3, 3], [2])


def test_retention_deletes_only_writes_from_current_run(spark, folder):
    previous_writer = AppendTable(folder, "id bigint")
    current_writer = AppendTable(folder, "id bigint")
    current_writer.kept_writes = 1
    for row_id, table in enumerate([previous_writer, current_writer, current_writer]):
        table.write(spark.range(row_id, row_id + 1))
    assert ids(current_writer.read()) == [0, 2]


def test_scratch_folder_is_cleaned_up_on_error(spark, folder):
    with pytest.raises(KeyError), folder.scratch() as scratch:
        assert ids(scratch.store("rows", spark.range(2))) == [0, 1]
        raise KeyError
    assert os.listdir(folder.path) == []


def test_concurrent_callers_get_disjoint_id_ranges(spark, folder):
    assert sorted(
        run_concurrently(spark, 12 * [lambda: allocate_ids(folder, 5)])
    ) == list(range(0, 60, 5))


def test_failed_write_preserves_previous_snapshot(spark, folder):
    table = SnapshotTable(folder, "id bigint")
    table.write(spark.range(1))
    table.write(spark.range(1, 3))
    with pytest.raises(Exception, match="broken row"):
        table.write(
            spark.range(9).filter(assert_true(col("id") < 8, "broken row").isNull())
        )
    assert ids(table.read()) == [1, 2]


def test_writer_prunes_only_its_own_versions(folder):
    previous_writer = VersionStore(folder)
    current_writer = VersionStore(folder)
    for store in [previous_writer, *(RETAINED_VERSIONS + 2) * [current_writer]]:
        with store.drafted() as draft:
            draft.create()
        store.prune()
    folder.discard()
    assert [int(name[-4:]) for name in sorted(os.listdir(folder.path))] == [
        0,
        *range(3, RETAINED_VERSIONS + 3),
    ]


def test_detects_concurrent_write_conflict(folder):
    with pytest.raises(RuntimeError, match="another writer"), VersionStore(
        folder
    ).drafted() as outer_draft:
        outer_draft.create()
        with VersionStore(folder).drafted() as inner_draft:
            inner_draft.create()


def test_upserts_are_idempotent_with_eager_or_deferred_merge(either_scale, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        Folder(either_scale, str(tmp_path)), "id bigint, n bigint", sum_by_id
    )
    n_batches = RETAINED_VERSIONS + 3
    for batch_id, batch_size in enumerate([5_000, *n_batches * [1]]):
        for _ in range(2):
            table.upsert(
                either_scale.range(batch_size).withColumn("n", lit(1).cast("bigint")),
                once_for=f"b{batch_id}",
            )
    assert collect_row_counts(table.read().select("n")) == {
        (1,): 4_999,
        (n_batches + 1,): 1,
    }


def test_replay_splits_file_into_batches_and_reads_only_new_rows_on_rerun(
    spark, folder, tmp_path
):
    batch_sizes = []

    class CountingJob(StreamJob):
        def write(self, batch_df, batch_id):
            batch_sizes.append(batch_df.count())

    for files, expected in [
        ([range(7)], [3, 2, 2]),
        ([], []),
        ([[7], [8, 9, 10]], [2, 1, 1]),
    ]:
        for offsets in files:
            add_file(tmp_path, "log_records", map(record, offsets))
        batch_sizes.clear()
        CountingJob(folder).play(
            Replay(
                read_table(spark, str(tmp_path), "log_records"),
                batch_by_rows(3),
                folder / "source",
            )
        )
        assert batch_sizes == expected


def test_names_encode_to_unique_valid_path_segments():
    names = ["a/b", "a+2Fb", "a b", "{a,b}*", "ü", "a:b=c", 99 * "ü", 100 * "ü"]
    segments = {to_path_segment(name) for name in names}
    assert len(segments) == len(names) and max(map(len, segments)) < 250
    assert not set("".join(segments)) & set("/ {},*:=")


def test_checkpoints_and_run_folders_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert ids(materialize(spark.range(2))) == [0, 1]
    assert (
        get_checkpoint_dir(spark) == checkpoint_dir
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )
    assert (
        run_folder(spark).path.startswith(checkpoint_dir)
        and run_folder(spark).path != run_folder(spark).path
    )
