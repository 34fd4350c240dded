from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import left, lit

from logmirror.llm import jobs
from logmirror.llm.exact_dedup import ExactDeduplicator
from tests.llm.support import (
    collect_tuples,
    make_documents_table,
    numbered,
    make_edge_case_rows,
    table_to_tuples,
)


def add_file(table_dir, rows):
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_documents_table(rows, clashing=True),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def run_reference_sql(data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return Counter(
            table_to_tuples(
                pa.table(connection.sql(jobs.sql_definition("exact_duplicates")))
            )
        )


def test_exact_duplicates_job_matches_reference_sql(spark, sample):
    assert Counter(
        collect_tuples(jobs.exact_duplicates(spark, sample))
    ) == run_reference_sql(sample)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + numbered(["hot"] * 200), []], ids=["odd", "empty"]
)
def test_edge_case_and_empty_tables_match_reference_sql(as_if_large, tmp_path, rows):
    add_file(tmp_path / "documents.parquet", rows)
    assert Counter(
        collect_tuples(jobs.exact_duplicates(as_if_large, str(tmp_path)))
    ) == run_reference_sql(tmp_path)


def test_recovers_state_after_crash_and_handles_hash_collisions(folder, tmp_path):
    class CrashingDeduplicator(ExactDeduplicator):
        def write(self, batch_df, batch_id):
            super().write(batch_df, batch_id)
            raise ConnectionError("lost before the commit")

    def run_job(job_class=ExactDeduplicator):
        job = job_class(
            folder, str(tmp_path / "docs"), digest=lambda text: left(text, lit(1))
        )
        job.catch_up()
        return job

    add_file(tmp_path / "docs", [(1, "ab", None), (2, "ac", None), (3, "x", None)])
    run_job()
    add_file(tmp_path / "docs", [(4, "a b", None), (5, "ac", None), (0, "ad", None)])
    with pytest.raises(ConnectionError):
        run_job(CrashingDeduplicator)
    job = run_job()
    decisions = sorted(
        collect_tuples(job.decisions(), "doc_id", "keep_id", "group_size")
    )
    assert decisions == [
        (0, 0, 1),
        (1, 4, 2),
        (2, 2, 2),
        (3, 3, 1),
        (4, 4, 2),
        (5, 2, 2),
    ]
    assert sorted(collect_tuples(job.kept_documents(), "doc_id", "file")) == [
        (doc_id, "file") for doc_id in (0, 2, 3, 4)
    ]
    assert job.checkpoint.glob("state/0/*/*.changelog")
