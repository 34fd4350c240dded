"""Helpers for building test tables and reading results, plus sequential reference implementations."""

import hashlib
import os
import time
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

START = datetime(2025, 3, 3, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_PARTITION_FIELDS = {"topic": pa.string(), "src_partition": pa.int32()}
_RECORD_FIELDS = _PARTITION_FIELDS | {"src_offset": pa.int64()}
_HEADERS_TYPE = pa.list_(
    pa.struct({"header_key": pa.string(), "header_value": pa.binary()})
)
_JOB_STRING_COLUMNS = "batch_duration hub_conn hub_name topics broker_list zookeeper group_id adapter_name settings_name"

COLUMNS = {
    "log_records": _RECORD_FIELDS
    | {"record_key": pa.binary(), "record_value": pa.binary(), "headers": _HEADERS_TYPE}
    | {"created_at": _TIMESTAMP_TYPE, "arrived_at": _TIMESTAMP_TYPE},
    "hub_deliveries": {
        "delivery_id": pa.int64(),
        "group_id": pa.string(),
        "hub_name": pa.string(),
    }
    | {"hub_partition": pa.int32(), "batch_id": pa.int64(), "send_id": pa.int64()}
    | _RECORD_FIELDS
    | {
        "enqueued_at": _TIMESTAMP_TYPE,
        "body": pa.binary(),
        "properties": pa.map_(pa.string(), pa.string()),
    },
    "offset_commits": {"commit_id": pa.int64(), "group_id": pa.string()}
    | _PARTITION_FIELDS
    | {
        "next_offset": pa.int64(),
        "batch_id": pa.int64(),
        "committed_at": _TIMESTAMP_TYPE,
    },
    "send_attempts": {
        "send_id": pa.int64(),
        "attempt_no": pa.int32(),
        "group_id": pa.string(),
        "batch_id": pa.int64(),
    }
    | _PARTITION_FIELDS
    | {"worker": pa.string(), "n_events": pa.int32(), "n_bytes": pa.int64()}
    | {
        "started_at": _TIMESTAMP_TYPE,
        "duration_ms": pa.int64(),
        "outcome": pa.string(),
    },
    "partition_marks": _PARTITION_FIELDS
    | {
        "polled_at": _TIMESTAMP_TYPE,
        "start_offset": pa.int64(),
        "end_offset": pa.int64(),
    },
    "mirror_jobs": {"job_id": pa.int64()}
    | dict.fromkeys(_JOB_STRING_COLUMNS.split(), pa.string())
    | {"compression": pa.string(), "forced": pa.bool_()},
    "consumer_settings": dict.fromkeys(
        ["settings_name", "setting", "setting_value"], pa.string()
    ),
    "topic_formats": dict.fromkeys(["topic", "key_format", "value_format"], pa.string())
    | {"compacted": pa.bool_()},
}


def at(seconds=0, **timedelta_kwargs):
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def record(offset, value=b"v", **columns):
    """Build a ``log_records`` row, overriding the defaults with ``columns``."""
    defaults = {"topic": "t", "src_partition": 0, "arrived_at": START}
    return defaults | {"src_offset": offset, "record_value": value} | columns


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(COLUMNS[table_name]))


def make_isolated_session(spark, settings):
    """Create a new session on the same SparkContext so its settings do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def add_file(data_dir, table_name, rows):
    """Append a Parquet file to a table, giving it the latest modification time so a stream reads it last."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), file_path)
    os.utime(file_path, (time.time() + file_index,) * 2)


def write_tables(data_dir, n_files=1, **tables):
    """Write all tables and return the data directory. Tables not provided are written empty."""
    for table_name in COLUMNS:
        for file_index in range(n_files):
            add_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::n_files]
            )
    return str(data_dir)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def place(row):
    return row["topic"], row["src_partition"], row["src_offset"]


def read_stored_records(data_dir):
    """Return deduplicated log records, keyed and sorted by (topic, partition, offset)."""
    return dict(
        sorted(
            {
                place(row): row for row in read_stored_rows(data_dir, "log_records")
            }.items()
        )
    )


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_row_counts(df):
    return Counter(tuple(row.values()) for row in collect_dicts(df))


def assert_same_rows(actual, expected):
    """Assert that an Arrow table is non-empty and contains exactly the ``expected`` tuples, in any order."""
    expected = Counter(expected)
    assert expected
    assert Counter(tuple(row.values()) for row in actual.to_pylist()) == expected


def parametrize_job(job, datasets=("sample", "awkward")):
    """Parametrize a test by dataset, with the job's output in ``result`` and its input tables in ``data_dir``."""
    return pytest.mark.parametrize(
        ("job", "dataset"), [(job, dataset) for dataset in datasets]
    )


def group_rows_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def md5(data):
    return None if data is None else hashlib.md5(data).hexdigest()


def greedy_packets(sizes, limit):
    """Return the packet ID for each size, using sequential greedy packing."""
    packet_ids, packet_id, packet_bytes = [], -1, None
    for size in sizes:
        if packet_bytes is None or packet_bytes + size > limit:
            packet_id, packet_bytes = packet_id + 1, 0
        packet_bytes += size
        packet_ids.append(packet_id)
    return packet_ids


def assert_packed_greedily(rows, limit, *keys):
    for events in group_rows_by(rows, *keys, "topic", "src_partition").values():
        events.sort(key=lambda event: (event["src_offset"], event["packet_id"]))
        assert [event["packet_id"] for event in events] == greedy_packets(
            [event["nbytes"] for event in events], limit
        )


def run_duckdb_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in COLUMNS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null())
        expected_values = pytest.approx(
            expected[name].drop_null().to_pylist(), rel=1e-9, abs=1e-6
        )
        assert actual[name].drop_null().to_pylist() == expected_values
