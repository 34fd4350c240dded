"""Test jobs that decode, compress or compare payloads against row-by-row Python reference implementations."""

import gzip
import json
import zlib
from collections import Counter
from operator import itemgetter

import pytest

from logmirror.schemas import MAX_PACKET_BYTES
from tests.support import (
    assert_same_rows,
    parametrize_job,
    greedy_packets,
    group_rows_by,
    md5,
    place,
    read_stored_records,
    read_stored_rows,
)


def read_non_tombstone_records(data_dir):
    return [
        row
        for row in read_stored_records(data_dir).values()
        if row["record_value"] is not None
    ]


def gzip_size(data):
    return len(gzip.compress(data, compresslevel=6))


def try_gunzip(body):
    try:
        return gzip.decompress(body) if body else None
    except (OSError, EOFError, zlib.error):
        return None


def length(data):
    return None if data is None else len(data)


@parametrize_job("decode_string")
def test_string_decoding_matches_python_utf8_decoding(result, data_dir):
    def build_expected_row(row):
        raw_fields = row["record_key"], row["record_value"]
        texts = [
            None if data is None else data.decode(errors="replace")
            for data in raw_fields
        ]
        valid_utf8 = [
            None if data is None else text.encode() == data
            for data, text in zip(raw_fields, texts)
        ]
        return *place(row), *texts, *valid_utf8, length(texts[1])

    topics = {
        row["topic"]
        for row in read_stored_rows(data_dir, "topic_formats")
        if row["value_format"] == "string"
    }
    assert_same_rows(
        result,
        [
            build_expected_row(row)
            for row in read_stored_records(data_dir).values()
            if row["topic"] in topics
        ],
    )


def parse_expected_checkout(data):
    if data is None:
        return "null_value", None, None, None, None
    try:
        match json.loads(data.decode()):
            case {"cart": str(cart), "currency": str(currency), "lines": list(lines)}:
                if all(
                    type(line["qty"]) is type(line["cents"]) is int for line in lines
                ):
                    return (
                        "ok",
                        cart,
                        currency,
                        len(lines),
                        sum(line["qty"] * line["cents"] for line in lines),
                    )
    except (ValueError, KeyError, TypeError):
        pass
    return "malformed", None, None, None, None


@parametrize_job("decode_json_records")
def test_checkouts_decode_only_if_they_match_schema(result, data_dir):
    records = [
        row
        for row in read_stored_records(data_dir).values()
        if row["topic"] == "shop.checkouts"
    ]
    assert_same_rows(
        result,
        [
            (*place(row), *parse_expected_checkout(row["record_value"]))
            for row in records
        ],
    )
    assert {"ok", "malformed"} <= set(result["status"].to_pylist())


@parametrize_job("pack_gzip_events")
def test_gzipped_values_round_trip_and_are_packed_by_compressed_size(result, data_dir):
    expected = []
    for records in group_rows_by(
        read_non_tombstone_records(data_dir), "topic", "src_partition"
    ).values():
        sizes = [gzip_size(row["record_value"]) for row in records]
        for row, size, packet_id in zip(
            records, sizes, greedy_packets(sizes, MAX_PACKET_BYTES)
        ):
            value = row["record_value"]
            expected.append(
                (
                    *place(row),
                    len(value),
                    md5(value),
                    "1f8b08",
                    size,
                    size > MAX_PACKET_BYTES,
                    packet_id,
                )
            )
    assert_same_rows(result, expected)


@parametrize_job("compression_savings")
def test_compression_savings_sums_per_record_gzip_sizes(result, data_dir):
    records = read_non_tombstone_records(data_dir)
    for row in records:
        row["size_class"] = max(
            bound
            for bound in (0, 128, 1_024, 16_384, 262_145)
            if bound <= len(row["record_value"])
        )
    expected = []
    for key, rows in group_rows_by(records, "topic", "size_class").items():
        raw_bytes, gzip_bytes = (
            sum(size_fn(row["record_value"]) for row in rows)
            for size_fn in (len, gzip_size)
        )
        expected.append(
            (
                *key,
                len(rows),
                raw_bytes,
                gzip_bytes,
                gzip_bytes / raw_bytes if raw_bytes else None,
            )
        )
    assert_same_rows(result, expected)


@parametrize_job("oversize_redrive")
def test_oversize_values_are_resent_iff_gzip_size_is_within_limit(result, data_dir):
    values = {
        place(row): row["record_value"] for row in read_non_tombstone_records(data_dir)
    }
    sizes = {
        position: gzip_size(value)
        for position, value in values.items()
        if len(value) > MAX_PACKET_BYTES
    }
    expected = [
        (
            *position,
            len(values[position]),
            md5(values[position]),
            size,
            size <= MAX_PACKET_BYTES,
        )
        for position, size in sizes.items()
    ]
    assert_same_rows(result, expected)


@parametrize_job("consume_gzip_hub")
def test_consumer_decompresses_valid_gzip_and_classifies_errors(result, data_dir):
    def build_expected_row(row):
        body = row["body"]
        payload = try_gunzip(row["body"])
        error_flags = {
            "no_body": not body,
            "not_gzip": (body or b"")[:2] != b"\x1f\x8b",
            "corrupt": payload is None,
        }
        status = next(
            (error for error, applies in error_flags.items() if applies), "ok"
        )
        return (
            row["delivery_id"],
            status,
            length(payload),
            md5(payload),
            dict(row["properties"] or ()).get("key"),
        )

    deliveries = read_stored_rows(data_dir, "hub_deliveries")
    assert_same_rows(
        result,
        [
            build_expected_row(row)
            for row in deliveries
            if row["hub_name"] == "hub-gzip"
        ],
    )


def classify_payload_error(body, payload, source_value):
    if body is None:
        return None if source_value is None else "null_body"
    if payload is None:
        return "unreadable"
    if payload == source_value:
        return None
    return (
        "truncated"
        if source_value is not None and source_value.startswith(payload)
        else "different"
    )


@parametrize_job("payload_mismatches")
def test_payload_mismatches_agree_with_bytewise_comparison(result, data_dir):
    records = read_stored_records(data_dir)
    expected = []
    for row in read_stored_rows(data_dir, "hub_deliveries"):
        if place(row) in records:
            source_value = records[place(row)]["record_value"]
            payload = (
                try_gunzip(row["body"])
                if row["hub_name"] == "hub-gzip"
                else row["body"]
            )
            if problem := classify_payload_error(row["body"], payload, source_value):
                sizes = length(source_value), length(payload)
                expected.append(
                    (row["delivery_id"], row["group_id"], *place(row), problem, *sizes)
                )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("job", "dataset", "column", "kinds"),
    [
        (
            "payload_mismatches",
            "awkward",
            "problem",
            {"null_body", "unreadable", "truncated", "different"},
        ),
        (
            "consume_gzip_hub",
            "awkward",
            "status",
            {"no_body", "not_gzip", "corrupt", "ok"},
        ),
        ("oversize_redrive", "awkward", "resent", {True, False}),
    ],
)
def test_edge_case_dataset_covers_every_outcome(result, column, kinds):
    assert set(result[column].to_pylist()) == kinds


@parametrize_job("restore_log_from_hubs")
def test_each_record_is_restored_from_most_frequent_payload(result, data_dir):
    expected = []
    deliveries = sorted(
        read_stored_rows(data_dir, "hub_deliveries"),
        key=itemgetter("enqueued_at", "delivery_id"),
    )
    for position, copies in group_rows_by(
        deliveries, "topic", "src_partition", "src_offset"
    ).items():
        payloads = (
            try_gunzip(row["body"]) if row["hub_name"] == "hub-gzip" else row["body"]
            for row in copies
        )
        payload_counts = Counter(payload for payload in payloads if payload is not None)
        value = max(payload_counts, key=payload_counts.get, default=None)
        keys = (dict(row["properties"] or ()).get("key") for row in copies)
        status = ("unrecoverable", "restored", "disputed")[min(2, len(payload_counts))]
        key, nbytes = next((key for key in keys if key is not None), None), (
            None if value is None else len(value)
        )
        expected.append(
            (
                *position,
                status,
                payload_counts.total(),
                len(payload_counts),
                key,
                nbytes,
                md5(value),
            )
        )
    assert_same_rows(result, expected)
