"""Tests comparing column functions with their plain Python equivalents. The corrupt bytes are synthetic."""

import base64
import gzip
import hashlib
import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, bit_count, col, concat

from logmirror.functions import bitmaps, clock, codecs, compression
from tests.support import COLUMNS


def evaluate(spark, column_fn, values, arrow_type=pa.binary()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return df.select(column_fn(col("value"))).toArrow()[0].to_pylist()


def test_big_endian_long_decodes_full_range_and_requires_eight_bytes(spark):
    numbers = [0, 1, -1, 2**53 + 1, 2**63 - 1, -(2**63)]
    values = [number.to_bytes(8, signed=True) for number in numbers] + [
        None,
        b"",
        bytes(7),
        bytes(9),
    ]
    assert evaluate(spark, codecs.big_endian_long, values) == numbers + 4 * [None]


def test_invalid_utf8_is_detected_and_decoded_with_replacement_characters(spark):
    boundary_bytes = bytes.fromhex("41 80 8f 90 9f a0 bf c0 c2 e0 e1 ed f0 f4 f5")
    values = [
        bytes(seq)
        for length in (0, 1, 2, 4)
        for seq in itertools.product(boundary_bytes, repeat=length)
    ]
    texts = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, codecs.utf8_text, values) == texts
    assert evaluate(spark, codecs.is_utf8, values) == [
        text.encode() == value for text, value in zip(texts, values)
    ]


def test_base64_has_no_line_breaks(spark):
    values = [b"", b"a", bytes(range(256))]
    assert evaluate(spark, codecs.plain_base64, values) == [
        base64.b64encode(value).decode() for value in values
    ]


def test_header_properties_keeps_last_value_per_key(spark):
    headers = [
        ("a", b"1"),
        None,
        (None, b"x"),
        ("A", b""),
        ("b", b"2"),
        ("a", b"3"),
        ("b", b"\xff"),
    ]
    actual = evaluate(
        spark,
        codecs.header_properties,
        [headers, [], None],
        COLUMNS["log_records"]["headers"],
    )
    assert [dict(actual[0]), *actual[1:]] == [{"a": "3", "A": "", "b": None}, [], None]


def test_python_and_column_duration_parsers_agree(spark):
    valid = {"5s": 5_000, "500 ms": 500, "1min": 60_000, "02  h": 7_200_000}
    invalid = [
        None,
        "",
        "5",
        "s",
        "0s",
        "-1s",
        "1.5s",
        "5S",
        " 5s",
        "5s\n",
        "5\ts",
        "5m",
        "٥s",
        f"{2**62}h",
    ]
    texts = [*valid, *invalid]
    expected = [*valid.values(), *len(invalid) * [None]]
    assert [clock.parse_duration(text) for text in texts] == expected
    assert evaluate(spark, clock.duration_millis, texts, pa.string()) == expected


def test_division_is_exact_for_negative_and_large_numbers(spark):
    numbers = [-11, -10, -1, 0, 1, 10, 2**62 + 3]
    assert evaluate(
        spark, lambda value: clock.floor_div(value, 5), numbers, pa.int64()
    ) == [n // 5 for n in numbers]
    assert evaluate(
        spark, lambda value: clock.ceil_div(value, 5), numbers, pa.int64()
    ) == [-(-n // 5) for n in numbers]


def test_offset_round_trips_through_bitmap(spark):
    def query_bitmap(offset):
        bits = bitmaps.bit_mask(offset)
        word = bitmaps.word_index(offset)
        counts = (
            bit_count(bitmaps.below(bits, word, offset + delta))
            for delta in (-64, 0, 1, 64)
        )
        return concat(
            bitmaps.bitmap_to_offsets(bits, word),
            array(bitmaps.lowest_offset(bits, word), *counts),
        )

    offsets = [-65, -64, -1, 0, 1, 62, 63, 64, 2**40 + 63]
    assert evaluate(spark, query_bitmap, offsets, pa.int64()) == [
        [offset, offset, 0, 0, 1, 1] for offset in offsets
    ]


def test_compressed_bodies_are_standard_gzip_and_round_trip(spark):
    bodies = [
        b"",
        b"a",
        300_000 * b"ab",
        random.Random(3).randbytes(70_000),
        gzip.compress(b"twice"),
    ]
    compressed = evaluate(spark, compression.gzip_bytes, bodies)
    assert list(map(gzip.decompress, compressed)) == bodies
    assert evaluate(spark, compression.gzip_length, [*bodies, None]) == [
        *map(len, compressed),
        None,
    ]
    assert evaluate(
        spark, compression.gunzip_digest, [*compressed, 2 * compressed[1]]
    ) == [
        {
            "nbytes": len(body),
            "md5": hashlib.md5(body).hexdigest(),
            "sha256": hashlib.sha256(body).digest(),
        }
        for body in [*bodies, b"aa"]
    ]


def test_gunzip_rows_splits_payloads_into_bounded_chunks(spark):
    sizes = [0, compression.CHUNK_BYTES, 2 * compression.CHUNK_BYTES + 1]
    payloads = [(bytes(range(251)) * (size // 251 + 1))[:size] for size in sizes]
    df = spark.createDataFrame(
        [*enumerate(map(gzip.compress, payloads)), (3, b"plain")], "id int, body binary"
    )
    chunks = (
        compression.gunzip_rows(df.coalesce(1)).select("id", "chunk.bytes").collect()
    )
    assert [
        b"".join(chunk for row_id, chunk in chunks if row_id == index)
        for index in range(3)
    ] == payloads
    assert {row_id for row_id, _ in chunks} == {0, 1, 2}
    assert max(len(chunk) for _, chunk in chunks) == compression.CHUNK_BYTES


def test_gunzip_digest_returns_null_for_corrupt_gzip(spark):
    valid = gzip.compress(b"some content")
    wrong_checksum = valid[:-8] + bytes(4) + valid[-4:]
    wrong_length = valid[:-4] + bytes(4)
    corrupt = [
        None,
        b"plain",
        wrong_checksum,
        wrong_length,
        valid + b"x",
        *(valid[:end] for end in range(len(valid))),
    ]
    assert set(evaluate(spark, compression.gunzip_digest, corrupt)) == {None}
