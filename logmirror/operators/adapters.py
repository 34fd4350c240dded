"""Adapters convert each source record into exactly one event: a body and optional properties.

There are two types. A :class:`ColumnAdapter` builds a Spark expression that runs in the JVM. A :class:`FunctionAdapter`
calls a Python function once per :class:`Record`, over Arrow batches.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    struct,
    unix_millis,
    when,
)

from logmirror.errors import JobRefused
from logmirror.functions.codecs import header_properties, plain_base64, utf8_or_null
from logmirror.schemas import EVENT_FIELDS, RECORD_KEYS


class Record(NamedTuple):
    """A source record with its key and value decoded. Times are milliseconds since the epoch."""

    topic: str
    partition: int
    offset: int
    key: Any
    value: Any
    created_ms: int | None
    arrived_ms: int
    headers: list[tuple[str | None, bytes | None]]


RecordAdapter = Callable[
    [Record], bytes | None | tuple[bytes | None, Mapping[str, str | None] | None]
]


@dataclass(frozen=True)
class ColumnAdapter:
    """Decorator for a function that maps the decoded key and value columns to a body column or (body, properties).

    The function may also reference any column of the record by name.
    """

    rule: Callable[[Column, Column], Column | tuple[Column, Column]]

    def event(self, key: Column, value: Column, is_decoded: Column) -> Column:
        """Build the event struct. Its fields are null for records that could not be decoded."""
        result = self.rule(key, value)
        body, properties = result if isinstance(result, tuple) else (result, lit(None))
        return struct(
            when(is_decoded, body.cast("binary")).alias("body"),
            when(is_decoded, properties.cast("map<string,string>")).alias("properties"),
        )


@dataclass(frozen=True)
class FunctionAdapter:
    """Runs a :data:`RecordAdapter` in Python workers. If the function raises, the job fails."""

    function: RecordAdapter

    def __post_init__(self):
        if not callable(self.function):
            raise JobRefused(
                "unknown_adapter", f"the adapter {self.function!r} is not a function"
            )
        try:
            cloudpickle.dumps(self.function)
        except (pickle.PicklingError, TypeError, RuntimeError) as error:
            raise JobRefused(
                "unknown_adapter", f"the adapter cannot be shipped to workers: {error}"
            ) from error

    def event(self, key: Column, value: Column, is_decoded: Column) -> Column:
        """Build the event struct. The function is not called for records that could not be decoded."""
        function = self.function

        def adapt(
            decoded_mask: pa.Array, headers: pa.Array, fields: pa.Array
        ) -> pa.Array:
            records = map(
                Record._make,
                zip(
                    *map(_to_python_list, fields.flatten()), _iter_header_lists(headers)
                ),
            )
            records_with_status = zip(records, _to_python_list(decoded_mask))
            return _build_event_array(
                [function(record) if ok else None for record, ok in records_with_status]
            )

        fields = struct(
            *RECORD_KEYS,
            key,
            value,
            unix_millis("created_at"),
            unix_millis("arrived_at"),
        )
        headers = coalesce("headers", array())
        # User code may be nondeterministic, so the optimizer must not re-evaluate the UDF for each struct field.
        return arrow_udf(adapt, EVENT_FIELDS).asNondeterministic()(
            is_decoded, headers, fields
        )


Adapter = ColumnAdapter | FunctionAdapter


def _to_python_list(column: pa.Array) -> list:
    """Convert ``column`` to a list, via NumPy where lossless, as that is over ten times faster than ``to_pylist()``."""
    if pa.types.is_integer(column.type) or pa.types.is_boolean(column.type):
        values = np.full(len(column), None)
        values[column.is_valid().to_numpy(zero_copy_only=False)] = (
            column.drop_null().to_numpy(zero_copy_only=False)
        )
        return values.tolist()
    if pa.types.is_binary(column.type) or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _iter_header_lists(headers: pa.ListArray) -> Iterator[list]:
    pairs = list(zip(*map(_to_python_list, headers.values.flatten())))
    offsets = _to_python_list(headers.offsets)
    return (pairs[start:end] for start, end in zip(offsets, offsets[1:]))


def _build_event_array(results: list) -> pa.StructArray:
    bodies, properties = [], []
    for result in results:
        body, event_properties = result if isinstance(result, tuple) else (result, None)
        if body is not None and not isinstance(body, (bytes, bytearray)):
            raise TypeError(
                f"an adapter must return bytes or (bytes, properties), not {type(body).__name__}"
            )
        bodies.append(body)
        properties.append(
            None if event_properties is None else list(event_properties.items())
        )
    columns = [
        pa.array(bodies, pa.binary()),
        pa.array(properties, pa.map_(pa.string(), pa.string())),
    ]
    return pa.StructArray.from_arrays(columns, ["body", "properties"])


def source_record_id() -> Column:
    """Build the ``topic/partition/offset`` record ID, which consumers can safely use as a deduplication key."""
    return concat_ws("/", *RECORD_KEYS)


@ColumnAdapter
def verbatim(key: Column, value: Column) -> Column:
    """Pass the raw value through unchanged and drop the key. This is the default adapter."""
    return col("record_value")


@ColumnAdapter
def tagged(key: Column, value: Column) -> tuple[Column, Column]:
    """Pass the raw value through, adding the source record ID and key as the ``origin`` and ``key`` properties."""
    tags = create_map(
        lit("origin"), source_record_id(), lit("key"), utf8_or_null(col("record_key"))
    )
    return col("record_value"), tags


@ColumnAdapter
def with_headers(key: Column, value: Column) -> tuple[Column, Column]:
    """Pass the raw value through, adding the record's headers as properties."""
    return col("record_value"), header_properties(col("headers"))


@ColumnAdapter
def json_envelope(key: Column, value: Column) -> tuple[Column, Column]:
    """Build a ``{"key":K,"value":V}`` body, each Base64 or null, with the record ID as the ``source`` property."""

    def to_json_base64(column_name: str) -> Column:
        return coalesce(
            concat(lit('"'), plain_base64(column_name), lit('"')), lit("null")
        )

    body = concat(
        lit('{"key":'),
        to_json_base64("record_key"),
        lit(',"value":'),
        to_json_base64("record_value"),
        lit("}"),
    )
    return body, create_map(lit("source"), source_record_id())


@ColumnAdapter
def key_equals_value(key: Column, value: Column) -> Column:
    """Format the decoded key and value as ``key=value``. A null key is left blank; a tombstone gives a null body."""
    return concat(coalesce(key.cast("string"), lit("")), lit("="), value.cast("string"))


BUILT_IN_ADAPTERS = {
    "default": verbatim,
    "tagged": tagged,
    "headers": with_headers,
    "json": json_envelope,
    "key_equals_value": key_equals_value,
}
