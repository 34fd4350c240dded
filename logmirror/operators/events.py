"""Convert records to events: decode, adapt, compress, then compute sizes. All steps are row-wise, with no shuffle."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    map_keys,
    map_values,
    octet_length,
    when,
    zeroifnull,
)

from logmirror.errors import JobRefused
from logmirror.functions.codecs import byte_length
from logmirror.functions.compression import gzip_bytes
from logmirror.operators.adapters import Adapter, FunctionAdapter, verbatim
from logmirror.schemas import MAX_PACKET_BYTES

ERROR_ACTIONS = ("fail", "skip", "quarantine")

Decoder = Callable[[Column], Column]
"""Decodes raw bytes to a typed value. A null result for non-null input indicates a decoding failure."""


def resolve_codec(compression: str | None) -> str | None:
    """Return ``"gzip"`` (matched case-insensitively) or None for no compression. Raise ``JobRefused`` otherwise."""
    if compression is not None and compression.lower() != "gzip":
        raise JobRefused(
            "bad_arguments",
            f"unknown compression {compression!r}; only gzip is supported",
        )
    return compression and "gzip"


@dataclass(frozen=True)
class EventConfig:
    """Configuration for converting records to events.

    ``overhead`` is the protocol framing added to each event's size. If ``property_overhead`` is set, each property
    also adds the length of its name and value plus that many bytes of framing.
    """

    adapter: Adapter = verbatim
    compression: str | None = None
    key_decoder: Decoder | None = None
    value_decoder: Decoder | None = None
    max_bytes: int = MAX_PACKET_BYTES
    overhead: int = 0
    property_overhead: int | None = None

    @property
    def uses_python(self) -> bool:
        return self.compression is not None or isinstance(self.adapter, FunctionAdapter)


@dataclass(frozen=True)
class Policy:
    """Error handling for each reason a record cannot be sent: fail the batch, skip the record, or quarantine it."""

    oversize: str = "fail"
    null_value: str = "skip"
    bad_key: str = "fail"
    bad_value: str = "fail"

    def __post_init__(self):
        if unknown := set(asdict(self).values()) - set(ERROR_ACTIONS):
            raise JobRefused(
                "bad_arguments",
                f"unknown policy {unknown.pop()!r}; choose from {ERROR_ACTIONS}",
            )

    def says(self, action: str) -> Column:
        """Return a predicate matching events whose ``reason`` maps to ``action``."""
        return col("reason").isin(
            [
                reason
                for reason, configured in asdict(self).items()
                if configured == action
            ]
        )


SET_ASIDE = Policy("quarantine", "quarantine", "quarantine", "quarantine")


def decode(
    records: DataFrame,
    key_decoder: Decoder | None = None,
    value_decoder: Decoder | None = None,
) -> DataFrame:
    """Add the decoded ``key`` and ``value``, and ``reason``: 'bad_key' or 'bad_value' on failure, otherwise null."""
    decoded_columns, failures = {}, []
    for field, decoder in (("key", key_decoder), ("value", value_decoder)):
        raw = col(f"record_{field}")
        decoded_columns[field] = decoder(raw) if decoder else raw
        if decoder:
            failures.append(when(raw.isNotNull() & col(field).isNull(), f"bad_{field}"))
    return records.withColumns(decoded_columns).withColumn(
        "reason", coalesce(*failures, lit(None).cast("string"))
    )


def apply_adapter(decoded: DataFrame, adapter: Adapter = verbatim) -> DataFrame:
    """Replace the ``key`` and ``value`` added by :func:`decode` with the event's ``body`` and ``properties``."""
    event = adapter.event(col("key"), col("value"), col("reason").isNull())
    return (
        decoded.withColumn("event", event)
        .select("*", "event.*")
        .drop("key", "value", "event")
    )


def compress(events: DataFrame, compression: str | None) -> DataFrame:
    """Compress each body individually. Properties are unchanged, and no compression marker is added."""
    return (
        events.withColumn("body", gzip_bytes("body"))
        if resolve_codec(compression)
        else events
    )


def to_events(records: DataFrame, config: EventConfig = EventConfig()) -> DataFrame:
    """Add ``body``, ``properties``, ``nbytes`` (size as sent) and ``reason`` (null unless the event cannot be sent)."""
    decoded = decode(records, config.key_decoder, config.value_decoder)
    events = compress(apply_adapter(decoded, config.adapter), config.compression)
    nbytes = byte_length("body") + config.overhead
    if config.property_overhead is not None:
        property_text = concat_ws("", map_keys("properties"), map_values("properties"))
        n_properties = zeroifnull(array_size(map_keys("properties")))
        nbytes += octet_length(property_text) + n_properties * config.property_overhead
    reject_reason = when(col("body").isNull(), "null_value").when(
        nbytes > config.max_bytes, "oversize"
    )
    return events.withColumns(
        {"nbytes": nbytes, "reason": coalesce("reason", reject_reason)}
    )
