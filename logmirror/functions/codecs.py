"""Conversions between raw bytes and typed values. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    base64,
    coalesce,
    conv,
    get,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    map_from_entries,
    octet_length,
    replace,
    reverse,
    rpad,
    sha2,
    shiftright,
    struct,
    transform,
    try_validate_utf8,
    unhex,
    when,
)

LONG_BYTES = 8


def byte_length(data: Column | str) -> Column:
    """Return the byte length of ``data`` as a bigint, or null for null input."""
    return octet_length(data).cast("bigint")


def lower_hex(data: Column | str) -> Column:
    """Encode ``data`` as a lowercase hex string."""
    return lower(F.hex(data))


def plain_base64(data: Column | str) -> Column:
    """Encode ``data`` as padded Base64 without line breaks."""
    return replace(base64(data), lit("\r\n"))


def fingerprint(data: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``data``, used to avoid shuffling the full payload."""
    return unhex(sha2(data, 256))


def is_utf8(data: Column) -> Column:
    """Return whether ``data`` is valid UTF-8, or null for null input."""
    return is_valid_utf8(data.cast("string"))


def utf8_text(data: Column) -> Column:
    """Decode ``data`` as UTF-8, replacing each maximal ill-formed subpart with one U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def utf8_or_null(data: Column) -> Column:
    """Decode ``data`` as UTF-8, or return null if it is invalid."""
    return try_validate_utf8(data.cast("string"))


def big_endian_long(data: Column, n_bytes: int = LONG_BYTES) -> Column:
    """Decode a big-endian two's-complement integer of ``n_bytes`` (at most 8). Return null for any other length."""
    padded = conv(F.hex(rpad(data, LONG_BYTES, lit(b"\0"))), 16, -10).cast("bigint")
    return when(
        octet_length(data) == n_bytes, shiftright(padded, 8 * (LONG_BYTES - n_bytes))
    )


def violates_format(data: Column, data_format: Column) -> Column:
    """Check whether ``data`` is non-null and invalid for the format named in ``data_format``."""
    is_invalid = when(data_format == "long", octet_length(data) != LONG_BYTES).when(
        data_format == "string", ~is_utf8(data)
    )
    return coalesce(is_invalid, lit(False))


def header_properties(headers: Column) -> Column:
    """Convert record headers to a property map, skipping null keys and keeping the last value of duplicate keys."""
    reversed_headers = reverse(
        F.filter(headers, lambda header: header["header_key"].isNotNull())
    )
    keys = reversed_headers["header_key"]

    def build_entry(key: Column) -> Column:
        last_header = get(reversed_headers, (array_position(keys, key) - 1).cast("int"))
        return struct(key, utf8_or_null(last_header["header_value"]))

    return map_from_entries(transform(array_distinct(keys), build_entry))
