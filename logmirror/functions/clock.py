"""Epoch-aligned time buckets and duration parsing, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    create_map,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_millis,
    try_element_at,
    try_multiply,
    unix_micros,
    unix_millis,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Milliseconds per unit for batch durations such as "5s" or "500 ms".
DURATION_UNITS = {"ms": 1, "s": SECOND_MS, "min": MINUTE_MS, "h": HOUR_MS}
DURATION_PATTERN = f"([0-9]+) *({'|'.join(DURATION_UNITS)})"


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Compute exact integer division, rounding towards negative infinity. The divisor must be positive."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Compute exact integer division, rounding towards positive infinity. The divisor must be positive."""
    return -floor_div(-value, divisor)


def period_index(timestamp: Column | str, period_ms: Column | int) -> Column:
    """Return the index of the period containing ``timestamp``, counting periods of ``period_ms`` from the epoch."""
    return floor_div(unix_millis(timestamp), period_ms)


def period_start(timestamp: Column | str, period_ms: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    return timestamp_millis(period_index(timestamp, period_ms) * period_ms)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, DAY_MS).cast("int"))


def plus_millis(timestamp: Column | str, millis: Column | int) -> Column:
    """Add an exact number of milliseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + millis * 1_000)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole milliseconds."""
    return floor_div(unix_micros(end) - unix_micros(start), 1_000)


def parse_duration(text: str | None) -> int | None:
    """Parse a duration into milliseconds. Return None unless it is a positive integer followed by a known unit."""
    match = re.fullmatch(DURATION_PATTERN, text or "")
    millis = int(match[1]) * DURATION_UNITS[match[2]] if match else 0
    return millis if 0 < millis < 2**63 else None


def duration_millis(text: Column | str) -> Column:
    """Parse a column of durations into milliseconds, with the same rules as :func:`parse_duration`."""
    pattern = rf"\A{DURATION_PATTERN}\z"
    units = create_map(*(lit(item) for pair in DURATION_UNITS.items() for item in pair))
    amount = regexp_extract(text, pattern, 1).try_cast("bigint")
    return nullif(
        try_multiply(amount, try_element_at(units, regexp_extract(text, pattern, 2))),
        lit(0),
    )
