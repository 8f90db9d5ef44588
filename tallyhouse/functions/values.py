"""Parse exported strings into timestamps, numbers and booleans.

Invalid input returns null instead of raising, with or without ANSI mode. Timestamp and numeric casts are guarded by a
regex, because Spark would otherwise accept ``NaN`` or ``5d`` as an amount and ``10:30`` as a time on the current date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import ColumnKind

# Timestamp range supported by downstream warehouses and dashboards.
EARLIEST_TIME = "1900-01-01T00:00:00Z"
LATEST_TIME = "2100-01-01T00:00:00Z"

_YEAR_PREFIX_PATTERN = r"\A\s*(?:[+-]?\d{4,}-|\d{4}\s*\z)"
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_FIXED_POINT_PATTERN = r"\A\s*[+-]?\d++\.?\d*+\s*\z"
_FRACTION_ONLY_PATTERN = r"\A\s*[+-]?\.\d++\s*\z"


def read_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, date or year. Values without a time zone use the session time zone."""
    return F.when(text.rlike(_YEAR_PREFIX_PATTERN), F.try_to_timestamp(text))


def read_number(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def read_whole(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fractional part toward zero."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(_FIXED_POINT_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def read_flag(text: Column) -> Column:
    """Parse true/false, t/f, yes/no, y/n or 1/0 as a boolean, ignoring case."""
    return text.try_cast("boolean")


_PARSERS: dict[ColumnKind, Callable[[Column], Column]] = {
    ColumnKind.TEXT: lambda text: text,
    ColumnKind.TIME: read_time,
    ColumnKind.NUMBER: read_number,
    ColumnKind.WHOLE: read_whole,
    ColumnKind.FLAG: read_flag,
}


def parse_as(kind: ColumnKind, text: Column) -> Column:
    """Parse a string column using the parser for `kind`."""
    return _PARSERS[kind](text)


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from an ISO 8601 string."""
    return F.lit(text).cast("timestamp")


def clip_time(timestamp: Column) -> Column:
    """Clamp a timestamp to the supported range, preserving nulls."""
    return F.when(
        timestamp.isNotNull(),
        F.least(
            F.greatest(timestamp, timestamp_literal(EARLIEST_TIME)),
            timestamp_literal(LATEST_TIME),
        ),
    )


def is_out_of_range(timestamp: Column) -> Column:
    """Return whether a timestamp is outside the range enforced by `clip_time`."""
    return ~timestamp.between(
        timestamp_literal(EARLIEST_TIME), timestamp_literal(LATEST_TIME)
    )


def has_fraction(text: Column) -> Column:
    """Return whether a numeric string has a non-zero digit after the decimal point."""
    return text.rlike(r"\.0*[1-9]")
