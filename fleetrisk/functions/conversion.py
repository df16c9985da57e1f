"""Convert between exported strings and typed values. Unparseable strings become null regardless of ANSI mode."""

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from fleetrisk.functions.text import has_end_chars_in_range

_DECIMAL = r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*\z"
_TIMESTAMP = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERNS = (TIME_PATTERN,)
TIME_TYPES = (TimestampNTZType, TimestampType, DateType)


def coerce_numeric(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, point and exponent as a double; null if invalid.

    A plain cast would also accept ``nan``, ``inf``, ``12d`` and hexadecimal. Strings that start and end with a digit
    and contain no ``x`` cannot be any of those, so they take a fast path that skips the regex.
    """
    is_safe_to_cast = (
        has_end_chars_in_range(text, "0", "9")
        & ~text.contains("x")
        & ~text.contains("X")
    )
    numeric_text = F.when(is_safe_to_cast, text).when(
        text.rlike(_DECIMAL), F.regexp_extract(text, _DECIMAL, 1)
    )
    value = numeric_text.try_cast("double")
    return F.when(value.between(-sys.float_info.max, sys.float_info.max), value)


def parse_timestamp(
    text: Column, pattern: str = TIME_PATTERN, strict: bool = False
) -> Column:
    """Parse a string that exactly matches a Spark datetime pattern as ``timestamp_ntz``.

    Malformed strings and invalid dates return null, or fail the job if ``strict`` is set.
    """
    if pattern == TIME_PATTERN:
        parsed = F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
    else:
        # try_to_timestamp would convert through the session time zone and shift values at DST transitions.
        record = F.to_json(F.struct(text.alias("time")))
        parsed = F.from_json(
            record, "time timestamp_ntz", {"timestampNTZFormat": pattern}
        )["time"]
        parsed = F.when(text.rlike(_datetime_pattern_to_regex(pattern)), parsed)
    if strict:
        return F.coalesce(
            parsed,
            F.when(
                text.isNotNull(),
                F.raise_error(F.concat(F.lit("unreadable time: "), text)),
            ),
        )
    return parsed


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Format a typed value as it appears in a string-only export. Null and NaN return null."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(data_type, TIME_TYPES):
        return F.substring(
            value.cast("timestamp_ntz").cast("string"), 1, len(TIME_PATTERN)
        )
    if isinstance(data_type, FloatType):
        return _format_plain_decimal(value.cast("string").cast("double"))
    if isinstance(data_type, DoubleType):
        return _format_plain_decimal(value)
    return value.cast("string")


def _format_plain_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest round-trip decimal, with at least one fractional digit and no exponent.

    A cast would turn the staff number 10004240 into ``1.000424E7``, breaking id matching.
    """
    formatted = value.cast("string")
    magnitude = F.abs(value)
    return (
        F.when(value.isNull() | F.isnan(value), None)
        .when(magnitude == float("inf"), F.when(value > 0, "inf").otherwise("-inf"))
        .when(~formatted.contains("E") & (F.length(formatted) <= 16), formatted)
        .when(
            (magnitude < 1e15) & (value == F.rint(value)),
            F.concat(value.cast("long").cast("string"), F.lit(".0")),
        )
        .otherwise(
            F.concat(
                F.when(value < 0, "-").otherwise(""),
                _format_round_trip_digits(magnitude),
            )
        )
    )


def _format_round_trip_digits(magnitude: Column) -> Column:
    """Format a double with the fewest of 15, 16 or 17 significant digits that round-trip; 17 always suffice."""
    candidates = F.array(
        *(F.format_string(f"%.{places}e", magnitude) for places in (14, 15, 16))
    )
    return F.transform(
        F.filter(candidates, lambda x: x.cast("double") == magnitude),
        _expand_scientific_notation,
    )[0]


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    decimal_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), decimal_pos + 1), "0")
    return F.when(
        decimal_pos > 0, F.overlay(padded, F.lit("."), decimal_pos + 1, 0)
    ).otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits))


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regex that requires unsigned, fixed-width numbers and rejects year 0.

    Patterns with quoted or optional sections return an empty regex, leaving validation to the parser.
    """

    def field_to_regex(match: re.Match) -> str:
        if match[0] == "yyyy":
            return r"(?!0000)\d{4}"
        return (
            r"\d\d" if match[0] in ("yy", "MM", "dd", "HH", "hh", "mm", "ss") else ".*?"
        )

    if re.search(r"['\[]", pattern):
        return ""
    return "^" + re.sub(r"([A-Za-z])\1*", field_to_regex, re.escape(pattern)) + r"\z"
