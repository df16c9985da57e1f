"""String cleaning and validation for staff numbers, missing-value placeholders and other raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim() removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheet tools write for missing values and timestamps.
MISSING_VALUE = "nan"
MISSING_TIME = "NaT"

_PLACEHOLDER = rf"(?iU)^\s*+({MISSING_VALUE}|{MISSING_TIME})?\s*\z"
_UNUSABLE_RAW_ID = rf"(?iU)^\s*+({MISSING_VALUE})?(\.0)?\s*\z"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that spreadsheet headers can contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def has_end_chars_in_range(text: Column, low: str, high: str) -> Column:
    """Return whether the first and last characters are both in ``[low, high]``. Much cheaper than a regex."""
    return _has_first_char_in_range(text, low, high) & _has_first_char_in_range(
        F.substring(text, -1, 1), low, high
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.when(has_end_chars_in_range(text, "!", "~"), text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def normalize_id(raw_id: Column) -> Column:
    """Trim a staff number and remove one trailing ``.0``, as added by numeric spreadsheet cells.

    Case and leading zeros are preserved. Not idempotent, so apply it only once: ``12.0.0`` becomes ``12.0``.
    """
    text = strip(raw_id)
    return F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)


def is_usable_id(raw_id: Column) -> Column:
    """Return whether a raw staff number would be valid after normalisation: not null, empty or ``nan``.

    Checks the raw string so that the predicate can be pushed down to the scan without normalising every id twice.
    """
    return raw_id.isNotNull() & (
        _has_first_char_in_range(raw_id, "0", "9") | ~raw_id.rlike(_UNUSABLE_RAW_ID)
    )


def is_missing_id(normalized_id: Column) -> Column:
    """Return whether a normalised id is null, empty or ``nan`` (case-insensitive)."""
    return normalized_id.isNull() | normalized_id.rlike(rf"(?i)^({MISSING_VALUE})?\z")


def is_placeholder(text: Column) -> Column:
    """Return whether the string is a missing-value placeholder: blank, ``nan`` or ``NaT`` (case-insensitive)."""
    return text.rlike(_PLACEHOLDER)


def _has_first_char_in_range(text: Column, low: str, high: str) -> Column:
    return (text >= low) & (text < chr(ord(high) + 1))
