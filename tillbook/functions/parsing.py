"""Strict parsers for raw text fields.

Each parser trims surrounding spaces and returns null unless the whole value is valid. A plain
cast is too permissive: it accepts ``1E+4`` as an amount and ``NaN`` as a measure.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, try_to_date, upper, when

from tillbook.schemas import MONEY

LANDED_DATE_FORMAT = "dd/MM/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# Accepted input formats. Digit limits prevent overflow of the target types.
_ID_PATTERN = "[0-9]{1,18}"
_SIZE_PATTERN = "[0-9]{1,9}"
_NUMBER_PATTERN = "-?[0-9]{1,15}([.][0-9]+)?"
_DATE_PATTERNS = {
    LANDED_DATE_FORMAT: "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}",
    ISO_DATE_FORMAT: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _matches(text: Column, pattern: str) -> Column:
    return trim(text).rlike(rf"\A(?:{pattern})\z")


def _match_or_null(text: Column, pattern: str) -> Column:
    return when(_matches(text, pattern), trim(text))


def identifier(text: Column) -> Column:
    """Parse a store or department ID, ignoring leading zeros."""
    return _match_or_null(text, _ID_PATTERN).try_cast("bigint")


def floor_area(text: Column) -> Column:
    """Parse a store's size as an integer."""
    return _match_or_null(text, _SIZE_PATTERN).try_cast("int")


def day(text: Column, date_format: str = LANDED_DATE_FORMAT) -> Column:
    """Parse a valid, zero-padded date in ``LANDED_DATE_FORMAT`` or ``ISO_DATE_FORMAT``."""
    return try_to_date(_match_or_null(text, _DATE_PATTERNS[date_format]), date_format)


def amount(text: Column) -> Column:
    """Parse a monetary amount, rounding to cents with ties away from zero."""
    return _match_or_null(text, _NUMBER_PATTERN).try_cast(MONEY)


def measure(text: Column) -> Column:
    """Parse a plain decimal number as a double; markers such as ``NA`` become null."""
    return _match_or_null(text, _NUMBER_PATTERN).try_cast("double")


def word_flag(text: Column) -> Column:
    """Return 1 if the text is ``true`` (case-insensitive), otherwise 0."""
    return when(_matches(text, "(?i)true"), 1).otherwise(0)


def digit_flag(text: Column) -> Column:
    """Parse a flag encoded as 0 or 1, as in processed files."""
    return _match_or_null(text, "[01]").try_cast("int")


def store_type(text: Column) -> Column:
    """Return the store type in upper case, or null if blank."""
    return nullif(upper(trim(text)), lit(""))
