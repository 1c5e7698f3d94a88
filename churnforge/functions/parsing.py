"""Parsers that convert spreadsheet cells and CSV fields from strings to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

# Strings treated as null in uploaded files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_WHOLE_DECIMAL = r"[+-]?(?:[0-9]++\.?0*+|\.0++)"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"


def _full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *+{pattern} *+\z")


def is_null_token(text: Column) -> Column:
    return text.isin(*NULL_TOKENS)


def is_integer_text(text: Column) -> Column:
    """Check whether the string is an optionally signed integer that fits in 64 bits."""
    return _full_match(text, _INTEGER) & text.try_cast("bigint").isNotNull()


def is_number_text(text: Column) -> Column:
    """Check whether the string is a decimal number with an optional exponent."""
    return _full_match(text, _DECIMAL + _EXPONENT)


def parse_string(text: Column) -> Column:
    """Convert null tokens to null and leave all other strings unchanged."""
    return F.when(~is_null_token(text), text)


def parse_double(text: Column) -> Column:
    """Parse a decimal without an exponent as a double. Return null for other input or on overflow."""
    parsed = text.try_cast("double")
    # Only strings of over 300 digits can overflow, so shorter ones skip the second cast.
    in_range = (F.octet_length(text) <= 300) | (F.abs(parsed) < float("inf"))
    return F.when(_full_match(text, _DECIMAL) & in_range, parsed)


def parse_number(text: Column) -> Column:
    """Parse like `parse_double`, but also accept scientific notation."""
    parsed = text.try_cast("double")
    return F.when(is_number_text(text) & (F.abs(parsed) < float("inf")), parsed)


def parse_bigint(text: Column) -> Column:
    """Parse a plain integer-valued decimal, such as `12.0` or `.0`, as an exact bigint; otherwise return null."""
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    implicit_zero = F.when(_full_match(text, r"[+-]?\.0++"), 0)
    return F.when(
        _full_match(text, _WHOLE_DECIMAL), F.coalesce(integer_part, implicit_zero)
    )


# Parser for each supported column type. Invalid values become null instead of raising an error.
PARSERS = {
    LongType(): parse_bigint,
    DoubleType(): parse_double,
    StringType(): parse_string,
}
