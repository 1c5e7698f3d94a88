"""Column expressions for matching user input and formatting numbers for display."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnforge.functions.values import any_of, null_as_false

_NUMBER_FORMAT = re.compile(r"(?P<grouped>,)?(?:d|\.(?P<places>\d+)(?P<style>[f%]))?")


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only Unicode whitespace."""
    return ~null_as_false(text.rlike(r"\P{IsWhite_Space}"))


def remove_spaces(text: Column) -> Column:
    """Remove ASCII spaces, preserving tabs and full-width spaces."""
    return F.replace(text, F.lit(" "), F.lit(""))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the string contains any of the keywords, ignoring case.

    Lowercasing non-ASCII text is slow, so it is done only for keywords with cased characters.
    """
    return any_of(
        (text if keyword.lower() == keyword.upper() else F.lower(text)).contains(
            keyword.lower()
        )
        for keyword in keywords
    )


def format_with_spec(value: Column, spec: str) -> Column:
    """Format a number like Python's `format` does for `,`, `d`, `.2f` and `.1%`, rounding half to even."""
    spec_match = _NUMBER_FORMAT.fullmatch(spec)
    if spec_match is None:
        raise ValueError(f"unsupported number format: {spec!r}")
    decimal_places = int(spec_match["places"] or 0)
    is_percent = spec_match["style"] == "%"
    formatted = F.format_number(value * 100 if is_percent else value, decimal_places)
    if not spec_match["grouped"]:
        formatted = F.replace(formatted, F.lit(","), F.lit(""))
    return F.concat(formatted, F.lit("%")) if is_percent else formatted


def format_template(template: str) -> Column:
    """Render a template such as `"{users:,} users"` from the columns it references; null if any is null."""
    parts = []
    for literal_text, col_name, spec, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if col_name:
            parts.append(
                format_with_spec(F.col(col_name), spec)
                if spec
                else F.col(col_name).cast("string")
            )
    return F.concat(*parts)
