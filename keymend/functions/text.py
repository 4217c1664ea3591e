"""Match key, substring and quoting functions that follow the source databases' semantics."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    when,
)

from keymend.functions.columns import ColumnOrName, as_column


def normalize_name(text: ColumnOrName, case_sensitive: bool = False) -> Column:
    """Normalize a name for comparison: trim trailing spaces and, by default, lowercase it."""
    trimmed = rtrim(text)
    return trimmed if case_sensitive else lower(trimmed)


def build_match_key(*parts: ColumnOrName) -> Column:
    """Concatenate and lowercase the parts, then remove all spaces; null if any part is null.

    Tabs, punctuation and accents are preserved, so equal keys still imply the same spelling.
    """
    return replace(lower(concat(*parts)), lit(" "))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null so that empty keys never match."""
    return nullif(text, lit(""))


def len_trimmed(text: ColumnOrName) -> Column:
    """Return the length in characters, excluding trailing spaces."""
    return F.length(rtrim(text))


def substring_sql(
    text: ColumnOrName, start: Column | int, length: Column | int
) -> Column:
    """Return the substring at a 1-based position, or null if ``length`` is negative.

    Positions below 1 count toward ``length``, whereas Spark's ``substring`` counts a negative
    start from the end of the string.
    """
    start, length = lit(start), lit(length)
    clamped_start = greatest(start, lit(1))
    return when(
        length >= 0,
        as_column(text).substr(clamped_start, start + length - clamped_start),
    )


def pattern_index(regex: str, text: ColumnOrName) -> Column:
    """Return the 1-based position of the first match of a Java regex, or 0 if there is no match.

    Positions are in code points, as in ``substr``; ``regexp_instr`` uses UTF-16 code units.
    """
    has_match = as_column(text).rlike(regex)
    prefix = regexp_extract(text, rf"\A((?s:.*?))(?:{regex})", 1)
    return when(has_match, F.length(prefix) + 1).when(~has_match, 0)


def char_index(substring: str, text: ColumnOrName) -> Column:
    """Return the 1-based position of a literal substring, ignoring case, or 0 if not found."""
    return pattern_index(f"(?iu){re.escape(substring)}", text)


def quote_name(name: ColumnOrName, max_length: int | None = None) -> Column:
    """Bracket-quote an identifier, escaping ``]`` as ``]]``; null if it exceeds ``max_length``."""
    quoted = concat(lit("["), replace(name, lit("]"), lit("]]")), lit("]"))
    return quoted if max_length is None else when(F.length(name) <= max_length, quoted)


def quote_literal(text: ColumnOrName) -> Column:
    """Quote text as a SQL string literal, doubling any embedded single quotes."""
    return concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))


def fill_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute the values into the ``{}`` placeholders in order; null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value, lit(literal)] if literal else [value]
    return concat(*parts)


def extract_version_number(banner: ColumnOrName) -> Column:
    """Extract the major version and first minor digit from a product banner; null if not found."""
    return regexp_extract(banner, r"[0-9]?[0-9]\.[0-9]", 0).try_cast("decimal(4,2)")
