"""Predicates on flags, names and directory attributes. Values are bound, never interpolated into SQL."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import exists, isnotnull, lower

from keymend.functions.columns import ColumnOrName, as_column
from keymend.functions.text import normalize_name


def has_flag(flags: ColumnOrName, mask: int) -> Column:
    """Check whether every bit in the mask is set; false for null."""
    return as_column(flags).bitwiseAND(mask).eqNullSafe(mask)


def name_in(name: ColumnOrName, names: Iterable[str]) -> Column:
    """Check whether the name is in ``names``, ignoring case and trailing spaces."""
    return normalize_name(name).isin(
        [candidate.rstrip(" ").lower() for candidate in names]
    )


def name_filter(
    column: ColumnOrName, name: str | None = None, exclude: Iterable[str] = ("sa",)
) -> Column:
    """Match ``name`` if given, otherwise any non-null name that is not in ``exclude``."""
    if name is not None:
        return name_in(column, [name])
    return isnotnull(column) & ~name_in(column, exclude)


def attr_has(values: ColumnOrName, value: str) -> Column:
    """Check whether a multi-valued attribute contains the value, ignoring case. Never returns null."""
    return exists(values, lambda x: lower(x) == value.lower()).eqNullSafe(True)


def attr_present(attribute: ColumnOrName, multi_valued: bool = False) -> Column:
    """Check whether the attribute has a value. An array of only nulls counts as missing."""
    if multi_valued:
        return exists(attribute, isnotnull).eqNullSafe(True)
    return isnotnull(attribute)


def attr_like(attribute: ColumnOrName, pattern: str) -> Column:
    """Match the full value against a pattern, ignoring case. ``*`` is the only wildcard."""
    escaped = re.sub(r"([\\%_])", r"\\\1", pattern.lower())
    return lower(attribute).like(escaped.replace("*", "%"))
