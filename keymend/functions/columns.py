"""Helpers for normalizing column and column-name arguments."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def as_names(names: Names) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)
