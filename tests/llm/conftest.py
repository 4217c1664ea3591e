"""Document fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture
def documents(table):
    """Return a factory for multi-partition document DataFrames. Rows may omit trailing columns."""
    return lambda rows: table(DOCUMENT_SCHEMA, rows).coalesce(3)
