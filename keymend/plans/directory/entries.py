"""Predicates for classifying directory entries, and subtree searches over the snapshot."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lower, when

from keymend.functions.dn import is_within
from keymend.functions.predicates import attr_has, has_flag

BASE_DN = "DC=example,DC=org"
MAIL_DOMAIN = "example.org"

_ACCOUNT_DISABLED_MASK = 2


def is_user() -> Column:
    """Return whether the entry has the ``user`` object class, which includes computer accounts."""
    return attr_has("object_class", "user")


def is_group() -> Column:
    """Return whether the entry is a group."""
    return attr_has("object_class", "group")


def is_person() -> Column:
    """Return whether the object category is ``person``. This includes contacts, which are not users."""
    return lower("object_category") == "person"


def is_disabled() -> Column:
    """Return whether the account is disabled."""
    return has_flag("account_control", _ACCOUNT_DISABLED_MASK)


class SubtreeSearch(NamedTuple):
    """A search for entries at or below ``base_dn`` that match the ``where`` filter."""

    base_dn: str
    where: Column

    def finds(self) -> Column:
        """Return whether the entry matches this search."""
        return is_within("dn", self.base_dn) & self.where


def search(
    entries: DataFrame, base_dn: str, condition: Column, attributes: Sequence[str]
) -> DataFrame:
    """Select ``attributes`` from the entries at or below ``base_dn`` that match ``condition``."""
    return entries.filter(SubtreeSearch(base_dn, condition).finds()).select(*attributes)


def search_many(
    entries: DataFrame, searches: Mapping[str, SubtreeSearch], attributes: Sequence[str]
) -> DataFrame:
    """Run several named searches in one scan, returning one row per search and matching entry."""
    matched_searches = array(
        [when(query.finds(), name) for name, query in searches.items()]
    )
    return entries.select(
        explode(matched_searches).alias("search"), *attributes
    ).dropna(subset=["search"])
