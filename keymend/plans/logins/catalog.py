"""Helpers for the combined login catalog, in which modern and legacy servers represent logins differently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, coalesce, col, expr, lit, transform

from keymend.functions.predicates import has_flag
from keymend.functions.text import normalize_name

SYSTEM_DATABASES = ("master", "model", "msdb", "tempdb")
ADMIN_LOGIN = "sa"

# Login types in the modern catalog: SQL login, Windows user and Windows group.
SQL_TYPE = "S"
WINDOWS_TYPES = ("U", "G")

# Status bitmasks in the legacy catalog.
DENIED_MASK = 1
WINDOWS_MASK = 4
OLD_HASH_FORMAT_MASK = 2048

LOGIN_KEYS = ["server_name", "login_name"]


def view(catalog: DataFrame, view_name: str) -> DataFrame:
    """Filter the catalog to one view: principals, access, policy or legacy."""
    return catalog.filter(col("catalog_view") == view_name)


def database_names() -> Column:
    """Return a server's database names, normalized and deduplicated."""
    return array_distinct(transform("db_names", lambda name: normalize_name(name)))


def is_local_legacy() -> Column:
    """Return a predicate that matches local legacy logins, excluding linked-server logins."""
    return expr("catalog_view = 'legacy' AND remote_server_id IS NULL")


def classify_logins(catalog: DataFrame) -> DataFrame:
    """Normalize ``login_name`` and add flags that are consistent across modern and legacy catalogs.

    ``is_login`` marks principals and local legacy rows. Of these, ``is_sql`` and ``is_windows``
    mark the two authentication types; roles and certificates are neither.
    """
    is_modern = col("catalog_view") == "principals"
    is_legacy = is_local_legacy()
    login_type = coalesce("login_type", lit(""))
    has_windows_flag = has_flag("xstatus", WINDOWS_MASK)
    return catalog.withColumns(
        {
            "login_name": normalize_name("login_name"),
            "is_modern": is_modern,
            "is_login": is_modern | is_legacy,
            "is_sql": (is_modern & (login_type == SQL_TYPE))
            | (is_legacy & ~has_windows_flag),
            "is_windows": (is_modern & login_type.isin(*WINDOWS_TYPES))
            | (is_legacy & has_windows_flag),
        }
    )
