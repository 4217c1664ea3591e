"""Entry points for the login jobs and reports, each reading from a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keymend.plans.directory.queries import (
    DORMANT_AFTER_DAYS,
    REPORTING_DAY,
    dormant_accounts,
)
from keymend.plans.logins import (
    database_users,
    inventory,
    migration,
    moving,
    scripts,
    windows,
)
from keymend.plans.logins.catalog import ADMIN_LOGIN
from keymend.sources.tables import extract_path, read_extract, read_extracts

_CATALOG = "login_catalog"


def login_script(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statement that recreates each login in the modern catalog."""
    return scripts.build_modern_statements(read_extract(spark, folder, _CATALOG))


def login_script_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statements that recreate each local login in the legacy catalog."""
    return scripts.build_legacy_statements(read_extract(spark, folder, _CATALOG))


def login_script_named(
    spark: SparkSession, folder: str, name: str = ADMIN_LOGIN
) -> DataFrame:
    """Return the statements that recreate the named login for every server that has it."""
    return scripts.build_statements(read_extract(spark, folder, _CATALOG), name)


def login_script_dispatch(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each server's full migration script as text and return the lines."""
    locations = extract_path(folder, "servers"), extract_path(folder, _CATALOG)
    return scripts.export_scripts(spark, *locations, output)


def orphan_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the database users with orphans relinked and return the action for each user."""
    locations = extract_path(folder, "db_users"), extract_path(folder, _CATALOG)
    users = database_users.relink_orphans(spark, *locations, output)
    return users.selectExpr(
        "server_name", "db_name", "user_name", "hex(sid) AS sid_hex", "action"
    )


def login_database_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Map each login to the databases on its server where it has a user."""
    tables = read_extracts(spark, folder, "servers", _CATALOG, "db_users")
    return database_users.build_login_database_matrix(*tables)


def login_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logins from both catalogs with a normalized state."""
    return inventory.get_login_states(read_extract(spark, folder, _CATALOG))


def login_sid_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each security identifier (SID) to text."""
    return inventory.decode_sids(read_extract(spark, folder, _CATALOG))


def server_login_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each server's version and counts of the logins that need review."""
    return inventory.audit_servers(
        *read_extracts(spark, folder, "servers", _CATALOG, "db_users")
    )


def login_sid_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SQL logins whose SID differs across servers."""
    return migration.find_sid_drift(read_extract(spark, folder, _CATALOG))


def login_migration_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each SQL login can be recreated on its server's migration target."""
    return migration.run_preflight_checks(
        *read_extracts(spark, folder, "servers", _CATALOG)
    )


def server_migration(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the post-migration logins and users and return the outcome for each user."""
    locations = (
        extract_path(folder, name) for name in ("servers", _CATALOG, "db_users")
    )
    return moving.publish_migration(spark, *locations, output).users.selectExpr(
        "server_name",
        "target_server",
        "db_name",
        "user_name",
        "hex(sid) AS sid_hex",
        "action",
        "broken",
    )


def windows_login_check(
    spark: SparkSession, folder: str, domain: str = windows.LOGON_DOMAIN
) -> DataFrame:
    """Check whether each Windows login's directory account is missing or disabled."""
    catalog, entries = read_extracts(spark, folder, _CATALOG, "directory_entries")
    return windows.check_accounts(catalog, entries, domain)


def effective_server_access(
    spark: SparkSession, folder: str, domain: str = windows.LOGON_DOMAIN
) -> DataFrame:
    """Resolve each server's Windows logins to directory users and flag those denied access."""
    catalog, entries = read_extracts(spark, folder, _CATALOG, "directory_entries")
    return windows.compute_effective_access(catalog, entries, domain)


def stale_server_access(
    spark: SparkSession,
    folder: str,
    domain: str = windows.LOGON_DOMAIN,
    today: date = REPORTING_DAY,
    limit_days: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Return the dormant and never-used accounts that can still log on to database servers."""
    access = effective_server_access(spark, folder, domain)
    return windows.find_stale_access(
        access, dormant_accounts(spark, folder, today, limit_days)
    )
