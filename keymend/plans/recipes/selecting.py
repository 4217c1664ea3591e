"""Reading, projecting and filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from keymend.functions.predicates import (
    attr_has,
    attr_like,
    attr_present,
    has_flag,
    name_filter,
    name_in,
)
from keymend.functions.text import normalize_name
from keymend.operators.ordering import top
from keymend.plans.directory.entries import BASE_DN, MAIL_DOMAIN, search
from keymend.plans.directory.views import define_people_view
from keymend.plans.logins.catalog import (
    DENIED_MASK,
    OLD_HASH_FORMAT_MASK,
    SYSTEM_DATABASES,
    WINDOWS_MASK,
    WINDOWS_TYPES,
    view,
)
from keymend.sources.tables import register_extract_view, read_extract


def document_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger headers extract with its declared schema."""
    return read_extract(spark, folder, "ledger_headers")


def unit_headcounts(spark: SparkSession, folder: str) -> DataFrame:
    """Define a SQL view over the people view with the headcount and latest logon per org unit."""
    entries = register_extract_view(spark, folder, "directory_entries")
    define_people_view(spark, entries, BASE_DN, MAIL_DOMAIN, name="listed_people")
    spark.sql("""CREATE OR REPLACE TEMPORARY VIEW unit_headcounts AS
           WITH people AS (SELECT lower(OrgUnit) AS unit, LastLogOnDate FROM listed_people)
           SELECT unit, count(*) AS people, max(LastLogOnDate) AS last_logon_at
           FROM people GROUP BY unit""")
    return spark.table("unit_headcounts")


def post_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the personnel feed with readable column names and a vacancy flag."""
    return read_extract(spark, folder, "positions").selectExpr(
        "position_code AS post",
        "emp_no AS employee",
        "locn_desc AS site",
        "emp_no IS NULL AS vacant",
    )


def lines_to_inspect(spark: SparkSession, folder: str) -> DataFrame:
    """Return debits over 100,000 and non-zero lines loaded at least 31 days after posting."""
    is_late = "amount <> 0 AND loaded_at >= posted_at + INTERVAL 31 DAYS"
    lines = read_extract(spark, folder, "ledger_lines")
    return lines.filter(f"amount > 100000 OR ({is_late})").select(
        "line_id", "doc_id", "amount"
    )


def unassigned_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines that have an amount but a null document ID or account index."""
    lines = read_extract(spark, folder, "ledger_lines")
    unassigned = lines.filter(
        "amount IS NOT NULL AND (doc_id IS NULL OR account_index IS NULL)"
    )
    return unassigned.select("line_id", "doc_id", "account_index", "amount")


def windows_logins_with_own_database(spark: SparkSession, folder: str) -> DataFrame:
    """Return Windows logins whose default database is not a system database."""
    principals = view(read_extract(spark, folder, "login_catalog"), "principals")
    condition = col("login_type").isin(*WINDOWS_TYPES) & ~name_in(
        "default_database", SYSTEM_DATABASES
    )
    return principals.filter(condition).select(
        "server_name", "login_name", "default_database"
    )


def principals_named(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Return principals matching ``name``, or all except ``sa`` if no name is given."""
    principals = view(read_extract(spark, folder, "login_catalog"), "principals")
    filtered = principals.filter(name_filter("login_name", name))
    return filtered.select("server_name", "login_name", "login_type")


def flagged_legacy_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Return legacy logins that are denied Windows accounts or use the old password hash format."""
    legacy = view(read_extract(spark, folder, "login_catalog"), "legacy")
    is_flagged = has_flag("xstatus", WINDOWS_MASK | DENIED_MASK) | has_flag(
        "xstatus", OLD_HASH_FORMAT_MASK
    )
    return legacy.filter(is_flagged).select("server_name", "login_name", "xstatus")


def access_states(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the state of each access row. A denial takes precedence over other flags."""
    state = (
        when(col("deny_login") == 1, "denied")
        .when(col("has_access") == 0, "revoked")
        .when(col("has_access") == 1, "granted")
        .otherwise("unknown")
    )
    access = view(read_extract(spark, folder, "login_catalog"), "access")
    return access.select("server_name", "login_name", state.alias("state"))


def phone_book(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with a telephone number and an email address in the main domain."""
    entries = read_extract(spark, folder, "directory_entries")
    has_contact_info = attr_present("telephone") & attr_like("mail", f"*@{MAIL_DOMAIN}")
    condition = attr_has("object_class", "user") & has_contact_info
    return search(entries, BASE_DN, condition, ["dn", "mail", "telephone"])


def matching_principal_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return entries whose mail and principal name match ignoring case, flagging same-case matches."""
    entries = read_extract(spark, folder, "directory_entries")
    same_case = normalize_name("mail", case_sensitive=True) == normalize_name(
        "principal_name", case_sensitive=True
    )
    matching = entries.filter(
        normalize_name("mail") == normalize_name("principal_name")
    )
    return matching.select("dn", "mail", same_case.alias("same_case"))


def unexplained_large_lines(
    spark: SparkSession, folder: str, largest: int = 901
) -> DataFrame:
    """Take the top ``largest`` ledger lines by absolute amount and return those with a null memo."""
    lines = read_extract(spark, folder, "ledger_lines").select(
        "line_id", "amount", "memo"
    )
    top_lines = top(lines, largest, [desc(F.abs("amount")), "line_id"])
    return top_lines.filter("memo IS NULL").drop("memo")
