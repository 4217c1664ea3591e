"""Directory and personnel jobs and reports that run on a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keymend.functions.predicates import attr_like, attr_present
from keymend.plans.directory import hierarchy, hygiene, people, positions, views
from keymend.plans.directory.entries import (
    BASE_DN,
    MAIL_DOMAIN,
    SubtreeSearch,
    is_group,
    is_user,
    search_many,
)
from keymend.sources.jobs import Job
from keymend.sources.tables import register_extract_view, read_extract, read_extracts

REPORTING_DAY = date(2025, 1, 1)
DORMANT_AFTER_DAYS = 90

_ENTRIES = "directory_entries"


def directory_users(
    spark: SparkSession,
    folder: str,
    base_dn: str = BASE_DN,
    mail_domain: str = MAIL_DOMAIN,
) -> DataFrame:
    """Define the people view and return its rows."""
    return views.define_people_view(
        spark, register_extract_view(spark, folder, _ENTRIES), base_dn, mail_domain
    )


def directory_users_capped(
    spark: SparkSession,
    folder: str,
    base_dn: str = BASE_DN,
    mail_domain: str = MAIL_DOMAIN,
    limit: int = 901,
) -> DataFrame:
    """Return the entries in the people view when the directory returns at most ``limit`` candidates."""
    entries = read_extract(spark, folder, _ENTRIES)
    rules = people.ListingRules(base_dn, mail_domain)
    return people.listed_people(entries, rules, limit).select("dn", "account", "title")


def directory_exclusions(
    spark: SparkSession,
    folder: str,
    base_dn: str = BASE_DN,
    mail_domain: str = MAIL_DOMAIN,
) -> DataFrame:
    """Return each entry excluded from the people view, with the reason."""
    return people.find_excluded_entries(
        read_extract(spark, folder, _ENTRIES), base_dn, mail_domain
    )


def directory_search(
    spark: SparkSession, folder: str, base_dn: str = BASE_DN
) -> DataFrame:
    """Run the predefined searches: mail groups, north domain users, non-personal accounts and teams."""
    entries = read_extract(spark, folder, _ENTRIES)
    has_members = attr_present("members", multi_valued=True)
    searches = {
        "mail_groups": SubtreeSearch(base_dn, is_group() & attr_present("mail")),
        "north_users": SubtreeSearch(f"DC=north,{base_dn}", is_user()),
        "non_personal": SubtreeSearch(
            base_dn, attr_like("account", "svc_*") | attr_like("account", "*$")
        ),
        "team_groups": SubtreeSearch(
            base_dn, attr_like("cn", "* team *") & has_members
        ),
    }
    return search_many(entries, searches, ["dn", "cn", "account"])


def dormant_accounts(
    spark: SparkSession,
    folder: str,
    today: date = REPORTING_DAY,
    limit_days: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Classify each account as disabled, never used, dormant or active."""
    return hygiene.classify_account_activity(
        read_extract(spark, folder, _ENTRIES), today, limit_days
    )


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find manager and member references to nonexistent entries."""
    return hygiene.find_dangling_references(read_extract(spark, folder, _ENTRIES))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster entries that belong to the same person."""
    return hygiene.cluster_identities(read_extract(spark, folder, _ENTRIES))


def dn_components(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinguished name into its components."""
    return hierarchy.parse_distinguished_names(read_extract(spark, folder, _ENTRIES))


def org_unit_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entries, people and groups under each container of the directory tree."""
    return hierarchy.roll_up_containers(read_extract(spark, folder, _ENTRIES))


def management_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top-level manager and total number of reports."""
    return hierarchy.resolve_management_chains(read_extract(spark, folder, _ENTRIES))


def position_directory(
    spark: SparkSession,
    folder: str,
    base_dn: str = BASE_DN,
    mail_domain: str = MAIL_DOMAIN,
) -> DataFrame:
    """Define the position view over the people view and return its rows."""
    directory_users(spark, folder, base_dn, mail_domain)
    return views.define_position_view(
        spark, register_extract_view(spark, folder, "positions")
    )


def position_directory_gaps(
    spark: SparkSession,
    folder: str,
    base_dn: str = BASE_DN,
    mail_domain: str = MAIL_DOMAIN,
) -> DataFrame:
    """Find the unmatched logins on either side of the position view's join."""
    tables = read_extracts(spark, folder, _ENTRIES, "positions")
    return positions.find_login_gaps(*tables, people.ListingRules(base_dn, mail_domain))


def directory_update_from_positions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the directory with titles and offices taken from the personnel feed."""
    job = Job.on_extracts(
        spark,
        "directory_update_from_positions",
        folder,
        output,
        [_ENTRIES, "positions"],
    )
    updated = positions.update_entries(
        *read_extracts(spark, folder, _ENTRIES, "positions")
    )
    return job.publish(updated).select("dn", "title", "office", "matched")


def position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods of each employee's positions."""
    return positions.build_position_periods(read_extract(spark, folder, "positions"))


def reporting_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the feed and the directory agree on each employee's supervisor."""
    return positions.compare_reporting_lines(
        *read_extracts(spark, folder, _ENTRIES, "positions")
    )
