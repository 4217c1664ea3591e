"""The cleaned people view of the directory, and exclusion reasons for filtered-out entries."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, lower, when

from keymend.functions.dn import dn_common_name, dn_parent, is_within
from keymend.functions.predicates import attr_present
from keymend.functions.text import len_trimmed
from keymend.functions.times import filetime_to_timestamp
from keymend.operators.ordering import top
from keymend.plans.directory.entries import is_person, is_user


class ListingRules:
    """Inclusion rules for the people view, keyed by exclusion reason."""

    def __init__(self, base_dn: str, mail_domain: str):
        self._who = {
            "outside_base": is_within("dn", base_dn),
            "not_user": is_user(),
            "not_person": is_person(),
            "mail": lower("mail").endswith("@" + mail_domain.lower()),
            "no_name": attr_present("given_name") | attr_present("surname"),
        }
        self._in_use = {
            "title": len_trimmed("title") > 3,
            "no_logon_or_phone": attr_present("last_logon") | attr_present("telephone"),
        }

    def is_candidate(self) -> Column:
        """Return whether the entry is a named person's account under the base DN with mail in the domain."""
        return reduce(and_, self._who.values())

    def is_in_use(self) -> Column:
        """Return whether the entry has a title over three characters and a last logon or phone number."""
        return reduce(and_, self._in_use.values())

    def first_failure(self) -> Column:
        """Return the name of the first rule that the entry fails, or null if it passes them all."""
        rules = self._who | self._in_use
        return coalesce(
            *[when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
        )


def listed_people(
    entries: DataFrame, rules: ListingRules, limit: int | None = None
) -> DataFrame:
    """Return the entries included in the people view.

    ``limit`` emulates a directory server's result size limit. It keeps the first candidates ordered
    by account before the remaining rules are applied, so the result may have fewer rows.
    """
    candidates = entries.filter(rules.is_candidate())
    if limit is not None:
        candidates = top(candidates, limit, [asc_nulls_last("account"), "dn"])
    return candidates.filter(rules.is_in_use())


def directory_users(
    entries: DataFrame,
    base_dn: str,
    mail_domain: str,
    limit: int | None = None,
    missing: str = "'",
) -> DataFrame:
    """Build the people view. Consumers expect an apostrophe for a ``missing`` name or department."""

    def fill_missing(col_name: str) -> Column:
        return coalesce(col_name, lit(missing))

    return listed_people(entries, ListingRules(base_dn, mail_domain), limit).select(
        col("account").alias("Account"),
        fill_missing("given_name").alias("FirstName"),
        fill_missing("surname").alias("LastName"),
        fill_missing("display_name").alias("DisplayName"),
        fill_missing("title").alias("Title"),
        fill_missing("department").alias("Department"),
        fill_missing("mail").alias("EMail"),
        col("telephone").alias("Telephone"),
        col("principal_name").alias("userPrincipalName"),
        col("create_timestamp").alias("createTimeStamp"),
        col("when_created").alias("whenCreated"),
        col("when_changed").alias("whenChanged"),
        col("office").alias("Location"),
        col("dn").alias("DistinguishedName"),
        col("last_logon").alias("LastLogOn"),
        filetime_to_timestamp("last_logon").alias("LastLogOnDate"),
        col("home_drive").alias("HomeDir"),
        col("home_directory").alias("HomeDirectory"),
        dn_parent("dn").alias("OrgUnit"),
        col("script_path").alias("ScriptPath"),
        col("manager").alias("Manager"),
        dn_common_name("manager").alias("ReportsToCN"),
    )


def find_excluded_entries(
    entries: DataFrame, base_dn: str, mail_domain: str
) -> DataFrame:
    """Return each entry excluded from the people view, with the first rule that it fails."""
    reason = ListingRules(base_dn, mail_domain).first_failure()
    return entries.select("dn", "account", reason.alias("reason")).dropna(
        subset=["reason"]
    )
