"""Recipes for deriving columns from string, numeric, binary and timestamp values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    ltrim,
    octet_length,
    pmod,
    replace,
    rtrim,
)

from keymend.functions.binary import byte_at, hex_literal
from keymend.functions.dn import dn_common_name, dn_parent
from keymend.functions.numbers import integer_divide, is_numeric
from keymend.functions.text import (
    char_index,
    len_trimmed,
    pattern_index,
    quote_literal,
    quote_name,
    substring_sql,
    extract_version_number,
)
from keymend.functions.times import (
    days_to_timestamp,
    filetime_to_timestamp,
    format_default_timestamp,
)
from keymend.plans.addresses.keys import CIVIC_PARTS
from keymend.sources.tables import read_extract

_ENTRIES = "directory_entries"
_IDENTIFIER_LENGTH = 128


def display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's display name, falling back to ``cn`` and then to a placeholder."""
    entries = read_extract(spark, folder, _ENTRIES)
    return entries.select(
        "dn", coalesce("display_name", "cn", lit("(unnamed)")).alias("name")
    )


def unspaced_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all spaces from GIS addresses."""
    gis = read_extract(spark, folder, "gis_addresses")
    return gis.select("object_id", replace("address", lit(" ")).alias("address"))


def trimmed_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing spaces from civic address parts. Tabs are preserved."""
    civic = read_extract(spark, folder, "civic_addresses")
    return civic.select(
        "address_id", *[ltrim(rtrim(part)).alias(part) for part in CIVIC_PARTS]
    )


def address_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each civic address into one line, or return null if any part is null."""
    line_expr = "rtrim(part1) || rtrim(part2) || ' ' || rtrim(part3) AS line"
    return read_extract(spark, folder, "civic_addresses").selectExpr(
        "address_id", line_expr
    )


def mailboxes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the local part of each email address, or null if it has no ``@``."""
    entries = read_extract(spark, folder, _ENTRIES)
    return entries.select(
        "dn", substring_sql("mail", 1, char_index("@", "mail") - 1).alias("mailbox")
    )


def first_unit_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of the first ``,OU=`` in each distinguished name, or 0 if there is none."""
    entries = read_extract(spark, folder, _ENTRIES)
    return entries.select("dn", char_index(",OU=", "dn").alias("unit_at"))


def road_name_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the length of each road name, excluding padding."""
    roads = read_extract(spark, folder, "roads")
    return roads.select("row_id", len_trimmed("road_name").alias("used"))


def version_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of the first dotted number in each version banner, or 0 if there is none."""
    position = pattern_index(r"[0-9]\.[0-9]", "version_banner").alias("version_at")
    return read_extract(spark, folder, "servers").select("server_name", position)


def server_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each server's version number from its banner."""
    version = extract_version_number("version_banner").alias("version")
    return read_extract(spark, folder, "servers").select("server_name", version)


def quoted_user_names(spark: SparkSession, folder: str) -> DataFrame:
    """Quote database user names as identifiers and string literals for safe use in SQL."""
    return read_extract(spark, folder, "db_users").select(
        "server_name",
        quote_name("user_name", _IDENTIFIER_LENGTH).alias("identifier"),
        quote_literal("user_name").alias("literal"),
    )


def sid_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count database users by the length and first byte of their security identifier (SID)."""
    group_cols = octet_length("sid").alias("byte_length"), byte_at("sid", 1).alias(
        "first_byte"
    )
    return (
        read_extract(spark, folder, "db_users")
        .groupBy(*group_cols)
        .agg(count("*").alias("users"))
    )


def sid_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Format each database user's SID as a hex literal."""
    users = read_extract(spark, folder, "db_users")
    return users.withColumn("sid", hex_literal("sid"))


def amounts_in_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line's absolute amount into whole units and cents, truncating fractional cents."""
    total_cents = floor(F.abs("amount") * 100).cast("bigint")
    units = integer_divide(total_cents, 100)
    lines = read_extract(spark, folder, "ledger_lines")
    return lines.select(
        "line_id", units.alias("units"), (total_cents - units * 100).alias("cents")
    )


def unreadable_logons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries whose ``last_logon`` is non-null but not numeric."""
    entries = read_extract(spark, folder, _ENTRIES)
    invalid_entries = entries.filter(
        isnotnull("last_logon") & ~is_numeric("last_logon")
    )
    return invalid_entries.select("dn", "last_logon")


def posting_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's posting day number and the Monday that starts its week.

    Day 0 is 1900-01-01, which was a Monday.
    """
    day_number = expr("date_diff(CAST(posted_at AS date), DATE '1900-01-01')")
    week_start = days_to_timestamp(day_number - pmod(day_number, 7))
    headers = read_extract(spark, folder, "ledger_headers")
    return headers.select(
        "doc_id", day_number.alias("day_number"), week_start.alias("week_start")
    )


def logon_times(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each entry's last logon from Windows FILETIME to a timestamp."""
    entries = read_extract(spark, folder, _ENTRIES)
    return entries.select("dn", filetime_to_timestamp("last_logon").alias("logon_at"))


def printed_capture_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each server's catalog capture time in the server's default timestamp format."""
    servers = read_extract(spark, folder, "servers")
    return servers.select(
        "server_name", format_default_timestamp("captured_at").alias("printed")
    )


def parent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's parent DN, parsed both with and without handling escaped commas."""
    plain_parent = dn_parent("dn")
    escape_aware_parent = dn_parent("dn", escaped=True)
    entries = read_extract(spark, folder, _ENTRIES)
    return entries.select(
        "dn", plain_parent.alias("plain_parent"), escape_aware_parent.alias("parent_dn")
    )


def manager_names(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the common name of each entry's manager from the manager's distinguished name."""
    entries = read_extract(spark, folder, _ENTRIES)
    return entries.select("dn", dn_common_name("manager").alias("manager_name"))
