"""Recipes for updating and deleting rows, previewing changes and writing results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, trim

from keymend.functions.text import fill_template, quote_name, build_match_key
from keymend.operators.mutate import delete_where, diff, update_from, update_where
from keymend.operators.ordering import number_rows
from keymend.operators.remap import remap
from keymend.plans.addresses.linking import link_roads
from keymend.plans.ledger.correction import remap_lines
from keymend.plans.ledger.crosswalk import read_with_mapping
from keymend.plans.ledger.undo import preview_collisions
from keymend.plans.logins.database_users import reconcile_users
from keymend.sources.jobs import Job
from keymend.sources.scripts import write_scripts
from keymend.sources.tables import read_extract, read_extracts
from keymend.sources.workspace import materialize

_POSTING = ["line_id", "doc_id", "account_index", "amount"]


def respell_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize GIS road names to the spelling in the roads table."""
    gis, roads = read_extracts(spark, folder, "gis_addresses", "roads")
    join_keys = build_match_key("road"), build_match_key("road_name")
    return update_from(
        gis, roads, join_keys, {"road": trim("road_name")}, on_many="min"
    )


def move_line_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Remap every distribution line to its new account without merging lines."""
    lines, mapping = read_with_mapping(spark, folder, "ledger_lines")
    return remap(lines.select(_POSTING), mapping, "account_index")


def headers_that_cancel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headers whose debit and credit accounts are equal after remapping."""
    headers, mapping = read_with_mapping(spark, folder, "ledger_headers")
    remapped = remap(headers, mapping, ["debit_index", "credit_index"])
    return remapped.filter("debit_index = credit_index").select("doc_id", "debit_index")


def label_capital_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null memos in documents that have asset lines."""
    lines, assets = read_extracts(spark, folder, "ledger_lines", "asset_lines")
    assignments = {"memo": lit("Capital work")}
    updated = update_where(
        lines, isnull("memo"), assignments, keys=assets.select("doc_id")
    )
    return updated.select("line_id", "memo")


def drop_retired_asset_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the asset lines that credit a retired account. Lines with a null amount are kept."""
    assets, account_map = read_extracts(spark, folder, "asset_lines", "account_map")
    retired_accounts = account_map.selectExpr("old_index AS account_index")
    return delete_where(assets, col("amount") < 0, keys=retired_accounts)


def move_collision_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remap only the documents without key collisions, leaving the rest unchanged for review."""
    lines, mapping = read_with_mapping(spark, folder, "ledger_lines")
    colliding_docs = materialize(preview_collisions(lines, mapping).select("doc_id"))
    return remap(lines.select(_POSTING), mapping, "account_index", skip=colliding_docs)


def merged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the remapped and merged distribution lines without publishing them."""
    lines, mapping = read_with_mapping(spark, folder, "ledger_lines")
    return remap_lines(lines.select(_POSTING), mapping)


def road_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview road link changes by diffing the addresses before and after linking."""
    gis, roads = read_extracts(spark, folder, "gis_addresses", "roads")
    diff_cols = ["object_id", "road_row_id"]
    changes = diff(
        gis.select(diff_cols), link_roads(gis, roads).select(diff_cols), "object_id"
    )
    return changes.selectExpr(
        "object_id",
        "change",
        "old.road_row_id AS old_link",
        "new.road_row_id AS new_link",
    )


def publish_trimmed_roads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the roads table with trimmed names and read it back."""
    trimmed = read_extract(spark, folder, "roads").withColumn(
        "road_name", trim("road_name")
    )
    return Job.on_extracts(
        spark, "publish_trimmed_roads", folder, output, ["roads"]
    ).publish(trimmed)


def publish_relink_script(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish one text script per server to relink its orphaned users, and return the lines."""
    job = Job.on_extracts(
        spark, "publish_relink_script", folder, output, ["db_users", "login_catalog"]
    )
    users = reconcile_users(*read_extracts(spark, folder, "db_users", "login_catalog"))
    quoted_user = quote_name("user_name")
    statement = fill_template(
        "USE {}; ALTER USER {} WITH LOGIN = {}",
        quote_name("db_name"),
        quoted_user,
        quoted_user,
    )
    lines = (
        users.filter("action = 'relink'")
        .select("server_name", statement.alias("line"))
        .distinct()
    )
    lines = number_rows(lines, "server_name", ["line"], "line_no")
    write_scripts(lines, job.path, "server_name", job.origin)
    return lines
