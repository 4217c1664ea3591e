"""Named tables and views in the session's catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keymend.sources.folders import Folder, TemporaryFolder
from keymend.sources.snapshots import write_snapshot

logger = logging.getLogger(__name__)


def replace_table(df: DataFrame, table: str, schema: str, folder: str) -> DataFrame:
    """Replace the contents of ``database.table`` with ``df`` cast to ``schema``, and read it back.

    Writes a new snapshot under ``folder`` and then updates the table location, so readers see
    either the old data or the new data. The database is created if it does not exist.
    """
    spark = df.sparkSession
    target_schema = StructType.fromDDL(schema)
    database, _, name = table.rpartition(".")
    location = TemporaryFolder(spark, folder, name).uri
    write_snapshot(df.to(target_schema), location)
    if database:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(database)} LOCATION {sql_string_literal(folder)}"
        )
    if spark.catalog.tableExists(table):
        spark.sql(
            f"ALTER TABLE {_quote_qualified_name(table)} SET LOCATION {sql_string_literal(location)}"
        )
    else:
        spark.catalog.createTable(table, location, "parquet", target_schema)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logger.info(
            "without a metastore the name %s ends with this session; see %s",
            table,
            location,
        )
    return spark.table(table)


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a view: persistent if its name is qualified, otherwise temporary."""
    database = name.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(database)}")
    spark.sql(
        f"CREATE OR REPLACE {'' if database else 'TEMPORARY'} VIEW {_quote_qualified_name(name)} AS {query}"
    )
    return spark.table(_quote_qualified_name(name))


def sql_table_reference(spark: SparkSession, location: str) -> str:
    """Return a SQL reference to a Parquet path if ``location`` has a slash, else to a table or view."""
    return (
        f"parquet.{_quote_identifier(Folder(spark, location).uri)}"
        if "/" in location
        else _quote_qualified_name(location)
    )


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_qualified_name(qualified_name: str) -> str:
    return ".".join(map(_quote_identifier, qualified_name.split(".")))


def _quote_identifier(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"
