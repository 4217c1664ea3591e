"""Load and validate the manually maintained account crosswalk, and derive the old-to-new mapping."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from keymend.operators.chains import follow_chains
from keymend.operators.joins import broadcast_if_small, skew_join
from keymend.sources.catalog import replace_table
from keymend.sources.schemas import SCHEMAS
from keymend.sources.snapshots import ensure_snapshot
from keymend.sources.tables import extract_path, read_extracts

PAIR_COLUMNS = ["old_index", "new_index"]

_RAW_SCHEMA = (
    "old_index string, old_account string, new_account string, new_index string"
)


def get_valid_pairs(account_map: DataFrame) -> DataFrame:
    """Return the distinct pairs whose old index maps to exactly one other index."""
    return (
        account_map.filter("old_index <> new_index")
        .groupBy("old_index")
        .agg(
            F.min("new_index").alias("new_index"), F.max("new_index").alias("_highest")
        )
        .filter("new_index = _highest")
        .select(PAIR_COLUMNS)
    )


def load_mapping(account_map: DataFrame) -> DataFrame:
    """Compute the valid pairs once, with a broadcast hint if they are small enough."""
    return broadcast_if_small(get_valid_pairs(account_map))


def get_or_create_crosswalk_snapshot(
    account_map: DataFrame, output: str | None
) -> DataFrame:
    """Return the crosswalk snapshot for ``output``, creating it on the first attempt.

    This keeps all of a job's tables on the same mapping if the crosswalk is edited between
    attempts. A job without an explicit output cannot be resumed and needs no snapshot.
    """
    if output is None:
        return account_map
    return ensure_snapshot(account_map, extract_path(output, "applied_account_map"))


def read_with_mapping(
    spark: SparkSession, folder: str, *table_names: str, resume_in: str | None = None
) -> list[DataFrame]:
    """Return the named extracts, followed by the mapping derived from the folder's crosswalk."""
    *tables, account_map = read_extracts(spark, folder, *table_names, "account_map")
    return [
        *tables,
        load_mapping(get_or_create_crosswalk_snapshot(account_map, resume_in)),
    ]


def with_invalid_reason(account_map: DataFrame) -> DataFrame:
    """Add a ``reason`` column: incomplete, self or conflict for invalid rows, otherwise null."""
    valid_indexes = get_valid_pairs(account_map).selectExpr(
        "old_index", "true AS _usable"
    )
    reason = """CASE WHEN old_index IS NULL OR new_index IS NULL THEN 'incomplete'
                     WHEN old_index = new_index THEN 'self'
                     WHEN _usable IS NULL THEN 'conflict' END"""
    joined = skew_join(account_map, valid_indexes, "old_index", "left")
    return joined.select(*account_map.columns, expr(reason).alias("reason"))


def audit_crosswalk(account_map: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each distinct entry and count the ledger lines that reference its old index.

    A valid entry is ``chained`` if its target is also remapped, or a ``merge`` if another old
    index has the same target.
    """
    entries = with_invalid_reason(
        account_map.groupBy(PAIR_COLUMNS).agg(count("*").alias("copies"))
    )
    valid_pairs = get_valid_pairs(account_map)
    index_refs = valid_pairs.selectExpr("new_index", "false AS onward").union(
        valid_pairs.selectExpr("old_index", "true")
    )
    target_stats = index_refs.groupBy("new_index").agg(
        bool_or("onward").alias("chained"),
        expr("count_if(NOT onward)").alias("sources"),
    )
    line_counts = lines.groupBy(col("account_index").alias("old_index")).count()
    entries_with_stats = skew_join(entries, target_stats, "new_index", "left")
    return skew_join(entries_with_stats, line_counts, "old_index", "left").selectExpr(
        *PAIR_COLUMNS,
        "copies",
        "coalesce(reason, if(chained, 'chained', if(sources > 1, 'merge', 'ok'))) AS status",
        "coalesce(count, 0) AS line_count",
    )


def resolve_chains(account_map: DataFrame) -> DataFrame:
    """Resolve each mapped index transitively to its ``final_index``.

    An index that is part of a cycle, or leads into one, has status ``cycle`` and no final index.
    """
    chains = follow_chains(get_valid_pairs(account_map).toDF("node", "next"))
    return chains.selectExpr(
        "node AS old_index",
        "end AS final_index",
        "hops",
        "if(end IS NULL, 'cycle', 'resolved') AS status",
    )


def read_raw_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read a crosswalk CSV file with a header row, keeping all four columns as strings."""
    return spark.read.csv(path, _RAW_SCHEMA, header=True, enforceSchema=False)


def load_crosswalk(raw_crosswalk: DataFrame, table: str, folder: str) -> DataFrame:
    """Write a crosswalk of four string columns to a typed catalog table and read it back.

    Rows with non-integer indexes are written unchanged to ``<table>_rejected``.
    Each load overwrites both tables.
    """
    parsed = raw_crosswalk.withColumns(
        {f"_{column}": _parse_integer(column) for column in PAIR_COLUMNS}
    )
    has_integer_indexes = expr("_old_index IS NOT NULL AND _new_index IS NOT NULL")
    valid_rows = parsed.filter(has_integer_indexes).selectExpr(
        "_old_index AS old_index",
        "rtrim(old_account) AS old_account",
        "rtrim(new_account) AS new_account",
        "_new_index AS new_index",
    )
    replace_table(
        parsed.filter(~has_integer_indexes), f"{table}_rejected", _RAW_SCHEMA, folder
    )
    return replace_table(valid_rows, table, SCHEMAS["account_map"], folder)


def _parse_integer(text: str) -> Column:
    return when(col(text).rlike(r"\A *[+-]?[0-9]+ *\z"), col(text).try_cast("bigint"))
