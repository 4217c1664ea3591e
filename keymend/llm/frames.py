"""DataFrame helpers shared by the corpus operators for reading, keying and materializing tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, xxhash64

from keymend.session import apply_defaults
from keymend.sources.tables import extract_path
from keymend.sources.workspace import materialize

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table, such as ``documents``, from a corpus directory."""
    return apply_defaults(spark).read.parquet(extract_path(corpus_dir, table_name))


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured, as Python's working arrays are far larger."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and delete the shuffle files used to compute it."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    [struct_col] = unused_column_names(df, "struct")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def document_key() -> Column:
    """Return a 64-bit surrogate key that also distinguishes texts with duplicate or null ids."""
    return xxhash64(isnull("doc_id"), "doc_id", coalesce("text", lit("")))


def join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` on its ``key`` column and add its other columns, null for unmatched rows.

    ``results`` should be materialized so that adaptive query execution can split skewed partitions.
    """
    result_cols = [name for name in results.columns if name != "key"]
    [key_col] = unused_column_names(df, "key")
    keyed = df.withColumn(key_col, join_key).drop(*result_cols)
    return keyed.join(results.withColumnRenamed("key", key_col), key_col, "left").drop(
        key_col
    )


def first_document_per_group(docs: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Return each group's keys and a ``row`` struct holding its document with the smallest id.

    Null ids sort last, and a hash of all columns breaks ties. Each task emits one row per group.
    """
    string_cols = [
        col("`" + name.replace("`", "``") + "`").cast("string") for name in docs.columns
    ]
    sort_key = F.struct(isnull("doc_id"), "doc_id", xxhash64(*string_cols))
    packed = docs.select(*keys, F.struct("*").alias("row"), sort_key.alias("order"))
    return packed.groupBy(packed.columns[:-2]).agg(min_by("row", "order").alias("row"))
