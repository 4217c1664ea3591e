"""Read tables from Parquet, the catalog or literal rows."""

from collections.abc import Sequence
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from keymend.session import apply_defaults
from keymend.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read ``location`` as a Parquet path if it contains a slash, otherwise as a catalog table or view.

    Names may be unqualified or qualified, as in ``catalog.database.table``.
    """
    if "/" in location:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(location)
    df = spark.table(location)
    return df.to(StructType.fromDDL(schema)) if schema else df


def extract_path(folder: str, name: str) -> str:
    """Return the path of the named extract, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_extracts(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named extracts from a folder using their declared schemas.

    Queries start here, possibly with an externally created session, so this also applies the
    library's defaults for any settings the session has not configured.
    """
    apply_defaults(spark)
    return [
        read_table(spark, extract_path(folder, name), SCHEMAS[name]) for name in names
    ]


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single extract from a folder."""
    return read_extracts(spark, folder, name)[0]


def register_extract_view(spark: SparkSession, folder: str, name: str) -> str:
    """Register an extract as a temporary view and return the view name."""
    view_name = f"{name}_{sha256(folder.encode()).hexdigest()[:16]}"
    read_extract(spark, folder, name).createOrReplaceTempView(view_name)
    return view_name


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a typed DataFrame from literal rows. Values may be strings, as in ``("17", "4210")``."""
    fields = StructType.fromDDL(schema).fields
    if any(len(row) != len(fields) for row in rows):
        raise ValueError(f"every row needs {len(fields)} values")
    string_arrays = {
        field.name: pa.array(
            [None if row[i] is None else str(row[i]) for row in rows], pa.string()
        )
        for i, field in enumerate(fields)
    }
    typed_columns = [col(field.name).cast(field.dataType) for field in fields]
    return spark.createDataFrame(pa.table(string_arrays)).select(typed_columns)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
