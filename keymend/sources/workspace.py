"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Writing a table cuts the lineage and survives the loss of any executor. Unlike an RDD checkpoint
it also tells the optimizer its real size and lets later steps read only some of its columns.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from keymend.session import is_single_node
from keymend.sources.folders import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("workspace_scope", default=None)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return an unused path that is accessible to all executors."""
    return TemporaryFolder(spark, _workspace_root(spark), label).uri


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the context on exit."""
    folder = TemporaryFolder(spark, _workspace_root(spark), "keymend")
    token = _scope.set(folder.uri)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back with ``reader``, which defaults to its own session.

    Later filters on ``partition_by`` benefit from partition pruning.
    """
    path = new_folder(rows.sparkSession, "table")
    # Join planning relies on file size, which dictionary encoding would make a severe underestimate.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, partitionBy=partition_by
    )
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def _workspace_root(spark: SparkSession) -> str:
    shared_dir = (
        _scope.get()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_single_node(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{_local_temp_dir().name}"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="keymend-", ignore_cleanup_errors=True)
