"""Atomic publishing of tables as immutable snapshots.

Data is written to a hidden staging folder next to the target, validated, and published with a
single rename. Nothing is ever overwritten, so an interrupted job can be resumed by rerunning it.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keymend.concurrency import run_concurrently
from keymend.sources.folders import Folder, TemporaryFolder
from keymend.sources.tables import extract_path

logger = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"

Checks = Mapping[str, Callable[[DataFrame], None]]


class StaleOutputError(FileExistsError):
    """Raised when an existing output was produced by a different job, parameters or inputs."""


@contextmanager
def publishing(
    spark: SparkSession, path: str, origin: str = "", marker: str = _PUBLISHED_MARKER
) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` if the block exits without an error.

    ``origin`` describes the output's provenance and is stored in the marker file.
    """
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(
            f"{path} exists already, and snapshots are never overwritten"
        )
    with _staging(spark, target.parent()) as staging_root:
        staged = Folder(spark, f"{staging_root}/rows")
        yield staged.uri
        _publish(spark, staged, target, origin, marker)


def write_snapshot(df: DataFrame, path: str, origin: str = "") -> DataFrame:
    """Publish ``df`` as a snapshot at a new path and read it back."""
    with publishing(df.sparkSession, path, origin) as staging_path:
        df.write.parquet(staging_path)
    return _read_with_same_schema(df, path)


def ensure_snapshot(df: DataFrame, path: str, origin: str = "") -> DataFrame:
    """Like ``write_snapshot``, but reuse the snapshot if a previous run already published it."""
    if is_published(df.sparkSession, path, origin):
        return _read_with_same_schema(df, path)
    return write_snapshot(df, path, origin)


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    checks: Checks | None = None,
) -> None:
    """Write named tables concurrently. Each table's check runs on the written data and may raise."""

    def write_and_validate(name: str, df: DataFrame) -> None:
        df.write.parquet(extract_path(folder, name))
        if checks and name in checks:
            checks[name](_read_with_same_schema(df, extract_path(folder, name)))

    run_concurrently(
        spark, *(partial(write_and_validate, name, df) for name, df in tables.items())
    )


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    checks: Checks | None = None,
) -> list[DataFrame]:
    """Stage and validate all tables, then publish them to the job's folder and mark it complete.

    If interrupted between renames, repeating the call publishes the remaining tables.
    """
    if not is_published(spark, folder):
        unpublished = {
            name: df
            for name, df in tables.items()
            if not is_published(spark, extract_path(folder, name))
        }
        with _staging(spark, folder) as staging_root:
            write_tables(spark, unpublished, staging_root, checks)
            for name in unpublished:
                _publish(
                    spark,
                    *(
                        Folder(spark, extract_path(parent, name))
                        for parent in (staging_root, folder)
                    ),
                )
        Folder(spark, f"{folder}/{_PUBLISHED_MARKER}").touch()
    return [
        _read_with_same_schema(df, extract_path(folder, name))
        for name, df in tables.items()
    ]


def is_published(
    spark: SparkSession, path: str, origin: str = "", marker: str = _PUBLISHED_MARKER
) -> bool:
    """Return whether a previous run published this output. Raises if its ``origin`` differs.

    A folder without the marker file is not considered published.
    """
    marker_file = Folder(spark, f"{path}/{marker}")
    if not marker_file.exists():
        return False
    if (recorded_origin := marker_file.read_text()) != origin:
        raise StaleOutputError(
            f"{path} was made from {recorded_origin or 'unknown inputs'}; give a new output for {origin}"
        )
    logger.info("%s is from an earlier run and is kept", path)
    return True


def validate_output_location(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Reject an output path that overlaps an input, which could be mistaken for a published snapshot."""
    target = Folder(spark, output)
    for location in inputs:
        if "/" in location and target.overlaps(Folder(spark, location)):
            raise ValueError(f"the output {output} overlaps the input {location}")


@contextmanager
def _staging(spark: SparkSession, parent: str) -> Iterator[str]:
    staging = TemporaryFolder(spark, parent, "_staging")
    try:
        yield staging.uri
    finally:
        staging.remove()


def _publish(
    spark: SparkSession,
    staged: Folder,
    target: Folder,
    origin: str = "",
    marker: str = _PUBLISHED_MARKER,
) -> None:
    Folder(spark, f"{staged.uri}/{marker}").write_text(origin)
    staged.rename_to(target)


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
