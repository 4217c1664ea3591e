"""Output provenance tracking, to prevent stale results from being reused.

Each output records the job's name, its parameters, and a fingerprint of its input files (paths,
sizes and modification times). Rerunning an identical job resumes or returns the existing output.
Any other job that targets the same output is rejected.
"""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keymend.sources.folders import Folder
from keymend.sources.snapshots import (
    ensure_snapshot,
    is_published,
    publishing,
    validate_output_location,
)
from keymend.sources.tables import extract_path
from keymend.sources.workspace import new_folder

_STARTED = "_JOB"


class Job:
    """A single job run and its output ``path``.

    ``inputs`` are Parquet paths or catalog names. ``mutable_inputs`` may change between attempts
    (e.g. a crosswalk that the job copies) and are recorded by location only. If no ``output`` is
    given, the job publishes to a new workspace folder and records no provenance.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str | None,
        inputs: Sequence[str],
        mutable_inputs: Sequence[str] = (),
        parameters: dict[str, Any] | None = None,
    ):
        self._spark = spark
        self.path = output or new_folder(spark, "output")
        self.origin = ""
        if output:
            validate_output_location(spark, output, [*inputs, *mutable_inputs])
            sources = [
                [
                    _resolve_location(spark, location),
                    _fingerprint_files(spark, location),
                ]
                for location in inputs
            ]
            sources += [
                [_resolve_location(spark, location)] for location in mutable_inputs
            ]
            provenance = {
                "job": name,
                "parameters": parameters or {},
                "inputs": sources,
            }
            self.origin = json.dumps(provenance, sort_keys=True, default=str)

    @classmethod
    def on_extracts(
        cls,
        spark: SparkSession,
        name: str,
        folder: str,
        output: str | None,
        tables: Sequence[str],
        mutable_tables: Sequence[str] = (),
    ) -> "Job":
        """Create a job that reads the given tables from a folder of extracts."""
        inputs, mutable_inputs = (
            [extract_path(folder, table) for table in names]
            for names in (tables, mutable_tables)
        )
        return cls(spark, name, output, inputs, mutable_inputs)

    def is_done(self) -> bool:
        """Return whether a previous attempt published the complete output."""
        return is_published(self._spark, self.path, self.origin)

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the job's only output table and read it back."""
        return ensure_snapshot(df, self.path, origin=self.origin)

    def begin(self) -> str:
        """Create a multi-table output folder, or reuse a previous attempt's, and return its path."""
        if not is_published(self._spark, self.path, self.origin, _STARTED):
            with publishing(self._spark, self.path, self.origin, _STARTED):
                pass
        return self.path


def _resolve_location(spark: SparkSession, location: str) -> str:
    return Folder(spark, location).uri if "/" in location else location


def _fingerprint_files(spark: SparkSession, location: str) -> str:
    """Return a table's file count and a digest of paths, sizes and mtimes, without opening any file."""
    paths = [location] if "/" in location else spark.table(location).inputFiles()
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest_expr = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    count, digest = files.selectExpr("count(*)", digest_expr).first()
    return f"{count} file(s), digest {digest}"
