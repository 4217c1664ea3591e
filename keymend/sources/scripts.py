"""Writing numbered lines as text files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, regexp_replace, sha2, when

from keymend.operators.ordering import range_partition_and_sort
from keymend.sources.snapshots import is_published, publishing


class ScriptWriter:
    """Sorts the ``line`` values within each ``script_column`` group once, for both numbering and writing."""

    def __init__(self, lines: DataFrame, script_column: str, order_by: Sequence[str]):
        self._spark = lines.sparkSession
        self._script = script_column
        # Write cost depends on file count rather than data size, so partitions must not be coalesced.
        self._tasks = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        self._slices = range_partition_and_sort(
            lines, script_column, order_by, keep=["line"], tasks=self._tasks
        )

    def numbered(self) -> DataFrame:
        """Return each line with its script name and its ``line_no`` within that script."""
        return self._slices.numbered("line_no").select(
            self._script, col("line_no").cast("int"), "line"
        )

    def write(self, path: str, origin: str = "") -> None:
        """Atomically publish the lines as text files, partitioned by script.

        A long script is written by several tasks; reading its part files in name order preserves
        line order. If a previous run already published the scripts, the write is skipped when
        ``origin`` matches and raises ``StaleOutputError`` otherwise.
        """
        if is_published(self._spark, path, origin):
            return
        sanitized = self._slices.placed.withColumn(
            self._script, _safe_folder_name(col(self._script))
        )
        ordered = self._slices._replace(placed=sanitized).in_order(
            self._tasks, self._script
        )
        with publishing(self._spark, path, origin) as staging_path:
            ordered.write.partitionBy(self._script).text(staging_path)


def write_scripts(
    lines: DataFrame, path: str, script_column: str, origin: str = ""
) -> None:
    """Publish lines that already have a ``line_no`` column. See ``ScriptWriter.write``."""
    if not is_published(lines.sparkSession, path, origin):
        ScriptWriter(lines, script_column, ["line_no"]).write(path, origin)


def _safe_folder_name(name: Column) -> Column:
    """Return the name if it is portable across file systems, else a sanitized prefix plus its hash."""
    prefix = regexp_replace(name, r"[^\w-]", "_").substr(1, 40)
    is_portable = name.rlike(r"\A[ -~]{1,64}\z")
    return when(is_portable, name).otherwise(concat_ws("-", prefix, sha2(name, 256)))
