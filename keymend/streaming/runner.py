"""Read extracts as streams and run streaming queries with exactly-once results across restarts.

On restart, Spark replays the last batch with the same ID and rows. Every sink used here, whether
a ``StoredTable`` or Spark's built-in file sink, commits each batch ID only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keymend.session import apply_defaults
from keymend.sources.folders import Folder
from keymend.sources.schemas import SCHEMAS
from keymend.sources.stored_table import StoredTable
from keymend.sources.tables import extract_path
from keymend.sources.workspace import materialize, temporary_tables


@dataclass(frozen=True)
class Target:
    """The folder for a stream's tables and checkpoint, and the stream's trigger interval.

    Without an interval, such as ``"1 minute"``, the stream processes the available input and stops.
    """

    folder: str
    every: str | None = None

    def path(self, name: str) -> str:
        """Return the path of the named table for this stream."""
        return f"{self.folder}/{name}"

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        Fails if the checkpoint was lost, since batch IDs would restart at 0 and be mistaken for replays.
        """
        checkpoint = Folder(spark, self.path("checkpoint"))
        started_marker = Folder(spark, self.path("_STARTED"))
        if started_marker.exists() and not checkpoint.exists():
            raise RuntimeError(
                f"{checkpoint.uri} is gone; start the stream afresh in a new folder"
            )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint.uri)
            .trigger(**trigger)
            .start()
        )
        started_marker.touch()
        return query


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a callable that reads its current result."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


def stream_extract(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the named extract as a file stream, in which each new file appends rows."""
    apply_defaults(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if Folder(spark, extract_path(folder, name)).is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        name = f"{{{name}}}"
    return reader.parquet(extract_path(folder, name))


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    Unlike ``dropDuplicates``, this pre-aggregates before the shuffle, so a heavily duplicated row
    does not overload one task. In a stream, ``current_timestamp`` is the batch's logged timestamp.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    seen_df = timestamped_df.groupBy(df.columns).agg(
        expr("min(_batch_time) = max(_batch_time) AS _new")
    )
    return seen_df.filter("_new").drop("_new")


def upsert_into(changes_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Return a writer that upserts the updates of a streaming aggregation into the table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch is already written, but the state store only advances if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.apply(batch_id, batch_df)

    return changes_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def process_batches(
    df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch and its ID.

    Each batch is materialized once and read back in the stream's original session, where joins use
    adaptive query execution. Tables materialized by ``batch_fn`` are deleted when it finishes.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            batch_fn(materialize(batch_df, reader=spark), batch_id)

    return df.writeStream.outputMode("update").foreachBatch(process_batch)
