"""A keyed Parquet table that supports upserts and deletes in numbered batches."""

import re
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    first,
    format_string,
    isnull,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from keymend.functions.columns import Names, as_names
from keymend.operators.joins import semi_join
from keymend.sources.folders import Folder, TemporaryFolder
from keymend.sources.snapshots import publishing
from keymend.sources.tables import empty_table
from keymend.sources.workspace import new_folder

# Reading this many batch folders costs more than compacting them, regardless of their size.
MAX_BATCH_FOLDERS = 1000

# A batch or full snapshot larger than this is split into buckets of at most roughly this size.
BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16


class LayerSubset(NamedTuple):
    """A workspace ``folder`` containing a subset of the rows in one ``layer`` of a stored table."""

    layer: str
    folder: str


class StoredTable:
    """A merge-on-read table that stores each batch as a delta over the latest full snapshot.

    Batch writes are atomic and idempotent, and their cost is proportional to the rows changed.
    Every ``compact_after`` batches, the table is compacted into a new snapshot if the deltas have
    outgrown the previous one. Older folders are left in place and may be deleted by their owner.
    A table without a ``key`` is append-only and is read without comparing row versions.

    Large batches and snapshots are bucketed by a hash of the ``lookup_by`` columns, which
    default to the key, so lookups on those columns can skip irrelevant buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Names = (),
        lookup_by: Names = (),
        compact_after: int = 32,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.names
        self._stored_schema = f"{schema}, _batch bigint, _deleted boolean"
        self._key = as_names(key)
        self._lookup_by = as_names(lookup_by or key)
        self._compact_after = compact_after

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return not self._numbers("batch")

    def has(self, batch_id: int) -> bool:
        """Return True if the batch has been applied."""
        return Folder(self._spark, self._folder("batch", batch_id)).exists()

    def apply(
        self, batch_id: int, changes_df: DataFrame, deleted: str | None = None
    ) -> None:
        """Write a batch of changes, one row per key, unless the batch was already applied.

        ``deleted`` names a boolean column that marks the keys to delete. Only the latest batch may
        be replayed.
        """
        last_batch_id = max(self._numbers("batch"), default=-1)
        if batch_id == last_batch_id:
            return
        if batch_id < last_batch_id:
            raise ValueError(
                f"batch {batch_id} is older than the last one applied to {self._path}"
            )
        if self._needs_full_copy():
            self._write("full", batch_id - 1, self.read(), None)
        self._write("batch", batch_id, changes_df, deleted)

    def upserted_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by an applied batch."""
        batch_df = self._scan([self._folder("batch", batch_id)])
        return batch_df.filter("NOT _deleted").select(self.columns)

    def excerpt(self, matching: DataFrame, without: Names = ()) -> LayerSubset:
        """Materialize the matching rows of the base layer so that several lookups share one scan.

        The columns in ``without`` are not read, and are null in the subset.
        """
        layer = self._layers(None)[0]
        folder = new_folder(self._spark, "excerpt")
        (paths,) = self._parts([layer], matching)
        subset_df = self._scan(paths, matching).drop(*as_names(without))
        subset_df.withColumn(
            "_batch", lit(self._number(layer)).cast("bigint")
        ).write.parquet(folder)
        return LayerSubset(layer, folder)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        excerpt: LayerSubset | None = None,
    ) -> DataFrame:
        """Read the current table, or its state just before the batch ID ``before``.

        With ``matching``, the table is semi-joined to that DataFrame on all of its columns. These
        columns must be immutable for a key, because rows are filtered before versions are
        compared. An ``excerpt`` that covers ``matching`` is read in place of its source layer.
        """
        layers = self._layers(before)
        if not layers:
            return empty_table(self._spark, self._schema)
        base_batch_id = self._number(layers[0])
        if matching is not None and excerpt and excerpt.layer == layers[0]:
            layers[0] = excerpt.folder
        base_paths, *delta_paths = self._parts(layers, matching)
        delta_paths = [path for paths in delta_paths for path in paths]
        if not self._key:
            return self._scan(base_paths + delta_paths, matching).select(self.columns)
        if not delta_paths:
            df = self._scan(base_paths, matching)
        elif matching is not None:
            df = self._current(
                self._scan(base_paths + delta_paths, matching), base_batch_id
            )
        else:
            changes_df = self._scan(delta_paths)
            latest_df = changes_df.groupBy(self._key).agg(
                max_by(struct(*changes_df.columns), "_batch").alias("_row")
            )
            df = (
                self._scan(base_paths)
                .join(changes_df, self._key, "left_anti")
                .unionByName(latest_df.select("_row.*"))
            )
        return df.filter("NOT _deleted").select(self.columns)

    def _current(self, versions_df: DataFrame, base_batch_id: int) -> DataFrame:
        """Return the latest change for each key, plus the base rows that were not superseded.

        Base rows with a null key are never superseded. This shuffles every row version, so it is
        suitable for lookup results but not for the whole table.
        """
        latest_first = Window.partitionBy(self._key).orderBy(desc("_batch"))
        is_latest = row_number().over(latest_first) == 1
        is_unchanged = first("_batch").over(latest_first) == base_batch_id
        is_null_key_base = (col("_batch") == base_batch_id) & reduce(
            or_, map(isnull, self._key)
        )
        return versions_df.withColumn(
            "_current", is_latest | is_unchanged | is_null_key_base
        ).filter("_current")

    def _needs_full_copy(self) -> bool:
        layers = self._layers(None)
        num_deltas = len(layers) - 1
        if num_deltas < 1 or num_deltas % self._compact_after:
            return False
        base_size, *delta_sizes = (
            Folder(self._spark, layer).size() for layer in layers
        )
        return sum(delta_sizes) >= base_size or num_deltas >= MAX_BATCH_FOLDERS

    def _layers(self, before: int | None) -> list[str]:
        """Return the folders that make up the table, oldest first."""
        snapshot_ids = self._numbers("full", before)[-1:]
        batch_ids = [
            n
            for n in self._numbers("batch", before)
            if not snapshot_ids or n > snapshot_ids[0]
        ]
        return [self._folder("full", n) for n in snapshot_ids] + [
            self._folder("batch", n) for n in batch_ids
        ]

    def _numbers(self, kind: str, before: int | None = None) -> list[int]:
        names = Folder(self._spark, f"{self._path}/{kind}").names()
        batch_ids = sorted(int(name) for name in names if name.isdigit())
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self._path}/{kind}/{batch_id:010d}"

    def _number(self, layer: str) -> int:
        return int(layer.rpartition("/")[2])

    def _parts(self, layers: list[str], matching: DataFrame | None) -> list[list[str]]:
        """Return the folders to scan for each layer, pruning buckets that cannot contain a match."""
        if (
            matching is None
            or not self._lookup_by
            or not set(self._lookup_by) <= set(matching.columns)
        ):
            return [[layer] for layer in layers]
        layer_buckets = [self._buckets(layer) for layer in layers]
        max_count = max(
            (count for buckets in layer_buckets for _, count in buckets), default=1
        )
        # Collects at most one row per bucket. Bucket counts are powers of two, so bucket IDs for
        # smaller counts can be derived from those for the largest.
        bucket_rows = (
            matching.select(self._bucket(max_count)).distinct().collect()
            if max_count > 1
            else []
        )
        required = {
            (row[0] % 2**power, 2**power)
            for row in bucket_rows
            for power in range(max_count.bit_length())
        }
        return [
            (
                [folder for bucket, folder in buckets.items() if bucket in required]
                if buckets
                else [layer]
            )
            for layer, buckets in zip(layers, layer_buckets)
        ]

    def _buckets(self, layer: str) -> dict[tuple[int, int], str]:
        """Map each (bucket ID, bucket count) to its folder. Empty if the layer is not bucketed."""
        matches = (
            re.fullmatch(r"bucket=(\d+)-of-(\d+)", name)
            for name in Folder(self._spark, layer).names()
        )
        return {
            (int(match[1]), int(match[2])): f"{layer}/{match[0]}"
            for match in matches
            if match
        }

    def _bucket(self, count: int) -> Column:
        lookup_columns = [
            col(name).cast(self._schema[name].dataType) for name in self._lookup_by
        ]
        return pmod(xxhash64(*lookup_columns), lit(count))

    def _scan(self, folders: list[str], matching: DataFrame | None = None) -> DataFrame:
        reader = self._spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*folders)
        return df if matching is None else semi_join(df, matching, matching.columns)

    def _write(
        self, kind: str, batch_id: int, df: DataFrame, deleted: str | None
    ) -> None:
        versioned_df = df.select(
            *[col(field.name).cast(field.dataType) for field in self._schema],
            lit(batch_id).cast("bigint").alias("_batch"),
            (col(deleted) if deleted else lit(False)).alias("_deleted"),
        )
        with publishing(self._spark, self._folder(kind, batch_id)) as staging_path:
            temp_folder = TemporaryFolder(
                self._spark, Folder(self._spark, staging_path).parent(), "whole"
            )
            versioned_df.write.parquet(temp_folder.uri)
            count = min(
                1 << (temp_folder.size() // BUCKET_BYTES).bit_length(), MAX_BUCKETS
            )
            if count == 1 or not self._lookup_by:
                temp_folder.rename_to(Folder(self._spark, staging_path))
                return
            bucket = format_string(f"%d-of-{count}", self._bucket(count))
            # Rebalancing, unlike repartitioning, splits a skewed bucket across several tasks.
            bucketed_df = (
                self._scan([temp_folder.uri])
                .withColumn("bucket", bucket)
                .hint("rebalance", "bucket")
            )
            bucketed_df.write.parquet(staging_path, partitionBy="bucket")
