"""Compact shuffle serialization for small integer records, roughly one per word in the corpus.

As individual Spark rows they would be many times the size of the text. Instead, all records that a
batch sends to a given ``shard`` are packed into a single row, with one binary column per field.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keymend.llm.frames import limit_batch_size
from keymend.llm.words import run_offsets

Columns = Mapping[str, np.ndarray] | pd.DataFrame


class RecordLayout:
    """Binary record layout: ``hashes`` are fixed 8-byte fields and ``numbers`` are non-negative varints.

    ``signed`` lists the numbers that may also be negative. ``per_run`` lists the document-level fields,
    key first; they are run-length encoded over consecutive records with the same key.
    """

    def __init__(
        self,
        hashes: Sequence[str] = (),
        numbers: Sequence[str] = (),
        signed: Sequence[str] = (),
        per_run: Sequence[str] = (),
    ):
        self._fields = (*hashes, *numbers)
        self._hashes = hashes
        self._signed = signed
        self._per_run = per_run
        stored_fields = (*self._fields, "run") if per_run else self._fields
        self.schema = ", ".join(
            ["shard int", *(f"{name} binary" for name in stored_fields)]
        )

    def pack(
        self, partition_hashes: np.ndarray, num_shards: int, records: Columns
    ) -> pa.Table:
        """Pack records into one row per non-empty shard, preserving their order within each shard."""
        shard_ids = (partition_hashes % np.uint64(num_shards)).astype(
            np.min_scalar_type(num_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[order].astype(np.int32)
        is_boundary = np.diff(shard_ids, prepend=-1) > 0
        shard_bounds = np.append(np.flatnonzero(is_boundary), len(order))
        columns = {"shard": shard_ids[is_boundary]}

        if self._per_run:
            is_boundary[1:] |= (
                np.diff(np.asarray(records[self._per_run[0]])[order]) != 0
            )
        run_starts = np.flatnonzero(is_boundary)
        run_bounds = np.searchsorted(run_starts, shard_bounds)
        for name in self._fields:
            indices, bounds = (
                (order[run_starts], run_bounds)
                if name in self._per_run
                else (order, shard_bounds)
            )
            columns[name] = self._write(
                name, np.asarray(records[name])[indices], bounds
            )
        if self._per_run:
            columns["run"] = self._write(
                "run", np.diff(run_starts, append=len(order)), run_bounds
            )
        return pa.table(columns)

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
        """Decode packed rows into one array per field."""
        records = {name: self._read(name, rows) for name in self._fields}
        return records | {
            name: np.repeat(records[name], self._read("run", rows))
            for name in self._per_run
        }

    def own_rows(self, rows: pa.Table) -> pa.Table:
        """Select this layout's rows and columns from a union by name of several layouts."""
        return rows.select(
            [column.split()[0] for column in self.schema.split(", ")]
        ).drop_null()

    def unpack_in_parts(
        self, rows: pa.Table, chunk_bytes: int
    ) -> Iterator[dict[str, np.ndarray]]:
        """Decode rows in chunks of about ``chunk_bytes`` packed bytes. Empty input yields one empty chunk."""
        rows_per_chunk = max(len(rows) * chunk_bytes // max(rows.nbytes, 1), 1)
        for start in range(0, max(len(rows), 1), rows_per_chunk):
            yield self.unpack(rows.slice(start, rows_per_chunk))

    def _write(self, name: str, values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        if name in self._hashes:
            return _to_binary_array(values.astype(np.uint64, copy=False), 8 * bounds)
        values = values.astype(np.int64, copy=False)
        data, offsets = _encode_varints(
            values << 1 ^ values >> 63 if name in self._signed else values
        )
        return _to_binary_array(data, offsets[bounds])

    def _read(self, name: str, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        data = np.frombuffer(
            b"".join(rows[name].to_numpy(zero_copy_only=False)), np.uint8
        )
        if name in self._hashes:
            return data.view(np.uint64)
        values = _decode_varints(data)
        return values >> 1 ^ -(values & 1) if name in self._signed else values


def shard_count(spark: SparkSession, num_records: int, shard_size: int) -> int:
    """Return the number of shards needed for each to fit in task memory, with at least one per core."""
    return max(ceil(num_records / shard_size), spark.sparkContext.defaultParallelism)


def shards_for_text(docs: DataFrame, shard_bytes: int) -> int:
    """Return the shard count for records whose volume is proportional to the byte size of ``text``."""
    [total_bytes] = docs.selectExpr("sum(1 + octet_length(coalesce(text, '')))").first()
    return shard_count(docs.sparkSession, total_bytes or 0, shard_bytes)


def map_arrow_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch, with batches limited to a few megabytes."""
    limit_batch_size(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_shards(
    packed: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Repartition to one shard per task and apply ``func`` to each shard's rows."""

    def process_shard(rows: pa.Table) -> pa.Table:
        return func(rows)

    return (
        packed.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode big-endian varints: 7 bits per byte, with the continuation bit set on all but the last byte."""
    sizes = np.ones(len(values), np.uint8)
    higher_bytes = []
    active_idx = np.flatnonzero(values >= 128)
    remaining_bits = values[active_idx] >> 7
    while len(active_idx):
        higher_bytes.append((active_idx, remaining_bits.astype(np.uint8) | 128))
        sizes[active_idx] = len(higher_bytes) + 1
        continuing_idx = np.flatnonzero(remaining_bits >= 128)
        active_idx = active_idx[continuing_idx]
        remaining_bits = remaining_bits[continuing_idx] >> 7

    offsets = run_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    last_byte_positions = offsets[1:] - 1
    data[last_byte_positions] = values.astype(np.uint8) & 127
    for offset_from_end, (active_idx, byte_values) in enumerate(higher_bytes, 1):
        data[last_byte_positions[active_idx] - offset_from_end] = byte_values
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    active_idx, shift = np.arange(len(values)), 0
    while len(active_idx):
        byte_values = data[positions - 1]
        continuing_idx = np.flatnonzero(byte_values >= 128)
        active_idx = active_idx[continuing_idx]
        positions = positions[continuing_idx] - 1
        shift = shift + 7
        values[active_idx] |= (byte_values[continuing_idx] & 127).astype(
            np.int64
        ) << shift
    return values
