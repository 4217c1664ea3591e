"""Compressed integer sequences that are read directly from a buffer, such as a memory-mapped file."""

import numpy as np

_MAX_WIDTH = 56
# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


class PackedInts:
    """Frame-of-reference encoding: offsets from the minimum, bit-packed to the width of the largest."""

    def __init__(self, buffer: bytes | memoryview):
        self.size, self._width, self._least = np.frombuffer(buffer, "<i8", 3).tolist()
        # Overlapping 64-bit words, one per byte offset, so that any value takes a single read.
        self._words = np.ndarray(
            len(buffer) - 31, "<i8", buffer, offset=24, strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Bit-pack the values into a buffer. Their range must be less than 2 ** 56."""
        min_value = int(values.min()) if len(values) else 0
        values = (values - min_value).astype(np.uint64)
        width = int(values.max(initial=0)).bit_length()
        bit_offsets = np.arange(len(values)) * width
        shifts = (bit_offsets & 63).astype(np.uint64)
        words = np.zeros(len(values) * width // 64 + 2, "<u8")
        np.add.at(words, bit_offsets >> 6, values << shifts)
        np.add.at(
            words[1:],
            bit_offsets >> 6,
            values >> np.uint64(1) >> (np.uint64(63) - shifts),
        )
        return (
            np.array([len(values), width, min_value], "<i8").tobytes() + words.tobytes()
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._width
        return (
            self._words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        ) + self._least


class EliasFano:
    """A non-decreasing sequence of n integers, stored in about 2 + log2(max / n) bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: a zero starts the
    bucket for each possible high part, followed by a one for each value in that bucket.
    """

    def __init__(self, buffer: bytes | memoryview):
        self._width, self._buckets, high_offset = np.frombuffer(
            buffer, "<i8", 3
        ).tolist()
        self._low = PackedInts(buffer[24:high_offset])
        high = np.frombuffer(buffer, np.uint8, offset=high_offset)
        self._ones = _SelectIndex(high)
        self._zeros = _SelectIndex(~high)
        self.size = self._low.size

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode a non-empty, sorted array of non-negative integers into a buffer."""
        max_value = int(values[-1])
        width = min(max(max_value // len(values), 1).bit_length() - 1, _MAX_WIDTH)
        num_buckets = (max_value >> width) + 1
        high = np.zeros(len(values) + num_buckets + 2, bool)
        high[(values >> width) + np.arange(1, len(values) + 1)] = True
        low = PackedInts.encode(values & (1 << width) - 1)
        header = np.array([width, num_buckets, 24 + len(low)], "<i8")
        return header.tobytes() + low + np.packbits(high, bitorder="little").tobytes()

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._ones.select(places) - places - 1) << self._width | self._low[
            places
        ]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether it is an exact match."""
        buckets = np.minimum(values >> self._width, self._buckets)
        low = values & (1 << self._width) - 1
        positions = self._zeros.select(buckets) - buckets
        bucket_ends = self._zeros.select(buckets + 1) - buckets - 1

        # Binary search over the low bits within each value's bucket.
        active = np.flatnonzero(positions < bucket_ends)
        starts = positions[active]
        stops = bucket_ends[active]
        targets = low[active]
        while len(active):
            midpoints = (starts + stops) >> 1
            is_below = self._low[midpoints] < targets
            starts += is_below * (midpoints + 1 - starts)
            stops = midpoints + is_below * (stops - midpoints)
            positions[active] = starts
            pending = np.flatnonzero(starts < stops)
            active = active[pending]
            starts = starts[pending]
            stops = stops[pending]
            targets = targets[pending]
        return positions, (positions < bucket_ends) & (self._low[positions] == low)


class _SelectIndex:
    """Finds the k-th set bit of a bit vector using cumulative per-byte popcounts."""

    def __init__(self, data: np.ndarray):
        self._data = data
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(data), dtype=np.int64)]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        offsets = np.searchsorted(self._before, ranks, side="right") - 1
        return (
            8 * offsets
            + _SET_BITS[
                8 * self._data[offsets].astype(np.int64) + ranks - self._before[offsets]
            ]
        )
