"""A bounded-size Bloom filter for dropping non-matching rows before a join.

Each 64-bit hash sets three bits in one word. The filter has about one word per four hashes, up to
``MAX_WORDS``. Overfilling it raises the false positive rate but never causes false negatives.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

MAX_WORDS = 1 << 21
_SHIFTS = (40, 46, 52)


class BloomFilter:
    """A Bloom filter built from a materialized single-column DataFrame of hashes."""

    def __init__(self, hashes: DataFrame):
        self._size = min(1 << (hashes.count() // 4).bit_length(), MAX_WORDS)
        word_index, mask = self._address(col(hashes.columns[0]))
        self._words = hashes.groupBy(word_index.alias("place")).agg(
            bit_or(mask).alias("bits")
        )

    def screen(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        word_index, mask = self._address(hash_col)
        join_condition = (self._words["place"] == word_index) & (
            self._words["bits"].bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self._words), join_condition, "left_semi")

    def to_numpy(self) -> np.ndarray:
        """Collect the filter's words into a NumPy array for use with ``may_contain``."""
        words = np.zeros(self._size, np.int64)
        nonzero_words = self._words.toArrow()
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return words

    def _address(self, hash_col: Column) -> tuple[Column, Column]:
        first_bit, second_bit, third_bit = (
            call_function(
                "shiftleft",
                lit(1).cast("long"),
                shiftright(hash_col, shift).bitwiseAND(63),
            )
            for shift in _SHIFTS
        )
        return hash_col.bitwiseAND(self._size - 1), first_bit.bitwiseOR(
            second_bit
        ).bitwiseOR(third_bit)


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that may be in the Bloom filter stored in ``words``."""
    probed_words = words[hashes & len(words) - 1]
    all_bits_set = 1
    for shift in _SHIFTS:
        all_bits_set &= probed_words >> (hashes >> shift & 63)
    return all_bits_set > 0
