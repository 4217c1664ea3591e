"""Words, which are the runs between ASCII white space: as columns, and as hashes inside tasks."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    split,
)

from keymend.functions.columns import ColumnOrName

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xBF58476D1CE4E5B9)


def word_count(text: ColumnOrName) -> Column:
    """The number of words; 0 for null."""
    return regexp_count(
        coalesce(text, lit("")), lit(f"{NON_WHITESPACE_PATTERN}+")
    ).cast("long")


def first_words(text: ColumnOrName, count: Column) -> Column:
    """The text up to the end of so many words, with its spacing."""
    words = split(text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})")
    return array_join(F.slice(words, 1, count.cast("int")), "")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """The text with one space for each run of white space; empty for null."""
    # Single spaces are not matched, which spares a replacement for nearly every word.
    return regexp_replace(
        coalesce(text, lit("")),
        rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))",
        " ",
    )


class WordBatch(NamedTuple):
    """The words of a batch of texts, one text after the other."""

    distinct: np.ndarray
    picks: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """The 64-bit hash of every word in turn."""
        return self.distinct[self.picks]


def hash_words(texts: pa.Array) -> WordBatch:
    """Split texts, with A to Z in lower case and null as empty, and hash each distinct word once."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    filled = pc.binary_length(pieces.flatten()).to_numpy() > 0
    encoded = pieces.flatten().dictionary_encode()
    return WordBatch(
        hash_bytes(
            encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ),
        encoded.indices.to_numpy()[filled],
        run_sums(filled.astype(np.int64), pieces.value_lengths().to_numpy()),
    )


def hash_bytes(values: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of equally long columns of 64-bit integers."""
    mixed = np.full(len(columns[0]), _SPREAD)
    for column in columns:
        mixed ^= column.view(np.uint64)
        mixed *= _STIR
        mixed ^= mixed >> np.uint64(32)
        mixed *= _SPREAD
    return mixed ^ (mixed >> np.uint64(29))


def ngram_columns(
    words: np.ndarray, lengths: np.ndarray, order: int, filler: int
) -> list[np.ndarray]:
    """The n-gram that ends at each word, as ``order`` columns; ``filler`` stands before a text."""
    places = np.arange(len(words)) + (order - 1) * np.repeat(
        np.arange(len(lengths)), lengths
    )
    padded = np.full(len(words) + (order - 1) * len(lengths), filler, words.dtype)
    padded[order - 1 :][places] = words
    return [padded[step:][places] for step in range(order - 1)] + [words]


def append_end_tokens(
    words: np.ndarray, lengths: np.ndarray, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """The words with one ``end`` token after each text, and the texts' new lengths."""
    return np.insert(words, np.cumsum(lengths), end), lengths + 1


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and lastly where the final one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Each element's place within its run, from 0."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of the integers in each run, which may be empty. Hashes wrap around."""
    totals = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return np.diff(totals[run_offsets(lengths)])
