"""One shard of an Elias-Fano n-gram trie (Pibiri and Venturini, 2017), stored as a memory-mapped file.

N-grams are stored in reverse order, so each level adds one word of context. The first level is
the shard's sorted vocabulary with exact counts. Each deeper level has three sequences: *pointers*
to the start of each parent's children, the children's *words*, and their quantized *scores*. A word
is encoded relative to its context, as an offset from the previous parent's last child. This makes
each level a single increasing sequence, so a child can be found by successor search.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from keymend.llm.elias_fano import EliasFano, PackedInts
from keymend.llm.words import run_offsets


class TrieLevel(NamedTuple):
    """Nodes of one level, sorted by ``parents`` (previous-level indices), then ``words`` (vocabulary indices)."""

    parents: np.ndarray
    words: np.ndarray
    scores: np.ndarray


def write_trie(
    uri: str, vocabulary: np.ndarray, counts: np.ndarray, levels: Sequence[TrieLevel]
) -> int:
    """Write a trie as an Arrow file with one binary value per sequence and return its size in bytes."""
    sequences = [EliasFano.encode(vocabulary), EliasFano.encode(run_offsets(counts))]
    num_parents = len(vocabulary)
    for level in levels:
        is_first_child = np.diff(level.parents, prepend=-1) > 0
        deltas = np.where(
            is_first_child, level.words + 1, np.diff(level.words, prepend=0)
        )
        pointers = run_offsets(np.bincount(level.parents, minlength=num_parents))
        sequences += [
            EliasFano.encode(pointers),
            EliasFano.encode(run_offsets(deltas)),
            PackedInts.encode(level.scores),
        ]
        num_parents = len(level.words)

    table = pa.table({"sequence": pa.array(sequences, pa.large_binary())})
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    return table.nbytes


class Trie:
    """Reader for a stored trie. Local files are memory-mapped; remote files are loaded in compressed form."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_uri(uri)
        with filesystem.open_input_file(path) as source:
            buffers = [
                memoryview(value.as_buffer())
                for value in pa.ipc.open_file(source).read_all()["sequence"]
            ]
        self._vocabulary = EliasFano(buffers[0])
        self._count_sums = EliasFano(buffers[1])
        self._levels = [
            (EliasFano(pointers), EliasFano(words), PackedInts(scores))
            for pointers, words, scores in zip(
                buffers[2::3], buffers[3::3], buffers[4::3]
            )
        ]

    def find_words(self, codes: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each word code, or -1 if it is out of vocabulary."""
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        indices, found = self._vocabulary.successor(unique_codes)
        return np.where(found, indices, -1)[inverse]

    def counts(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the unigram count for each vocabulary index, or 0 for index -1."""
        return (
            self._count_sums[word_indices + 1]
            - self._count_sums[np.maximum(word_indices, 0)]
        )

    def longest_matches(
        self,
        word_indices: np.ndarray,
        contexts: Sequence[np.ndarray],
        scores: np.ndarray,
    ) -> np.ndarray:
        """Return the score of each word's longest stored n-gram, falling back to ``scores``.

        ``contexts`` must be ordered from the nearest context word to the farthest.
        """
        scores = scores.copy()
        active_indices = np.flatnonzero(word_indices >= 0)
        nodes = word_indices[active_indices]
        for (pointers, children, level_scores), codes in zip(self._levels, contexts):
            context_words = self.find_words(codes[active_indices])
            known_indices = np.flatnonzero(context_words >= 0)
            edge_keys, inverse = np.unique(
                nodes[known_indices] * self._vocabulary.size
                + context_words[known_indices],
                return_inverse=True,
            )
            parents, child_words = np.divmod(edge_keys, self._vocabulary.size)

            # Children are 1-indexed, so a parent's pointer refers to the element before its first child.
            unique_parents, run_lengths = np.unique(parents, return_counts=True)
            positions, found = children.successor(
                np.repeat(children[pointers[unique_parents]], run_lengths)
                + child_words
                + 1
            )
            found &= positions <= np.repeat(pointers[unique_parents + 1], run_lengths)

            matched = np.flatnonzero(found[inverse])
            active_indices = active_indices[known_indices[matched]]
            nodes = positions[inverse[matched]] - 1
            scores[active_indices] = level_scores[nodes]
        return scores


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(use_mmap=True), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
