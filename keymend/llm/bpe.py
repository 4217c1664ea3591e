"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary of ranked tokens.

Texts are split into pre-tokens, and each distinct pre-token is encoded once per batch. A minimal
perfect hash looks up those already in the vocabulary; the rest go through a heap-based merge.
No shuffle is needed, and only the fixed-size vocabulary is serialized with the tasks.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from keymend.llm.frames import limit_batch_size, with_struct_fields
from keymend.llm.perfect_hash import PerfectHash
from keymend.llm.words import run_offsets

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of merged pre-tokens that each task caches across batches.
MERGE_CACHE_SIZE = 1 << 18

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one Base64-encoded token and its rank (the token id) per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation or special tokens.

    Null or empty text yields no ids. Ties in merge rank are broken left to right, and a pre-token
    of n bytes takes O(n log n) time. Rows are encoded independently, so null ids, duplicate rows
    and empty DataFrames need no special handling.
    """
    limit_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each downstream use.
    encode_udf = arrow_udf(
        _make_encoder(ranks, pattern), "array<int>"
    ).asNondeterministic()
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if any id is null or unknown."""
    limit_batch_size(encoded.sparkSession)
    return encoded.withColumn(
        "decoded", arrow_udf(_make_decoder(ranks), "binary")("token_ids")
    )


def round_trip(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode in a single UDF, to avoid transferring ids between two Python workers."""
    limit_batch_size(docs.sparkSession)
    encode_batches = _make_encoder(ranks, pattern)
    decode_ids = _make_decoder(ranks)

    @arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_batches(batches):
            yield pa.StructArray.from_arrays(
                [ids, decode_ids(ids)], ["token_ids", "decoded"]
            )

    return with_struct_fields(docs, encode_and_decode.asNondeterministic()("text"))


def merge_bytes(ranks: Ranks, piece: bytes) -> tuple[int, ...]:
    """Encode one pre-token by merging adjacent parts, lowest rank first, until no merge applies.

    Parts form a doubly linked list indexed by start offset. Each heap entry holds a rank and the
    span to merge, and is stale once that span no longer covers exactly two parts.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        right_start = next_start[start]
        if next_start[right_start] != end:
            continue
        next_start[start], next_start[right_start], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return tuple(ids)


def _make_encoder(
    ranks: Ranks, pattern: str
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the vocabulary must have a token for every single byte")
    token_lookup = PerfectHash(ranks)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_merge = lru_cache(MERGE_CACHE_SIZE)(partial(merge_bytes, ranks))
        for texts in batches:
            yield _encode_pieces(
                _pre_tokenize(texts, pattern), token_lookup, cached_merge
            )

    return encode_batches


def _make_decoder(ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        offsets = run_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.ListArray.from_arrays(
            offsets, tokens.take(valid_ids), mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, b"")

    return decode_ids


def _pre_tokenize(texts: pa.Array, pattern: str) -> pa.ListArray:
    split = regex.compile(pattern).findall
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    pieces = [
        split(text.decode(errors="replace"), concurrent=False) for text in raw_texts
    ]
    return pa.array(pieces, pa.list_(pa.large_binary()))


def _encode_pieces(
    pieces: pa.ListArray, token_lookup: PerfectHash, merge: Callable
) -> pa.ListArray:
    dict_encoded = pieces.flatten().dictionary_encode()
    distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    lookup_ids = token_lookup.get(distinct_pieces).tolist()
    encoded = [
        (token_id,) if token_id >= 0 else merge(piece)
        for piece, token_id in zip(distinct_pieces, lookup_ids)
    ]
    ids = pa.array(encoded, pa.list_(pa.int32())).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)
