"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from keymend.llm import bpe, queries
from keymend.llm.frames import read_corpus_table
from keymend.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    assert_columns_preserved,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import row_multiset

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TOKENIZER_EDGE_CASES = (
    "it's  they'RE \n\n x",
    "<|endoftext|>",
    "a\x1c\x1f \x85 　b\x00",
    " " * 3000,
    "ab" * 9000,
    "½²٣",
)


@pytest.fixture(scope="module")
def ranks():
    return queries.read_vocabulary()


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.sets(st.binary(max_size=3), min_size=1, max_size=70),
    st.lists(st.binary(max_size=3)),
)
@settings(deadline=None)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, extra_keys):
    entries = {key: index for index, key in enumerate(keys)}
    hash_table = PerfectHash(entries)
    lookup_keys = [*keys, *extra_keys]
    assert sorted(hash_table.slots(list(keys))) == list(range(len(keys)))
    assert hash_table.get(lookup_keys).tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6, max_size=40),
)
@settings(deadline=None)
def test_merge_bytes_matches_tiktoken_for_arbitrary_ranks(tokens, piece):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert list(bpe.merge_bytes(ranks, piece.encode())) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(piece)


def test_edge_case_rows_match_tiktoken_and_round_trip(documents, ranks):
    rows = [*edge_case_documents(), *enumerate(TOKENIZER_EDGE_CASES)]
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(rows)), ranks), ranks
    )
    actual = [
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in decoded_df.collect()
    ]
    assert row_multiset(actual) == row_multiset(
        (doc_id, tuple(reference_encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert_columns_preserved(decoded_df)


def test_unknown_ids_decode_to_null(table):
    token_ids_df = table(
        "n int, token_ids array<int>",
        enumerate([[104, 105], None, [], [104, 256], [-1], [None]]),
    )
    decoded_rows = bpe.decode(token_ids_df.coalesce(1), SINGLE_BYTE_RANKS).collect()
    assert [row.decoded for row in decoded_rows] == [b"hi", None, b"", None, None, None]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(documents):
    assert (
        bpe.decode(
            bpe.encode(documents([]), SINGLE_BYTE_RANKS), SINGLE_BYTE_RANKS
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(documents([]), {b"a": 0})


def test_sample_round_trip_digests_match_tiktoken(spark, sample_folder, ranks):
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = []
    for row in read_corpus_table(spark, sample_folder, "documents").collect():
        token_ids = reference_encode(row.text or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row.text or "")
        )
        expected.append((row.doc_id, len(token_ids), *digests))
    assert row_multiset(queries.token_round_trip(spark, sample_folder)) == row_multiset(
        expected
    )
