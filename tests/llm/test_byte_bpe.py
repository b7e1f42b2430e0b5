"""Tests that byte-level BPE encoding matches tiktoken and round-trips losslessly."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import byte_bpe, queries
from ratewright.llm.tokens import ID_TYPE, tokenizer_file_path
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, make_labelled_corpus

RANKS = byte_bpe.read_ranks(tokenizer_file_path(queries.BYTE_RANKS_FILE))
MODEL = byte_bpe.build_sentencepiece_model(RANKS)
BYTES = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "oracle",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


expected_ids = make_reference_encoder(RANKS)


@pytest.fixture(scope="module")
def codec() -> byte_bpe.Codec:
    return byte_bpe.Codec(MODEL)


CHARACTERS = st.characters(exclude_categories=["Cs"])


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text(CHARACTERS | st.sampled_from(" \n\t'stel0a.")))
def test_encoding_matches_tiktoken_and_round_trips(codec, text):
    encoded = codec.encode([text])
    assert encoded == [expected_ids(text)]
    assert codec.decode(encoded).to_pylist() == [text.encode()]


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(codec):
    code_points = [
        *range(0x80, 0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x40000, 16),
    ]
    chunks = (
        code_points[start : start + 64] for start in range(0, len(code_points), 64)
    )
    # The contraction is one token after a letter or digit, but splits in two after other symbols.
    texts = [
        "".join(f"{chr(code_point)}'s  " for code_point in chunk) for chunk in chunks
    ]
    encoded = codec.encode(texts)
    assert [
        text for text, ids in zip(texts, encoded) if ids != expected_ids(text)
    ] == []


def test_ties_merge_leftmost_and_exact_matches_skip_merging():
    ranks = {**BYTES, b"aa": 256, b"xyz": 257}
    texts = ["aaa", "aaaaa", "xyz", "xyzz"]
    encoded = byte_bpe.Codec(byte_bpe.build_sentencepiece_model(ranks)).encode(texts)
    assert encoded == list(map(make_reference_encoder(ranks), texts))


def test_pre_token_cache_eviction_does_not_affect_encoding(codec, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_CACHED_PRE_TOKENS", 1)
    for text in ("one two three", "three two four"):
        assert codec.encode([text]) == [expected_ids(text)]


@pytest.mark.parametrize("ranks", [{**BYTES, b"ab": 300}, {b"a": 0}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        byte_bpe.build_sentencepiece_model(ranks)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_round_trip_preserves_all_rows(spark, rows):
    encoded = byte_bpe.encode_documents(make_documents(spark, rows), MODEL)
    token_rows = [(doc_id, expected_ids(text)) for doc_id, text in rows]
    assert_same_rows(
        encoded, [(doc_id, len(ids) // 4, ids) for doc_id, ids in token_rows]
    )
    text_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(byte_bpe.decode_documents(encoded, MODEL), text_rows)


def test_handles_invalid_utf8_and_malformed_token_ids(spark):
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS string) AS text")
    [row] = byte_bpe.encode_documents(invalid_df, MODEL, round_trip=True).collect()
    assert row.decoded == "a�".encode()

    token_rows = [
        (1, None),
        (2, b"\xff\xff\xff\xff"),
        (3, expected_ids("hi") + b"\x00"),
    ]
    encoded = create_small_table(
        spark, token_rows, "doc_id long, token_ids binary"
    ).coalesce(1)
    assert collect_rows(byte_bpe.decode_documents(encoded, MODEL)) == [
        (1, b""),
        (2, None),
        (3, b"hi"),
    ]


def test_round_trip_query_returns_expected_digests(spark, corpus):
    def sha256_hex(content: bytes) -> str:
        return hashlib.sha256(content).hexdigest()

    expected = [
        (
            doc_id,
            len(expected_ids(text)) // 4,
            sha256_hex(expected_ids(text)),
            sha256_hex(text.encode()),
        )
        for doc_id, text, *_ in make_labelled_corpus()
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, corpus), expected)
