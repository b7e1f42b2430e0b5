"""Byte-level BPE encoding and decoding using a SentencePiece model built from token ranks.

Each byte maps to a unique character so that tokens can be represented as SentencePiece pieces.
Pieces are scored by negative rank, so the lowest-ranked token is merged first (leftmost on ties),
matching the byte-level BPE merge rule. No training or shuffle is required.
"""

import base64
import struct
import unicodedata
from collections.abc import Mapping
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ratewright.llm.batches import SliceFunction, select_id_and_text, map_slices
from ratewright.llm.tokens import ID_TYPE, serialize_token_slices

# GPT-2 pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_PRE_TOKENS = 400_000

# Map byte b to U+0100 + b. These characters have no special meaning in SentencePiece.
_SYMBOL_OF_BYTE = {byte: 0x100 + byte for byte in range(256)}
_BYTE_OF_SYMBOL = {symbol: byte for byte, symbol in _SYMBOL_OF_BYTE.items()}

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_KIND = 3
_UNKNOWN_KIND = 2
_MODEL_KIND, _BPE_KIND = 3, 2
_RULE_NAME = 1
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def _bytes_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_SYMBOL_OF_BYTE)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.translate(_BYTE_OF_SYMBOL).encode("latin-1")


def _encode_varint(number: int) -> bytes:
    high_bits, low_bits = divmod(number, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized BPE model with ranks as piece IDs and normalization disabled."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("The ranks must count up from 0 without gaps or repeats.")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("Every single byte must be a token.")
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _bytes_to_piece(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_KIND, _UNKNOWN_KIND)
    )
    disabled_flags = (
        _encode_protobuf_field(flag, 0)
        for flag in (_ADD_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(_encode_protobuf_field(_PIECE, piece) for piece in pieces)
        + _encode_protobuf_field(
            _TRAINER, _encode_protobuf_field(_MODEL_KIND, _BPE_KIND)
        )
        + _encode_protobuf_field(
            _NORMALIZER,
            _encode_protobuf_field(_RULE_NAME, b"identity") + b"".join(disabled_flags),
        )
    )


class Codec:
    """Task-local encoder and decoder for a model from ``build_sentencepiece_model``."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._matches = regex.compile(pattern).findall
        self._splitter = Split(Regex(pattern), "removed", invert=True)
        self._known: dict[str, bytes] = {}
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._piece_ids = {piece: [rank] for rank, piece in enumerate(pieces)}
        self._token_bytes = pa.array(map(_piece_to_bytes, pieces), pa.binary())

    def _pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens using the configured pattern.

        Whether a recently added character counts as a letter depends on the regex engine's Unicode
        version. Text containing one falls back to the slower ``tokenizers`` engine, whose Unicode
        version matches tiktoken's.
        """
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self._matches(text)
        return [match for match, _ in self._splitter.pre_tokenize_str(text)]

    def _merge(self, pre_tokens: list[str]) -> list[bytes]:
        pieces = [_bytes_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        merged_ids = self._processor.encode(pieces, num_threads=1)
        # A pre-token in the vocabulary maps to a single ID, even if no merge sequence produces it.
        ids = list(map(self._piece_ids.get, pieces, merged_ids))
        offsets = np.cumsum([0, *map(len, ids)])
        return serialize_token_slices(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as serialized token IDs, caching merge results per pre-token."""
        split_texts = [self._pre_tokens(text) for text in texts]
        cache = self._known
        if len(cache) > MAX_CACHED_PRE_TOKENS:
            cache.clear()
        if uncached := list(
            set(filterfalse(cache.__contains__, chain.from_iterable(split_texts)))
        ):
            cache.update(zip(uncached, self._merge(uncached), strict=True))
        return [
            b"".join(map(cache.__getitem__, pre_tokens)) for pre_tokens in split_texts
        ]

    def decode(self, encoded: list[bytes]) -> pa.Array:
        """Decode each ID sequence to bytes, or null if it contains an out-of-vocabulary ID."""
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        tokens = self._token_bytes.take(
            pa.array(ids, mask=ids >= len(self._token_bytes))
        )
        offsets = np.cumsum([0, *map(len, encoded)]) // ID_TYPE.itemsize
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")


def encode_documents(
    docs: DataFrame,
    model: bytes,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row of ``docs``, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Each match of ``pattern`` is encoded independently, with no special-token handling. If
    ``round_trip`` is set, a ``decoded`` column contains the token IDs decoded back to bytes.

    Null or empty text produces no tokens, and long text is not truncated. Duplicate rows and null
    document IDs are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def make_encoder() -> SliceFunction:
        codec = Codec(model, pattern)

        def encode_batch(batch: pa.RecordBatch) -> dict:
            encoded = codec.encode(batch["text"].to_pylist())
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": [len(ids) // ID_TYPE.itemsize for ids in encoded],
                "token_ids": encoded,
                **({"decoded": codec.decode(encoded)} if round_trip else {}),
            }

        return encode_batch

    schema = "doc_id long, n_tokens long, token_ids binary"
    if round_trip:
        schema += ", decoded binary"
    return map_slices(select_id_and_text(docs), make_encoder, schema)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null ``token_ids`` decode to empty bytes, and sequences with out-of-vocabulary IDs to null.
    Trailing bytes that do not form a complete ID are ignored. The result is binary because a
    token slice may end in the middle of a multi-byte character.
    """

    def make_decoder() -> SliceFunction:
        codec = Codec(model)

        def decode_batch(batch: pa.RecordBatch) -> dict:
            sequences = batch["token_ids"].to_pylist()
            aligned = [
                ids[: len(ids) - len(ids) % ID_TYPE.itemsize] for ids in sequences
            ]
            return {"doc_id": batch["doc_id"], "decoded": codec.decode(aligned)}

        return decode_batch

    token_ids = coalesce("token_ids", lit(b"")).alias("token_ids")
    input_df = encoded.select(col("doc_id").cast("long").alias("doc_id"), token_ids)
    return map_slices(
        input_df, make_decoder, "doc_id long, decoded binary", sized_by="token_ids"
    )
