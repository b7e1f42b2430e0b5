"""Pack documents into fixed-length training sequences with balanced compute cost.

Attention cost is quadratic in the length of a piece, so two full sequences can differ greatly in
cost, and each training step waits for its most expensive sequence. Pieces are therefore assigned
longest first, each to the lowest-cost sequence with enough remaining capacity.

The corpus is partitioned into bins of bounded size that are tokenized and packed independently.
Text is shuffled once; the token IDs, which are larger, are never shuffled.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from ratewright.llm.batches import (
    TokenizedTexts,
    arrow_schema,
    select_id_and_text,
    iter_slices,
)
from ratewright.llm.tokens import ID_TYPE, serialize_token_slices
from ratewright.operators.skew import find_hot_keys, is_hot_or_null
from ratewright.session import stored

SEQUENCE_TOKENS = 4096
BIN_BYTES = 32 * 1024 * 1024

# A layer with hidden size d uses 24 d^2 FLOPs per token and 2 d n^2 for causal attention over n
# tokens. This is the ratio of the two coefficients for d = 4096.
ATTENTION_WEIGHT = 1 / (12 * 4096)

_MAX_ROWS_PER_ID = 64
_ENCODE_BATCH_SIZE = 256
_DOCUMENTS_PER_RUN = 256
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, token_ids binary"
)


class Placement(NamedTuple):
    """The assignment of a document's token span to an offset in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def piece_cost(length: int, attention_weight: float = ATTENTION_WEIGHT) -> float:
    """Estimate the compute cost of a piece, in units of one token's linear cost."""
    return length + attention_weight * length * length


def place_documents(
    lengths: Sequence[int], capacity: int, attention_weight: float = ATTENTION_WEIGHT
) -> Iterator[Placement]:
    """Pack documents of the given lengths into the minimum number of sequences.

    A piece that fits in no sequence is split: it fills the one with the most free space, and the
    remainder is requeued by length. Ties are broken by lowest document and sequence index.
    """
    num_sequences = -(-sum(lengths) // capacity)
    used = [0] * num_sequences
    costs = [0.0] * num_sequences
    pending = sorted(
        (-length, document, 0) for document, length in enumerate(lengths) if length
    )
    # Piece lengths never increase, so defer a sequence until the pieces are short enough to fit.
    cost_heap = [(0.0, sequence) for sequence in range(num_sequences)]
    deferred = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        remaining = -neg_length
        while deferred and deferred[0][0] + remaining <= capacity:
            _, sequence = heapq.heappop(deferred)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        while cost_heap and used[cost_heap[0][1]] + remaining > capacity:
            _, sequence = heapq.heappop(cost_heap)
            heapq.heappush(deferred, (used[sequence], sequence))

        _, sequence = heapq.heappop(cost_heap or deferred)
        length = min(remaining, capacity - used[sequence])
        yield Placement(document, start, length, sequence, used[sequence])
        used[sequence] += length
        costs[sequence] += piece_cost(length, attention_weight)
        heapq.heappush(cost_heap, (costs[sequence], sequence))
        if length < remaining:
            heapq.heappush(pending, (length - remaining, document, start + length))


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> list[bytes]:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> list[bytes]:
    """Encode the words as a single string for speed, then split the token IDs by word offset."""
    encoding = tokenizer.encode(" ".join(words.to_pylist()), add_special_tokens=False)
    word_starts = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
    bounds = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
    return serialize_token_slices(np.array(encoding.ids), bounds)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _EncodedBin:
    """A bin's documents, dictionary-encoded so each distinct unit (word or text) is tokenized once."""

    def __init__(
        self, batches: Iterator[pa.RecordBatch], tokenizer_json: str, by_word: bool
    ):
        doc_ids, chunks, counts = [], [], [[0]]
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            for texts in (batch["text"][part] for part in iter_slices(batch["text"])):
                if by_word:
                    words = TokenizedTexts(texts)
                    chunks.append(
                        pa.DictionaryArray.from_arrays(words.codes, words.vocabulary)
                    )
                    counts.append(words.counts)
                else:
                    chunks.append(texts.dictionary_encode())
                    counts.append([1] * len(texts))
        self.doc_ids = pa.array(doc_ids, pa.int64())
        self._bounds = np.cumsum(np.concatenate(counts))
        units = pa.chunked_array(chunks).unify_dictionaries()
        self._codes = pa.chunked_array(chunk.indices for chunk in units.chunks)

        tokenizer = _load_tokenizer(tokenizer_json)
        distinct = units.chunk(0).dictionary
        encode = _encode_words if by_word else _encode_texts
        starts = range(0, len(distinct), _ENCODE_BATCH_SIZE)
        encoded = (
            encode(distinct.slice(start, _ENCODE_BATCH_SIZE), tokenizer)
            for start in starts
        )
        self._unit_ids = pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def runs(self) -> Iterator[tuple[int, pa.Array]]:
        """Yield (first document index, token IDs per document) for each batch of documents."""
        for first_doc in range(0, len(self.doc_ids), _DOCUMENTS_PER_RUN):
            bounds = self._bounds[first_doc : first_doc + _DOCUMENTS_PER_RUN + 1]
            ids = self._unit_ids.take(
                self._codes[bounds[0] : bounds[-1]].combine_chunks()
            )
            yield first_doc, pc.binary_join(
                pa.LargeListArray.from_arrays(bounds - bounds[0], ids), b""
            )


def _assign_bins(texts: DataFrame, num_bins: int) -> DataFrame:
    """Assign each row a ``bin`` by hashing its ID, salting null and hot IDs with the row position.

    Salts are materialized before use. Otherwise, a task retried after an executor failure could
    read its rows in a different order, duplicating some across bins and dropping others.
    """
    needs_salt = is_hot_or_null(
        "doc_id", find_hot_keys(texts, "doc_id", _MAX_ROWS_PER_ID)
    )
    hot_rows = texts.filter(needs_salt).withColumn(
        "salt", monotonically_increasing_id()
    )
    salted = texts.filter(~needs_salt).unionByName(
        stored(hot_rows, "salted"), allowMissingColumns=True
    )
    bin_id = pmod(xxhash64("doc_id", "salt"), lit(num_bins)).cast("int")
    return salted.select(*texts.columns, bin_id.alias("bin"))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    attention_weight: float = ATTENTION_WEIGHT,
    by_word: bool = False,
    bin_bytes: int = BIN_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces assigned to sequences.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0), ``cost`` and
    ``token_ids``. Each bin holds about ``bin_bytes`` of text and leaves fewer than ``capacity``
    token slots unused across all its sequences.

    ``by_word`` is much faster and produces the same token IDs if the tokenizer discards whitespace.

    Null or empty text produces only ``eos_id``, and long text spans as many sequences as needed.
    Rows with null or duplicate IDs are also packed, but may be binned by position; otherwise the
    result is independent of partitioning. Other columns are ignored, and empty input produces
    empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    schema = arrow_schema(_PIECE_SCHEMA)
    itemsize = ID_TYPE.itemsize

    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    num_bins = math.ceil(total_bytes / bin_bytes)
    binned = _assign_bins(texts, num_bins)

    def pack(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoded = _EncodedBin(batches, tokenizer_json, by_word)
        pa.default_memory_pool().release_unused()
        byte_lengths = [pc.binary_length(ids).to_numpy() for _, ids in encoded.runs()]
        lengths = np.concatenate(byte_lengths).astype(np.int64) // itemsize + 1
        order = pc.sort_indices(encoded.doc_ids).to_numpy()
        placements = np.array(
            list(place_documents(lengths[order].tolist(), capacity, attention_weight))
        )
        placements[:, 0] = order[placements[:, 0]]
        for first_doc, ids in encoded.runs():
            ids_with_eos = [token_bytes + eos_bytes for token_bytes in ids.to_pylist()]
            in_run = (first_doc <= placements[:, 0]) & (
                placements[:, 0] < first_doc + len(ids)
            )
            document, start, length, sequence, offset = placements[in_run].T
            spans = zip(
                document - first_doc, start * itemsize, (start + length) * itemsize
            )
            columns = {
                "doc_id": encoded.doc_ids.take(document),
                "start": start,
                "length": length,
                "doc_tokens": lengths[document],
                "sequence_id": sequence * num_bins + key[0].as_py(),
                "offset": offset,
                "cost": piece_cost(length, attention_weight),
                "token_ids": [
                    ids_with_eos[index][begin:end] for index, begin, end in spans
                ],
            }
            yield pa.RecordBatch.from_pydict(columns, schema)

    return (
        binned.repartitionById(num_bins, "bin")
        .groupBy("bin")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate pieces into one row per sequence with piece ``lengths``, ``cost`` and ``token_ids``.

    A sequence is padded to ``capacity`` with ``pad_id``, unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "token_ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("used"),
        F.sum("cost").alias("cost"),
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece))
    size = (
        when(bit_count("used") == 1, col("used")).otherwise(capacity) * ID_TYPE.itemsize
    )
    padded = rpad(ids, size.cast("int"), lit(np.array([pad_id], ID_TYPE).tobytes()))
    return grouped.select(
        "sequence_id",
        col("pieces.length").alias("lengths"),
        "cost",
        padded.alias("token_ids"),
    )
