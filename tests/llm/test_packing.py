"""Tests that greedy packing matches a reference implementation and packs each token exactly once."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from ratewright.llm import packing, queries
from ratewright.llm.tokens import ID_TYPE, tokenizer_file_path
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    make_labelled_corpus,
    make_prose,
)

PATH = tokenizer_file_path(queries.TRAINING_TOKENIZER_FILE)
END = queries.EOD_TOKEN_ID
# Unlike rand(), this returns different values each time the same plan is executed.
NONDETERMINISTIC_EXPR = "reflect('java.lang.Math', 'random')"


def expected_placements(
    lengths: list[int], capacity: int, weight: float
) -> list[tuple]:
    num_sequences = -(-sum(lengths) // capacity)
    used = [0] * num_sequences
    costs = [0.0] * num_sequences
    placements = []
    pending = [(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda piece: (-piece[0], piece[1]))
        remaining, doc_index, start = pending.pop(0)
        candidates = [
            n for n in range(num_sequences) if used[n] + remaining <= capacity
        ]
        target = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else used.index(min(used))
        )
        length = min(remaining, capacity - used[target])
        placements.append((doc_index, start, length, target, used[target]))
        used[target] += length
        costs[target] += length + weight * length**2
        pending += [(remaining - length, doc_index, start + length)] * (
            length < remaining
        )
    return placements


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    assert list(packing.place_documents(lengths, 32, 0.25)) == expected_placements(
        lengths, 32, 0.25
    )


def test_balances_costs_better_than_length_sorted_packing():
    lengths = np.random.default_rng(1).integers(20, 900, 2000)
    costs = defaultdict(float)
    for piece in packing.place_documents(lengths.tolist(), 4096):
        costs[piece.sequence] += packing.piece_cost(piece.length)
    sorted_lengths = np.sort(lengths)
    baseline_costs = np.bincount(
        np.cumsum(sorted_lengths) // 4096, packing.ATTENTION_WEIGHT * sorted_lengths**2
    )
    assert np.std(list(costs.values())) < baseline_costs.std()


def assert_packed(
    pieces: list, rows: list, capacity: int, tokenizer_path: str = PATH
) -> None:
    """Assert that each input token is in exactly one piece and sequences have no gaps or overflow."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.token_ids, ID_TYPE).tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected and max(sequence_lengths.values(), default=0) <= capacity


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "blank", "none"]
)
def test_packs_edge_case_rows_without_losing_tokens(spark, rows):
    docs = make_documents(spark, rows)
    pieces = packing.pack_documents(docs, PATH, END, by_word=True, bin_bytes=200_000)
    assert_packed(pieces.collect(), rows, packing.SEQUENCE_TOKENS)


def test_whitespace_preserving_tokenizer_receives_unsplit_text(spark):
    path = tokenizer_file_path("byte_bpe_50k.json")
    rows = EDGE_CASE_ROWS[:9]
    pieces = packing.pack_documents(make_documents(spark, rows), path, END, capacity=64)
    assert_packed(pieces.collect(), rows, 64, path)


def test_packing_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [(n, make_prose(n % 9, 30)) for n in range(60)])
    assert_same_rows(
        *(
            packing.pack_documents(df, PATH, END, 256, by_word=True, bin_bytes=8_000)
            for df in (docs, docs.repartition(3, "text"))
        )
    )


def test_duplicate_rows_are_distributed_across_bins(spark):
    docs = make_documents(spark, [(7, "x" * 36)] * 300)
    pieces = packing.pack_documents(
        docs, PATH, END, by_word=True, bin_bytes=10_000
    ).collect()
    bin_counts = Counter(piece.sequence_id % 3 for piece in pieces)
    assert len(pieces) == 300 and max(bin_counts.values()) < 150


def test_bin_assignment_for_null_ids_is_independent_of_row_order(spark):
    rows = [(None, make_prose(n, 10 + n)) for n in range(40)]
    random_order_df = make_documents(spark, rows).sortWithinPartitions(
        expr(NONDETERMINISTIC_EXPR)
    )
    pieces = packing.pack_documents(
        random_order_df, PATH, END, 256, by_word=True, bin_bytes=3_000
    )
    first_run, second_run = (pieces.select("*").collect() for _ in range(2))
    assert_packed(first_run, rows, 256)
    assert sorted(first_run, key=str) == sorted(second_run, key=str)


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b", 13)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    pieces = packing.pack_documents(
        make_documents(spark, [(1, text)]), PATH, END, 16, by_word=True
    )
    [sequence] = packing.assemble_sequences(pieces, pad_id=9, capacity=16).collect()
    ids = [*Tokenizer.from_file(PATH).encode(text).ids, END]
    assert np.frombuffer(sequence.token_ids, ID_TYPE).tolist() == ids + [9] * padding
    assert sequence.lengths == [len(ids)]


def test_training_sequences_have_minimal_padding_and_valid_checksums(spark):
    rows = [row[:2] for row in make_labelled_corpus(300)]
    pieces = queries.pack_for_training(make_documents(spark, rows)).collect()
    assert_packed(pieces, rows, packing.SEQUENCE_TOKENS)
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)
    total_capacity = packing.SEQUENCE_TOKENS * len(
        {piece.sequence_id for piece in pieces}
    )
    assert (
        total_capacity - sum(piece.length for piece in pieces) < packing.SEQUENCE_TOKENS
    )
