"""Tests for the block-based separator scan, checked against a sequential scan of each file."""

import random

import numpy as np
import pytest

from ratewright.llm.token_counts import (
    count_tokens,
    resolve_filesystem,
    list_token_files,
)
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows

SEPARATOR = 0x0100


def random_ids(seed: int) -> list[int]:
    # Adjacent token ids 1 and 0 contain the separator's bytes at an unaligned offset.
    return random.Random(seed).choices([SEPARATOR, 0, 1, 65535], [1, 3, 3, 3], k=400)


FILES = {
    "random": random_ids(1),
    "name with a space": random_ids(2) + [SEPARATOR],
    "one long document": [5] * 300 + [SEPARATOR, 5],
    "only separators": [SEPARATOR] * 16,
    "no separator": [5] * 16,
    "empty": [],
}


def expected_document_spans(ids: list[int]) -> list[tuple]:
    spans, start = [], 0
    for position, token in enumerate(ids):
        if token == SEPARATOR:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u4", 8), (">u2", 10**6)]
)
def test_merges_document_spans_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    for name, ids in FILES.items():
        (tmp_path / f"{name}.bin").write_bytes(
            np.array(ids, id_type).tobytes() + b"\x01"
        )
    counts = count_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR, id_type, block_tokens
    )
    actual = [(resolve_filesystem(file)[1], *span) for file, *span in counts.collect()]
    expected = [
        (str(tmp_path / f"{name}.bin"), *span)
        for name, ids in FILES.items()
        for span in expected_document_spans(ids)
    ]
    assert_same_rows(actual, expected)


def test_ignores_nulls_duplicates_and_extra_columns_in_file_listing(spark, tmp_path):
    path = str(tmp_path / "tokens.bin")
    np.array([7, SEPARATOR], "<u2").tofile(path)
    listing = [(path, 4, "x"), (path, 4, "y"), (None, 4, None), ("absent", None, None)]
    files_df = create_small_table(
        spark, listing, "file string, n_bytes long, block_start string"
    )
    assert_same_rows(count_tokens(files_df, SEPARATOR), [(path, 0, 0, 1, True)])


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR).isEmpty()
