"""End-to-end tests for each CLI command."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratewright.llm import cli, queries
from ratewright.llm.tokens import ID_TYPE, tokenizer_file_path
from tests.llm.samples import make_labelled_corpus, make_prose

TEXTS = [make_prose(0), make_prose(1), make_prose(0), "Released under the MIT License."]


@pytest.fixture
def table(tmp_path) -> Callable[..., str]:
    def write_table(name: str, **columns: list) -> str:
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def docs(table) -> str:
    return table("docs", doc_id=list(range(len(TEXTS))), text=TEXTS)


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., dict]:
    def run_command(command: str, *args: str) -> dict:
        cli.main([command, *args, str(tmp_path / command)], spark)
        result = pq.read_table(tmp_path / command)
        return result.sort_by(result.column_names[0]).to_pydict()

    return run_command


def test_extract_text_converts_pages_to_documents(run, table):
    html = "<nav><a href='/'>Home</a></nav><p>Fish &amp; chips are served all day.</p>"
    result = run(
        "extract-text", table("pages", page_id=[7], url=["/menu"], html=[html])
    )
    assert (result["doc_id"], result["text"]) == (
        [7],
        ["Fish & chips are served all day."],
    )


def test_trained_filters_drop_toxic_and_low_quality_documents(run, corpus):
    paths = f"{corpus}/documents.parquet", f"{corpus}/labels.parquet"
    rows = make_labelled_corpus()
    assert run("drop-toxic", *paths)["doc_id"] == [
        n for n, _, _, toxic in rows if not toxic
    ]
    assert run("drop-low-quality", *paths)["doc_id"] == [
        n for n, _, quality, _ in rows if quality
    ]


def test_drop_near_duplicates_removes_exact_duplicates(run, docs):
    assert run("drop-near-duplicates", "--max-distance", "0", docs)["doc_id"] == [
        0,
        1,
        3,
    ]


def test_scan_licenses_reports_labels_and_does_not_overwrite_output(run, docs):
    assert run("scan-licenses", docs)["labels"] == ["", "", "", "mit"]
    with pytest.raises(SystemExit):
        run("scan-licenses", docs)


def test_find_neighbours_returns_top_match(run, table):
    vectors_path = table("rows", vec_id=[1, 2], embedding=[[1.0, 0.0], [0.0, 1.0]])
    queries_path = table("asked", vec_id=[9], embedding=[[0.5, 2.0]])
    expected = {"query_id": [9], "rank": [1], "vec_id": [2], "score": [2.0]}
    assert run("find-neighbours", vectors_path, queries_path, "1") == expected


def test_decode_and_count_tokens_are_consistent_with_encode(run, docs, tmp_path):
    ranks = tokenizer_file_path(queries.BYTE_RANKS_FILE)
    encoded = run("encode", docs, ranks)
    assert run("decode", str(tmp_path / "encode"), ranks)["decoded"] == [
        *map(str.encode, TEXTS)
    ]

    eos = np.array([50256], ID_TYPE).tobytes()
    (tmp_path / "flat").mkdir()
    (tmp_path / "flat" / "tokens.bin").write_bytes(eos.join(encoded["token_ids"]) + eos)
    counts = run("count-tokens", "--id-type", "<u4", str(tmp_path / "flat"), "50256")
    assert sorted(zip(counts["doc_index"], counts["n_tokens"])) == [
        *enumerate(encoded["n_tokens"])
    ]


def test_shard_preserves_all_documents_and_colocates_duplicates(run, docs):
    result = run("shard", docs, "2")
    assert result["text"] == TEXTS and sorted(result["shard"]) == [0, 0, 1, 1]
    assert result["shard"][0] == result["shard"][2]


def test_pack_includes_all_documents(run, docs):
    tokenizer = tokenizer_file_path(queries.TRAINING_TOKENIZER_FILE)
    result = run("pack", "--capacity", "128", docs, tokenizer, "49407")
    sequences = [np.frombuffer(ids, ID_TYPE) for ids in result["token_ids"]]
    assert max(map(len, sequences)) == 128
    assert (np.concatenate(sequences) == 49407).sum() == len(TEXTS)
