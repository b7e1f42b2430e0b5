"""Tests that shards are balanced and complete, and that label propagation reduces the edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ratewright.llm import queries, sharding
from ratewright.sources.tables import create_small_table
from tests.compare import FORCE_SHUFFLE_CONF, assert_same_rows, settings
from tests.llm.samples import EDGE_CASE_ROWS, make_documents

EDGE_SCHEMA = "one long, other long"


def assert_balanced_and_contiguous(assignments: list, num_shards: int) -> None:
    slots = {shard: [] for shard in range(num_shards)}
    for row in assignments:
        slots[row.shard].append(row.slot)
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in slots.values()
    )
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_colocates_duplicate_texts_and_assigns_edge_case_rows(spark, tmp_path):
    duplicates = [(100 + n, f"copy {n % 40}") for n in range(160)]
    rows = [
        *EDGE_CASE_ROWS,
        *duplicates,
        *((1000 + n, f"single {n}") for n in range(1000)),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    manifest = queries.shard_manifest(spark, str(tmp_path)).collect()

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "rows", None) for n, text in encoded_rows
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in manifest], expected)
    assert_balanced_and_contiguous(manifest, queries.NUM_SHARDS)
    shards_by_checksum = defaultdict(set)
    for row in (row for row in manifest if 100 <= (row.doc_id or 0) < 1000):
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert [len(shards) for shards in shards_by_checksum.values()] == [1] * 40


def test_oversized_group_fills_shard_to_capacity(spark):
    docs = make_documents(
        spark, [(n, "same" if n % 3 == 0 else str(n)) for n in range(301)]
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        sharded_df = sharding.assign_shards(
            docs, sharding.build_star_edges(docs, "text"), 6, max_rounds=1
        )
        assignments = sharded_df.collect()
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert_balanced_and_contiguous(assignments, 6)
    assert (
        max(Counter(row.shard for row in assignments if row.text == "same").values())
        >= 50
    )


def test_swaps_between_full_shards_recover_communities(spark):
    rng = random.Random(3)
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(400) for _ in range(5)
    ]
    edges_df = create_small_table(spark, [*edges, (1, None), (1, 9999)], EDGE_SCHEMA)
    assignments = sharding.assign_shards(
        spark.range(400).toDF("doc_id"), edges_df, 4, 4
    ).collect()
    assert_balanced_and_contiguous(assignments, 4)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    random_edge_cut = 0.75 * sum(src != dst for src, dst in edges)
    assert (
        sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)
        < random_edge_cut / 2
    )


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    columns = ("string(id) AS text", "id % 2 AS shard", "id div 2 AS slot")
    sharded_df = spark.range(600).selectExpr(*columns)
    with settings(spark, {**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": "6"}):
        sharding.write_shards(sharded_df.repartition(3), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*.parquet"))
        texts = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert len(files) > 1 and texts == [str(n) for n in range(shard, 600, 2)]
    with pytest.raises(AnalysisException):
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    sharding.write_shards(sharded_df.limit(0), str(tmp_path / "none"))
    assert not list((tmp_path / "none").glob("shard=*"))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    docs = make_documents(spark, [])
    edges_df = create_small_table(spark, [], EDGE_SCHEMA)
    assert sharding.assign_shards(docs, edges_df, 3).isEmpty()
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, edges_df, 0)
