"""Approximate nearest neighbour search by inner product, using multi-probe cross-polytope LSH.

Each vector is hashed to one bucket per table. A query probes its nearest buckets, and their
members are ranked exactly. The required probe count depends on the data, so it is first tuned
against brute-force search on a sample of queries. Each table searched shuffles the vectors once
more, so fewer tables with more probes are used when that reaches the same recall at lower cost.

Duplicate vectors have equal scores, so only the few with the smallest IDs can be returned as
neighbours and need to be compared.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ratewright.llm.cross_polytope import CrossPolytopeHash
from ratewright.operators.skew import broadcast_if_few
from ratewright.session import stored

TABLES = 8
BUCKET_ROWS = 512
BLOCK_ROWS = 2048
TARGET_RECALL = 0.96
TUNING_QUERIES = 200

# A single rotation can give poor recall for a group of queries missing from the tuning sample.
_MIN_TABLES = 2
# Approximate cost of shuffling one vector, measured in within-bucket comparisons.
_SHUFFLE_COST_IN_COMPARISONS = 100
_PROBE_BATCH_SIZE = 8192
_QUERY_BATCH_SIZE = 64
_QUERIES_PER_MERGE = 1024
_COMPONENTS_PER_BLOCK = 1 << 22
_PRODUCT_BATCH_SIZE = 1 << 20
_BROADCAST_KEYS = 200_000
_SCORED_PAIR_SCHEMA = "query_id long, vec_id long, score double"

# Parallel arrays of query IDs, row IDs and scores.
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_log = logging.getLogger(__name__)


def clean_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by ``vec_id``, keeping the ``embedding`` that sorts first.

    A row is invalid if its ID is null, or its vector is null, empty, all zeros or has a null or
    non-finite component. If few IDs are duplicated, only their vectors are shuffled.
    """
    rows = rows.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    duplicate_ids = rows.groupBy("vec_id").count().filter("count > 1").select("vec_id")
    duplicate_ids = broadcast_if_few(stored(duplicate_ids, "repeated"), _BROADCAST_KEYS)
    duplicates = _filter_valid_vectors(rows).join(duplicate_ids, "vec_id", "left_semi")
    deduped = duplicates.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return (
        _filter_valid_vectors(rows)
        .join(duplicate_ids, "vec_id", "left_anti")
        .unionByName(deduped)
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def prune_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest IDs per distinct vector, as no others can reach the top ``k``.

    Ties are broken by smallest ID, and one of those rows may be the query itself. Only IDs and
    128-bit digests are shuffled, and each task emits at most ``k + 1`` of them per vector.
    """
    digest = struct(
        *(xxhash64(lit(salt), "embedding").alias(salt) for salt in ("a", "b"))
    )
    hashed = rows.withColumn("digest", digest)
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = hashed.select(
        "digest", col("vec_id").alias("last_id"), row_number.alias("copy")
    )
    cutoffs = stored(ranked.filter(col("copy") == k + 1).drop("copy"), "copies")
    joined = hashed.join(broadcast_if_few(cutoffs, _BROADCAST_KEYS), "digest", "left")
    return joined.filter("last_id IS NULL OR vec_id <= last_id").select(rows.columns)


def exact_neighbours(
    rows: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours in ``clean_vectors`` output by blocked brute force."""
    single_bucket = array(lit(0).cast("long"))
    bucketed = (df.withColumn("buckets", single_bucket) for df in (rows, queries))
    return _nearest_in_buckets(*bucketed, k, block_rows)


def broadcast_exact_neighbours(
    rows: DataFrame, queries: pa.Table, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute ``exact_neighbours`` by broadcasting a small query set. No vectors are shuffled."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _concat_pairs([])
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows)
                row_ids = block["vec_id"].to_numpy()
                row_matrix = _to_matrix(block["embedding"])
                if dim := min(row_matrix.shape[1], query_matrix.shape[1]):
                    pairs = _search_top_k(
                        query_ids,
                        query_matrix[:, :dim],
                        row_ids,
                        row_matrix[:, :dim],
                        k,
                    )
                    top_k = _top_k_pairs(*_concat_pairs([top_k, pairs]), k)
        yield pa.record_batch(list(top_k), ["query_id", "vec_id", "score"])

    return _rank_neighbours(
        rows.select("vec_id", "embedding").mapInArrow(
            search_partition, _SCORED_PAIR_SCHEMA
        ),
        k,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if there are no true neighbours."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


class NeighbourIndex:
    """An LSH index over ``clean_vectors(rows)``, with about ``bucket_rows`` vectors per bucket.

    Shorter vectors are treated as zero-padded. Other columns are ignored.
    """

    def __init__(
        self,
        rows: DataFrame,
        tables: int = TABLES,
        bucket_rows: int = BUCKET_ROWS,
        block_rows: int = BLOCK_ROWS,
        seed: int = 0,
    ):
        count, dimensions = (
            _filter_valid_vectors(rows)
            .agg(F.count("*"), F.max(size("embedding")))
            .first()
        )
        self.hashing = CrossPolytopeHash.draw(
            dimensions or 1, tables, count / bucket_rows, seed
        )
        self.entries = stored(
            _with_buckets(clean_vectors(rows), self.hashing, 1), "index"
        )
        self._count, self._block_rows = count, block_rows

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        tuning_queries: int = TUNING_QUERIES,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision inner product, with ties broken by smallest ID. The row
        with the query's own ID is excluded. Queries with too few candidates fall back to brute
        force, so they get fewer than ``k`` results only if no more rows exist. Empty input produces
        empty output.
        """
        queries = stored(clean_vectors(queries), "queries")
        rows = prune_duplicate_vectors(self.entries, k)
        probe_counts = self._probes_needed(
            rows, queries, k, target_recall, tuning_queries
        )
        tables, probes = self.cheapest(probe_counts, queries.count())
        _log.info(
            "Searching %d tables with %d probes each, out of %s",
            tables,
            probes,
            probe_counts,
        )
        hashed_queries = stored(
            _with_buckets(queries, self.hashing.first(tables), probes), "probes"
        )
        hashed_rows = rows.withColumn("buckets", F.slice("buckets", 1, tables))
        sizes = self._block_rows, self._cell_buckets(tables)
        results = stored(
            _nearest_in_buckets(hashed_rows, hashed_queries, k, *sizes), "found"
        )

        complete = results.filter(col("rank") == k).select("query_id")
        incomplete = stored(
            queries.join(complete.toDF("vec_id"), "vec_id", "left_anti"), "short"
        )
        if incomplete.isEmpty():
            return results
        fallback_results = exact_neighbours(rows, incomplete, k, self._block_rows)
        return results.join(complete, "query_id", "left_semi").unionByName(
            fallback_results
        )

    def cheapest(
        self, probes_by_tables: Mapping[int, int], queries: int
    ) -> tuple[int, int]:
        """Return the (tables, probes) pair with the lowest estimated cost for this query count."""
        bucket_rows = self._count / self.hashing.buckets_per_table

        def estimate_cost(config: tuple[int, int]) -> float:
            tables, probes = config
            total_probes = queries * probes
            comparisons = total_probes * bucket_rows
            shuffled_rows = total_probes + min(self._count, comparisons)
            return tables * (shuffled_rows + comparisons / _SHUFFLE_COST_IN_COMPARISONS)

        return min(probes_by_tables.items(), key=estimate_cost)

    def _cell_buckets(self, tables: int) -> int:
        """Return the most buckets per cell that fit in a task while leaving a few cells per task."""
        dim = self.hashing.signs.shape[-1]
        partitions = int(
            self.entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        max_buckets = _COMPONENTS_PER_BLOCK // (self._block_rows * dim)
        return max(
            1,
            min(
                max_buckets, tables * self.hashing.buckets_per_table // (2 * partitions)
            ),
        )

    def _probes_needed(
        self,
        rows: DataFrame,
        queries: DataFrame,
        k: int,
        target_recall: float,
        sample_size: int,
    ) -> dict[int, int]:
        """Map each table count to the minimum probes per table for the target recall on a sample.

        Table counts that need far more probes than the full index are omitted.
        """
        sample = queries.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
        exact = broadcast_exact_neighbours(rows, sample, k, self._block_rows)
        true_pairs = self.entries.join(broadcast(exact), "vec_id").select(
            "query_id", "buckets"
        )
        true_buckets = dict(
            true_pairs.groupBy("query_id").agg(collect_list("buckets")).collect()
        )
        cases = [
            (
                np.array([query["embedding"]], float),
                np.array(true_buckets[query["vec_id"]]),
            )
            for query in sample.to_pylist()
            if query["vec_id"] in true_buckets
        ]

        max_tables = len(self.hashing.signs)
        table_counts = range(min(_MIN_TABLES, max_tables), max_tables + 1)
        min_hits, max_probes = (
            min(target_recall, 1.0) * sum(map(len, true_buckets.values())),
            2 * max_tables,
        )
        while cases:
            target_met = (
                sum(self._reached(*case, max_probes) for case in cases) >= min_hits
            )
            if target_met[-1, : max_probes // max_tables].any():
                return {
                    n: int(target_met[n - 1].argmax()) + 1
                    for n in table_counts
                    if target_met[n - 1, -1]
                }
            max_probes *= 4
        return dict.fromkeys(table_counts, 1)

    def _reached(
        self, query: np.ndarray, true_buckets: np.ndarray, max_probes: int
    ) -> np.ndarray:
        """Count the true neighbours found for each table count and 1 to ``max_probes`` probes."""
        is_hit = self.hashing.probes(query, max_probes) == true_buckets[:, :, None]
        in_any_table = np.logical_or.accumulate(is_hit, axis=1)
        return np.logical_or.accumulate(in_any_table, axis=2).sum(axis=0)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _with_buckets(rows: DataFrame, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
    step = max(1, _PROBE_BATCH_SIZE // max(probes, 16))

    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + step] for start in range(0, len(vectors), step)
        )
        bucket_ids = np.concatenate(
            [hasher.probes(_to_matrix(batch), probes) for batch in batches]
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * bucket_ids[0].size
        return pa.ListArray.from_arrays(offsets, bucket_ids.ravel())

    return rows.withColumn("buckets", compute_buckets("embedding"))


def _nearest_in_buckets(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    buckets_per_cell: int = 1,
) -> DataFrame:
    """Return each query's top ``k`` among the rows that share at least one of its ``buckets``.

    A cell is a range of ``buckets_per_cell`` consecutive buckets. A query is sent to a cell once
    and gets ``k`` rows back, regardless of how many buckets it probes there. Both sides of a skewed
    cell are split into blocks, and each pair of blocks is processed as a separate group.
    """

    def assign_blocks(side: str) -> Column:
        """Hash a vector to one block on its own side and replicate it to all blocks on the other."""
        num_blocks = greatest(f"{side}_blocks", lit(1))
        own_block = array(pmod(xxhash64("vec_id", "cell"), num_blocks))
        all_blocks = sequence(lit(0).cast("long"), num_blocks - 1)
        return explode(when(col("side") == side, own_block).otherwise(all_blocks))

    def rank_group(group: pa.Table) -> pa.Table:
        return _rank_block(group, k)

    combined = _explode_to_cells(rows, "row", buckets_per_cell).union(
        _explode_to_cells(queries, "query", buckets_per_cell)
    )
    blocked = _with_block_counts(combined, block_rows * buckets_per_cell)
    blocked = blocked.withColumn("row_block", assign_blocks("row")).withColumn(
        "query_block", assign_blocks("query")
    )
    groups = blocked.drop("row_blocks", "query_blocks").groupBy(
        "cell", "row_block", "query_block"
    )
    return _rank_neighbours(groups.applyInArrow(rank_group, _SCORED_PAIR_SCHEMA), k)


def _rank_neighbours(scored: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` pairs by dense rank, as several tables may emit the same pair."""
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scored.withColumn("rank", dense_rank().over(score_window))
    return (
        ranked.filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _explode_to_cells(
    vectors: DataFrame, side: str, buckets_per_cell: int
) -> DataFrame:
    """Explode each vector to one row per cell, keeping only its ``buckets`` in that cell."""

    def get_cell(bucket: Column) -> Column:
        return call_function("div", bucket, lit(buckets_per_cell))

    cells = array_distinct(transform("buckets", get_cell))
    buckets_in_cell = F.filter(
        "buckets", lambda bucket: get_cell(bucket) == col("cell")
    )
    return vectors.withColumn("cell", explode(cells)).select(
        "cell",
        lit(side).alias("side"),
        buckets_in_cell.alias("buckets"),
        "vec_id",
        "embedding",
    )


def _with_block_counts(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Add the row and query block counts for each vector's cell. Null means a single block.

    If the set of cells with both rows and queries is small enough to broadcast, all other cells are
    pruned before the shuffle, so a small query set shuffles only a fraction of a large index.
    """

    def count_blocks(side: str) -> Column:
        return ceil(count_if(col("side") == side) / block_rows).alias(f"{side}_blocks")

    block_counts = vectors.groupBy("cell").agg(
        count_blocks("row"), count_blocks("query")
    )
    shared_cells = stored(
        block_counts.filter("least(row_blocks, query_blocks) > 0"), "cells"
    )
    if shared_cells.count() <= _BROADCAST_KEYS:
        return vectors.join(broadcast(shared_cells), "cell")
    skewed_cells = shared_cells.filter("greatest(row_blocks, query_blocks) > 1")
    return vectors.join(broadcast_if_few(skewed_cells, _BROADCAST_KEYS), "cell", "left")


def _group_by_bucket(vectors: pa.Table) -> dict[int, np.ndarray]:
    """Map each bucket ID to the row indices of its vectors."""
    lists = vectors["buckets"].combine_chunks()
    buckets = lists.flatten().to_numpy()
    row_idx = pc.list_parent_indices(lists).to_numpy()
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    return dict(zip(bucket_ids.tolist(), np.split(row_idx[order], starts[1:])))


def _rank_block(group: pa.Table, k: int) -> pa.Table:
    rows, queries = (
        group.filter(pc.equal(group["side"], side)) for side in ("row", "query")
    )
    row_ids = rows["vec_id"].to_numpy()
    row_matrix = _to_matrix(rows["embedding"])
    row_buckets = _group_by_bucket(rows)

    def search_buckets(batch: pa.Table) -> Iterator[_ScoredPairs]:
        query_ids = batch["vec_id"].to_numpy()
        query_matrix = _to_matrix(batch["embedding"])
        dim = min(row_matrix.shape[1], query_matrix.shape[1])
        query_buckets = _group_by_bucket(batch)
        for bucket in query_buckets.keys() & row_buckets.keys():
            candidates = (
                row_ids[row_buckets[bucket]],
                row_matrix[row_buckets[bucket], :dim],
            )
            for start in range(0, len(query_buckets[bucket]), _QUERY_BATCH_SIZE):
                indices = query_buckets[bucket][start : start + _QUERY_BATCH_SIZE]
                yield _search_top_k(
                    query_ids[indices], query_matrix[indices, :dim], *candidates, k
                )

    starts = range(0, len(queries), _QUERIES_PER_MERGE)
    batches = (queries.slice(start, _QUERIES_PER_MERGE) for start in starts)
    top_k = _concat_pairs(
        _top_k_pairs(*_concat_pairs(search_buckets(batch)), k) for batch in batches
    )
    return pa.table(list(top_k), ["query_id", "vec_id", "score"])


def _concat_pairs(parts: Iterable[_ScoredPairs]) -> _ScoredPairs:
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return tuple(map(np.concatenate, zip(empty, *parts)))


def _top_k_pairs(
    query_ids: np.ndarray, row_ids: np.ndarray, scores: np.ndarray, k: int
) -> _ScoredPairs:
    """Return the top ``k`` distinct pairs per query, breaking ties by smallest row ID."""
    order = np.lexsort((row_ids, -scores, query_ids))
    curr, prev = order[1:], order[:-1]
    is_duplicate = (query_ids[curr] == query_ids[prev]) & (
        row_ids[curr] == row_ids[prev]
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[top_k], row_ids[top_k], scores[top_k]


def _search_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> _ScoredPairs:
    """Return the IDs and scores of the top ``k`` rows per query.

    Rounding error in a matrix product depends on a pair's position, so the product only selects
    candidates. These are rescored with a fixed summation order so that equal vectors tie exactly.
    """
    is_not_self = query_ids[:, None] != row_ids
    approx_scores = np.where(is_not_self, queries @ rows.T, -np.inf)
    kth = max(len(rows) - k, 0)
    tolerance = 1e-10 * np.abs(queries).sum(axis=1) * np.abs(rows).max()
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero(is_not_self & ~(approx_scores < cutoff[:, None]))

    scores = np.concatenate(
        [np.zeros(0), *_exact_scores(queries, rows, query_idx, row_idx)]
    )
    return _top_k_pairs(query_ids[query_idx], row_ids[row_idx], scores, k)


def _exact_scores(
    queries: np.ndarray, rows: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> Iterator[np.ndarray]:
    step = max(1, _PRODUCT_BATCH_SIZE // rows.shape[1])
    for start in range(0, len(query_idx), step):
        products = (
            queries[query_idx[start : start + step]]
            * rows[row_idx[start : start + step]]
        )
        yield np.cumsum(products, axis=1)[:, -1] + 0.0
