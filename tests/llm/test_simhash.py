"""Tests for SimHash, pigeonring search and connected components, checked against brute force."""

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ratewright.llm import components, pigeonring, queries, simhash
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    make_prose,
)

LONG = make_prose(9, 3000)
ROWS = [
    *EDGE_CASE_ROWS,
    (60, LONG),
    (61, f"{LONG} tail"),
    (62, f"head {LONG.replace('b', 'B')}"),
    (63, make_prose(10, 3000)),
]


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), seed=42) for n in starts
    ]
    values = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (values >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    groups: dict[int, set] = {}
    for src, dst in edges:
        merged = groups.get(src, {src}) | groups.get(dst, {dst})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items() if node != min(group)}


def find_near_duplicate_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_groups() -> list[list[tuple]]:
    """Return each near-duplicate group's rows and fingerprints, with the canonical row first."""
    rows = [(*row, fingerprint(row[1])) for row in ROWS]
    roots = find_component_roots(find_near_duplicate_pairs((row[2] for row in rows), 3))
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups.setdefault(roots.get(row[2], row[2]), []).append(row)
    return list(groups.values())


@pytest.mark.parametrize("distance", range(8))
def test_prefix_filter_keeps_near_pairs_and_prunes_most_distant_pairs(distance):
    rng = np.random.default_rng(distance)
    near_xors = np.bitwise_or.reduce(
        np.int64(1) << rng.integers(0, 64, (5000, distance)), axis=1
    )
    masks = pigeonring.split_segment_masks(-1, distance + 1)
    matched = np.zeros(len(near_xors), bool)
    for start in range(len(masks)):
        chain = np.roll(masks, -start)
        viable = pigeonring.filter_prefix_viable(near_xors, chain, distance)
        matched[viable] |= near_xors[viable] & chain[0] == 0
    assert matched.all()

    far_xors = rng.integers(-(2**63), 2**63, 5000) & ~masks[0]
    assert (
        distance < 2
        or len(pigeonring.filter_prefix_viable(far_xors, masks, distance)) < 5
    )


def test_search_preserves_connectivity_with_skewed_buckets(spark):
    rng = random.Random(4)
    centres = [0, -1, rng.getrandbits(63)]
    bit_flips = (rng.sample(range(63), rng.randint(3, 4)) for _ in range(450))
    fingerprints = [
        centres[n % 3] ^ sum(1 << bit for bit in bits)
        for n, bits in enumerate(bit_flips)
    ]
    fingerprints += [-(2**63), 5 - 2**63, *fingerprints[:50]]
    df = create_small_table(spark, zip(fingerprints), "fingerprint long")
    expected = find_component_roots(find_near_duplicate_pairs(fingerprints, 3))
    assert len(set(expected.values())) > 10
    assert (
        find_component_roots(
            collect_rows(pigeonring.find_near_duplicate_edges(df, 3, bucket_rows=40))
        )
        == expected
    )


def test_connected_components_merges_long_paths_and_hubs_across_partitions(spark):
    nodes = random.Random(5).sample(range(-500, 500), 300)
    edges = [*zip(nodes[:200], nodes[1:200]), *((-999, node) for node in nodes[200:])]
    edges_df = create_small_table(
        spark, [sorted(edge, reverse=True) for edge in edges], components.EDGE_SCHEMA
    )
    result_df = components.connected_components(edges_df, cell_links=100)
    assert_same_rows(result_df, find_component_roots(edges).items())


def test_assigns_fingerprint_and_component_to_every_row(spark, tmp_path):
    make_documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    groups = expected_groups()
    assert [60, 61, 62] in ([row[0] for row in group] for group in groups)
    expected = [
        (doc_id, f"{bits:016x}", group[0][0], len(group))
        for group in groups
        for doc_id, _, bits in group
    ]
    assert_same_rows(queries.simhash_groups(spark, str(tmp_path)), expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = make_documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    null_padding = [None] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        deduplicated_df, [(*group[0][:2], *null_padding) for group in expected_groups()]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).isEmpty()
