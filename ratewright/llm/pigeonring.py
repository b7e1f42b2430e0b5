"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle.

The bits are split into a ring of ``m = d + 1`` segments. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``l`` consecutive segments has at
most ``l * d / m`` differing bits (Qin and Xiao, 2018). The first segment must therefore match
exactly, so it serves as the bucket key. Longer chains prune the candidate pairs in each bucket,
and the remaining pairs are verified against the full Hamming distance.

Oversized buckets are never truncated or dropped. Their members share the key bits, so the
remaining bits form a smaller ring that is searched recursively.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, broadcast, col, lit, pmod, xxhash64

from ratewright.llm.components import EDGE_SCHEMA, compute_star_edges
from ratewright.operators.skew import broadcast_if_few
from ratewright.session import stored
from ratewright.sources.tables import create_small_table

BUCKET_ROWS = 1024
MAX_DISTANCE = 7

_ALL_BITS = -1
_BUCKETS_PER_CELL = 32
_BROADCAST_BUCKETS = 200_000
_BUCKET = ["ring", "start", "key"]


def split_segment_masks(ring: int, num_segments: int) -> np.ndarray:
    """Split the set bits of ``ring`` into ``num_segments`` masks of near-equal size."""
    bit_masks = np.int64(1) << np.arange(64)
    set_bits = bit_masks[bit_masks & ring != 0]
    return np.array(
        [np.bitwise_or.reduce(bits) for bits in np.array_split(set_bits, num_segments)]
    )


def filter_prefix_viable(
    xor_diffs: np.ndarray, chain: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of ``xor_diffs`` within the distance bound for every prefix of ``chain``.

    The first segment is assumed to match. The caller must check the distance over the full ring.
    """
    candidates = np.arange(len(xor_diffs))
    prefix_mask = chain[0]
    for length, segment in enumerate(chain[1:-1], start=2):
        prefix_mask |= segment
        distances = _popcount(xor_diffs[candidates] & prefix_mask)
        candidates = candidates[distances <= length * max_distance // len(chain)]
    return candidates


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprint`` values are deduplicated. No task compares a bucket larger than ``bucket_rows``,
    and each task returns a spanning forest instead of every matching pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits.")
    # A larger bucket has at least as many varying bits as segments, so its ring always shrinks.
    bucket_rows = max(bucket_rows, 2**max_distance)

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        return _build_spanning_forest(cell, max_distance)

    members = fingerprints.select(
        "fingerprint", lit(_ALL_BITS).cast("long").alias("ring")
    )
    ring_counts = {_ALL_BITS: fingerprints.count()}
    edge_dfs = []
    while ring_counts:
        keyed = _explode_segment_keys(
            stored(members.distinct(), "rings"), list(ring_counts), max_distance + 1
        )
        bucket_sizes = keyed.groupBy(*_BUCKET, "rest").count()
        oversized = stored(bucket_sizes.filter(col("count") > bucket_rows), "crowded")
        oversized_keys = broadcast_if_few(oversized.select(_BUCKET), _BROADCAST_BUCKETS)

        num_entries = sum(ring_counts.values()) * (max_distance + 1)
        num_cells = max(1, math.ceil(num_entries / (bucket_rows * _BUCKETS_PER_CELL)))
        small_buckets = keyed.join(oversized_keys, _BUCKET, "left_anti").drop("rest")
        with_cell = small_buckets.withColumn(
            "cell", pmod(xxhash64(*_BUCKET), lit(num_cells))
        )
        edge_dfs.append(
            with_cell.groupBy("cell").applyInArrow(find_cell_edges, EDGE_SCHEMA)
        )

        members = keyed.join(oversized_keys, _BUCKET, "left_semi")
        members = members.select("fingerprint", col("rest").alias("ring"))
        ring_counts = dict(oversized.groupBy("rest").sum("count").collect())
    return reduce(DataFrame.unionByName, edge_dfs)


def _explode_segment_keys(
    members: DataFrame, rings: list[int], num_segments: int
) -> DataFrame:
    """Return one row per member and ring segment. ``rest`` is the ring without that segment.

    Layouts depend only on bit positions, so there are at most ``num_segments ** n`` at depth ``n``.
    """
    layouts = [
        (ring, start, ring & ~segment)
        for ring in rings
        for start, segment in enumerate(
            split_segment_masks(ring, num_segments).tolist()
        )
    ]
    layout_df = create_small_table(
        members.sparkSession, layouts, "ring long, start int, rest long"
    )
    key = col("fingerprint").bitwiseAND(bitwise_not("rest"))
    return members.join(broadcast(layout_df), "ring").withColumn("key", key)


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _build_spanning_forest(cell: pa.Table, max_distance: int) -> pa.Table:
    """Build a spanning forest of the near-duplicate pairs in a cell's buckets."""
    ordered = cell.sort_by([(name, "ascending") for name in _BUCKET])
    rings, starts, keys, values = (
        ordered[name].to_numpy() for name in [*_BUCKET, "fingerprint"]
    )
    boundaries = (
        np.flatnonzero((rings[1:] != rings[:-1]) | (starts[1:] != starts[:-1])) + 1
    )
    pairs = [np.empty((2, 0), np.int64)]
    for first, end in zip([0, *boundaries], [*boundaries, len(keys)]):
        chain = np.roll(
            split_segment_masks(rings[first], max_distance + 1), -starts[first]
        )
        pairs.extend(
            _find_near_pairs(keys[first:end], values[first:end], chain, max_distance)
        )
    return compute_star_edges(*np.concatenate(pairs, axis=1))


def _find_near_pairs(
    keys: np.ndarray, values: np.ndarray, chain: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield same-bucket pairs within ``max_distance``, using one vectorized pass per offset."""
    positions = np.arange(len(keys))
    max_offsets = np.searchsorted(keys, keys, side="right") - positions - 1
    for offset in range(1, max_offsets.max() + 1):
        positions = positions[max_offsets[positions] >= offset]
        xor_diffs = values[positions] ^ values[positions + offset]
        candidates = filter_prefix_viable(xor_diffs, chain, max_distance)
        matches = positions[
            candidates[_popcount(xor_diffs[candidates]) <= max_distance]
        ]
        if len(matches):
            yield np.stack([values[matches], values[matches + offset]])
