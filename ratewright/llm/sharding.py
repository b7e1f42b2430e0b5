"""Balanced sharding that co-locates linked documents using label propagation.

Linked documents are first assigned round-robin. In each round, every node counts its neighbours
per shard and proposes a move to the shard with the most (Ugander and Backstrom, 2013). Quotas per
shard pair admit the highest-gain moves without exceeding capacity. Unlinked documents do not
affect the edge cut, so they are assigned last to balance the shards exactly.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ratewright.operators.skew import skew_lookup_join
from ratewright.session import stored

MAX_ROUNDS = 8

_UNASSIGNED_SHARD = -1
_MAX_BROADCAST_GROUPS = 100_000


def build_star_edges(docs: DataFrame, key: Column | str) -> DataFrame:
    """Link each document to the smallest ``doc_id`` with the same ``key``, avoiding all-pairs edges.

    Rows with a null key or id produce no edges.
    """
    keyed = docs.select("doc_id", key).toDF("doc_id", "key").dropna()
    groups = keyed.groupBy("key").agg(
        F.min("doc_id").alias("hub"), count("*").alias("size")
    )
    hubs = stored(groups.filter("size > 1").select("key", "hub"), "hubs")
    return (
        skew_lookup_join(keyed, hubs, "key", "inner")
        .filter("doc_id <> hub")
        .select("doc_id", "hub")
    )


def assign_shards(
    docs: DataFrame, edges: DataFrame, num_shards: int, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Add contiguous, zero-based ``shard`` and ``slot`` columns. Shard sizes differ by at most 1 row.

    ``edges`` has two id columns. Direction, duplicates, self-loops and edges to missing documents
    are ignored. A group larger than a shard fills it and overflows into others.

    Every row is assigned exactly once. Rows with a null or duplicate ``doc_id`` are treated as
    unlinked, and slot order among equal ids is unspecified. Existing ``shard`` and ``slot`` columns
    are replaced, and empty input gives empty output. All columns are shuffled, so pass only those
    that are needed.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    nodes = docs.select(
        col("doc_id").cast("long").alias("node"), struct("*").alias("doc")
    )
    base_size, remainder = divmod(nodes.count(), num_shards)
    capacities = [base_size + (shard < remainder) for shard in range(num_shards)]
    assignments = _propagate_labels(
        _build_symmetric_edges(nodes, edges), capacities, max_rounds
    )

    free_slots = _remaining_capacities(assignments, capacities)
    range_ends = list(accumulate(free_slots))
    joined = skew_lookup_join(nodes, assignments, "node", "left").fillna(
        {"shard": _UNASSIGNED_SHARD}
    )
    ranked = _with_group_position(
        joined, ["shard"], [xxhash64("node"), "node"], num_shards + 1
    )

    # Fill each shard's remaining capacity with a consecutive range of the unlinked rows.
    is_unassigned = col("shard") == _UNASSIGNED_SHARD
    position = col("position")
    target_shard = size(F.filter(lit(range_ends), lambda end: end <= position))
    offsets = lit([capacity - end for capacity, end in zip(capacities, range_ends)])
    placement = struct(
        when(is_unassigned, target_shard).otherwise(col("shard")).alias("shard"),
        (position + when(is_unassigned, get(offsets, target_shard)).otherwise(0)).alias(
            "slot"
        ),
    )
    result = ranked.select(col("doc").dropFields("shard", "slot"), placement)
    return result.toDF("doc", "placing").select("doc.*", "placing.*")


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned into ``shard=<n>`` directories.

    A large shard is written by multiple tasks. Reading its files in name order yields rows sorted
    by ``slot``. Empty shards get no directory. Fails if ``output_dir`` already exists.
    """
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(output_dir, partitionBy="shard", compression="zstd")


def _build_symmetric_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each valid edge in both directions, plus a self-loop for every linked node."""
    unique_nodes = stored(
        nodes.groupBy("node").count().filter("count = 1").select("node"), "nodes"
    )
    typed_edges = edges.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    pairs = stored(typed_edges.filter("a <> b"), "links")
    for endpoint in ("a", "b"):
        pairs = skew_lookup_join(
            pairs, unique_nodes.toDF(endpoint), endpoint, "left_semi"
        )
    symmetric_edges = pairs.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )
    return stored(symmetric_edges.distinct(), "edges")


def _propagate_labels(
    edges: DataFrame, capacities: list[int], max_rounds: int
) -> DataFrame:
    """Assign a ``shard`` to every linked ``node``. No shard exceeds its capacity in any round."""
    nodes = edges.filter("node = neighbour").select("node")
    ranked = _with_group_position(nodes, [], [xxhash64("node"), "node"], groups=1)
    initial_shard = (col("position") % len(capacities)).cast("int").alias("shard")
    assignments = stored(ranked.select("node", initial_shard), "shards")

    idle_rounds = 0
    for round_index in range(max_rounds):
        proposals = stored(_propose_moves(edges, assignments, round_index), "wishes")
        if not proposals.count():
            break
        moves = stored(
            _select_moves_within_quota(
                proposals.filter("gain > 0"),
                _remaining_capacities(assignments, capacities),
            ),
            "moves",
        )
        idle_rounds = 0 if moves.count() else idle_rounds + 1
        if idle_rounds == 2:
            break
        if not idle_rounds:
            joined = assignments.join(moves, "node", "left")
            assignments = stored(
                joined.selectExpr("node", "coalesce(target, shard) AS shard"), "shards"
            )
    return assignments


def _remaining_capacities(assignments: DataFrame, capacities: list[int]) -> list[int]:
    shard_sizes = dict(assignments.groupBy("shard").count().collect())
    return [
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, round_index: int
) -> DataFrame:
    """Return this round's ``target`` and ``gain`` for nodes with more neighbours in another shard.

    Nodes move only towards neighbours with smaller ids in even rounds and larger ids in odd rounds.
    This prevents two neighbours from swapping shards indefinitely.
    """
    node = col("node")
    neighbour = col("neighbour")
    neighbour_shards = skew_lookup_join(
        edges, assignments.toDF("neighbour", "shard"), "neighbour", "inner"
    )
    neighbour_counts = neighbour_shards.groupBy("node", "shard").agg(
        count_if(neighbour != node).alias("links"),
        F.max(neighbour == node).alias("is_home"),
        F.max(neighbour > node if round_index % 2 else neighbour < node).alias(
            "may_follow"
        ),
    )
    candidate = struct(
        "links", xxhash64("shard", lit(round_index)).alias("luck"), "shard"
    )
    candidates = neighbour_counts.groupBy("node").agg(
        F.max(when(col("is_home"), candidate)).alias("home"),
        F.max(when(col("may_follow"), candidate)).alias("best"),
        F.max("links").alias("most"),
    )
    return candidates.filter("most > home.links").selectExpr(
        "node",
        "home.shard AS source",
        "best.shard AS target",
        "best.links - home.links AS gain",
    )


def _select_moves_within_quota(
    proposals: DataFrame, free_slots: list[int]
) -> DataFrame:
    """Select the highest-gain moves for each (source, target) shard pair, up to its quota.

    The quota is the number of moves matched by a reverse move, plus the pair's share of the
    target's remaining capacity.
    """
    pair_cols = ["source", "target"]
    num_pairs = len(free_slots) ** 2
    demand = proposals.groupBy(pair_cols).count()
    bidirectional = demand.selectExpr(
        "stack(2, source, target, count, 0L, target, source, 0L, count)"
    )
    bidirectional = bidirectional.toDF(*pair_cols, "out", "back")
    swaps = least(F.sum("out"), F.sum("back"))
    flows = bidirectional.groupBy(pair_cols).agg(
        swaps.alias("swaps"), (F.sum("out") - swaps).alias("rest")
    )
    reserved = F.sum("rest").over(Window.partitionBy("target").orderBy("source")) - col(
        "rest"
    )
    available = greatest(get(lit(free_slots), "target") - reserved, lit(0))
    quotas = flows.select(
        *pair_cols, (col("swaps") + least("rest", available)).alias("quota")
    )

    ranked = _with_group_position(
        proposals, pair_cols, [desc("gain"), xxhash64("node"), "node"], num_pairs
    )
    accepted = ranked.join(_broadcast_if_small(quotas, num_pairs), pair_cols).filter(
        "position < quota"
    )
    return accepted.select("node", "target")


def _broadcast_if_small(df: DataFrame, groups: int) -> DataFrame:
    return broadcast(df) if groups <= _MAX_BROADCAST_GROUPS else df


def _with_group_position(
    df: DataFrame, group_cols: list[str], order_by: Sequence[Column | str], groups: int
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group. ``groups`` is the maximum group count.

    A group may span multiple range partitions. Rows are numbered within each partition, then offset
    by the preceding row counts. The offset table has at most one row per partition plus one per group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    id_cols = {"block": spark_partition_id(), "mark": monotonically_increasing_id()}
    indexed = stored(partitioned.withColumns(id_cols), "ranked")
    partition_stats = indexed.groupBy(*group_cols, "block").agg(
        count("*").alias("rows"), F.min("mark").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("block")
    ) - col("rows")
    offsets = partition_stats.select(
        *group_cols, "block", (preceding_rows - col("first")).alias("shift")
    )
    joined = indexed.join(_broadcast_if_small(offsets, groups), [*group_cols, "block"])
    return joined.select(*df.columns, (col("mark") + col("shift")).alias("position"))
