"""Connected components of a graph whose nodes are 64-bit integers."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from ratewright.operators.skew import skew_lookup_join
from ratewright.session import stored

EDGE_SCHEMA = "high long, low long"
EDGES_PER_CELL = 200_000


def compute_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.Table:
    """Return one edge from each non-root node to the minimum node in its component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    src, dst = endpoint_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    is_non_root = parents != np.arange(len(nodes))
    return pa.table({"high": nodes[is_non_root], "low": nodes[parents[is_non_root]]})


def connected_components(
    links: DataFrame, cell_links: int = EDGES_PER_CELL
) -> DataFrame:
    """Map each node (``high``) to its component's minimum node (``low``). Roots have no row.

    ``links`` must come from ``compute_star_edges``, so a node appears as ``high`` at most once per
    task. Two steps alternate, as in the small-star/large-star algorithm (Kiveris et al., 2014),
    and converge in a logarithmic number of rounds. First, edges are hashed on ``high`` into buckets
    of about ``cell_links`` edges, and each bucket is contracted to stars. Then path compression
    redirects each edge to the minimum neighbour of its ``low`` endpoint, without shuffling the
    edges of high-degree nodes.
    """
    links = stored(links, "links")
    while edge_count := links.count():
        bucket = pmod(xxhash64("high"), lit(math.ceil(edge_count / cell_links)))
        contracted_df = (
            links.withColumn("cell", bucket)
            .groupBy("cell")
            .applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        links = stored(contracted_df, "stars")
        if _is_star_forest(links):
            break
        links = stored(_compress_paths(links), "links")
    return links


def _contract_edges(links: pa.Table) -> pa.Table:
    return compute_star_edges(links["high"].to_numpy(), links["low"].to_numpy())


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that appears as ``high`` has degree 1."""
    endpoints_df = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees_df.filter("is_high AND links > 1").count() == 0


def _compress_paths(links: DataFrame) -> DataFrame:
    min_neighbours_df = links.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    joined_df = skew_lookup_join(links, min_neighbours_df, "low", "left")
    return joined_df.select("high", coalesce("lower", "low").alias("low")).distinct()
