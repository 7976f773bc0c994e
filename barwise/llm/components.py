"""Connected components of large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.shared import written


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the links (a, b) with at most one per node, each to a common root."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def components(links: DataFrame) -> DataFrame:
    """The component of every node in `links` (columns a, b): node, root. Nodes without links are left out.

    In each round every node joins the neighbour, or stays itself, that comes first in an order drawn anew
    from a hash, and the links shrink to those between the joined nodes. The random order keeps long chains
    short. No node's links are gathered in one place: they are reduced by aggregates and joins.
    """
    rounds: list[DataFrame] = []
    links = written(links.where("a <> b").distinct(), "links")
    while links.take(1):
        order = lambda node: F.struct(F.xxhash64(node, F.lit(len(rounds))), F.col(node).alias("to"))
        ends = links.select(F.col("a").alias("node"), F.least(order("a"), order("b")).alias("first"))
        other = links.select(F.col("b").alias("node"), F.least(order("a"), order("b")).alias("first"))
        joined = written(ends.union(other).groupBy("node").agg(F.min("first")["to"].alias("root")), "joined")
        rounds.append(joined)
        a, b = (joined.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab")
        moved = links.join(a, "a").join(b, "b").where("a_root <> b_root")
        links = written(moved.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for later in rounds[1:]:
        step = later.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found
