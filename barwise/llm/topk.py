"""Exact search for the highest inner products, with a KD-tree in every shard of the vectors."""

from __future__ import annotations

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.shared import written

#: Vectors per shard, queries searched together, and vectors per leaf of a tree.
SHARD, QUERIES, LEAF = 10_000, 20_000, 256


class Tree(NamedTuple):
    """Nodes in the order in which they were split; `low` and `high` bound a node's vectors in each dimension."""

    low: np.ndarray
    high: np.ndarray
    children: list[tuple[int, int] | None]
    rows: list[np.ndarray]


def build_tree(vectors: np.ndarray, leaf: int = LEAF) -> Tree:
    """Split at the median of the widest dimension until nodes are small, with boxes drawn tight."""
    rows, children, boxes = [np.arange(len(vectors))], [], []
    for own in rows:
        low, high = vectors[own].min(axis=0), vectors[own].max(axis=0)
        boxes.append((low, high))
        if len(own) <= leaf or (low == high).all():
            children.append(None)
            continue
        wide = int((high - low).argmax())
        order = np.argpartition(vectors[own, wide], len(own) // 2)
        children.append((len(rows), len(rows) + 1))
        rows += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
    return Tree(*map(np.array, zip(*boxes)), children, rows)


def search(tree: Tree, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> list[np.ndarray]:
    """Rows of the `k` best vectors of each query, ties to smaller ids; `own` are the queries' ids, which don't count.

    Nodes are visited by the highest score that their box allows. A query is done when that is below its
    k-th score so far, or below `floor`, the k-th score known from elsewhere.
    """
    most = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    found = []
    for query, bound, me, least in zip(queries, most, own, floor):
        best, score = np.zeros(0, np.int64), np.zeros(0)
        open_ = [(-bound[0], 0)]
        while open_ and -open_[0][0] >= least:
            node = heapq.heappop(open_)[1]
            if tree.children[node]:
                for child in tree.children[node]:
                    heapq.heappush(open_, (-bound[child], child))
                continue
            rows = tree.rows[node]
            here = vectors[rows] @ query
            near = (here >= least) & (ids[rows] != me)
            if near.any():
                best, score = np.r_[best, rows[near]], np.r_[score, here[near]]
                order = np.lexsort((ids[best], -score))[:k]
                best, score = best[order], score[order]
                if len(best) == k:
                    least = max(least, score[-1])
        found.append(best)
    return found


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The `k` highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Components are first turned into floor(scale * x), so that scores are exact integers; ties go to the
    smaller vec_id. `vectors` has vec_id and embedding. Rows whose id or vector is null, or whose vector holds
    a null or a non-finite component, take no part; vectors are only compared with those as long. Rows that
    repeat an id and vector count once. Fewer than `k` others give fewer rows.

    Vectors lie in shards by a hash of their id, queries in blocks. Each block is first searched in one shard,
    and its k-th scores there are what the other shards have to reach.
    """
    valid = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))")
    rows = valid.select("vec_id", F.expr(f"transform(embedding, x -> double(floor({scale} * double(x))))").alias("vector"), is_query.alias("asks")).distinct()
    number, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + number // SHARD, 1 + asking // QUERIES
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sharded = rows.select("vec_id", "vector", part(shards).alias("shard"), F.size("vector").alias("size"))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("question"), F.pmod(F.xxhash64("vec_id") / shards, F.lit(blocks)).cast("int").alias("block"), F.size("vector").alias("size"))
    first = F.col("block") % shards == F.col("shard")
    targets = sharded.select("*", all_of(blocks).alias("block"))
    asked = queries.withColumn("floor", F.lit(float("-inf")))

    def meet(asked: DataFrame, where: Column) -> DataFrame:
        left = asked.select("*", all_of(shards).alias("shard")).where(where).groupBy("size", "block", "shard")
        return left.cogroup(targets.where(where).groupBy("size", "block", "shard")).applyInPandas(_searcher(k), "query_id bigint, vec_id bigint, score bigint")

    near = written(meet(asked, first), "near")
    kth = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("kth"))
    told = queries.join(kth, "query_id", "left").select(*queries.columns, F.coalesce("kth", F.lit(float("-inf"))).alias("floor"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.union(meet(told, ~first)).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, vectors = stored["vec_id"].to_numpy(), np.stack(stored["vector"].to_numpy())
        queries, own = np.stack(asked["question"].to_numpy()), asked["query_id"].to_numpy()
        found = search(build_tree(vectors), ids, vectors, queries, own, asked["floor"].to_numpy(), k)
        query, rows = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
        score = np.einsum("ij,ij->i", queries[query], vectors[rows])
        return pd.DataFrame({"query_id": own[query], "vec_id": ids[rows], "score": score.astype(np.int64)})

    return run
