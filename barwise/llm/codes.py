"""Vector codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained by Lloyd's rounds with a tree over the vectors' parts and one over the entries. All
components are integers, so sums, distances and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.matrices import COMPLETE, matrix_sums, rows_by_length
from barwise.llm.shared import written

#: Vectors whose parts share trees, and parts per leaf.
BLOCK, LEAF = 4096, 32
#: Components must stay below this, so that no distance outgrows 64 bits.
LARGEST = 1 << 26


class Trees(NamedTuple):
    """One tree per part position; the roots come first, and a node's two children lie side by side."""

    #: Point numbers; each node owns those from `start` to `stop`.
    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    #: The first child, or 0 for a leaf.
    child: np.ndarray
    #: Bounds and sum of the node's points in each dimension.
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def grow(points: np.ndarray, trees: int, leaf: int) -> Trees:
    """Trees over equal shares of `points`, split at the median of the widest dimension."""
    share = len(points) // trees
    order, spans, child, boxes = np.arange(len(points)), [(i * share, (i + 1) * share) for i in range(trees)], [], []
    for start, stop in spans:
        own = points[order[start:stop]]
        low, high = own.min(axis=0), own.max(axis=0)
        boxes.append((low, high, own.sum(axis=0)))
        if stop - start <= leaf:
            child.append(0)
            continue
        half = (stop - start) // 2
        order[start:stop] = order[start:stop][np.argpartition(own[:, (high - low).argmax()], half)]
        child.append(len(spans))
        spans += [(start, start + half), (start + half, stop)]
    return Trees(order, *np.array(spans).T, np.array(child), *(np.array(x) for x in zip(*boxes)))


def _children(tree: Trees, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both children of each node; a leaf stands for itself, and has no second."""
    inner = tree.child[node] > 0
    return np.where(inner, tree.child[node], node), np.where(inner, tree.child[node] + 1, -1)


def nearest(parts: Trees, points: np.ndarray, books: Trees, entries: np.ndarray, trees: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry, ties to the lower number, of every part: nodes and their entries, then single points and theirs.

    Pairs of nodes are followed from the roots down. A pair ends where its entries lie farther from the
    node's parts than another pair's entries at worst. A node left with one entry takes it whole. In leaves
    that keep several entries, distances are worked out for each part.
    """
    node = book = np.arange(trees)
    sure: list[tuple[np.ndarray, np.ndarray]] = []
    open_: list[tuple[np.ndarray, np.ndarray]] = []
    while len(node):
        gap = np.maximum(0, np.maximum(books.low[book] - parts.high[node], parts.low[node] - books.high[book]))
        reach = np.maximum(parts.high[node] - books.low[book], books.high[book] - parts.low[node])
        bound = np.full(len(parts.start), np.iinfo(np.int64).max)
        np.minimum.at(bound, node, np.einsum("ij,ij->i", reach, reach))
        keep = np.einsum("ij,ij->i", gap, gap) <= bound[node]
        node, book = node[keep], book[keep]
        single = books.child[book] == 0
        rivals = np.bincount(node, minlength=len(bound))
        several = np.bincount(node, ~single, minlength=len(bound))
        whole = single & (rivals[node] == 1)
        sure.append((node[whole], book[whole]))
        leaf = (parts.child[node] == 0) & (several[node] == 0) & ~whole
        open_.append((node[leaf], book[leaf]))
        rest = ~whole & ~leaf
        a, b = _children(parts, node[rest]), _children(books, book[rest])
        node, book = (np.stack(x, 1).ravel() for x in ((a[0], a[0], a[1], a[1]), (b[0], b[1], b[0], b[1])))
        both = (node >= 0) & (book >= 0)
        node, book = node[both], book[both]

    entry = lambda found: books.order[books.start[found]]
    whole, wide = (np.concatenate(x) for x in zip(*sure))
    node, book = (np.concatenate(x) for x in zip(*open_))
    point, size = members(parts, node)
    rival = np.repeat(entry(book), size)
    apart = points[point] - entries[rival]
    apart = np.einsum("ij,ij->i", apart, apart)
    least, first = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(entries))
    np.minimum.at(least, point, apart)
    ties = apart == least[point]
    np.minimum.at(first, point[ties], rival[ties])
    own = np.flatnonzero(first < len(entries))
    return whole, entry(wide), own, first[own]


def members(parts: Trees, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points of each node, one node after another, and how many each has."""
    size = parts.stop[node] - parts.start[node]
    return parts.order[np.arange(size.sum()) + np.repeat(parts.start[node] - np.cumsum(size) + size, size)], size


def _blocks(vectors: DataFrame, parts: int, scale: int, width: int) -> DataFrame:
    """Blocks of vectors in integers, with the trees over their parts; ids and labels beside them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                lengths = dict(rows_by_length(rows["embedding"]))
                if set(lengths) != {width}:
                    raise ValueError(f"vectors have different lengths: {sorted({width, *lengths})}")
                values = np.floor(scale * lengths[width])
                if np.abs(values).max() >= LARGEST:
                    raise ValueError(f"a component is too large: at most {LARGEST // scale} can be coded")
                points = values.astype(np.int32).reshape(len(values), parts, -1).transpose(1, 0, 2).reshape(len(values) * parts, -1)
                trees = grow(points.astype(np.int64), parts, LEAF)
                nodes = np.c_[trees.start, trees.stop, trees.child, trees.low, trees.high, trees.total]
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([rows["vec_id"].to_pylist()], pa.list_(rows["vec_id"].type)), "labels": pa.array([rows["label"].to_pylist()], pa.list_(rows["label"].type)),
                    "points": [points.tobytes()], "order": [trees.order.astype(np.int32).tobytes()], "nodes": [nodes.tobytes()],
                })

    kinds = [vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    return vectors.mapInArrow(run, "ids array<{}>, labels array<{}>, points binary, order binary, nodes binary".format(*kinds))


def _read(batch: pa.RecordBatch, wide: int) -> Iterator[tuple[np.ndarray, Trees]]:
    """Points and trees of each block in a batch."""
    for points, order, nodes in zip(*(batch[c] for c in ("points", "order", "nodes"))):
        table = np.frombuffer(nodes.as_buffer(), np.int64).reshape(-1, 3 + 3 * wide)
        trees = Trees(np.frombuffer(order.as_buffer(), np.int32), *table[:, :3].T, *(table[:, 3 + i * wide : 3 + (i + 1) * wide] for i in range(3)))
        yield np.frombuffer(points.as_buffer(), np.int32).reshape(-1, wide).astype(np.int64), trees


def _train(blocks: DataFrame, entries: np.ndarray, parts: int) -> np.ndarray:
    """One of Lloyd's rounds: every entry becomes the mean of its parts, rounded down; one without parts stays."""
    books = grow(entries, parts, 1)

    def sums(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        total = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        for points, trees in _read(batch, entries.shape[1]):
            node, of_node, point, of_point = nearest(trees, points, books, entries, parts)
            own = np.r_[np.c_[trees.stop - trees.start, trees.total][node], np.c_[np.ones(len(point), np.int64), points[point]]]
            at = np.r_[of_node, of_point]
            # A block's sums are small enough to be exact in doubles.
            total += np.stack([np.bincount(at, column, len(entries)) for column in own.T], 1).astype(np.int64)
        return {0: total.ravel()}

    total = matrix_sums(blocks.select("points", "order", "nodes"), sums, np.int64)[0].reshape(len(entries), -1)
    return np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), entries)


def encode_vectors(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Compress each vector to one byte per part: vec_id, label, code, error; and the codebooks.

    `vectors` has vec_id, label and embedding; other columns are ignored. Components become
    floor(scale * x), and vectors are cut into equal `parts`. Each part position has its own codebook of
    at most 256 entries, which starts as that part of the vectors with the `size` smallest ids and is
    trained for `rounds`. `code` has two hex digits per part, `error` is the squared distance between a
    vector and its entries. The codebooks are an array of parts by entries by components.

    Vectors that are null or empty, or hold a null or non-finite component, are left out. Repeated rows stay
    and count each time; fewer vectors than `size` give fewer entries; an empty table gives no rows. Vectors
    of different length, or of one that can't be cut into `parts`, are an error.
    """
    rows = vectors.where(COMPLETE).select("vec_id", "label", "embedding")
    first = [r[0] for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(size).select("embedding").collect()]
    kinds = "vec_id {}, label {}, code string, error bigint".format(*(rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")))
    if not first:
        return vectors.sparkSession.createDataFrame([], kinds), np.zeros((parts, 0, 0), np.int64)
    width = len(first[0])
    if width % parts or any(len(v) != width for v in first):
        raise ValueError(f"vectors must have one length that {parts} parts share: {sorted({len(v) for v in first})}")
    blocks = written(_blocks(rows, parts, scale, width), "blocks")
    entries = np.floor(scale * np.array(first, np.float64)).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).reshape(len(first) * parts, -1)
    for _ in range(rounds):
        last, entries = entries, _train(blocks, entries, parts)
        if (last == entries).all():
            break
    books = grow(entries, parts, 1)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (points, trees) in enumerate(_read(batch, entries.shape[1])):
                node, of_node, point, of_point = nearest(trees, points, books, entries, parts)
                own, count = members(trees, node)
                found = np.empty(len(points), np.int64)
                found[own], found[point] = np.repeat(of_node, count), of_point
                error = ((points - entries[found]) ** 2).sum(axis=1).reshape(parts, -1).sum(axis=0)
                code = (found % (len(entries) // parts)).astype(np.uint8).reshape(parts, -1).T
                yield pa.RecordBatch.from_arrays([batch["ids"][row].values, batch["labels"][row].values, pa.array([c.tobytes().hex() for c in code]), pa.array(error)], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(codes, kinds), entries.reshape(parts, -1, entries.shape[1])


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between, to compare codebooks."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
