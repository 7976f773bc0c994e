"""Near-duplicate embeddings by an epsilon grid order join."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.components import components, forest
from barwise.llm.matrices import matrix_sums, rows_by_length
from barwise.llm.shared import written

#: Leading principal directions whose grid cells order the vectors and whose bounds tell blocks apart.
AXES = 4
#: Vectors per interval of the sequence, and intervals joined into one at each level above.
BLOCK, FANOUT = 1024, 16
#: Neighbouring intervals on each side of the pairs that one group compares.
TILE = 8
#: Places that the members of a component are dealt over.
PLACES = 32


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors (column `vector`), the directions of most spread, as columns."""

    def products(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        found = {}
        for size, own in rows_by_length(batch["vector"]):
            rows = np.c_[np.ones(len(own)), own / np.linalg.norm(own, axis=1)[:, None]]
            found[size] = (rows.T @ rows).ravel()
        return found

    out = {}
    for size, total in matrix_sums(vectors.select("vector"), products).items():
        total = total.reshape(size + 1, size + 1) / total[0]
        spread = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
        out[size] = np.linalg.eigh(spread)[1][:, ::-1][:, :AXES]
    return out


def _blocks(vectors: DataFrame, reach: float) -> DataFrame:
    """Sort distinct vectors by label and grid cell, and cut the sequence into blocks with bounds on each axis."""
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(vectors))
    names, columns = [f"x{i}" for i in range(AXES)], vectors.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, at = batch["size"].to_numpy(), np.zeros((batch.num_rows, AXES))
            for i, (n, vector) in enumerate(zip(size.tolist(), batch["vector"].to_numpy(zero_copy_only=False))):
                near = vector / np.linalg.norm(vector) @ axes.value[n]
                at[i, : len(near)] = near
            yield pa.RecordBatch.from_pydict({**{c: batch[c] for c in columns}, **dict(zip(names, at.T))})

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    placed = vectors.mapInArrow(place, f"{kinds}, {', '.join(f'{n} double' for n in names)}")
    order = ["label", "size", *(F.floor(F.col(n) / reach) for n in names), "key"]
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            label, size = batch["label"].to_numpy(), batch["size"].to_numpy()
            edge = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (size[1:] != size[:-1]), True])
            for start, stop in itertools.pairwise(edge.tolist()):
                for i in range(start, stop, BLOCK):
                    part = batch.slice(i, min(BLOCK, stop - i))
                    bounds = {f"{n}_{side}": [f(part[n].to_numpy())] for n in names for side, f in (("low", np.min), ("high", np.max))}
                    data = np.concatenate(part["vector"].to_numpy(zero_copy_only=False)).tobytes()
                    yield pa.RecordBatch.from_pydict({
                        "block": [next(number)], "label": part["label"][:1], "size": part["size"][:1], **bounds,
                        "keys": pa.array([part["key"].to_pylist()]), "copies": pa.array([part["copies"].to_pylist()]), "data": [data],
                    })

    bounds = ", ".join(f"{n}_low double, {n}_high double" for n in names)
    label = vectors.schema["label"].dataType.simpleString()
    return ranged.mapInArrow(cut, f"block bigint, label {label}, size int, {bounds}, keys array<string>, copies array<bigint>, data binary")


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks of one label whose bounds lie within `reach`: tile, left, right.

    Starts with the whole sequence of each label against itself, and splits both intervals level by level.
    Pairs of intervals that lie too far apart end there. The pairs of a tile are of at most `TILE`
    blocks on each side.
    """
    kind = ["label", "size"]
    own = Window.partitionBy(*kind).orderBy("block")
    leaves = written(blocks.drop("keys", "copies", "data").withColumn("at", F.row_number().over(own).cast("long") - 1), "bounds")
    most = leaves.agg(F.max("at")).first()[0] or 0
    levels = next(n for n in itertools.count() if FANOUT**n > most)
    pairs = leaves.select(*kind, F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    axes = [f"x{i}" for i in range(AXES)]
    for level in reversed(range(levels)):
        step = F.floor(F.col("at") / FANOUT**level).alias("node")
        bounds = [f(f"{x}_{side}").alias(f"{x}_{side}") for x in axes for side, f in (("low", F.min), ("high", F.max))]
        nodes = leaves.groupBy(*kind, step).agg(*bounds).withColumn("parent", F.floor(F.col("node") / FANOUT))
        side = lambda name: nodes.select(*kind, F.col("parent").alias(name), F.col("node").alias(f"{name}_node"), *(F.col(c).alias(f"{name}_{c}") for c in nodes.columns if c[0] == "x"))
        gap = lambda x: F.greatest(F.lit(0.0), F.col(f"a_{x}_low") - F.col(f"b_{x}_high"), F.col(f"b_{x}_low") - F.col(f"a_{x}_high"))
        apart = sum((gap(x) * gap(x) for x in axes), F.lit(0.0))
        both = pairs.join(side("a"), [*kind, "a"]).join(side("b"), [*kind, "b"]).where((F.col("a_node") <= F.col("b_node")) & (apart <= reach**2))
        pairs = both.select(*kind, F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    name = lambda end, block: leaves.select(*kind, F.col("at").alias(end), F.col("block").alias(block))
    tile = F.struct(*kind, *(F.floor(F.col(end) / TILE).alias(end) for end in "ab")).alias("tile")
    return pairs.join(name("a", "left"), [*kind, "a"]).join(name("b", "right"), [*kind, "b"]).select(tile, "left", "right")


def _compare(threshold: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function that counts the links of each vector within some pairs of blocks, and keeps a forest of them."""

    schema = pa.schema({"a": pa.string(), "b": pa.string(), "links": pa.int64()})

    def run(pairs: pa.Table, blocks: pa.Table) -> pa.Table:
        held = {}
        for block, size, keys, copies, data in zip(*(blocks[c] for c in ("block", "size", "keys", "copies", "data"))):
            vectors = np.frombuffer(data.as_buffer(), np.float64).reshape(-1, size.as_py())
            held[block.as_py()] = keys.values.to_numpy(zero_copy_only=False), copies.values.to_numpy(), vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        found = []
        for left, right in zip(pairs["left"].to_pylist(), pairs["right"].to_pylist()):
            (keys, copies, x, long), (others, other_copies, y, other_long) = held[left], held[right]
            near = x @ y.T / np.outer(long, other_long) >= threshold
            if left == right:
                np.fill_diagonal(near, False)
            links = near @ other_copies
            if left != right:
                keys, links = np.r_[keys, others], np.r_[links, copies @ near]
            i, j = np.nonzero(near)
            a, b = forest(i, j + (0 if left == right else len(x)))
            some = np.flatnonzero(links)
            found.append(pa.table([pa.array(keys[some], pa.string()), pa.nulls(len(some), pa.string()), pa.array(links[some], pa.int64())], schema=schema))
            found.append(pa.table([pa.array(keys[a], pa.string()), pa.array(keys[b], pa.string()), pa.nulls(len(a), pa.int64())], schema=schema))
        return pa.concat_tables(found) if found else schema.empty_table()

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least `threshold`: vec_id, n_links, component_id, kept.

    `vectors` has vec_id, label and embedding. `n_links` counts the other rows linked directly, `component_id`
    is the smallest vec_id that links reach, the row's own included, and `kept` marks the row that has it. A
    row links with nothing if its label is null, or its vector is null, zero or holds a null or non-finite
    component. Vectors of different length are not compared. Repeated rows stay and link with each other.
    """
    usable = F.expr("""label IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))""")
    key = F.when(usable, F.sha2(F.concat_ws(" ", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"), key.alias("key"))
    # Equal vectors of a label are compared once and count as often as they come.
    classes = rows.where("key IS NOT NULL").groupBy("key").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("smallest"))
    distinct = written(classes.withColumn("size", F.size("vector")), "classes")

    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-6
    blocks = written(_blocks(distinct.drop("smallest"), reach), "blocks")
    pairs = written(_near_blocks(blocks, reach), "pairs")
    # Each block is sent once to every tile that needs it.
    needed = pairs.select(F.col("tile").alias("place"), F.explode(F.array("left", "right")).alias("block")).distinct().join(blocks, "block")
    tiles = pairs.groupBy("tile").cogroup(needed.select("place", "block", "size", "keys", "copies", "data").groupBy("place"))
    found = written(tiles.applyInArrow(_compare(threshold), "a string, b string, links bigint"), "found")

    groups = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "key")
    counts = found.where("links IS NOT NULL").groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    known = written(distinct.select("key", "copies", "smallest").join(groups, "key", "left").join(counts, "key", "left"), "members")
    # A component may hold a large share of all vectors, so its members look up its smallest id in several places.
    linked = known.where("root IS NOT NULL").withColumn("place", F.pmod(F.xxhash64("key"), F.lit(PLACES)).cast("int"))
    places = F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))).alias("place")
    first = linked.groupBy("root").agg(F.min("smallest").alias("first")).select("root", "first", places)
    single = known.where("root IS NULL").withColumn("first", F.col("smallest"))
    together = linked.join(first, ["root", "place"]).select(*single.columns).union(single)
    result = together.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "first")
    own: Column = F.coalesce("first", "vec_id")
    return rows.select("vec_id", "key").join(written(result, "linked"), "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), (F.col("vec_id") == own).alias("kept")
    )
