"""Near-duplicate texts by the Hamming distance of SimHash fingerprints, found at the codewords of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import components, forest
from barwise.llm.shared import map_texts, written

SHINGLE_WORDS = 3
#: Seed of the shingle hash, the same as that of Spark's xxhash64.
SEED = 42
#: Fingerprints that differ in at most so many bits are linked. The search below relies on this number.
DISTANCE = 3
#: Most fingerprints that one anchor may own before it is split into shares of this size.
BLOCK = 4096
#: Rows that one task compares.
TASK_ROWS = 400_000

#: Byte k of entry n is bit k of n, so that sums of entries count all eight bits at once.
BIT_LANES = np.array([sum((n >> k & 1) << 8 * k for k in range(8)) for n in range(256)], np.uint64)


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: each bit is set if it is set in over half of the shingles' hashes, repeats included.

    Letters A to Z are lower-cased and words are split at ASCII white space. Fewer words than a shingle
    make one shingle; a text without words has fingerprint 0. The result is a signed 64-bit number.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, end = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(width, len(words))
    begin = np.r_[0, end[:-1] + 1][: len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begin.tolist(), end[width - 1 :].tolist())], np.uint64)
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        lanes = BIT_LANES[hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)]
        # A byte holds sums of up to 255.
        total += np.add.reduceat(lanes, np.arange(0, len(lanes), 255)).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Put `fingerprint` in place of the last column, `text`."""
    return map_texts(docs, lambda texts: [[fingerprint(text, width) for text in texts]], {"fingerprint": pa.int64()})


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors that each fingerprint visits: anchor, number of the fingerprint, and whether it is its own anchor.

    Two fingerprints within 3 bits are within 1 bit on one half of the 64. A half's anchors are the codewords
    of the perfect Hamming code on 31 bits, with its last bit free: covering radius 1. Each half belongs to
    the codeword within that radius, and visits all codewords within the radius plus 1 that own a half one
    bit away. So of two halves one bit apart, each visits the anchor that owns the other.
    """
    number = np.arange(len(prints))
    found = []
    for half in (0, 1):
        value = prints.view(np.uint64) >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        fault = np.zeros(len(prints), np.int64)  # the place, from 1, of the bit that is off the codeword
        for bit in range(31):
            fault ^= np.where(value >> np.uint64(bit) & np.uint64(1) > 0, bit + 1, 0)
        single = np.array([0, *(1 << bit for bit in range(31))], np.uint64)
        own = value ^ single[fault]
        top, side = np.uint64(1 << 31), np.uint64(half << 32)
        found += [(own | side, number, True), (own ^ top | side, number, False)]
        for place in range(1, 32):
            # Flipping two bits whose places add up to the fault leads to the same other codeword.
            some = np.flatnonzero((fault > 0) & (place < (fault ^ place)))
            found.append((value[some] ^ single[place] ^ single[fault[some] ^ place] | side, some, False))
    size = [len(which) for _, which, _ in found]
    return (*(np.concatenate([x[i] for x in found]) for i in (0, 1)), np.repeat([x[2] for x in found], size))


def close_pairs(anchor: np.ndarray, value: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A forest of the links between the fingerprints that own an anchor and all that visit it."""
    order = np.lexsort((~own, anchor))
    anchor, value, own = anchor[order], value[order], own[order]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1])])
    size = np.diff(np.r_[first, len(anchor)])
    owners = np.add.reduceat(own.astype(np.int64), first) if len(first) else size
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # Each owner meets all that stand after it at its anchor, in batches of bounded size.
    at = np.flatnonzero(own)
    count = np.repeat(first + size, owners) - at - 1
    end = np.cumsum(count)
    for part in np.split(np.arange(len(at)), np.searchsorted(end, np.arange(4_000_000, end[-1] if len(end) else 0, 4_000_000))):
        n = count[part]
        a = np.repeat(at[part], n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        near = np.bitwise_count((value[a] ^ value[b]).view(np.uint64)) <= DISTANCE
        a, b = forest(np.r_[left.pop(), value[a[near]]], np.r_[right.pop(), value[b[near]]])
        left.append(a)
        right.append(b)
    return left[0], right[0]


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Groups of distinct fingerprints linked, directly or through others, by at most 3 differing bits: node, root.

    `prints` has the one column `fingerprint`, without repeats. Fingerprints without links are left out.
    """

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for i in range(0, len(values), 5000):
                anchor, which, own = anchors(values[i : i + 5000])
                yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64), "value": values[i : i + 5000][which], "own": own})

    visited = prints.mapInArrow(visits, "anchor bigint, value bigint, own boolean")
    # An anchor can only be crowded by the fingerprints of anchors that own many. Such an anchor is cut into
    # shares, and the owners of each share meet the guests of each share in a place of their own.
    many = written(visited.where("own").groupBy("anchor").count().where(F.col("count") > BLOCK).select("anchor"), "many")
    dense = written(visited.where("own").join(many, "anchor").select("value").distinct(), "dense")
    visits_of_dense = visited.join(dense, "value", "left_semi").groupBy("anchor").count().where(F.col("count") > BLOCK)
    crowded = written(visits_of_dense.selectExpr("anchor", f"bigint(ceil(count / {BLOCK})) AS shares"), "crowded")

    shared = visited.join(crowded, "anchor", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    share = F.pmod(F.xxhash64("value"), F.col("shares"))
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1))
    owners = shared.where("own").select("anchor", "value", "own", share.alias("i"), each.alias("j"))
    guests = shared.select("anchor", "value", "own", each.alias("i"), share.alias("j")).where("NOT own OR i <> j")
    met = owners.union(guests.withColumn("own", F.lit(False)))
    met = met.select(F.xxhash64("anchor", "i", "j").alias("place"), "value", "own")

    def compare(table: pa.Table) -> pa.Table:
        a, b = close_pairs(*(table[c].to_numpy() for c in ("place", "value", "own")))
        return pa.table({"a": a, "b": b})

    tasks = 1 + prints.count() * 34 // TASK_ROWS
    found = met.groupBy(F.pmod("place", F.lit(tasks)).alias("task")).applyInArrow(compare, "a bigint, b bigint")
    return components(found)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id.

    `component_id` is the smallest doc_id of all documents that links of at most 3 differing bits reach, the
    document's own included. A text without words (null, empty or blank) has fingerprint 0, linked like any
    other. Null ids are never a group's id unless it has no other. Repeated rows stay, an empty table gives
    no rows, and other columns are ignored.
    """
    printed = written(fingerprints(docs.select("doc_id", "text"), width), "fingerprints")
    # Copies count once from here on, however many there are.
    distinct = written(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct")
    groups = link_fingerprints(distinct.select("fingerprint"))
    classes = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = classes.groupBy("root").agg(F.min("smallest").alias("component_id"))
    known = written(classes.join(first, "root").select("fingerprint", "component_id"), "groups")
    return printed.join(known, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
