"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the plan, and there are at most as many lengths as
tokens in a sequence. So a small search on these counts decides which lengths share a sequence, and Spark
then gives every piece its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barwise.llm.shared import encoder, map_texts, vocabulary, written
from barwise.llm.tokens import SEQUENCE_TOKENS

#: One way to fill a sequence, as (length, pieces of it) pairs, and how many sequences are filled so.
Filling = tuple[list[tuple[int, int]], int]


def sequences_needed(counts: np.ndarray) -> int:
    """A lower bound on the sequences for `counts[n]` pieces of each length n, from the waste that can't be avoided.

    For each small length k: pieces longer than the capacity less k share with none of length k or more,
    and pieces over half the capacity need a sequence each, whose room may take the shorter ones.
    """
    size = len(counts) - 1
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    k, half = np.arange(size // 2 + 1), size // 2
    alone = number[-1] - number[size - k]
    wide, wide_tokens = number[size - k] - number[half], tokens[size - k] - tokens[half]
    short = tokens[half] - np.r_[0, tokens[:half]]
    rest = np.maximum(0, -((wide * size - wide_tokens - short) // size))
    return int((alone + wide + rest).max())


def fillings(counts: np.ndarray, room: int) -> Iterator[list[tuple[int, int]] | None]:
    """Undominated ways to fill `room`, those with the least waste first and longer pieces first.

    One is dominated if a piece left out could replace a piece in it, using more of the room. None stands
    for each dominated one, so that the caller can limit the search.
    """
    sizes = np.flatnonzero(counts[: room + 1]).tolist()
    # Bit t of reach[i]: the i shortest lengths have pieces that add up to t.
    reach, full = [1], (1 << room + 1) - 1
    for n in sizes:
        bits, left, step = reach[-1], min(int(counts[n]), room // n), 1
        while left:
            step = min(step, left)
            bits |= bits << n * step & full
            left, step = left - step, step * 2
        reach.append(bits)

    def exact(i: int, target: int) -> Iterator[list[tuple[int, int]]]:
        if target == 0:
            yield []
        for k in range(min(i, bisect_right(sizes, target)), 0, -1):
            if not reach[k] >> target & 1:
                return
            n = sizes[k - 1]
            for uses in range(min(int(counts[n]), target // n), 0, -1):
                if reach[k - 1] >> target - uses * n & 1:
                    for rest in exact(k - 1, target - uses * n):
                        yield [(n, uses), *rest]

    for waste in range(room + 1):
        if reach[-1] >> room - waste & 1:
            for filling in exact(len(sizes), room - waste):
                used = dict(filling)
                better = any(counts[x] > used.get(x, 0) for n in [0, *used] for x in range(n + 1, n + waste + 1))
                yield None if better else filling


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Fill each sequence with the longest piece left, then always the longest that fits; repeat while pieces last."""
    counts, out = counts.copy(), []
    while (sizes := np.flatnonzero(counts)).size:
        room, filling = len(counts) - 1, []
        while (i := np.searchsorted(sizes, room, side="right")) and (n := int(sizes[i - 1])):
            filling.append((n, uses := min(int(counts[n]), room // n)))
            room, sizes = room - n * uses, sizes[: i - 1]
        out.append(_take(counts, filling))
    return out


def _take(counts: np.ndarray, filling: list[tuple[int, int]], most: int | None = None) -> Filling:
    times = min(int(counts[n]) // uses for n, uses in filling)
    times = min(times, most or times)
    for n, uses in filling:
        counts[n] -= uses * times
    return filling, times


def plan_sequences(counts: np.ndarray, branches: int = 20_000) -> list[Filling]:
    """Bin completion: decide what shares a sequence with the longest piece, branch by branch.

    `counts[n]` is the number of pieces of length n; the last index is the capacity. The best fit is the
    first solution. A branch ends when its sequences and the lower bound of what is left reach the best
    solution so far. The search ends when that meets the lower bound of all, or after `branches` fillings looked at.
    Each filling is tried as often as the pieces allow, then once.
    """
    best, least = best_fit(counts), sequences_needed(counts)
    fewest = sum(times for _, times in best)

    def options(left: np.ndarray) -> Iterator[tuple[np.ndarray, Filling] | None]:
        longest = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[longest] -= 1
        for filling in fillings(others, len(left) - 1 - longest):
            if filling is None:
                yield None
                continue
            uses = dict(filling)
            uses[longest] = uses.get(longest, 0) + 1
            for most in (None, 1):
                after = left.copy()
                done = _take(after, sorted(uses.items(), reverse=True), most)
                yield after, done
                if done[1] == 1:
                    break

    path: list[Filling] = []
    open_ = [options(counts)] if counts.any() else []
    while open_ and fewest > least and branches:
        if (found := next(open_[-1], ())) == ():
            open_.pop()
            path = path[:-1]
            continue
        branches -= 1
        if found is None:
            continue
        left, filling = found
        used = sum(times for _, times in path) + filling[1]
        if used + sequences_needed(left) >= fewest:
            continue
        if not left.any():
            best, fewest = [*path, filling], used
            continue
        path.append(filling)
        open_.append(options(left))
    return best


def cut_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, path: str | None = None, end: int = 0) -> DataFrame:
    """Token pieces of each whole text and the id `end` after it: doc_id, piece, start, length, ids_crc32.

    Only documents beyond the capacity are cut; all their pieces but the last are full.
    """
    words = vocabulary(docs.sparkSession, path)

    def cut(texts: list[str | None]) -> tuple[list, ...]:
        rows = []
        for i, ids in enumerate(encoder(words.value).encode(texts)):
            ids = np.append(ids, end).astype("<u4")
            for start in range(0, len(ids), capacity):
                part = ids[start : start + capacity]
                rows.append((i, start // capacity, start, len(part), zlib.crc32(part)))
        return tuple(zip(*rows))

    kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    return map_texts(docs.select("doc_id", "text"), cut, kinds, repeat=True)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, path: str | None = None) -> DataFrame:
    """Give every token piece of the documents a place in a sequence of at most `capacity` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, one row per piece. A null or
    empty text is a piece of one token, the end mark. Repeated rows are packed as often as they come, an
    empty table gives no rows, and other columns are ignored.
    """
    # The row numbers are written with the pieces, so they stay the same when a task runs again.
    pieces = written(cut_documents(docs, capacity, path).withColumn("row", F.monotonically_increasing_id()), "pieces")
    shares = 1 + pieces.count() // 10_000
    # Many pieces may have one length, so each length is numbered in several shares.
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("row"), F.lit(shares)).cast("int"))
    sizes = written(shared.groupBy("length", "share").count(), "sizes")
    before = sizes.select("length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = number

    places, sequence, rank = [], 0, np.zeros(capacity + 1, np.int64)
    for filling, times in plan_sequences(counts):
        offset = 0
        for length, uses in filling:
            places.append((length, rank[length], uses, sequence, offset))
            rank[length] += uses * times
            offset += length * uses
        sequence += times
    # At most a few fillings per length: bounded by the capacity, not by the corpus.
    table = docs.sparkSession.sparkContext.broadcast(np.array(sorted(places), np.int64).reshape(-1, 5))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, uses, start, offset = table.value.T
        key = length << 44 | first
        for batch in batches:
            number = batch["rank"].to_numpy()
            at = np.searchsorted(key, batch["length"].to_numpy() << 44 | number, side="right") - 1
            turn, slot = np.divmod(number - first[at], uses[at])
            found = {"sequence_id": start[at] + turn, "offset": offset[at] + slot * length[at]}
            yield pa.RecordBatch.from_pydict({**{c: batch[c] for c in columns}, **found})

    number = F.row_number().over(Window.partitionBy("length", "share").orderBy("row")) - 1
    ranked = shared.withColumn("number", number).join(before, ["length", "share"]).withColumn("rank", F.col("number") + F.col("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = StructType([*ranked.select(*columns).schema, *from_arrow_schema(pa.schema(dict.fromkeys(["sequence_id", "offset"], pa.int64())))])
    return ranked.select(*columns, "rank").mapInArrow(place, schema)
