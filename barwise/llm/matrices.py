"""Sums over all vectors of a table, kept as whole matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Tasks that add up the sums of all others, and so the number of matrices that the driver gets.
ADDERS = 16
#: Whether a vector has components, and all of them are finite numbers.
COMPLETE = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"


def rows_by_length(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of each length as the rows of one matrix of doubles."""
    length = pc.list_value_length(vectors)
    for size in pc.unique(length).to_pylist():
        own = vectors.filter(pc.equal(length, size))
        yield size, own.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def matrix_sums(rows: DataFrame, measure: Callable[[pa.RecordBatch], dict[int, np.ndarray]], kind: type = np.float64) -> dict[int, np.ndarray]:
    """Add up the matrices that `measure` gives for each batch of `rows`, under the same number; flat, of type `kind`.

    Every task adds up its own, and a few tasks add up theirs, so the driver gets few matrices however many
    rows or tasks there are.
    """

    def total(found: Iterator[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        sums: dict[int, np.ndarray] = {}
        for key, matrix in found:
            sums[key] = sums[key] + matrix if key in sums else matrix
        return pa.RecordBatch.from_pydict({"key": pa.array(list(sums), pa.int64()), "total": pa.array([m.astype(kind).tobytes() for m in sums.values()], pa.binary())})

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for key, data in zip(batch["key"].to_pylist(), batch["total"]):
                yield key, np.frombuffer(data.as_buffer(), kind)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield total(item for batch in batches if batch.num_rows for item in measure(batch).items())

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield total(unpacked(batches))

    schema = "key bigint, total binary"
    few = rows.mapInArrow(first, schema).repartition(ADDERS).mapInArrow(second, schema)
    sums: dict[int, np.ndarray] = {}
    for key, data in few.collect():
        sums[key] = sums.get(key, 0) + np.frombuffer(data, kind)
    return sums
