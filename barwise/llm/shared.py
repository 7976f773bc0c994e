"""Helpers that the text operators share."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barwise.llm.bpe import WordBpe
from barwise.llm.token_counts import TokenCounter
from barwise.sources.store import new_folder

#: The vocabulary that the token operators use unless told otherwise.
VOCABULARY = "word_bpe_49k.json"
#: Bytes of a batch that are turned into Python texts together.
PART_BYTES = 8_000_000


def written(df: DataFrame, name: str = "llm") -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back, so later steps don't repeat its work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A vocabulary file's text, sent to every executor; a few megabytes, whatever the corpus."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut large batches into parts of about `PART_BYTES`, but never within a row; empty batches go."""
    for batch in batches:
        rows = 1 + batch.num_rows * PART_BYTES // max(1, batch.nbytes)
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(df: DataFrame, run: Callable[[list], Sequence], kinds: dict[str, pa.DataType], repeat: bool = False, keep: bool = False) -> DataFrame:
    """Replace the last column by new ones that `run` works out from a batch of its values; with `keep`, it stays too.

    The other columns pass as they are, nulls and large ids included. With `repeat`, `run` gives any
    number of rows per value, and first the number of the value that each belongs to.
    """
    kept, last = df.columns if keep else df.columns[:-1], df.columns[-1]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What earlier tasks read stays with the worker until it is given back.
        pa.default_memory_pool().release_unused()
        for batch in parts(batches):
            values = run(batch[last].to_pylist())
            if repeat:
                batch, values = batch.take(pa.array(values[0], pa.int64())), values[1:]
            new = [pa.array(v, kind) for v, kind in zip(values, kinds.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], [*kept, *kinds])

    return df.mapInArrow(mapped, StructType([*df.select(*kept).schema, *from_arrow_schema(pa.schema(kinds))]))


@functools.lru_cache(maxsize=1)
def encoder(text: str) -> WordBpe:
    """The encoder of a vocabulary, built once per Python worker."""
    return WordBpe(text)


@functools.lru_cache(maxsize=1)
def counter(text: str) -> TokenCounter:
    """The token counter of a vocabulary, built once per Python worker."""
    return TokenCounter(text)


def release_vocabularies() -> None:
    """Free what a Python worker keeps from earlier token jobs, before a job that needs the memory for other things."""
    encoder.cache_clear()
    counter.cache_clear()
