"""Score the quality of whole texts with a logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.linear import Leader, chunks, mean_rows, probabilities, signs
from barwise.llm.shared import map_texts, release_vocabularies

#: Hash buckets of the model.
BUCKETS = 1 << 18
#: Distances at which a word that comes again is a feature of its own.
REPEATS = (1, 2, 3, 4)
#: The base of the rolling hash, odd so that it has an inverse, and a constant that spreads the result.
BASE, SPREAD = np.uint64(0x9E3779B97F4A7C15 | 1), np.uint64(0xD6E8FEB86659FD93)
#: Most labelled texts that the model learns from.
SAMPLE = 20_000
#: Values are word frequencies times this, so that the bias doesn't outweigh them.
SCALE = 20.0


def word_features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of the words, word pairs and repeats of each text, and where each text's buckets begin.

    A word is a run of letters and digits, or a run of other signs. Each has a rolling hash, taken from the
    running sum of its code points times powers of the base.
    """
    power, inverse = np.ones(1, np.uint64), np.ones(1, np.uint64)
    back = np.uint64(pow(int(BASE), -1, 1 << 64))
    for points, begin in chunks(texts):
        if len(power) <= len(points):
            power = np.cumprod(np.r_[np.uint64(1), np.full(len(points), BASE)], dtype=np.uint64)
            inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(points), back)], dtype=np.uint64)
        kind = signs()[points]
        kind[kind == 2] = 1
        total = np.r_[np.uint64(0), np.cumsum(points * power[: len(points)], dtype=np.uint64)]
        edge = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
        stop = np.r_[edge[1:], len(kind)]
        edge, stop = edge[kind[edge] > 0], stop[kind[edge] > 0]
        word = (total[stop] - total[edge]) * inverse[edge] * SPREAD
        word ^= word >> np.uint64(32)
        first = np.searchsorted(edge, begin)
        # Each word gives a row of features: itself, its pair with the word before, and its repeats.
        text = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(word)]))
        rows = np.full((len(word), 2 + len(REPEATS)), -1)
        rows[:, 0] = (word * SPREAD) >> np.uint64(46)
        pair = (word[1:] * SPREAD + word[:-1]) * BASE >> np.uint64(46)
        rows[1:, 1] = np.where(text[1:] == text[:-1], pair.astype(np.int64), -1)
        for i, gap in enumerate(REPEATS):
            again = (word[gap:] == word[:-gap]) & (text[gap:] == text[:-gap])
            rows[gap:, 2 + i][again] = BUCKETS + i
        kept = rows >= 0
        yield rows[kept], np.r_[0, np.cumsum(kept.sum(axis=1))][first]


def train(examples: list[tuple[str | None, int]], rounds: int = 3) -> np.ndarray:
    """Weights by bucket, the bias last. Without examples all weights are 0, and each text scores 0.5."""
    model = Leader(BUCKETS + len(REPEATS) + 1, 1, rate=0.3, l1=0.01, l2=0.01)
    ready = []
    for feature, first in word_features([text for text, _ in examples]):
        for own in np.split(feature, first[1:]):
            at, count = np.unique(own, return_counts=True)
            ready.append((np.r_[at, len(model.pull) - 1].astype(np.int32), np.r_[SCALE * count / max(1, len(own)), 1.0].astype(np.float32)))
    for _ in range(rounds):
        for (at, value), (_, label) in zip(ready, examples):
            model.learn(at, value, np.array([float(label)]))
    return model.weights()[:, 0].astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Train on the texts of at most `sample` labelled documents, chosen by a hash of their id.

    `labels` has doc_id and quality (0 or 1); rows that hold a null are left out. The sample, and so the one
    task that trains on it, does not grow with the corpus.
    """
    chosen = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_vocabularies()
        rows = [row for batch in batches for row in zip(batch["text"].to_pylist(), batch["quality"].to_pylist())]
        yield pa.RecordBatch.from_pydict({"weights": [train(rows).tobytes()]})

    one = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "quality", "text")
    found = one.mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else train([])


def score_quality(docs: DataFrame, weights: np.ndarray, keep: bool = False) -> DataFrame:
    """Add `score`, from 0 to 1, in place of the last column, `text`, or beside it with `keep`.

    An empty or null text has no words and scores by the bias alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def scores(texts: list[str | None]) -> list[np.ndarray]:
        release_vocabularies()
        table = model.value[:, None]
        found = [SCALE * mean_rows(table, feature, first) + table[-1] for feature, first in word_features(texts)]
        return [probabilities(np.concatenate(found))[:, 0]]

    return map_texts(docs, scores, {"score": pa.float64()}, keep=keep)
