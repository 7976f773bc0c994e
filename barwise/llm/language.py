"""Identify the language of whole texts with a multinomial logistic regression on character n-grams."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.linear import Leader, chunks, mean_rows, probabilities, signs
from barwise.llm.shared import map_texts, parts, release_vocabularies

#: Hash buckets of the character n-grams of one to three letters.
BUCKETS = 1 << 16
#: Odd constants that mix a letter with those before it.
MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
#: Most texts with a known language that the model learns from; every fifth sets the temperature instead.
SAMPLE = 10_000
#: What a text without letters gets.
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    #: By bucket and language: the weight times the bucket's inverse document frequency; the bias is last.
    weights: np.ndarray
    temperature: float


def letter_features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash buckets of each text's letter n-grams, where each text's begin, and its number of letters.

    Texts are in lower case; other signs count as one blank, which marks where words begin and end.
    """
    for points, begin in chunks(texts, str.lower):
        letter = signs()[points] == 2
        kept = letter | np.r_[True, letter[:-1]]
        kept[begin] = True
        place = np.r_[0, np.cumsum(kept)]
        letters = np.r_[0, np.cumsum(letter)]
        sign = np.where(letter, points, np.uint32(32))[kept]
        grams = np.empty((len(sign), 3), np.uint32)
        grams[:, 0] = sign * MIX[0]
        grams[:, 1] = (grams[:, 0] ^ np.r_[np.uint32(0), sign[:-1]]) * MIX[1]
        grams[:, 2] = (grams[:, 1] ^ np.r_[np.uint32(0), np.uint32(0), sign[:-2]][: len(sign)]) * MIX[2]
        # The blank that opens a text has no letters before it, and the next letter only the blank.
        opening = place[begin]
        second = opening[opening + 1 < len(sign)] + 1
        grams[second, 2] = grams[second, 1]
        grams[opening, 1:] = grams[opening, :1]
        yield (grams >> np.uint32(16)).ravel(), 3 * opening, np.diff(np.r_[letters[begin], letters[-1]])


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and of those that hold each bucket, over all rows of the one column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, here = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS, bool)
        for batch in parts(batches):
            for grams, first, _ in letter_features(batch["text"].to_pylist()):
                for own in np.split(grams, first[1:]):
                    here[own] = True
                    total[:-1] += here
                    here[own] = False
                total[-1] += len(first)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at, "texts": total[at]})

    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, number in texts.mapInArrow(run, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts")).collect():
        found[bucket] = number
    return int(found[-1]), found[:-1]


def train(examples: list[tuple[str | None, str]], rarity: np.ndarray, rounds: int = 3) -> LanguageModel:
    """Fit the weights, then the temperature at which held-back texts are most probable."""
    languages = sorted({language for _, language in examples})
    model = Leader(BUCKETS + 1, len(languages), rate=0.5, l1=0.003, l2=0.01)
    ready = []
    for grams, first, _ in letter_features([text for text, _ in examples]):
        for own in np.split(grams, first[1:]):
            at, count = np.unique(own, return_counts=True)
            ready.append((np.r_[at, BUCKETS].astype(np.int32), np.r_[rarity[at] * count / len(own), 1.0].astype(np.float32)))
    truth = [np.arange(len(languages)) == languages.index(language) for _, language in examples]
    parts = [[x for i, x in enumerate(zip(ready, truth)) if (i % 5 == 4) == held] for held in (False, True)]
    for _ in range(rounds):
        for (at, value), true in parts[0]:
            model.learn(at, value, true)
    weights = model.weights()
    temperature = 1.0
    if parts[1] and len(languages) > 1:
        scores = np.array([value @ weights[at] for (at, value), _ in parts[1]])
        right = np.array([true for _, true in parts[1]])
        loss = lambda t: -np.log(np.maximum(probabilities(scores / t)[right], 1e-300)).sum()
        temperature = min(np.geomspace(0.05, 20, 121).tolist(), key=loss)
    weights[:-1] *= rarity[:, None]
    return LanguageModel(languages, weights.astype(np.float32), temperature)


def fair_share(counts: Collection[int], total: int) -> int:
    """The most that each may take so that all together take `total` at most, and small ones all they have; 1 at least."""
    share = 1
    for i, count in enumerate(sorted(counts)):
        share = max(1, total // (len(counts) - i))
        if count > share:
            break
        total -= count
    return share


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from the rows of `docs` whose `lang` is not null; None if there are none.

    Document frequencies cover all these rows. The weights come from at most `sample` of them, chosen by a
    hash, so the one task that trains doesn't grow with the corpus. Each language gets an equal share of the
    sample, or all its texts if it has fewer, so rare languages are learned as well.
    """
    known = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    number, holding = document_frequencies(known.select("text"))
    rarity = np.log((1 + number) / (1 + holding)) + 1
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return None
    share = fair_share(sizes.values(), sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_vocabularies()
        rows, taken = [], Counter()
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                if taken[lang] < share:
                    taken[lang] += 1
                    rows.append((text.as_py(), lang))
        if rows:
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train(rows, rarity))]})

    # Each language is thinned to a little more than its share first, which keeps most texts out of the sort.
    parts = F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, max(1, int(size / (1.2 * share + 50))))))
    keyed = known.withColumn("key", F.xxhash64("doc_id", "text")).where(F.col("key") % parts[F.col("lang")] == 0)
    chosen = keyed.repartition(1).sortWithinPartitions("key", "lang", "text")
    found = chosen.select("text", "lang").mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: bool = False) -> DataFrame:
    """Add `lang_pred` and its probability `score` in place of the last column, `text`, or beside it with `keep`.

    A text that is null or has no letter is `und` with score 0, as is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        release_vocabularies()
        if shared.value is None:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        languages, weights, temperature = shared.value
        scores, letters = [], []
        for grams, first, number in letter_features(texts):
            scores.append(mean_rows(weights, grams, first) + weights[-1])
            letters.append(number)
        chance = np.concatenate(scores) / temperature
        chance = probabilities(chance) if len(languages) > 1 else np.ones_like(chance)
        some = np.concatenate(letters) > 0
        best = [languages[i] if has else UNKNOWN for i, has in zip(chance.argmax(axis=1), some)]
        return best, np.where(some, chance.max(axis=1), 0.0)

    return map_texts(docs, predict, {"lang_pred": pa.string(), "score": pa.float64()}, keep=keep)
