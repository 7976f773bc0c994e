"""Corpus jobs on small folders made up for the tests: what they learn from, and what they report."""

import base64
import hashlib
import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from barwise.llm import jobs
from barwise.llm.quality import score_quality, train, word_features
from tests.llm.test_documents import DOCUMENTS, WORDS, sentence


def in_part(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


@pytest.fixture(scope="module")
def rows():
    """Documents of which ever more words are junk, and their labels."""
    make, found = random.Random(11), []
    for i in range(200):
        lang = make.choice(list(WORDS))
        text = " ".join(w.upper() + "###" if make.random() < i / 200 else w for w in sentence(make, lang).split())
        found.append((i, text, lang, "s", len(text), int(i < 100)))
    return found


def folder(spark, path, rows) -> str:
    spark.createDataFrame([r[:5] for r in rows], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], r[5], 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_quality_is_not_learned_from_held_out_labels(spark, tmp_path, rows):
    flip = lambda held: [(*r[:5], 1 - r[5]) if in_part(r[0], 5, 0) == held else r for r in rows]
    own, held, learned = (sorted(jobs.quality_scores(spark, folder(spark, tmp_path / str(i), r)).collect()) for i, r in enumerate((rows, flip(True), flip(False))))
    assert own == held != learned
    assert all(r.held_out == in_part(r.doc_id, 5, 0) and r.predicted == (r.score >= 0.3) for r in own)
    assert any(0.3 <= r.score < 0.5 for r in own) and {r.held_out for r in own} == {True, False}


def test_languages_are_not_learned_from_held_out_tags(spark, tmp_path, rows):
    swap = lambda held: [(r[0], r[1], "xx", *r[3:]) if in_part(r[0], 4, 2) == held else r for r in rows]
    own, held, learned = (sorted(jobs.languages(spark, folder(spark, tmp_path / str(i), r)).collect()) for i, r in enumerate((rows, swap(True), swap(False))))
    assert own == held and {r.lang_pred for r in own} == set(WORDS) and {r.lang_pred for r in learned} == {"xx"}
    assert all(r.held_out == in_part(r.doc_id, 4, 2) for r in own)


def test_archived_pages_refer_to_the_first_of_equal_pages(spark, tmp_path):
    pages = [(7, "x"), (3, "x"), (5, "é" * 9), (9, None), (4, ""), (8, "x"), (1, "own")]
    spark.createDataFrame([(i, f"http://a.example/{i}", html) for i, html in pages], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    first: dict = {}
    for i, html in sorted(pages):
        first.setdefault(html or "", i)
    want = []
    for i, html in sorted(pages):
        data, source = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "response" if source == i else "revisit", None if source == i else source))
    assert sorted(tuple(r)[:5] for r in jobs.archived_pages(spark, str(tmp_path)).collect()) == want


def plain_features(text: str | None) -> dict:
    """Shares of words, word pairs and repeats in a text, by what they are."""
    kinds = itertools.groupby(text or "", lambda c: 0 if c.isspace() else 1 if c.isalnum() else 2)
    words = ["".join(run) for kind, run in kinds if kind]
    found = Counter(words) + Counter(itertools.pairwise(words))
    found += Counter(gap for gap in range(1, 5) for a, b in zip(words, words[gap:]) if a == b)
    return {**{key: 20 * n / found.total() for key, n in found.items()}, None: 1.0}


def test_scores_equal_a_plain_dictionary(spark, rows):
    pull, seen = defaultdict(float), defaultdict(float)
    weight = lambda key: -math.copysign(max(abs(pull[key]) - 0.01, 0), pull[key]) / ((0.1 + math.sqrt(seen[key])) / 0.3 + 0.01)
    chance = lambda own: 1 / (1 + math.exp(-sum(value * weight(key) for key, value in own.items())))
    rows = [r for r in rows if r[2] == "en"]  # few enough words that no two features share a bucket
    examples = [(r[1], r[5]) for r in rows[::2]] + [("", 0), (None, 1), ("go go go", 1)]
    for _ in range(3):
        for text, label in examples:
            own = plain_features(text)
            miss = chance(own) - label
            for key, (value, before) in {key: (value, weight(key)) for key, value in own.items()}.items():
                grown = seen[key] + (value * miss) ** 2
                pull[key] += value * miss - (math.sqrt(grown) - math.sqrt(seen[key])) / 0.3 * before
                seen[key] = grown
    texts = [r[1] for r in rows] + ["", None, "unknown", "go go\tgo!"]
    found = score_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), train(examples)).collect()
    assert [r.score for r in sorted(found)] == pytest.approx([chance(plain_features(text)) for text in texts], abs=1e-4)


def test_word_features_do_not_depend_on_the_texts_before():
    split = lambda texts: [own.tolist() for at, first in word_features(texts) for own in np.split(at, first[1:])]
    texts = ["one two two", None, "three", "one two two"]
    assert split(texts) == [split([text])[0] for text in texts]
