"""Quality, language, near duplicates and the pipeline on small tables made up for the tests."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from barwise.llm.components import components, forest
from barwise.llm.language import UNKNOWN, fair_share, fit_languages, identify_languages, letter_features
from barwise.llm.linear import Leader, probabilities
from barwise.llm.quality import fit_quality, score_quality, train
from barwise.llm.simhash import DISTANCE, anchors, fingerprint, link_fingerprints, near_duplicates

WORDS = {
    "en": "the quick brown fox jumps over lazy dogs while seven wizards brew strong tea with honey and thyme".split(),
    "fr": "les élèves mangent du pain près de la fenêtre où il fait beau temps chaque matin avant l'école".split(),
    "de": "der große Hund schläft über Nacht unter dem Tisch während wir Bücher für die Schüler schreiben".split(),
}
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(make: random.Random, lang: str, n: int = 40) -> str:
    return " ".join(make.choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts in three languages, a fifth of them junk, with null, empty and repeated rows."""
    make, rows, labels = random.Random(5), [], []
    for i in range(300):
        lang = make.choice(list(WORDS))
        junk = i % 5 == 0
        text = " ".join(w.upper() + "###" for w in make.choices(WORDS[lang], k=40)) if junk else sentence(make, lang)
        rows.append((i, text, lang, "s", len(text)))
        labels.append((i, int(not junk), 0))
    rows += [(300, None, "en", None, None), (301, "", None, None, 0), (302, "12 + 30 = 42", "en", "s", 12), rows[1], (None, "no id", "en", None, 5)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    return docs, spark.createDataFrame([*labels, (1, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")


def test_quality_is_learned_from_labels(corpus):
    docs, labels = corpus
    weights = fit_quality(docs, labels.where("doc_id % 3 <> 0"))
    scores = {r.doc_id: r.score for r in score_quality(docs.select("doc_id", "text"), weights).collect()}
    held = [(scores[i] >= 0.5) == (i % 5 != 0) for i in range(0, 300, 3)]
    assert np.mean(held) > 0.97 and len(scores) == 304
    assert all(0 <= s <= 1 for s in scores.values()) and scores[300] == scores[301]
    nothing = fit_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs.select("text"), nothing).collect()} == {0.5}
    assert (train([]) == 0).all()


def test_languages_are_learned_from_tags(corpus):
    docs, _ = corpus
    model = fit_languages(docs.where("doc_id % 3 <> 0"))
    found = identify_languages(docs.select("doc_id", "lang", "text"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 3 == 0]) > 0.97
    assert {(r.lang_pred, r.score) for r in found if r.doc_id in (300, 301, 302)} == {(UNKNOWN, 0.0)}
    assert all(0 <= r.score <= 1 for r in found)
    assert fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs.select("text"), None).collect()} == {UNKNOWN}


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    make = random.Random(7)
    langs = ["en", "fr"] * 1500 + ["de"] * 12
    docs = spark.createDataFrame([(i, sentence(make, lang), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    model = fit_languages(docs, sample=60)
    unseen = spark.createDataFrame([(sentence(make, lang), lang) for lang in WORDS for _ in range(20)], "text string, lang string").select("lang", "text")
    found = identify_languages(unseen, model).collect()
    assert all(r.lang == r.lang_pred and r.score >= 0.5 for r in found)
    assert [fair_share(counts, 60) for counts in ([1500, 1500, 12], [5, 6], [100] * 3, [9] * 100)] == [24, 55, 20, 1]


def test_letter_features_do_not_depend_on_the_texts_before():
    texts = ["alpha beta", None, "x", "", "12", "été", "x"]
    (grams, first, letters), = letter_features(texts)
    for text, own, number in zip(texts, np.split(grams, first[1:]), letters, strict=True):
        (alone, _, count), = letter_features([text])
        assert own.tolist() == alone.tolist() and number == count


def test_leader_drops_features_that_tell_nothing():
    make = np.random.default_rng(1)
    model = Leader(3, 1, l1=2.0)
    for _ in range(2000):
        truth = int(make.integers(2))
        at = np.array([truth, 2])
        model.learn(at, np.ones(2), np.array([float(truth)]))
    weights = model.weights()[:, 0]
    assert weights[0] < -1 and weights[1] > 1 and abs(weights[2]) < 0.5
    assert np.allclose(probabilities(np.array([[1.0, 1.0]])), 0.5)


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count():
    make = random.Random(2)
    for text in [None, "", " \t\x0b", "One", "two Words", "ÀÉ NBSP\xa0stays one", *(sentence(make, "fr", n) for n in (3, 4, 255, 256, 257, 1000))]:
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_shingle_hash_is_that_of_spark(spark):
    assert spark.sql("SELECT xxhash64('a b c')").first()[0] % 2**64 == xxhash.xxh64_intdigest(b"a b c", 42)


def test_close_fingerprints_share_an_anchor():
    make = np.random.default_rng(3)
    one = make.integers(-(2**63), 2**63 - 1, 500)
    other = one.view(np.uint64).copy()
    for i in range(len(other)):
        for bit in make.choice(64, i % (DISTANCE + 1), replace=False):
            other[i] ^= np.uint64(1 << int(bit))
    owned, visited = anchors(one), anchors(other.view(np.int64))
    own = {(a, i) for a, i, mine in zip(*(x.tolist() for x in owned)) if mine}
    assert {i for a, i in zip(visited[0].tolist(), visited[1].tolist()) if (a, i) in own} == set(range(500))


def roots_by_search(n: int, links: list[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_linked_fingerprints_equal_a_search_over_all_pairs(spark, monkeypatch):
    make = random.Random(4)
    values = [make.getrandbits(64) for _ in range(40)]
    # Chains of prints that drift apart, and a crowd around one print that must be split into shares.
    for _ in range(150):
        values.append(make.choice(values) ^ sum(1 << b for b in make.sample(range(64), make.randint(1, 4))))
    values = sorted({*values, *(values[0] ^ (1 << a) ^ (1 << b) for a, b in itertools.combinations(range(32, 64), 2))})
    monkeypatch.setattr("barwise.llm.simhash.BLOCK", 50)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    found = {r.node: r.root for r in link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    links = [(i, j) for i, j in itertools.combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= DISTANCE]
    want = roots_by_search(len(values), links)
    groups = {}
    for value, root in zip(signed, want):
        groups.setdefault(root, set()).add(found.get(value, value))
    assert all(len(roots) == 1 for roots in groups.values()) and len({min(r) for r in groups.values()}) == len(groups)


def test_components_of_a_chain_a_hub_and_nothing(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (101, 100)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 61 + 60 and len({found[i] for i in range(61)}) == 1 == len({found[i] for i in range(100, 160)})
    assert found[0] != found[100] and components(spark.createDataFrame([], "a long, b long")).count() == 0
    a, b = forest(np.array([5, 9, 3]), np.array([9, 5, 3]))
    assert (a.tolist(), b.tolist()) == ([9], [5])


def test_near_duplicates_take_the_smallest_id(spark):
    text = sentence(random.Random(6), "en", 2000)
    rows = [(9, text, "x"), (4, text + " tea", "x"), (4, text + " tea", "x"), (2, None, "x"), (1, " ", "x"), (7, "other words here now", "x"), (None, text, "x")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [(0, 4), (1, 1), (2, 1), (4, 4), (4, 4), (7, 7), (9, 4)]
    assert {r.fingerprint for r in found.where("doc_id < 3").collect()} == {"0" * 16}
    assert near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_one_near_copy_stays_whatever_the_ids(spark):
    make = random.Random(8)
    one, two, three, four = (sentence(make, lang, 2000) for lang in ("en", "fr", "de", "en"))
    rows = [(None, one), (None, two), (5, two + " pain"), (7, three), (7, three + " Hund"), (7, four), (7, four), (9, four)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "row long, doc_id long, text string")
    kept = corpus_pipeline.deduplicate(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text[:50]) for r in kept) == sorted([(0, one[:50]), (5, two[:50]), (7, three[:50]), (7, four[:50])])


def test_pipeline_keeps_clean_documents_once(spark, corpus, tmp_path):
    docs, labels = corpus
    # Columns named as those that the stages add.
    docs = docs.selectExpr("*", "'x' AS score", "1 AS lang_pred", "7 AS row", "doc_id AS document")
    copies = docs.where("doc_id BETWEEN 1 AND 4").withColumn("doc_id", F.col("doc_id") + 1000)
    docs.union(copies).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    # The row without an id has a clean text of its own.
    assert {r.doc_id for r in packed.collect()} == {None, *(i for i in range(300) if i % 5)}
