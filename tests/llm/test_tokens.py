"""Tokens, counts and packing against the tokenizers library and exhaustive search."""

import hashlib
import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwise.llm.packing import best_fit, fillings, pack_documents, plan_sequences, sequences_needed
from barwise.llm.shared import VOCABULARY
from barwise.llm.tokens import count_tokens, decode_ids, encode_texts, round_trip_digests

# Texts made up for the tests, with special strings, odd blanks, contractions, runs and rare scripts.
TEXTS = [
    None, "", " ", "\n \t", "Plain words, and more words.", "<|endoftext|> hi<|startoftext|>THE", "<|endoftext|>" * 3,
    "<|ENDOFTEXT|>", "<|EndOfText|> in plain text <|endoftext|><|STARTOFTEXT|>",
    "'s'll''re  it's don't 'T ''''s .'s a's 1's", "²½Ⅷ٣ 2027 x\x1cy\x85z q​w ﻿", "a" * 60 + " aaaa " + "#" * 5000,
    "ab" * 3000, "é é İstanbul ß ΟΔΟΣ Σ", "東京 タワー 🙂🙂👩‍👩", "\x1c\x1d\x1e\x1f\x0b\x00  　᠎", "word " * 3000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(2**60 + i, text, "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None)], "doc_id long, text string, n_tokens string")


def test_ids_counts_and_text_equal_the_library(spark, docs, library):
    ids = {r.doc_id: r.ids for r in encode_texts(docs).collect()}
    counts = {r.doc_id: r for r in count_tokens(docs).collect()}
    decoded = {r.doc_id: r.text for r in decode_ids(encode_texts(docs)).collect()}
    digests = {r.doc_id: r for r in round_trip_digests(docs).collect()}
    for doc_id, text, _ in docs.collect():
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[doc_id] == want
        assert counts[doc_id][1:] == (len((text or "").encode()), len(want), len(want) > 2048)
        assert decoded[doc_id] == library.decode(want, skip_special_tokens=False)
        sha = hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert digests[doc_id][1:] == (len(want), sha, hashlib.sha256(decoded[doc_id].encode()).hexdigest())
    assert count_tokens(docs).count() == docs.count()
    assert count_tokens(docs.limit(0)).count() == 0


def test_pieces_hold_all_tokens_and_sequences_have_no_gaps(spark, docs, library):
    result = pack_documents(docs)
    packed, whole = result.toPandas(), result.where("doc_id is not null").toPandas()
    for doc_id, text, _ in docs.dropDuplicates().where("doc_id is not null").collect():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = whole[whole["doc_id"] == doc_id].drop_duplicates(["doc_id", "piece"]).sort_values("piece")
        assert mine["start"].tolist() == list(range(0, len(ids), 2048))
        assert mine["ids_crc32"].tolist() == [zlib.crc32(ids[i : i + 2048]) for i in range(0, len(ids), 2048)]
    packed = packed.sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert packed["sequence_id"].nunique() == -(-packed["length"].sum() // 2048)
    assert pack_documents(docs.limit(0)).count() == 0


def fewest_bins(items: tuple[int, ...], capacity: int) -> int:
    """Try every bin for every item."""
    best = len(items)

    def put(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for room in {*bins}:
            if room >= items[i]:
                at = bins.index(room)
                put(i + 1, [*bins[:at], room - items[i], *bins[at + 1 :]])
        put(i + 1, [*bins, capacity - items[i]])

    put(0, [])
    return best


def test_plans_are_optimal_on_small_inputs():
    make = np.random.default_rng(3)
    better = 0
    for _ in range(150):
        capacity = int(make.integers(10, 40))
        items = sorted(make.integers(2, 1 + capacity * 2 // 3, make.integers(1, 10)).tolist(), reverse=True)
        counts = np.bincount(items, minlength=capacity + 1)
        plan = plan_sequences(counts)
        used = np.zeros_like(counts)
        for filling, times in plan:
            assert sum(n * k for n, k in filling) <= capacity
            for n, k in filling:
                used[n] += k * times
        assert (used == counts).all()
        bins, want = sum(times for _, times in plan), fewest_bins(tuple(items), capacity)
        assert sequences_needed(counts) <= want == bins
        better += bins < sum(times for _, times in best_fit(counts))
    assert better  # the search beats the best fit somewhere


def test_fillings_start_with_the_least_waste():
    counts = np.bincount([3, 4, 4, 5, 9], minlength=20)
    found = [sum(n * k for n, k in filling) for filling in itertools.islice(filter(None, fillings(counts, 12)), 3)]
    assert found[0] == 12 and found == sorted(found, reverse=True)
