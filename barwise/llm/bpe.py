"""Byte-pair encoding of whole texts with a published word-level vocabulary.

The merge loop runs on numpy arrays: the symbols of many words lie in one flat array, and each round
finds the lowest-ranked pair of every word by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import regex

#: Pieces of text kept with their ids between batches; at this many, the store starts anew.
CACHED_PIECES = 1_200_000
#: Characters of text whose new words are encoded together.
CHUNK_CHARS = 2_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file (JSON text), equal to the tokenizers library's."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (1 + max([*vocab.values(), *special.values()]))
        for name, i in [*vocab.items(), *special.items()]:
            self.names[i] = name
        self.size = len(self.names)
        self.plain = np.array([vocab[c] for c in byte_characters()])
        self.final = np.array([vocab[c + suffix] for c in byte_characters()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left, self.right = (np.array([vocab[m[i]] for m in merges]) for i in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in merges])
        keys = self.left * self.size + self.right
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special_ids = special
        self._forget()

    def _forget(self) -> None:
        self._pieces = _Numbered()
        self._first = np.zeros(0, np.int32)
        self._count = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.int32)

    def normal(self, text: str) -> str:
        # Lower-casing goes character by character: a final capital sigma has no special form.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def pieces(self, text: str) -> list[str]:
        """The text between blanks and line ends, where no word spans a border; special tokens follow a line end.

        No other piece holds one, so text that only becomes a special string in lower case stays text.
        """
        if self.special is None or not self.special.search(text):
            return self.normal(text).replace("\n", " ").split(" ")
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in (["\n" + part] if i % 2 else self.normal(part).replace("\n", " ").split(" "))]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word until no listed pair is left; words come back in order."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.keys)
        rank = np.full(len(symbols), none)
        changed = np.arange(len(symbols) - 1)
        while len(symbols) > 1:
            # Only pairs that hold a symbol made in the last round have another rank now.
            key = symbols[changed] * self.size + symbols[changed + 1]
            at = np.minimum(np.searchsorted(self.keys, key), none - 1)
            rank[changed] = np.where((self.keys[at] == key) & (word[changed] == word[changed + 1]), self.rank[at], none)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            going = lowest < none
            if not going.all():
                done.append((symbols[~going], word[~going]))
            hit = (rank == lowest) & going
            # In a run of one repeated symbol every second pair overlaps the one before it.
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], place, 0))
            hit &= (place - run) % 2 == 0
            symbols = np.where(hit, self.merged[np.minimum(rank, none - 1)], symbols)
            rank = np.where(hit, none, rank)
            keep = going & ~np.r_[False, hit[:-1]]
            symbols, word, rank, hit = symbols[keep], word[keep], rank[keep], hit[keep]
            changed = np.flatnonzero(hit[:-1] | hit[1:])
            if len(hit) and hit[-1]:
                rank[-1] = none
        done.append((symbols, word))
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are new to the store."""
        found = [[w] if w.isalpha() or w[:1] == "\n" else self.pattern.findall(w) for w in pieces]
        words = [w for some in found for w in some]
        raw = [w.encode() for w in words]
        size = np.array([len(w) for w in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.plain[data]
        last = np.cumsum(size) - 1
        symbols[last] = self.final[data[last]]
        ids, word = self.merge(symbols, np.repeat(np.arange(len(words)), size))
        count = np.bincount(word, minlength=len(words))
        first = np.cumsum(count) - count
        for i in [i for i, w in enumerate(words) if w[0] == "\n"]:
            ids[first[i]] = self._special_ids[words[i][1:]]
            ids[first[i] + 1 : first[i] + count[i]] = -1
            count[i] = 1
        ids = ids[ids >= 0]
        # From words to the pieces that they make up.
        end = np.cumsum([len(some) for some in found], dtype=np.int64)
        total = np.r_[0, np.cumsum(count)]
        start = total[np.r_[0, end[:-1]]]
        self._first = np.r_[self._first, (start + len(self._ids)).astype(np.int32)]
        self._count = np.r_[self._count, (total[end] - start).astype(np.int32)]
        self._ids = np.r_[self._ids, ids.astype(np.int32)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each whole text; a missing text counts as an empty one."""
        numbers: list[np.ndarray] = []
        chars = 0
        for text in texts:
            words = self.pieces(text) if text else []
            numbers.append(np.fromiter(map(self._pieces.__getitem__, words), np.int32, len(words)))
            chars += len(text or "")
            if chars >= CHUNK_CHARS:
                yield from self._ids_of(numbers)
                numbers, chars = [], 0
        yield from self._ids_of(numbers)

    def _ids_of(self, numbers: list[np.ndarray]) -> Iterator[np.ndarray]:
        if not numbers:
            return
        if self._pieces.fresh:
            self._learn(self._pieces.fresh)
            self._pieces.fresh = []
        word = np.concatenate(numbers)
        count = self._count[word]
        end = np.cumsum(count)
        shift = (self._first[word] - end + count).astype(np.int32)
        ids = self._ids[np.arange(end[-1] if len(end) else 0, dtype=np.int32) + np.repeat(shift, count)]
        if len(self._pieces) > CACHED_PIECES:
            self._forget()
        stop = np.r_[0, end][np.cumsum([len(n) for n in numbers])]
        yield from np.split(ids, stop[:-1])

    def decode(self, ids: Iterable[int]) -> str:
        """The token names with a space between, as the library writes a vocabulary without decoder."""
        return " ".join(map(self.names.__getitem__, ids))


class _Numbered(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number
