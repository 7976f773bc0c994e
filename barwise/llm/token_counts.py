"""Token counts from a vocabulary compiled into deterministic finite-state transducers.

Two transducers read a text. The first splits it into words; it has five states, so a chunk of text is
a map from entry state to exit state, and the maps of all chunks compose in a parallel prefix scan. The
second reads the bytes of a word and annotates each transition with the change in the word's token
count. Every word ends in its start state, so all words advance side by side. Its transitions are
compiled when a text first needs them.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable

import numpy as np

from barwise.llm.bpe import WordBpe

#: Characters of text that are counted together.
CHUNK_CHARS = 1_000_000
#: Characters per chunk whose state map is worked out on its own.
CHUNK = 64
#: States kept at a time; beyond, the transducer is compiled anew from the words that come.
STATES = 300_000

SPACE, LETTER, NUMBER, OTHER, SHORT, LONG = range(6)
#: Next state by state and character class. States: 0 before a word, 1 in letters, 2 in other signs,
#: 3 and 4 one and two characters before the end of a contraction such as 's or 're.
NEXT = np.array([[0, 1, 0, 2, 3, 4], [0, 1, 0, 2, 3, 4], [0, 1, 0, 2, 2, 2], [0] * 6, [3] * 6], np.uint8)
#: Whether the character starts a word.
STARTS = np.array([[0, 1, 1, 1, 1, 1], [0, 0, 1, 1, 1, 1], [0, 1, 1, 0, 0, 0], [0] * 6, [0] * 6], bool)
#: Characters that the word pattern takes as white space; the general category alone does not tell.
CONTROL_SPACES = "\t\n\v\f\r\x85"


def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    kind = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    classes = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    classes[[ord(c) for c in CONTROL_SPACES]] = SPACE
    return classes


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Which characters start a word, for one long row of character classes."""
    n = -(-len(classes) // CHUNK)
    rows = np.zeros((n, CHUNK), np.uint8)
    rows.ravel()[: len(classes)] = classes
    state = np.broadcast_to(np.arange(5, dtype=np.uint8)[:, None], (5, n))
    for i in range(CHUNK):
        state = NEXT[state, rows[:, i]]
    # Prefix scan: after each step, a map covers twice as many chunks before its own.
    maps, step = np.ascontiguousarray(state.T), 1
    while step < n:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    state = np.r_[np.zeros(1, np.uint8), maps[:-1, 0]]
    starts = np.zeros((n, CHUNK), bool)
    for i in range(CHUNK):
        starts[:, i] = STARTS[state, rows[:, i]]
        state = NEXT[state, rows[:, i]]
    return starts.ravel()[: len(classes)]


class WordTransducer:
    """Counts the tokens of words, symbol by symbol.

    After a prefix of a word, the last token of its encoding is the one token that ends there and may
    follow the last token of what lies before it. A state therefore holds, for every place from which
    a longer token may still reach further, the position in the tree of token texts, the last token
    before that place and the tokens counted since.
    """

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.merge_rank = dict(zip(zip(bpe.left.tolist(), bpe.right.tolist()), range(len(bpe.left))))
        base = [*bpe.plain.tolist(), *bpe.final.tolist()]
        text = {t: (s,) for s, t in enumerate(base)}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b, t) in enumerate(zip(bpe.left.tolist(), bpe.right.tolist(), bpe.merged.tolist())):
            text[t] = text[a] + text[b]
            self.parts[t] = (a, b, rank)
        # Tokens that no text of their own yields can't end a prefix.
        tokens = list(text)
        flat = np.array([base[s] for t in tokens for s in text[t]])
        ids, word = bpe.merge(flat, np.repeat(np.arange(len(tokens)), [len(text[t]) for t in tokens]))
        alone = np.bincount(word, minlength=len(tokens)) == 1
        self.child: dict[int, int] = {}
        self.token_at = [-1]
        for t, whole in zip(tokens, alone):
            node = 0
            for s in text[t]:
                node = self.child.setdefault(node * 512 + s, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            if whole:
                self.token_at[node] = t
        self.inner = {k // 512 for k in self.child}
        self.follows: dict[tuple[int, int], bool] = {}
        self.edges = {t: (self._edge(t, 1), self._edge(t, 0)) for t in tokens}
        self._reset()

    def _reset(self) -> None:
        self.states = {((0, -1, 0),): 0}
        self.live = [((0, -1, 0),)]
        self.column = np.full(512, -1)
        self.columns = 0
        # Next state times 256, plus the change in tokens and 128; -1 until compiled.
        self.table = np.full((1024, 64), -1, np.int32)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that stand at the token's right or left edge while it forms, each with the rank that ends it."""
        out, until = [], len(self.merge_rank)
        while token in self.parts:
            out.append((token, until))
            until, token = self.parts[token][2], self.parts[token][side]
        return [*out, (token, until)]

    def _may_follow(self, a: int, b: int) -> bool:
        """Whether the texts of two tokens, joined, are encoded as these two tokens."""
        if (known := self.follows.get((a, b))) is None:
            crossing = ((self.merge_rank.get((x, y)), p, q) for x, p in self.edges[a][0] for y, q in self.edges[b][1])
            known = self.follows[a, b] = not any(r is not None and r < p and r <= q for r, p, q in crossing)
        return known

    def _compile(self, state: int, symbol: int) -> None:
        found, count, going = -1, 0, []
        for node, last, since in self.live[state]:
            if (node := self.child.get(node * 512 + symbol)) is None:
                continue
            token = self.token_at[node]
            if found < 0 <= token and (last < 0 or self._may_follow(last, token)):
                found, count = token, since + 1
            if node in self.inner:
                going.append((node, last, since))
        if symbol >= 256:
            after = 0
        else:
            key = (*((node, last, since - count) for node, last, since in going), (0, found, 0))
            after = self.states.setdefault(key, len(self.live))
            if after == len(self.live):
                self.live.append(key)
        if self.column[symbol] < 0:
            self.column[symbol], self.columns = self.columns, self.columns + 1
        rows, columns = self.table.shape
        if len(self.live) > rows or self.columns > columns:
            grown = np.full((max(rows, 2 * rows * (len(self.live) > rows)), max(columns, 2 * columns * (self.columns > columns))), -1, np.int32)
            grown[:rows, :columns] = self.table
            self.table = grown
        self.table[state, self.column[symbol]] = after * 256 + count + 128

    def count(self, symbols: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Tokens of each word; symbols are bytes, plus 256 for the last of a word."""
        if len(self.live) > STATES:
            self._reset()
        order = np.argsort(-size, kind="stable")
        longer = np.searchsorted(-size[order], -np.arange(1, (size.max() if len(size) else 0) + 1), side="right")
        at, total, state = first[order], np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for i, n in enumerate(longer.tolist()):
            symbol = symbols[at[:n] + i]
            step = self._steps(state[:n], symbol)
            state[:n] = step >> 8
            total[:n] += (step & 255) - 128
        out = np.empty_like(total)
        out[order] = total
        return out

    def _steps(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        column = self.column[symbol]
        step = np.where(column < 0, -1, self.table[state, column])
        if (unknown := step < 0).any():
            for key in np.unique(state[unknown] * 512 + symbol[unknown]).tolist():
                self._compile(*divmod(key, 512))
            step = self.table[state, self.column[symbol]]
        return step


class TokenCounter:
    """Counts the tokens of whole texts for one vocabulary file (JSON text)."""

    def __init__(self, vocabulary: str):
        self.bpe = WordBpe(vocabulary)
        self.words = WordTransducer(self.bpe)
        self.classes = character_classes()

    def counts(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; a missing text counts as an empty one."""
        out: list[int] = []
        waiting: list[tuple[int, str]] = []
        chars = 0
        for text in texts:
            parts = self.bpe.special.split(text) if text and self.bpe.special else [text or ""]
            waiting += [(len(out), self.bpe.normal(part)) for part in parts[::2]]
            out.append(len(parts) // 2)  # each special token counts once
            chars += len(text or "")
            if chars >= CHUNK_CHARS:
                self._add(waiting, out)
                waiting, chars = [], 0
        self._add(waiting, out)
        return out

    def _add(self, parts: list[tuple[int, str]], out: list[int]) -> None:
        if not parts:
            return
        text = " ".join(part for _, part in parts) + " "
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self.classes[points]
        after, second = np.r_[points[1:], 0], np.r_[points[2:], 0, 0]
        for short in "stmd":
            classes[(points == ord("'")) & (after == ord(short))] = SHORT
        for a, b in ("re", "ve", "ll"):
            classes[(points == ord("'")) & (after == ord(a)) & (second == ord(b))] = LONG
        starts, inside = word_starts(classes), classes != SPACE
        # From characters to their bytes, without white space.
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        data = np.frombuffer(text.encode(), np.uint8)[np.repeat(inside, width)].astype(np.int64)
        place = np.cumsum(width * inside) - width
        first = place[starts]
        size = np.diff(np.r_[first, len(data)])
        data[first + size - 1] += 256
        tokens = np.r_[0, np.cumsum(self.words.count(data, first, size))]
        ends = np.cumsum([len(part) + 1 for _, part in parts])
        upto = tokens[np.cumsum(starts)[ends - 1]]
        for (i, _), n in zip(parts, np.diff(np.r_[0, upto]).tolist()):
            out[i] += n
