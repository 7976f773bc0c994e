"""Sparse logistic regression trained by follow-the-regularised-leader, and text as arrays of code points."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

#: Characters of text whose features are worked out together.
CHUNK_CHARS = 250_000


@dataclass
class Leader:
    """Follow-the-regularised-leader for one or more classes.

    With one class the model is a logistic regression, with more a multinomial one. `rate` and `start`
    set the step of each weight, `l1` and `l2` the elastic-net penalty.
    """

    features: int
    classes: int
    rate: float = 0.5
    start: float = 0.1
    l1: float = 0.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        self.pull = np.zeros((self.features, self.classes))
        self.seen = np.zeros((self.features, self.classes))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        pace = (self.start + np.sqrt(self.seen[at])) / self.rate + self.l2
        return -np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0) / pace

    def learn(self, at: np.ndarray, value: np.ndarray, truth: np.ndarray) -> None:
        """One example: its distinct features with their values, and the wanted probability of each class."""
        weight = self.weights(at)
        slope = value[:, None] * (probabilities(value @ weight) - truth)
        seen = self.seen[at]
        grown = seen + slope**2
        self.pull[at] += slope - (np.sqrt(grown) - np.sqrt(seen)) / self.rate * weight
        self.seen[at] = grown


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Class probabilities along the last axis; a single column is a logistic score."""
    if scores.shape[-1] == 1:
        return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@functools.lru_cache(maxsize=1)
def signs() -> np.ndarray:
    """For every code point: 0 for white space, 1 for letters and digits, 2 for letters, 3 for other signs."""
    points = map(chr, range(sys.maxunicode + 1))
    return np.array([2 if c.isalpha() else 1 if c.isalnum() else 0 if c.isspace() else 3 for c in points], np.uint8)


def chunks(texts: list[str | None], change: Callable[[str], str] = str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of several whole texts in one row, each text after a line end, and where each begins."""
    waiting: list[str] = []
    chars = 0
    for text in texts:
        waiting.append("\n" + change(text or ""))
        chars += len(waiting[-1])
        if chars >= CHUNK_CHARS:
            yield _points(waiting)
            waiting, chars = [], 0
    if waiting:
        yield _points(waiting)


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.cumsum([0, *map(len, texts[:-1])])


def mean_rows(table: np.ndarray, feature: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the mean of the table's rows for its features; `first` is where each text's features begin."""
    size = np.diff(np.r_[first, len(feature)])
    total = np.zeros((len(first), table.shape[1]))
    if (some := size > 0).any():
        # One column at a time, so that a long text needs one number per feature and not a row.
        for i, column in enumerate(table.T.copy()):
            total[some, i] = np.add.reduceat(column[feature], first[some], dtype=np.float64)
    return total / np.maximum(size, 1)[:, None]
