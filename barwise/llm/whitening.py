"""Whitened embeddings: principal components scaled to unit variance, found by spectral divide and conquer."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwise.llm.matrices import COMPLETE, matrix_sums, rows_by_length

#: Steps after which a polar decomposition has converged unless the matrix is singular.
STEPS = 12


class Whitening(NamedTuple):
    """What a table's vectors are whitened with."""

    count: int
    #: Sum of the vectors.
    total: np.ndarray
    #: Unit eigenvectors of the covariance as columns, and their eigenvalues, largest first.
    axes: np.ndarray
    spread: np.ndarray
    #: Sum of all eigenvalues, left out ones included.
    trace: float


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix by the QR-based dynamically weighted Halley iteration.

    For a matrix without eigenvalue 0 that is its sign: the same eigenvectors, with eigenvalues 1 and -1.
    `low` bounds the smallest singular value from below and sets the weights of each step.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), np.finfo(float).eps / 4
    for _ in range(STEPS):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.r_[np.sqrt(r) * x, np.eye(n)])[0], 2)
        last, x = x, q / r * x + (p - q / r) / np.sqrt(r) * upper @ lower.T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if 1 - low < 1e-15 and np.linalg.norm(x - last) < 1e-10:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift, or None if no shift parts them."""
    own = np.sort(np.diag(a))
    middle = len(own) // 2
    for shift in (np.median(own), own.mean(), (own[middle - 1] + own[middle]) / 2, own[0] / 2 + own[-1] / 2, *(own[:-1] + own[1:]) / 2):
        shifted = a - shift * np.eye(len(a))
        if not shifted.any():
            continue
        projector = (polar_factor(shifted) + np.eye(len(a))) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < len(a) or np.linalg.norm(projector @ projector - projector) > 1e-10:
            continue
        # The longest columns of a projector span its range well; a second pass cleans their basis.
        order = np.argsort(-np.diag(projector), kind="stable")
        basis = np.linalg.qr(projector[:, order[:rank]])[0]
        full = np.linalg.qr(projector @ basis, mode="complete")[0]
        upper, lower = full[:, :rank], full[:, rank:]
        if np.linalg.norm(lower.T @ a @ upper) <= 1e-13 * np.linalg.norm(a) * len(a):
            return upper, lower
    return None


def eigenvectors(a: np.ndarray, least: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix as columns, in no order.

    The polar factor of the shifted matrix gives the projector on the eigenvectors above the shift. The
    matrix is split into its actions on that subspace and on the rest, and each is split again. What no
    shift can part has one eigenvalue, up to rounding (`least`), and any basis will do.
    """
    least = np.finfo(float).eps * np.linalg.norm(a) if least is None else least
    if len(a) < 2 or np.linalg.norm(a - np.diag(np.diag(a))) <= least:
        return np.eye(len(a))
    parts = _halves(a)
    if parts is None:  # eigenvalues too close for a shift between them
        return _rotated(a, least)
    return np.hstack([basis @ eigenvectors(basis.T @ a @ basis, least) for basis in parts])


def _rotated(a: np.ndarray, least: float) -> np.ndarray:
    """Eigenvectors by plane rotations, for small blocks whose eigenvalues nearly agree."""
    a, axes = a.copy(), np.eye(len(a))
    for _ in range(30):
        if np.linalg.norm(a - np.diag(np.diag(a))) <= least:
            break
        for i in range(len(a) - 1):
            for j in range(i + 1, len(a)):
                angle = 0.5 * np.arctan2(2 * a[i, j], a[i, i] - a[j, j])
                turn = np.eye(len(a))
                turn[[i, j], [i, j]], turn[i, j], turn[j, i] = np.cos(angle), -np.sin(angle), np.sin(angle)
                a, axes = turn.T @ a @ turn, axes @ turn
    return axes


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The first `components` principal components of the table's vectors (column `embedding`).

    Vectors that are null or empty, or hold a null or non-finite component, don't count; repeated rows count
    each time. Vectors are centred before they are multiplied. Components without spread are left out, so
    there may be fewer. None if no vector counts; vectors of different length are an error.
    """
    rows = vectors.where(COMPLETE).select("embedding")

    def totals(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        return {size: np.r_[float(len(own)), own.sum(axis=0)] for size, own in rows_by_length(batch["embedding"])}

    found = matrix_sums(rows, totals)
    if not found:
        return None
    if len(found) > 1:
        raise ValueError(f"vectors have different lengths: {sorted(found)}")
    (size, (count, *total)), = found.items()
    total = np.array(total)

    def products(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        (_, own), = rows_by_length(batch["embedding"])
        centred = own - total / count
        return {0: (centred.T @ centred).ravel()}

    covariance = matrix_sums(rows, products)[0].reshape(size, size) / count
    axes = eigenvectors(covariance)
    spread = np.einsum("ij,ik,kj->j", axes, covariance, axes)
    order = np.argsort(-spread, kind="stable")[:components]
    order = order[spread[order] > size * np.finfo(float).eps * max(spread.max(), 0)]
    return Whitening(int(count), total, axes[:, order], spread[order], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Each vector's components scaled to unit variance, in the new column `whitened`, largest spread first.

    Rows that `fit_whitening` leaves out are left out here too; other columns pass as they are. The model is
    a matrix of the vectors' length and is sent to every task.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema) + ", whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    sent = vectors.sparkSession.sparkContext.broadcast((model.total / model.count, model.axes / np.sqrt(model.spread)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes = sent.value
        for batch in batches:
            if batch.num_rows:
                (_, own), = rows_by_length(batch["embedding"])
                found = (own - mean) @ axes
                ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * axes.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [*batch.schema.names, "whitened"])

    return vectors.where(COMPLETE).mapInArrow(run, schema)


def identity_error(whitened: DataFrame) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity matrix."""
    def products(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        return {size: np.c_[np.ones(len(own)), own].T @ np.c_[np.ones(len(own)), own] for size, own in rows_by_length(batch["whitened"])}

    found = matrix_sums(whitened.select("whitened"), products)
    if not found:
        return 0.0
    (size, total), = found.items()
    total = total.reshape(size + 1, size + 1) / total.flat[0]
    # The vectors are centred already, so what their means take away is tiny and nothing cancels.
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size)).max(initial=0.0))
