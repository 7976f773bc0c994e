"""Vector codes and whitening against plain numpy versions, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from barwise.llm import jobs
from barwise.llm.codes import codebook_digest, encode_vectors, grow, members, nearest
from barwise.llm.whitening import eigenvectors, fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, label int, embedding array<float>, code string, whitened int"


def rows_with_odd_ones(n: int, size: int) -> list[tuple]:
    """Vectors in clusters, with repeats, ties, missing labels and some that take no part."""
    make = np.random.default_rng(n)
    centres = make.normal(size=(6, size))
    rows = [(i * 11 % n, i % 3 or None, v, "x", 1) for i, v in enumerate((centres[make.integers(6, size=n)] + 0.1 * make.normal(size=(n, size))).tolist())]
    one = rows[0][2]
    return rows + [rows[1], rows[1], (n, 1, None, "x", 1), (n + 1, 1, [None, *one[1:]], "x", 1), (n + 2, 1, [float("nan"), *one[1:]], "x", 1), (n + 3, 1, [], "x", 1), (None, 1, one, "x", 1)]


def complete(rows: list[tuple]) -> list[tuple]:
    return [(i, label, np.array(v, np.float32).astype(float)) for i, label, v, *_ in rows if v and None not in v and np.isfinite(v).all()]


def test_whole_nodes_and_single_parts_get_their_nearest_entry():
    make = np.random.default_rng(1)
    for trees, points, entries, spread in ((8, 500, 16, 3), (2, 900, 5, 400), (3, 1, 1, 5), (1, 200, 7, 1)):
        points, entries = make.integers(-spread, spread, (trees * points, 3)), make.integers(-spread, spread, (trees * entries, 3))
        grown = grow(points, trees, 32)
        node, of_node, point, of_point = nearest(grown, points, grow(entries, trees, 1), entries, trees)
        found = np.full(len(points), -1)
        own, count = members(grown, node)
        found[own], found[point] = np.repeat(of_node, count), of_point
        apart = ((points.reshape(trees, -1, 1, 3) - entries.reshape(trees, 1, -1, 3)) ** 2).sum(axis=3)
        assert (found.reshape(trees, -1) == apart.argmin(axis=2) + np.arange(trees)[:, None] * (len(entries) // trees)).all()


def plain_codes(rows: list[tuple], parts: int, size: int, rounds: int) -> tuple[list[tuple], np.ndarray]:
    rows = sorted(complete(rows), key=lambda r: (r[0] is None, r[0] or 0))
    vectors = np.floor(4096 * np.array([v for *_, v in rows])).astype(int).reshape(len(rows), parts, -1)
    books = vectors[:size].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
        near = apart.argmin(axis=2)
        for part in range(0 if last else parts):
            for entry in set(near[:, part].tolist()):
                books[part, entry] = np.floor_divide(vectors[near[:, part] == entry, part].sum(axis=0), (near[:, part] == entry).sum())
    error = apart.min(axis=2).sum(axis=1)
    return [(i, label, "".join(f"{c:02x}" for c in own), int(e)) for (i, label, _), own, e in zip(rows, near, error)], books


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr("barwise.llm.codes.BLOCK", 100)
    rows = rows_with_odd_ones(700, 12)
    found, books = encode_vectors(spark.createDataFrame(rows, SCHEMA), parts=4, size=5, rounds=4)
    want, plain = plain_codes(rows, 4, 5, 4)
    assert (books == plain).all() and sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    few, books = encode_vectors(spark.createDataFrame(rows[:2], SCHEMA), parts=4)
    assert books.shape == (4, 2, 3) and {r.error for r in few.collect()} == {0}
    assert encode_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    with pytest.raises(ValueError, match="one length"):
        encode_vectors(spark.createDataFrame(rows, SCHEMA), parts=5)


def test_eigenvectors_of_close_equal_and_missing_values():
    make = np.random.default_rng(3)
    turned = np.linalg.qr(make.normal(size=(24, 24)))[0]
    some = make.normal(size=(10, 24))
    for values in (np.arange(24.0), 10.0 ** -np.arange(24), [1.0] * 12 + [2.0] * 12, [1.0] * 12 + [1 + 1e-14] * 6 + [3.0] * 6, [0.0] * 24):
        check_eigenvectors(turned @ np.diag(values) @ turned.T)
    for matrix in (some.T @ some, np.eye(5), np.array([[0.0, 1.0], [1.0, 0.0]]), np.ones((1, 1))):
        check_eigenvectors(matrix)


def check_eigenvectors(matrix: np.ndarray) -> None:
    axes = eigenvectors(matrix)
    own = axes.T @ matrix @ axes
    size = max(np.linalg.norm(matrix), 1e-300)
    assert np.allclose(axes.T @ axes, np.eye(len(matrix)), atol=1e-13)
    assert np.linalg.norm(own - np.diag(np.diag(own))) < 1e-13 * size
    assert np.allclose(np.sort(np.diag(own)), np.linalg.eigvalsh(matrix), atol=1e-13 * size)


def test_whitened_vectors_have_unit_covariance(spark):
    rows = rows_with_odd_ones(400, 6)
    vectors = spark.createDataFrame(rows, SCHEMA).drop("whitened")
    model = fit_whitening(vectors, 4)
    found = whiten(vectors, model)
    values = np.array([v for *_, v in complete(rows)])
    centred = values - values.mean(axis=0)
    spread, axes = np.linalg.eigh(centred.T @ centred / len(values))
    assert model.count == len(values) and np.allclose(model.spread, spread[::-1][:4]) and np.isclose(model.trace, spread.sum())
    got = found.collect()
    want = np.abs(centred @ axes[:, ::-1][:, :4] / np.sqrt(spread[::-1][:4]))
    assert np.allclose(np.sort(np.abs([r.whitened for r in got]), axis=0), np.sort(want, axis=0)) and found.columns == ["vec_id", "label", "embedding", "code", "whitened"]
    assert identity_error(found) < 1e-12


def test_vectors_without_spread_have_no_components(spark):
    same = spark.createDataFrame([(1, 1, [1.0, 2.0], "", 1)] * 3, SCHEMA).drop("whitened")
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 3
    assert fit_whitening(same.limit(0)) is None and whiten(same, None).count() == 0
    with pytest.raises(ValueError, match="different lengths"):
        fit_whitening(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "embedding array<double>"))


def test_jobs_report_labels_and_exact_deviations(spark, tmp_path):
    rows = rows_with_odd_ones(300, 16)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    want, books = plain_codes(rows, 8, 16, 6)
    totals: dict = {}
    for _, label, _, error in want:
        totals[label] = totals.get(label, 0) + error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert codebook_digest(books) == digest
    found = jobs.vector_codes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(i, code, error, totals[label], digest) for i, label, code, error in want], key=str)

    numbers = [(i, [int(np.floor(64 * x)) + 1000000 for x in v]) for i, _, v in complete(rows)]
    sums = [sum(column) for column in zip(*(v for _, v in numbers))]
    found = jobs.whitened_vectors(spark, str(tmp_path)).collect()
    deviations = [(i, component, len(numbers), sum((len(numbers) * x - s) ** 2 for x, s in zip(v, sums))) for i, v in numbers for component in range(1, 17)]
    assert sorted((tuple(r[:4]) for r in found), key=str) == sorted(deviations, key=str)
    assert {r.identity_error for r in found}.pop() < 1e-10 and np.isclose(sum({r.component: r.explained for r in found}.values()), 1)
    spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.vector_codes(spark, str(tmp_path)).count() == jobs.whitened_vectors(spark, str(tmp_path)).count() == 0
