"""The shared return model against a NumPy least-squares fit and a plain recursive forecast."""

import datetime as dt
import math
import random
from statistics import NormalDist

import numpy as np

from barwise.operators import learned
from barwise.sources import store

SCHEMA = "series string, ts timestamp, value double"


def _rows(seed):
    rng = random.Random(seed)
    out = []
    for name, n in (("A", 90), ("B", 70), ("C", 20)):
        v = 50.0 + 10 * rng.random()
        for i in range(n):
            v *= 1 + rng.gauss(0.0005, 0.02)
            out.append((name, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), v))
    return out


def _features(values):
    """(features, label) of every usable row of one series."""
    out = []
    for t in range(len(values) - 1):
        if t < 29:
            continue
        r = [values[t - k] / values[t - k - 1] - 1 for k in range(5)]
        dist = values[t] / (sum(values[t - 29 : t + 1]) / 30) - 1
        out.append((r + [dist], values[t + 1] / values[t] - 1))
    return out


def test_fit_and_forecast_equal_plain_computation(spark):
    rows = _rows(11)
    series = {}
    for name, _, v in rows:
        series.setdefault(name, []).append(v)
    xs, ys = [], []
    for values in series.values():
        for x, y in _features(values):
            xs.append(x)
            ys.append(y)
    x = np.column_stack([np.ones(len(xs)), np.array(xs)])
    beta, *_ = np.linalg.lstsq(x, np.array(ys), rcond=None)
    resid = np.array(ys) - x @ beta
    n = len(ys)
    sd = math.sqrt(float(np.mean(resid**2))) * math.sqrt(n / (n - 7))

    folder = store.new_folder(spark, "learned")
    got = learned.train_and_forecast(spark, spark.createDataFrame(rows, SCHEMA), folder, horizon=7, level=0.95)
    model, saved_sd = learned.load(spark, folder)
    assert np.allclose(model.coefficients.toArray(), beta[1:], rtol=1e-6, atol=1e-9)
    assert math.isclose(model.intercept, beta[0], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(saved_sd, sd, rel_tol=1e-6)

    z = NormalDist().inv_cdf(0.975)
    by_series = {}
    for r in got.collect():
        by_series.setdefault(r["series"], []).append(r)
    assert set(by_series) == {"A", "B"}  # C is too short to forecast
    for name, out in by_series.items():
        closes = series[name][-30:]
        for step in sorted(out, key=lambda r: r["h"]):
            last = closes[::-1]
            feats = [last[k] / last[k + 1] - 1 for k in range(5)] + [last[0] / (sum(closes) / 30) - 1]
            nxt = last[0] * (1 + beta[0] + float(np.dot(beta[1:], feats)))
            half = z * sd * math.sqrt(step["h"]) * abs(nxt)
            assert math.isclose(step["forecast"], nxt, rel_tol=1e-6)
            assert math.isclose(step["upper_bound"] - step["lower_bound"], 2 * half, rel_tol=1e-5)
            closes = closes[1:] + [nxt]
