"""Drift forecaster: fit status, weekday steps and hold-out scores against plain loops."""

import datetime as dt
import math
import random
import statistics
from statistics import NormalDist

from barwise.operators import forecast

SCHEMA = "series string, ts timestamp, value double"


def _series(rng, name, n, start=dt.datetime(2024, 1, 1)):
    v = 100.0
    out = []
    for i in range(n):
        v += rng.uniform(-2, 2.5)
        out.append((name, start + dt.timedelta(days=i), v))
    return out


def _fit(values):
    n = len(values)
    diffs = [b - a for a, b in zip(values, values[1:])]
    return (values[-1] - values[0]) / (n - 1), statistics.stdev(diffs)


def _predict(values, horizon, level):
    drift, sigma = _fit(values)
    z = NormalDist().inv_cdf((1 + level) / 2)
    m = len(values) - 1
    out = []
    for h in range(1, horizon + 1):
        f = values[-1] + h * drift
        half = z * sigma * math.sqrt(h * (1 + h / m))
        out.append((f, f - half, f + half))
    return out


def test_fit_status_for_odd_series(spark):
    t = dt.datetime(2024, 1, 1)
    day = dt.timedelta(days=1)
    rows = [
        ("null_value", t, 1.0), ("null_value", t + day, None), ("null_value", t + 2 * day, 3.0),
        ("nan", t, 1.0), ("nan", t + day, float("nan")), ("nan", t + 2 * day, 3.0),
        ("inf", t, 1.0), ("inf", t + day, float("inf")), ("inf", t + 2 * day, 3.0),
        ("dup", t, 1.0), ("dup", t, 2.0), ("dup", t + day, 3.0),
        ("short", t, 1.0), ("short", t + day, 2.0),
        ("good", t, 1.0), ("good", t + day, 2.0), ("good", t + 2 * day, 4.0),
    ]
    got = {r["series"]: r for r in forecast.fit_drift(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: v["status"] for k, v in got.items()} == {
        "null_value": "invalid_value",
        "nan": "invalid_value",
        "inf": "invalid_value",
        "dup": "duplicate_timestamp",
        "short": "too_short",
        "good": "ok",
    }
    assert got["good"]["drift"] == 1.5
    assert math.isclose(got["good"]["sigma"], statistics.stdev([1.0, 2.0]))
    assert all(got[k]["drift"] is None for k in got if k != "good")


def test_weekday_steps_skip_weekends(spark):
    starts = [dt.datetime(2024, 1, 1) + dt.timedelta(days=k) for k in range(7)]  # Monday to Sunday
    df = spark.createDataFrame([(s,) for s in starts], "last_ts timestamp")
    from pyspark.sql import functions as F

    cols = [forecast.step_time(F.col("last_ts"), F.lit(h), "weekday").alias(f"h{h}") for h in range(1, 8)]
    for row in df.select("last_ts", *cols).collect():
        expected, t = [], row["last_ts"]
        while len(expected) < 7:
            t += dt.timedelta(days=1)
            if t.weekday() < 5:
                expected.append(t)
        assert [row[f"h{h}"] for h in range(1, 8)] == expected


def test_predict_equals_plain_formula(spark):
    rng = random.Random(1)
    rows = _series(rng, "A", 40) + _series(rng, "B", 9)
    model = forecast.fit_drift(spark.createDataFrame(rows, SCHEMA))
    got = forecast.predict(model, horizon=5, level=0.9).orderBy("series", "h").collect()
    for name in ("A", "B"):
        values = [r[2] for r in rows if r[0] == name]
        mine = [(r["forecast"], r["lower_bound"], r["upper_bound"]) for r in got if r["series"] == name]
        for a, e in zip(mine, _predict(values, 5, 0.9), strict=True):
            assert all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, e))


def test_backtest_equals_refits_by_hand(spark):
    rng = random.Random(2)
    rows = _series(rng, "A", 30) + _series(rng, "B", 12) + _series(rng, "C", 4)
    horizon, origins = 3, 4
    got = {
        (r["series"], r["origin_ts"]): r
        for r in forecast.backtest(spark.createDataFrame(rows, SCHEMA), origins, horizon, 0.95).collect()
    }
    expected = {}
    for name in ("A", "B", "C"):
        pts = [(r[1], r[2]) for r in rows if r[0] == name]
        n = len(pts)
        for j in range(1, origins + 1):
            cut = n - horizon * j
            if cut < 3:
                continue
            train = [v for _, v in pts[:cut]]
            fc = _predict(train, horizon, 0.95)
            actual = [v for _, v in pts[cut : cut + horizon]]
            mae = sum(abs(f[0] - a) for f, a in zip(fc, actual)) / horizon
            cov = sum(f[1] <= a <= f[2] for f, a in zip(fc, actual)) / horizon
            expected[(name, pts[cut - 1][0])] = (mae, cov)
    assert set(got) == set(expected)
    for k, (mae, cov) in expected.items():
        assert math.isclose(got[k]["mae"], mae, rel_tol=1e-9)
        assert math.isclose(got[k]["coverage"], cov, rel_tol=1e-12)


def test_metrics_hold_out_the_last_rows(spark):
    rng = random.Random(3)
    rows = _series(rng, "A", 20)
    got = forecast.forecast_metrics(spark.createDataFrame(rows, SCHEMA), horizon=7).collect()[0]
    values = [r[2] for r in rows]
    fc = _predict(values[:-7], 7, 0.95)
    actual = values[-7:]
    errs = [f[0] - a for f, a in zip(fc, actual)]
    assert math.isclose(got["mae"], sum(abs(e) for e in errs) / 7, rel_tol=1e-9)
    assert math.isclose(got["mse"], sum(e * e for e in errs) / 7, rel_tol=1e-9)
    assert math.isclose(got["mape"], sum(abs(e) / abs(a) for e, a in zip(errs, actual)) / 7, rel_tol=1e-9)


def test_saved_model_forecasts_like_the_fitted_one(spark):
    from barwise.plans import batch
    from barwise.sources import store

    rng = random.Random(4)
    rows = _series(rng, "A", 25) + _series(rng, "B", 2)
    model = forecast.fit_drift(spark.createDataFrame(rows, SCHEMA))
    root = store.new_folder(spark, "models")
    batch.save_model(spark, model, root, "m")
    batch.save_model(spark, model.where("series = 'A'"), root, "m")  # replaced by name
    loaded = batch.load_model(spark, root, "m")
    direct = sorted(tuple(r) for r in forecast.forecast_table(model.where("series = 'A'")).collect())
    assert sorted(tuple(r) for r in forecast.forecast_table(loaded).collect()) == direct


def test_actuals_and_forecast_rows_have_one_kind(spark):
    rng = random.Random(6)
    rows = _series(rng, '"A"', 12)
    train = spark.createDataFrame([(r[1], r[2], r[0]) for r in rows], "date_v1 timestamp, close double, symbol string")
    fcast = forecast.forecast_table(forecast.fit_drift(spark.createDataFrame(rows, SCHEMA)), 7, 0.95)
    both = forecast.actuals_and_forecast(train, fcast).collect()
    assert len(both) == 12 + 7
    for r in both:
        assert (r["actual"] is None) != (r["forecast"] is None)
        assert (r["forecast"] is None) == (r["lower_bound"] is None) == (r["upper_bound"] is None)
    assert {r["symbol"] for r in both if r["forecast"] is not None} == {"A"}
