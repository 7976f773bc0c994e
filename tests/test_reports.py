"""Dashboard reports without a plain-SQL statement: approximate and as-of queries."""

import datetime as dt
import math
import random

from barwise.operators import indicators, reports, staging
from barwise.sources import tables


def test_return_quantiles_within_rank_error(spark, sf_medium):
    ind = indicators.fact_indicators(staging.stage(tables.price_loads(spark, sf_medium)))
    got = {r["symbol"]: r for r in reports.return_quantiles(ind, accuracy=10000).collect()}
    values = {}
    for r in ind.where("daily_return IS NOT NULL").select("symbol", "daily_return").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for sym, xs in values.items():
        n = len(xs)
        assert got[sym]["n"] == n
        err = n / 10000 + 1
        for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = got[sym][col]
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            assert below <= p * n + err and at_or_below >= p * n - err, (sym, p, v)


def test_distinct_symbols_exact_and_sketch(spark, sf_medium):
    raw = tables.price_loads(spark, sf_medium)
    exact = {r["month"]: r["symbols"] for r in reports.distinct_symbols_per_month(raw).collect()}
    sketch = {r["month"]: r["symbols"] for r in reports.distinct_symbols_per_month(raw, rsd=0.02).collect()}
    brute = {}
    for r in staging.valid_rows(raw).select("date", "symbol").collect():
        brute.setdefault(r[0].replace(day=1), set()).add(r[1].upper())
    assert exact == {m: len(s) for m, s in brute.items()}
    assert set(sketch) == set(exact)
    assert all(abs(sketch[m] - exact[m]) <= max(2, 0.1 * exact[m]) for m in exact)


def test_forecast_position_is_an_as_of_match(spark):
    rng = random.Random(9)
    staged_rows, fc_rows = [], []
    for sym in ("AAA", "BBB", "CCC"):
        days = sorted(rng.sample(range(60), 20))
        for d in days:
            staged_rows.append((sym, dt.date(2024, 1, 1) + dt.timedelta(days=d), float(10 + rng.random())))
        for h in range(1, 8):
            ts = dt.datetime(2024, 1, 1) + dt.timedelta(days=50 + 3 * h)
            lo = 9.0 + rng.random()
            width = 0.0 if (sym == "CCC" and h == 1) else 1.5
            fc_rows.append((sym, ts, lo, lo + width))
    staged = spark.createDataFrame(staged_rows, "symbol string, trade_date date, close_price double")
    forecast = spark.createDataFrame(fc_rows, "series string, ts timestamp_ntz, lower_bound double, upper_bound double")
    as_of = "2024-02-25"
    got = {r["symbol"]: r for r in reports.forecast_position(staged, forecast, as_of).collect()}
    cut = dt.date(2024, 2, 25)
    for sym in ("AAA", "BBB", "CCC"):
        day, close = max((d, c) for s, d, c in staged_rows if s == sym and d <= cut)
        later = sorted(f for f in fc_rows if f[0] == sym and f[1] > dt.datetime.combine(day, dt.time()))
        if not later:
            assert sym not in got
            continue
        _, ts, lo, hi = later[0]
        r = got[sym]
        assert (r["trade_date"], r["ts"]) == (day, ts)
        if hi == lo:
            assert r["position"] is None
        else:
            assert math.isclose(r["position"], (close - lo) / (hi - lo), rel_tol=1e-12)
