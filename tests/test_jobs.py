"""Jobs over whole tables against plain loops over what they read."""

import datetime as dt
import math

import pytest

from barwise.operators import indicators, quality
from barwise.plans import batch, incremental
from barwise.sources import store, tables
from tests import plain
from tests.frames import assert_same_rows
from tests.test_incremental import RAW
from tests.test_quality import _odd_raw


@pytest.fixture(scope="module")
def series(spark, sf_small):
    return plain.series_of(plain.staged_winners(plain.table(spark, sf_small, "price_loads")))


def drift_forecast(values: list[float], steps: int = 7) -> list[tuple[float, float, float]]:
    m = len(values) - 1
    changes = [b - a for a, b in zip(values, values[1:])]
    mean = sum(changes) / m
    sigma = math.sqrt(sum((c - mean) ** 2 for c in changes) / (m - 1))
    out = []
    for h in range(1, steps + 1):
        middle, half = values[-1] + h * (values[-1] - values[0]) / m, 1.959963984540054 * sigma * math.sqrt(h * (1 + h / m))
        out.append((middle, middle - half, middle + half))
    return out


def test_forecast_reports_equal_a_plain_loop(spark, sf_small, series):
    axis, band = [], []
    for symbol, bars in series.items():
        midnight = lambda day: dt.datetime.combine(day, dt.time())
        axis += [(symbol, midnight(b["trade_date"]), "actual", float(b["close_price"])) for b in bars]
        if len(bars) >= 3:
            for h, (middle, low, high) in enumerate(drift_forecast([float(b["close_price"]) for b in bars]), 1):
                day = midnight(bars[-1]["trade_date"] + dt.timedelta(days=h))
                axis.append((symbol, day, "forecast", middle))
                band.append((symbol, day, middle, low, high, high - low))
    got = batch.actual_vs_forecast(spark, sf_small).select("symbol", "date", "kind", "value")
    assert_same_rows([tuple(r) for r in got.collect()], axis, key_cols=3)
    got = batch.forecast_range(spark, sf_small).select("symbol", "date", "forecast", "lower_bound", "upper_bound", "width")
    assert_same_rows([tuple(r) for r in got.collect()], band, key_cols=2)


def test_drift_errors_on_held_out_rows(spark, sf_small, series):
    found = {(r["series"], r["model"]): r for r in batch.learned_forecast_metrics(spark, sf_small).collect()}
    want = {symbol: bars for symbol, bars in series.items() if len(bars) >= 10}
    assert {s for s, model in found if model == "drift"} == set(want)
    for symbol, bars in want.items():
        values = [float(b["close_price"]) for b in bars]
        errors = [abs(middle - a) for (middle, *_), a in zip(drift_forecast(values[:-7]), values[-7:])]
        assert found[symbol, "drift"]["mae"] == pytest.approx(sum(errors) / 7) and found[symbol, "drift"]["steps"] == 7
    learned = [r for (_, model), r in found.items() if model == "learned"]
    assert learned and all(r["steps"] == 7 and r["mae"] >= 0 and r["mse"] >= r["mae"] ** 2 * (1 - 1e-9) for r in learned)


def test_indicators_as_of_read_what_was_known_then(spark, sf_small):
    instant = dt.datetime(2022, 6, 30)
    order = {r.load_id: (r.started_at, r.load_id) for r in plain.table(spark, sf_small, "load_runs") if r.started_at <= instant}
    loads: dict = {}
    for row in plain.table(spark, sf_small, "price_loads"):
        if row.load_id in order and plain.is_valid(row):
            own = plain.bar(row)
            bars = loads.setdefault(order[row.load_id], {})
            key = own["symbol"], own["trade_date"]
            bars[key] = max(bars.get(key, own), own, key=plain.value_order)
    known: dict = {}
    for load in sorted(loads):
        for key, own in loads[load].items():
            if key not in known or known[key]["close_price"] != own["close_price"]:
                known[key] = own
    staged = spark.createDataFrame([tuple(b.values()) for b in known.values()], tables.STAGED_BARS)
    expected = [tuple(r) for r in indicators.fact_indicators(staged).collect()]
    assert expected
    assert_same_rows([tuple(r) for r in batch.indicators_as_of(spark, sf_small).collect()], expected, key_cols=2)


def test_wide_extract_keeps_the_whole_bars_of_its_window(spark, sf_small):
    want = []
    for row in plain.table(spark, sf_small, "wide_bars"):
        if dt.date(2026, 12, 31) - dt.timedelta(days=180) < row["date"] <= dt.date(2026, 12, 31):
            for name in row.__fields__[1:]:
                own = row[name]
                if own is not None and not any(v is None or math.isnan(v) for v in own):
                    want.append((name.upper().replace("_", "."), row["date"], own["open"], own["close"], own["low"], own["high"], own["volume"]))
    assert want
    assert_same_rows([tuple(r) for r in batch.ingest_wide_extract(spark, sf_small).collect()], want)


def test_null_and_value_tests_count_rows(spark):
    raw = spark.createDataFrame(_odd_raw(), RAW)
    staged = spark.createDataFrame([("A", None, None), ("A", dt.date(2024, 1, 2), 1.0), ("B", dt.date(2024, 1, 2), None), (None, None, 2.0)], "symbol string, trade_date date, close_price double")
    found = {(r["relation"], r["column"]): r["failures"] for r in quality.check_not_null(raw, staged, staged.limit(0)).collect()}
    want = {("price_loads", "symbol"): 1, ("price_loads", "date"): 1, ("stg_prices", "symbol"): 1, ("stg_prices", "trade_date"): 2, ("stg_prices", "close_price"): 2}
    assert found == {**want, **{("fact_indicators", c): 0 for c in ("symbol", "trade_date", "close_price")}}
    accepted = quality.check_accepted_values(staged, spark.createDataFrame([("B",), (None,)], "symbol string"))
    assert [tuple(r) for r in accepted.collect()] == [("A", 2)]


@pytest.mark.parametrize("valid", [True, False])
def test_counts_taken_while_writing_equal_those_of_a_scan(spark, valid):
    rows = [r for r in _odd_raw() if valid or r[1] is None or r[2] is None]
    raw = spark.createDataFrame(rows, RAW)
    master, runs = spark.createDataFrame([("AAA",)], "symbol string"), spark.createDataFrame([(1,)], "load_id bigint")
    root = store.new_folder(spark, "counted")
    summary, passed = incremental.transform_test_snapshot_job(spark, raw, master, runs, root, dt.datetime(2024, 1, 5), 1)
    staged, ind = (store.read_current(spark, f"{root}/{name}") for name in ("staged", "fact_indicators"))
    assert not passed
    assert_same_rows([tuple(r) for r in summary.collect()], [tuple(r) for r in quality.check_suite(raw, staged, ind, master, runs).collect()])
    assert summary.where("failures > 0 AND test = 'not_null'").count() == 2
