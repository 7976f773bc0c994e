"""Incremental merges and refreshes against recomputing everything at once."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from barwise.operators import indicators, replay, staging
from barwise.plans import incremental
from barwise.sources import store
from tests.frames import assert_same_rows

RAW = (
    "load_id bigint, symbol string, date date, open double, close double, "
    "min double, max double, volume double, loaded_at timestamp"
)


def _raw_loads(seed, loads=6, days=45):
    """Made-up deliveries: each load re-sends a trailing window, revising some bars."""
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 3, 1)
    d0 = dt.date(2024, 1, 1)
    rows = []
    for load in range(1, loads + 1):
        ts = t0 + dt.timedelta(hours=load)
        end = days - (loads - load) * 3
        for sym in ("AAA", "bbb", "CCC"):
            if sym == "CCC" and load < 4:
                continue  # a symbol that appears late
            for k in range(max(0, end - 20), end):
                if rng.random() < 0.1:
                    continue  # a bar missing from this delivery
                close = float(round(100 + k + rng.choice([0, 0, 0, 0.5, -0.25]), 2))
                rows.append((load, sym, d0 + dt.timedelta(days=k), close - 1, close, close - 2, close + 2, 1000.0 + k, ts))
        # An odd row: a NaN close is not a valid bar and must not count.
        rows.append((load, "AAA", d0, 1.0, float("nan"), 1.0, 1.0, 1.0, ts))
    return rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_merge_state_in_batches_equals_staging_all(spark):
    rows = _raw_loads(1)
    root = store.new_folder(spark, "state")
    state = incremental.stage_state(spark.createDataFrame([r for r in rows if r[0] <= 2], RAW))
    for load in range(3, 7):
        state, _ = incremental.merge_state(state, spark.createDataFrame([r for r in rows if r[0] == load], RAW))
        # Each merged state is stored and read back, as the jobs do between batches.
        state = spark.read.parquet(store.replace_table(state, root, allow_empty=True))
    expected = staging.stage(spark.createDataFrame(rows, RAW))
    assert_same_rows(_rows(state.select(*staging.STAGED_COLUMNS)), _rows(expected))


def test_refresh_indicators_equals_full_recompute(spark):
    rows = _raw_loads(2)
    before = spark.createDataFrame([r for r in rows if r[0] < 6], RAW)
    state = incremental.stage_state(before)
    old = indicators.fact_indicators(state.select(*staging.STAGED_COLUMNS))
    new_state, changed = incremental.merge_state(state, spark.createDataFrame([r for r in rows if r[0] == 6], RAW))
    refreshed = incremental.refresh_indicators(old, new_state.select(*staging.STAGED_COLUMNS), changed)
    expected = indicators.fact_indicators(staging.stage(spark.createDataFrame(rows, RAW)))
    assert_same_rows(_rows(refreshed), _rows(expected), key_cols=2)


def test_merge_current_is_order_free_and_idempotent(spark):
    rows = _raw_loads(3)
    loads = sorted({r[0] for r in rows})
    forward = None
    for load in loads:
        forward = incremental.merge_current(forward, spark.createDataFrame([r for r in rows if r[0] == load], RAW))
    backward = None
    for load in reversed(loads):
        backward = incremental.merge_current(backward, spark.createDataFrame([r for r in rows if r[0] == load], RAW))
    again = incremental.merge_current(forward, spark.createDataFrame(rows, RAW))
    # Plain loop: latest delivery per raw (symbol, date) among valid rows.
    best = {}
    for r in rows:
        if r[4] != r[4]:
            continue
        k = (r[1], r[2])
        if k not in best or (r[8], r[0]) > (best[k][8], best[k][0]):
            best[k] = r
    expected = [(r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[0], r[8]) for r in best.values()]
    for got in (forward, backward, again):
        assert_same_rows(_rows(got.select(*incremental.CURRENT_COLUMNS)), expected)


def test_history_of_all_run_days_equals_one_job_per_day(spark, sf_small):
    from barwise.operators import forecast
    from barwise.sources import tables

    raw, runs = tables.price_loads(spark, sf_small), tables.load_runs(spark, sf_small)
    days = sorted(r[0] for r in runs.select("run_date").where("run_date IS NOT NULL").distinct().collect())
    assert len(days) > 3
    revised, drifted = set(), []
    rows, forecasts = {}, {}
    for day in days:
        known = raw.join(runs.where(F.col("run_date") <= F.lit(day)).select("load_id"), "load_id", "left_semi")
        staged = staging.stage(known).cache()
        for row in _rows(indicators.fact_indicators(staged)):
            key = (row[0], row[1])
            if key in rows and repr(rows[key]) != repr(row):
                revised.add((*key, day))
            rows[key] = row
        series = forecast.as_series(forecast.training_input(staged))
        for r in forecast.forecast_table(forecast.fit_drift(series)).collect():
            if forecasts.get((r["series"], r["ts"])) != r["forecast"]:
                drifted.append((r["series"], r["ts"], day, r["forecast"], forecasts.get((r["series"], r["ts"])), r["upper_bound"]))
            forecasts[r["series"], r["ts"]] = r["forecast"]
    found = incremental.indicator_revisions(spark, sf_small).collect()
    assert {(r["symbol"], r["trade_date"], r["valid_from"].date()) for r in found} == revised
    latest = [r for r in found if r["valid_to"] is None]
    assert latest and all(repr(tuple(r[c] for c in indicators.INDICATOR_COLUMNS)) == repr(tuple(rows[r["symbol"], r["trade_date"]])) for r in latest)
    drift = incremental.forecast_drift(spark, sf_small).collect()
    got = [(r["series"], r["ts"], r["valid_from"].date(), r["forecast"], r["previous_forecast"], r["upper_bound"]) for r in drift]
    assert_same_rows(got, drifted, key_cols=3)


def test_untouched_buckets_keep_their_files(spark):
    rows = _raw_loads(5)
    root = store.new_folder(spark, "buckets")
    update = lambda own: incremental.update_indicators(spark, spark.createDataFrame(own, RAW), f"{root}/state", f"{root}/indicators")
    update([r for r in rows if r[0] < 6])
    before = {name: set(store.current_folders(spark, f"{root}/{name}")) for name in ("state", "indicators")}
    assert all(len(folders) == 3 for folders in before.values())
    last = [r for r in rows if r[0] == 6 and r[1] == "AAA"]
    update(last)
    for name, folders in before.items():
        assert len(folders & set(store.current_folders(spark, f"{root}/{name}"))) == 2
    expected = indicators.fact_indicators(staging.stage(spark.createDataFrame([r for r in rows if r[0] < 6] + last, RAW)))
    assert_same_rows(_rows(incremental.read_indicators(spark, f"{root}/indicators")), _rows(expected), key_cols=2)
    # The same rows again change no indicator, so none of their files is written anew.
    kept = store.current_folders(spark, f"{root}/indicators")
    update(last)
    assert store.current_folders(spark, f"{root}/indicators") == kept


def test_an_update_rewrites_only_the_years_that_it_changes(spark):
    """A late bar of 2022 changes the 29 rows after it, which a sparse series has until 2023; 2021 and 2024 keep their files."""
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(days=n)
    bar = lambda load, n, close: (load, "AAA", day(n), close, close, close, close, 1.0, dt.datetime(2025, 1, load))
    rows = [bar(1, n, 50.0 + n % 17) for n in range(0, 1460, 10)]
    late = [bar(2, 605, 99.0)]
    root = store.new_folder(spark, "years")
    update = lambda own: incremental.update_indicators(spark, spark.createDataFrame(own, RAW), f"{root}/state", f"{root}/indicators")
    update(rows)
    before = {name: set(store.current_folders(spark, f"{root}/{name}")) for name in ("state", "indicators")}
    update(late)
    kept = {name: len(folders & set(store.current_folders(spark, f"{root}/{name}"))) for name, folders in before.items()}
    assert kept == {"state": 3, "indicators": 2}
    expected = indicators.fact_indicators(staging.stage(spark.createDataFrame(rows + late, RAW)))
    assert_same_rows(_rows(incremental.read_indicators(spark, f"{root}/indicators")), _rows(expected), key_cols=2)


def test_bar_versions_move_the_landed_rows_once(spark):
    runs = spark.createDataFrame([(load, dt.date(2024, 3, load)) for load in range(1, 7)], "load_id bigint, run_date date")
    versions = replay.bar_versions(spark.createDataFrame(_raw_loads(6), RAW), F.broadcast(runs))
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_a_failed_refresh_leaves_the_old_tables(spark, monkeypatch):
    rows = _raw_loads(9)
    root = store.new_folder(spark, "failed")
    update = lambda load: incremental.update_indicators(spark, spark.createDataFrame([r for r in rows if r[0] == load], RAW), f"{root}/state", f"{root}/indicators")
    update(1)
    before = _rows(incremental.read_indicators(spark, f"{root}/indicators").orderBy("symbol", "trade_date"))

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(incremental, "refresh_indicators", fail)
    with pytest.raises(OSError):
        update(2)
    assert _rows(incremental.read_indicators(spark, f"{root}/indicators").orderBy("symbol", "trade_date")) == before
