"""Recurring runs: the test gate, replays, a day run twice, and a resumed backfill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators import history
from barwise.plans import incremental
from barwise.sources import store, tables
from tests.test_incremental import RAW, _raw_loads

RUNS = "load_id bigint, run_date date, started_at timestamp, ticker_list string"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_waits_for_passing_tests_and_ignores_replays(spark):
    rows = _raw_loads(6)
    raw = spark.createDataFrame(rows, RAW)
    runs = spark.createDataFrame(
        [(i, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, i), "AAA,BBB,CCC") for i in range(1, 7)], RUNS
    )
    t = dt.datetime(2024, 3, 2)
    root = store.new_folder(spark, "gate")
    # The master lacks CCC, so the accepted-values test fails and no snapshot is taken.
    partial = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    summary, passed = incremental.transform_test_snapshot_job(spark, raw, partial, runs, root, t, 1)
    assert not passed
    assert not store.path_exists(spark, f"{root}/bar_history")
    assert any(not r["passed"] for r in summary.collect())

    full = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    # Only valid rows reach the suite, so the made-up NaN rows are left out here.
    valid = raw.where(~F.isnan("close"))
    _, passed = incremental.transform_test_snapshot_job(spark, valid, full, runs, root, t, 1)
    assert passed
    first = _sorted(store.read_current(spark, f"{root}/bar_history"))
    _, passed = incremental.transform_test_snapshot_job(spark, valid, full, runs, root, t, 1)
    assert passed
    assert _sorted(store.read_current(spark, f"{root}/bar_history")) == first
    assert incremental.history_watermark(spark, f"{root}/bar_history") == (
        int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000), 1
    )


def test_day_run_twice_leaves_the_same_tables(spark, sf_small):
    runs = tables.load_runs(spark, sf_small)
    as_of = incremental.last_run_date(runs)
    root = store.new_folder(spark, "day")
    first = {r["step"]: r["value"] for r in incremental.daily_run_job(spark, sf_small, root, as_of).collect()}
    snap = {
        name: _sorted(store.read_current(spark, f"{root}/{name}"))
        for name in ("fact_indicators", "bar_history", "forecast/forecast")
    }
    raw_rows = _sorted(incremental.read_raw_history(spark, f"{root}/raw_history"))
    second = {r["step"]: r["value"] for r in incremental.daily_run_job(spark, sf_small, root, as_of).collect()}
    assert first["ingest"] > 0 and second["ingest"] == 0
    assert second["forecast"] == first["forecast"]
    assert _sorted(incremental.read_raw_history(spark, f"{root}/raw_history")) == raw_rows
    for name, rows in snap.items():
        assert _sorted(store.read_current(spark, f"{root}/{name}")) == rows, name


def test_backfill_resumes_after_the_last_finished_day(spark, sf_small):
    runs = tables.load_runs(spark, sf_small)
    end = incremental.last_run_date(runs)
    start = end - dt.timedelta(days=2)
    root = store.new_folder(spark, "backfill")
    done = incremental.backfill(spark, sf_small, root, start, start)
    assert {r["as_of"] for r in done.collect()} == {start}
    rest = incremental.backfill(spark, sf_small, root, start, end)
    assert {r["as_of"] for r in rest.collect()} == {start + dt.timedelta(days=1), end}
    assert incremental.completed_days(spark, root) == {(start + dt.timedelta(days=k)).isoformat() for k in range(3)}
    # Days already passed can't be run any more: their snapshot and forecasts would be out of order.
    folders = {name: store.current_folders(spark, f"{root}/{name}") for name in ("staged", "forecast_history")}
    with pytest.raises(history.HistoryError):
        incremental.daily_run_job(spark, sf_small, root, start - dt.timedelta(days=1))
    assert folders == {name: store.current_folders(spark, f"{root}/{name}") for name in folders}


def test_recording_a_forecast_run_twice_adds_nothing(spark):
    schema = "as_of date, series string, ts timestamp_ntz, forecast double, lower_bound double, upper_bound double"
    run = lambda day, value: spark.createDataFrame([(dt.date(2024, 1, day), "A", dt.datetime(2024, 2, 1), value, 0.0, 9.0)], schema)
    root = store.new_folder(spark, "forecasts")
    incremental.record_forecast_runs(spark, run(2, 1.0), root)
    once = _sorted(incremental.record_forecast_runs(spark, run(3, 2.0), root))
    assert _sorted(incremental.record_forecast_runs(spark, run(3, 2.0), root)) == once and len(once) == 2
    with pytest.raises(history.HistoryError):
        incremental.record_forecast_runs(spark, run(2, 5.0), root)


def test_training_job_stores_metrics_and_skipped_series(spark, sf_small):
    from barwise.operators import forecast
    from barwise.plans import batch

    root = store.new_folder(spark, "training")
    staged = batch.staged_bars(spark, sf_small)
    short = staged.where("symbol = 'ZVXQ'").orderBy("trade_date").limit(2).selectExpr("'NEW' AS symbol", *[c for c in staged.columns if c != "symbol"])
    batch.train_forecast_job(spark, staged.unionByName(short), root)
    assert [tuple(r) for r in store.read_current(spark, f"{root}/skipped").where("series = 'NEW'").collect()] == [("NEW", 2, "too_short")]
    series = forecast.as_series(forecast.training_input(staged))
    expected = _sorted(forecast.forecast_metrics(series, batch.HORIZON, batch.LEVEL))
    assert _sorted(store.read_current(spark, f"{root}/metrics").where("series <> 'NEW'")) == expected and expected


def test_failed_checks_stop_the_run(spark, sf_small):
    from barwise.operators import quality
    from barwise.plans import batch

    summary = batch.check_suite(spark, sf_small).collect()
    failed = {(r["relation"], r["test"], r["columns"]) for r in summary if not r["passed"]}
    if failed:
        with pytest.raises(quality.FailedChecks) as caught:
            batch.require_checks(spark, sf_small)
        assert all(test in str(caught.value) for _, test, _ in failed)
    else:
        assert batch.require_checks(spark, sf_small).count() == len(summary)
    quality.raise_on_failure([r for r in summary if r["passed"]])
