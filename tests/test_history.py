"""Type-2 history against a row-by-row replay of the same batches."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from barwise.operators import history, staging
from barwise.plans import incremental
from barwise.sources import store
from tests.frames import assert_same_rows

KEY = ("symbol", "trade_date")
SCHEMA = "symbol string, trade_date date, close_price double, volume double, run_ts timestamp, load_id bigint"


def replay(batches):
    """Apply batches one at a time, in (run_ts, load_id) order, as a plain loop."""
    current = {}
    out = []
    for row in sorted(batches, key=lambda r: (r[4], r[5])):
        key = (row[0], row[1])
        vals = (row[2], row[3])
        if key in current and current[key][0][0] == vals[0]:
            continue
        if key in current:
            old_vals, start = current[key]
            out.append((*key, *old_vals, start, row[4]))
        current[key] = (vals, row[4])
    out += [(*k, *v, start, None) for k, (v, start) in current.items()]
    return sorted(r for r in out if r[5] is None or r[5] > r[4])


def _built_batches(seed):
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    rows = []
    load = 0
    for step in range(12):
        # Some loads share a start time, to exercise ties within one instant.
        ts = t0 + dt.timedelta(hours=step // 2)
        load += 1
        for sym in ("AAA", "BBB"):
            for day in rng.sample(days, 3):
                close = rng.choice([1.0, 2.0, 3.0])
                rows.append((sym, day, close, float(rng.randint(1, 3)), ts, load))
    return rows


def test_apply_batches_equals_replay(spark):
    for seed in range(3):
        rows = _built_batches(seed)
        got = history.apply_batches(None, spark.createDataFrame(rows, SCHEMA), KEY, ("close_price",))
        cols = ["symbol", "trade_date", "close_price", "volume", "valid_from", "valid_to"]
        assert sorted(tuple(r) for r in got.select(*cols).collect()) == replay(rows)


def test_apply_in_two_parts_equals_one_pass(spark):
    rows = _built_batches(7)
    cut = dt.datetime(2024, 1, 1, 3)
    early = [r for r in rows if r[4] < cut]
    late = [r for r in rows if r[4] >= cut]
    first = history.apply_batches(None, spark.createDataFrame(early, SCHEMA), KEY, ("close_price",))
    both = history.apply_batches(first, spark.createDataFrame(late, SCHEMA), KEY, ("close_price",))
    cols = ["symbol", "trade_date", "close_price", "volume", "valid_from", "valid_to"]
    assert sorted(tuple(r) for r in both.select(*cols).collect()) == replay(rows)


def test_same_instant_changes_keep_the_last_batch(spark):
    t = dt.datetime(2024, 1, 1)
    d = dt.date(2024, 1, 2)
    rows = [("AAA", d, 1.0, 1.0, t, 1), ("AAA", d, 2.0, 1.0, t, 2), ("AAA", d, 3.0, 1.0, t, 3)]
    got = history.apply_batches(None, spark.createDataFrame(rows, SCHEMA), KEY, ("close_price",)).collect()
    assert [(r["close_price"], r["valid_to"]) for r in got] == [(3.0, None)]


def test_as_of_reads_the_version_live_at_an_instant(spark):
    rows = _built_batches(3)
    hist = history.apply_batches(None, spark.createDataFrame(rows, SCHEMA), KEY, ("close_price",))
    t = dt.datetime(2024, 1, 1, 2, 30)
    expected = sorted(
        (r[0], r[1], r[2]) for r in replay(rows) if r[4] <= t and (r[5] is None or t < r[5])
    )
    got = history.as_of(hist, "2024-01-01 02:30:00").select("symbol", "trade_date", "close_price").collect()
    assert sorted(tuple(r) for r in got) == expected


def test_parts_of_a_load_give_the_history_of_the_whole_load(spark):
    schema = "symbol string, trade_date date, open_price decimal(18,6), high_price decimal(18,6), low_price decimal(18,6), close_price decimal(18,6), volume decimal(38,0), run_ts timestamp, load_id bigint"

    def row(load, hour, symbol, close, volume=1):
        return (symbol, dt.date(2024, 1, 2), None, None, None, Decimal(close), Decimal(volume), dt.datetime(2024, 1, 3, hour), load)

    first = [row(1, 1, "A", 5), row(1, 1, "B", 7)]
    # Both parts hold A; the larger volume wins and leaves its close as it was. Load 3 starts with load 2.
    parts = [[row(2, 2, "A", 6), row(2, 2, "C", 1)], [row(2, 2, "A", 5, 9), row(2, 2, "B", 8), row(3, 2, "C", 2)], [row(4, 3, "A", 4)]]
    root = store.new_folder(spark, "parts")
    for i, rows in enumerate([first, *parts]):
        for _ in range(2):  # the second time stands for a replay after a stop
            got = incremental.apply_load_parts(spark, spark.createDataFrame(rows, schema), root, f"p-{i}")
    whole = staging.keep_one_per_key(spark.createDataFrame([*first, *sum(parts, [])], schema), key=("load_id", "run_ts", *staging.KEY))
    expected = history.apply_batches(None, whole)
    assert_same_rows([tuple(r) for r in got.select(expected.columns).collect()], [tuple(r) for r in expected.collect()])
    assert {(r.symbol, int(r.close_price)) for r in got.where("valid_to IS NULL").collect()} == {("A", 4), ("B", 8), ("C", 2)}
    with pytest.raises(history.HistoryError):
        incremental.apply_load_parts(spark, spark.createDataFrame([row(5, 2, "D", 1)], schema), root, "late")
    assert store.read_current(spark, root).where("symbol = 'D'").isEmpty()


def test_a_load_rewrites_open_versions_of_its_years_only(spark):
    schema = "symbol string, trade_date date, open_price decimal(18,6), high_price decimal(18,6), low_price decimal(18,6), close_price decimal(18,6), volume decimal(38,0), run_ts timestamp, load_id bigint"
    row = lambda load, year, close: ("A", dt.date(year, 1, 2), None, None, None, Decimal(close), Decimal(1), dt.datetime(2024, 1, load), load)
    loads = [[row(1, 2022, 5), row(1, 2023, 5)], [row(2, 2023, 5), row(3, 2023, 6), row(4, 2023, 6)]]
    root, folders = store.new_folder(spark, "years"), []
    for i, rows in enumerate(loads):
        got = incremental.apply_load_parts(spark, spark.createDataFrame(rows, schema), root, f"p-{i}")
        folders.append({f for f in store.current_folders(spark, root) if not f.endswith(incremental.CLOSED)})
    assert [f.rpartition("=")[2] for f in folders[0] & folders[1]] == ["open2022"]
    expected = history.apply_batches(None, spark.createDataFrame(sum(loads, []), schema))
    assert_same_rows([tuple(r) for r in got.select(expected.columns).collect()], [tuple(r) for r in expected.collect()])


def test_a_batch_rewrites_open_versions_only(spark, monkeypatch):
    monkeypatch.setattr(incremental, "CLOSED_FOLDERS", 3)
    root, rows = store.new_folder(spark, "open"), _built_batches(11)
    closed: list[str] = []
    for instant in sorted({r[4] for r in rows}):
        own = spark.createDataFrame([r for r in rows if r[4] == instant], SCHEMA)
        got = incremental.apply_to_history(spark, own, root)
        now = [f for f in store.current_folders(spark, root) if f.endswith(incremental.CLOSED)]
        assert set(closed) <= set(now) or len(closed) >= 3 and len(now) == 1
        closed = now
    assert sorted(tuple(r) for r in got.select("symbol", "trade_date", "close_price", "volume", "valid_from", "valid_to").collect()) == replay(rows)
    folders = store.current_folders(spark, root)
    incremental.apply_to_history(spark, own, root)
    assert store.current_folders(spark, root) == folders
    with pytest.raises(history.HistoryError):
        incremental.apply_to_history(spark, spark.createDataFrame([r for r in rows if r[4] < instant], SCHEMA), root)
    assert store.current_folders(spark, root) == folders
