"""Data tests and load reports on built rows, against plain loops."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from barwise.operators import loads, quality
from tests.test_incremental import RAW

NAN = float("nan")


def _odd_raw():
    """Made-up landed rows: valid bars, NULLs, NaN, long symbols, repeated keys, bad bars."""
    d = dt.date(2024, 1, 2)
    t = dt.datetime(2024, 1, 3)
    return [
        (1, "AAA", d, 1.0, 1.5, 0.5, 2.0, 10.0, t),
        (1, "AAA", d, 1.0, 1.5, 0.5, 2.0, 10.0, t),
        (1, "BBB", d, 3.0, 2.0, 2.5, 2.4, 5.0, t),
        (1, None, d, 1.0, 1.0, 1.0, 1.0, 1.0, t),
        (1, "CCC", None, 1.0, 1.0, 1.0, 1.0, 1.0, t),
        (2, "TOOLONG", d, 1.0, 1.0, 1.0, 1.0, 1.0, t),
        (2, "DDD", d, NAN, 1.0, 1.0, 1.0, 1.0, t),
        (2, "DDD", d, 1.0, None, 1.0, 1.0, -4.0, t),
        (2, "EEE", d, 5.0, -1.0, -2.0, 6.0, -1.0, t),
        (2, "aaa ", d, 1.0, 1.0, 1.0, 1.0, 1.0, t),
        (3, " aaa", d, 1.0, 1.0, 1.0, 1.0, 1.0, t),
    ]


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_schema_contract_counts_each_rule(spark):
    rows = _odd_raw()
    got = {r["rule"]: (r["failures"], r["passed"]) for r in quality.schema_contract(spark.createDataFrame(rows, RAW)).collect()}
    cols = {"open": 3, "close": 4, "min": 5, "max": 6, "volume": 7}
    expected = {
        "symbol_null": sum(r[1] is None for r in rows),
        "date_null": sum(r[2] is None for r in rows),
        **{f"{c}_null": sum(_missing(r[i]) for r in rows) for c, i in cols.items()},
        "symbol_too_long": sum(r[1] is not None and len(r[1]) > 5 for r in rows),
    }
    keys = Counter((r[0], r[1], r[2]) for r in rows if r[1] is not None and r[2] is not None)
    expected["key_repeated"] = sum(n for n in keys.values() if n > 1)
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(passed == (n == 0) for n, passed in got.values())


def test_enforce_contract_policies(spark):
    raw = spark.createDataFrame(_odd_raw(), RAW)
    with pytest.raises(ValueError):
        quality.enforce_contract(raw, "reject")
    kept = quality.enforce_contract(raw, "drop").collect()
    assert sorted(r["symbol"] for r in kept) == sorted(["AAA", "AAA", "BBB", "EEE", "aaa ", " aaa"])


def test_bar_sanity_check_flags_each_rule(spark):
    rows = _odd_raw()
    got = {(r["load_id"], r["symbol"], r["rule"]): r["n"] for r in quality.bar_sanity_check(spark.createDataFrame(rows, RAW)).collect()}
    expected = Counter()
    for load, sym, day, o, c, lo, hi, vol, _ in rows:
        if sym is None or day is None or len(sym) > 5 or any(_missing(v) for v in (o, c, lo, hi, vol)):
            continue
        for name, bad in (
            ("low_above_high", lo > hi),
            ("open_outside", o < lo or o > hi),
            ("close_outside", c < lo or c > hi),
            ("close_not_positive", c <= 0),
            ("volume_negative", vol < 0),
        ):
            if bad:
                expected[(load, sym, name)] += 1
    assert got == dict(expected)


def test_ticker_list_parsing_and_unknown_tickers(spark):
    runs = spark.createDataFrame(
        [
            (1, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), " aaa,BBB,, zzz ,AAA,\tccc"),
            (2, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2), "ZZZ"),
            (3, dt.date(2024, 1, 3), dt.datetime(2024, 1, 3), ""),
        ],
        "load_id bigint, run_date date, started_at timestamp, ticker_list string",
    )
    tickers = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    got = sorted(tuple(r) for r in loads.parse_ticker_list(runs, tickers).collect())
    assert got == [
        (1, 1, "AAA", True), (1, 2, "BBB", True), (1, 3, "ZZZ", False), (1, 4, "CCC", True), (2, 1, "ZZZ", False),
    ]
    unknown = [tuple(r) for r in loads.unknown_tickers(runs, tickers).collect()]
    assert unknown == [("ZZZ", 2, dt.date(2024, 1, 1))]


def test_symbol_case_conflicts(spark):
    rows = _odd_raw()
    got = sorted(tuple(r) for r in loads.symbol_case_conflicts(spark.createDataFrame(rows, RAW)).collect())
    counts = Counter(r[1] for r in rows if r[1] is not None)
    groups = defaultdict(list)
    for v in counts:
        groups[v.strip().upper()].append(v)
    expected = sorted((norm, v, counts[v]) for norm, vs in groups.items() if len(vs) >= 2 for v in vs)
    assert got == expected


def test_missing_trading_days(spark):
    rng = random.Random(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(40)]
    market = [d for d in days if d.weekday() < 5]
    rows = []
    for sym in ("AAA", "BBB", "CCC"):
        mine = [d for d in market if rng.random() > 0.2]
        rows += [(sym, d) for d in mine]
    staged = spark.createDataFrame(rows, "symbol string, trade_date date")
    got = sorted(tuple(r) for r in loads.missing_trading_days(staged).collect())
    on_any = {d for _, d in rows}
    expected = []
    for sym in ("AAA", "BBB", "CCC"):
        mine = sorted(d for s, d in rows if s == sym)
        expected += [(sym, d) for d in sorted(on_any) if mine[0] < d < mine[-1] and d not in mine]
    assert got == sorted(expected)


def test_relationships_count_orphan_rows(spark):
    rows = _odd_raw() + [(9, "AAA", dt.date(2024, 1, 5), 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 6))] * 3
    raw = spark.createDataFrame(rows, RAW)
    runs = spark.createDataFrame([(1,), (2,), (3,)], "load_id bigint")
    staged = spark.createDataFrame([("AAA",), ("AAA",), ("ZZZ",), (None,)], "symbol string")
    tickers = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    got = sorted(tuple(r) for r in quality.check_relationships(staged, tickers, raw, runs).collect())
    assert got == [
        ("price_loads.load_id->load_runs.load_id", "9", 3),
        ("stg_prices.symbol->tickers.symbol", "ZZZ", 1),
    ]
