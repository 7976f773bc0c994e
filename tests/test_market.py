"""Risk, crossover trades, refill plans and withdrawn loads against plain loops over staged bars."""

import datetime as dt
import statistics
from fractions import Fraction

import pytest

from barwise.operators import indicators, market as reports
from barwise.plans import batch, incremental, market
from barwise.sources import store, tables
from tests import plain
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def series(spark, sf_small):
    return plain.series_of(plain.staged_winners(plain.table(spark, sf_small, "price_loads")))


@pytest.fixture(scope="module")
def odd(spark):
    """Series made up for the tests: ties, equal means, a rise only, zeros, gaps and single bars."""
    closes = {"TIE": [4, 2, 4, 2, 4, 1.1, 2.2, 4], "UP": [1, 2, 3], "ONE": [5], "ZERO": [0, 3, 0, 1, 2], "FLAT": [2] * 40, "NIL": [0], "WAVE": [100 + 20 * ((n // 12) % 2) + n % 3 for n in range(90)]}
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=n + (s == "UP" and n == 2)), v - (n == 10 and v), v, v, v, 1) for s, values in closes.items() for n, v in enumerate(values)]
    return [dict(zip(tables.STAGED_BARS.names, (s, d, *map(lambda v: plain.price(float(v)), rest[:-1]), plain.Decimal(rest[-1])))) for s, d, *rest in rows]


@pytest.fixture(params=["given", "made up"])
def bars(request, series, odd):
    if request.param == "given":
        return series
    found: dict = {}
    for own in odd:
        found.setdefault(own["symbol"], []).append(own)
    return found


def frame(spark, bars):
    return spark.createDataFrame([tuple(own.values()) for rows in bars.values() for own in rows], tables.STAGED_BARS)


def test_risk_equals_a_plain_loop(spark, bars):
    days = sorted({own["trade_date"] for rows in bars.values() for own in rows})
    number, returns, closes = {d: n for n, d in enumerate(days)}, {}, {}
    for symbol, rows in bars.items():
        closes[symbol] = own = [(r["trade_date"], r["close_price"]) for r in rows if r["close_price"] > 0]
        returns[symbol] = {d: float(c / b) - 1 for (e, b), (d, c) in zip(own, own[1:]) if number[d] - number[e] == 1}
    by_day: dict = {}
    for own in returns.values():
        for d, r in own.items():
            by_day.setdefault(d, []).append(r)
    want = []
    for symbol, own in closes.items():
        if not own:
            continue
        r, m = list(returns[symbol].values()), [statistics.fmean(by_day[d]) for d in returns[symbol]]
        spread = statistics.variance(m) if len(m) > 1 else 0
        worst, dates, top = Fraction(0), (None, None, None), own[0]
        for day, close in own:
            top = (day, close) if close >= top[1] else top
            if (fall := 1 - Fraction(close) / Fraction(top[1])) > worst:
                worst, dates = fall, (top[0], day, next((d for d, c in own if d > day and c >= top[1]), None))
        want.append((symbol, statistics.stdev(r) if len(r) > 1 else None, statistics.covariance(r, m) / spread if spread > 1e-30 else None, float(worst), *dates))
    assert_same_rows([tuple(r) for r in reports.risk_report(frame(spark, bars)).collect()], want, key_cols=1)


def test_trades_equal_a_plain_loop(spark, bars):
    want = []
    for symbol, rows in bars.items():
        held, signal, trade = False, False, None
        for n, own in enumerate(rows):
            held, before = signal, held
            if held and not before:
                trade = [own, 0]
            if before and not held:
                want.append((symbol, trade, own))
            if held:
                trade[1] += 1
            mean = lambda k: Fraction(sum(Fraction(r["close_price"]) for r in rows[max(0, n - k + 1) : n + 1]), min(k, n + 1))
            signal = mean(7) > mean(30) if mean(7) != mean(30) else signal
        if held:
            want.append((symbol, trade, None))
    value = lambda own, name: own and own[name]
    want = [
        (s, e["trade_date"], e["open_price"], value(x, "trade_date"), value(x, "open_price"), n, float(x["open_price"]) / float(e["open_price"]) - 1 if x and e["open_price"] else None) for s, (e, n), x in want
    ]
    assert want
    assert_same_rows([tuple(r) for r in reports.crossover_trades(frame(spark, bars)).collect()], want, key_cols=2)


def test_refill_plan_covers_every_missing_bar_once(spark, sf_small):
    missing = [(r.symbol, r.trade_date) for r in batch.exchange_calendar_gaps(spark, sf_small).where("kind = 'missing'").collect()]
    want, rest = {}, list(missing)
    while rest:
        run = max(d for _, d in rest) + dt.timedelta(days=1)
        for symbol, day in rest:
            if day >= run - dt.timedelta(days=180):
                want[run, symbol] = want.get((run, symbol), 0) + 1
        rest = [(s, d) for s, d in rest if d < run - dt.timedelta(days=180)]
    found = {(r.run_date, r.symbol): r.missing for r in market.gap_refill_plan(spark, sf_small).collect()}
    assert found == want and sum(found.values()) == len(missing) > 0


def test_a_withdrawal_leaves_the_files_of_other_years(spark):
    """Made-up bars of three years; only the last load, with bars of 2023, is withdrawn."""
    bar = lambda load, day, close: (load, "AAA", day, close, close, close, close, 1.0, dt.datetime(2024, 1, load))
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=n) for n in range(0, 1090, 5)]
    rows = [bar(1, day, 5.0 + i % 7) for i, day in enumerate(days)] + [bar(2, dt.date(2023, 3, n), 9.5) for n in range(1, 9)]
    raw, root = spark.createDataFrame(rows, tables.PRICE_LOADS), store.new_folder(spark, "withdrawn_years")
    incremental.update_indicators(spark, raw, f"{root}/state", f"{root}/indicators")
    before = {name: set(store.current_folders(spark, f"{root}/{name}")) for name in ("state", "indicators")}
    incremental.withdraw_loads(spark, raw, spark.createDataFrame([(2,)], "load_id bigint"), f"{root}/state", f"{root}/indicators")
    for name, folders in before.items():
        assert len(folders) == 3 and len(folders & set(store.current_folders(spark, f"{root}/{name}"))) == 2
    want = indicators.fact_indicators(incremental.stage_state(raw.where("load_id = 1")))
    assert_same_rows([tuple(r) for r in incremental.read_indicators(spark, f"{root}/indicators").collect()], [tuple(r) for r in want.collect()], key_cols=2)


def test_withdrawn_loads_leave_no_trace(spark, sf_small):
    raw, root = tables.price_loads(spark, sf_small), store.new_folder(spark, "published")
    gone = {r.load_id for r in plain.table(spark, sf_small, "load_runs") if r.started_at.year == 2022}
    rows = plain.table(spark, sf_small, "price_loads")
    before, after = plain.staged_winners(rows), plain.staged_winners([r for r in rows if r.load_id not in gone])
    want = []
    for key, (_, old) in before.items():
        new = after[key][1] if key in after else None
        if new != old:
            want.append((*key, "restored" if new else "removed", old["close_price"], new and new["close_price"], old["volume"], new and new["volume"]))
    assert gone and want
    assert_same_rows([tuple(r) for r in market.withdraw_loads(spark, sf_small).collect()], want, key_cols=2)

    incremental.update_indicators(spark, raw, f"{root}/state", f"{root}/indicators")
    loads = spark.createDataFrame([(i,) for i in gone], "load_id bigint")
    for _ in range(2):
        incremental.withdraw_loads(spark, raw, loads, f"{root}/state", f"{root}/indicators")
        staged = incremental.read_state(spark, f"{root}/state")
        assert_same_rows([tuple(r) for r in staged.collect()], [tuple(own.values()) for _, own in after.values()], key_cols=2)
        assert_same_rows([tuple(r) for r in incremental.read_indicators(spark, f"{root}/indicators").collect()], [tuple(r) for r in indicators.fact_indicators(staged).collect()], key_cols=2)
