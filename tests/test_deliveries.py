"""Merged feeds, run scores and completeness against plain loops, on given tables and on odd rows made up here."""

import datetime as dt
import math
import statistics

import pytest

from barwise.plans import batch, market
from barwise.sources import store, tables
from tests import plain
from tests.frames import assert_same_rows

DAY = dt.date(2024, 3, 4)  # a Monday


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Loads and files with ties, copies, one-sided bars, closed days, unknown tickers and runs without rows."""
    folder = str(tmp_path_factory.mktemp("tables"))
    at = lambda hour, day=4: dt.datetime(2024, 3, day, hour)
    row = lambda load, symbol, n, close, hour: (load, symbol, DAY + dt.timedelta(days=n), close, close, close - 1, close + 1, 10.5, at(hour))
    loads = [row(1, s, n, 10.0 + n, 1) for s in ("AAA", "bbb") for n in range(6)] + [row(2, "AAA", n, 20.0 + n * n, 8) for n in range(4)]
    loads += [row(2, "AAA", 0, 19.0, 8), row(2, "AAA ", 0, 7.0, 8), row(2, "TOOLONG", 0, 7.0, 8), row(2, "AAA", 1, float("nan"), 9), row(4, "CCC", 0, 0.0, 9), row(4, "CCC", 1, 1.0, 9), row(4, "CCC", 2, 3.0, 9)]
    loads += [row(5, "CCC", n, float(n == 4), 10) for n in range(3, 8)] + [loads[0]]
    runs = [
        (1, DAY + dt.timedelta(days=7), at(0), "aaa, BBB,,aaa", 7), (2, DAY + dt.timedelta(days=7), at(7), "AAA,ZZZ", None), (3, DAY, at(8), "BBB", 30),
        (4, DAY + dt.timedelta(days=3), at(8), "CCC", 7), (5, DAY + dt.timedelta(days=9), at(9), "CCC,DDD", 0),
    ]
    listed = [("AAA", "X", dt.date(2024, 1, 1), None, "Toys"), ("BBB", "Y", dt.date(2024, 3, 5), dt.date(2024, 3, 7), None), ("CCC", "X", dt.date(2024, 3, 1), None, "Toys"), ("DDD", "Y", dt.date(2025, 1, 1), None, " toys")]
    closed = [("X", dt.date(2024, 3, 6), None), ("Y", dt.date(2024, 3, 9), "weekend"), ("X", dt.date(2024, 3, 6), "again")]
    line = lambda file, n, text, hour: (file, f"f{file}", n, text, at(hour))
    lines = [
        line(1, 1, "Date,Ticker,Open,High,Low,Close,Volume", 8), line(1, 2, "2024-03-04,aaa,1,2,0.5,1.5,7.5", 8), line(1, 3, "2024-03-04,AAA,1,2,0.5,1.25,7", 8),
        line(1, 4, "2024-03-05,BBB,1,2,0.5,1.5,7", 8), line(1, 4, "2024-03-05,BBB,1,2,0.5,1.5,7", 8), line(1, 5, "2024-03-05,BBB,x", 8),
        line(2, 1, "2024-03-06,BBB,1,2,0.5,1.75,7\r", 0), line(2, 2, "2024-03-06,NEW,1,2,0.5,1.75,7", 0), line(3, 1, "2024-03-05,BBB,1,2,0.5,1.125,7", 8),
    ]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write("price_loads", loads, tables.PRICE_LOADS)
    write("load_runs", [(*r, None, None) for r in runs], tables.LOAD_RUNS)
    write("tickers", [(s, s, e, "USD", sector, a, b, at(0)) for s, e, a, b, sector in listed], tables.TICKERS)
    write("exchange_holidays", closed, tables.EXCHANGE_HOLIDAYS)
    write("landed_lines", lines, tables.LANDED_LINES)
    return folder


@pytest.fixture(params=["given", "made up"])
def folder(request, sf_small, made_up):
    return sf_small if request.param == "given" else made_up


def test_merged_feeds_equal_a_plain_loop(spark, folder):
    landed = {(r.file_id, r.line_no): r.landed_at for r in plain.table(spark, folder, "landed_lines")}
    files: dict = {}
    for r in batch.ingest_landed_csv(spark, folder).where("status = 'ok'").collect():
        own, place = plain.bar(r), (landed[r.file_id, r.line_no], r.file_id, r.line_no)
        key = (own["symbol"], own["trade_date"])
        if key not in files or place > files[key][0]:
            files[key] = (place, own)
    loads = plain.staged_winners(plain.table(spark, folder, "price_loads"))
    want = []
    for key in loads.keys() | files.keys():
        late = key in files and (key not in loads or files[key][0][0] > loads[key][0])
        mine, other = (files, loads) if late else (loads, files)
        want.append((*mine[key][1].values(), "files" if late else "loads", other[key][1]["close_price"] if key in other else None))
    assert_same_rows([tuple(r) for r in market.merge_price_feeds(spark, folder).collect()], want, key_cols=2)
    assert {r[7] for r in want} == {"files", "loads"}


def plain_scores(spark, folder: str) -> list[tuple]:
    rows = plain.table(spark, folder, "price_loads")
    actual = {key: float(own["close_price"]) for key, (_, own) in plain.staged_winners(rows).items()}
    loads: dict = {}
    for own, load in ((plain.bar(r), r.load_id) for r in rows if plain.is_valid(r)):
        series = loads.setdefault(load, {}).setdefault(own["symbol"], {})
        series[own["trade_date"]] = max(series.get(own["trade_date"], own), own, key=plain.value_order)
    want = []
    for run in plain.table(spark, folder, "load_runs"):
        series = {s: days for s, days in loads.get(run.load_id, {}).items() if len(days) >= 3}
        errors, inside = [], []
        for symbol, days in series.items():
            y = [float(days[d]["close_price"]) for d in sorted(days)]
            m, sigma = len(y) - 1, statistics.stdev([b - a for a, b in zip(y, y[1:])])
            for h in range(1, 8):
                a = actual.get((symbol, max(days) + dt.timedelta(days=h)))
                if a is not None:
                    middle, half = y[-1] + h * (y[-1] - y[0]) / m, 1.959963984540054 * sigma * math.sqrt(h * (1 + h / m))
                    inside.append(abs(a - middle) <= half + 1e-9 * (1 + abs(a)))
                    errors += [abs(middle - a) / abs(a)] if a else []
        mean = lambda values: sum(values) / len(values) if values else None
        want.append((run.load_id, run.run_date, len(series), len(inside), mean(errors), mean(inside)))
    return want


def test_run_scores_equal_a_plain_loop(spark, folder):
    assert_same_rows([tuple(r) for r in market.forecast_run_scores(spark, folder).collect()], plain_scores(spark, folder), key_cols=1)


def test_recording_run_forecasts_twice_adds_nothing(spark, made_up):
    raw, root = tables.price_loads(spark, made_up), store.new_folder(spark, "forecasts")
    stored = lambda: sorted(map(tuple, store.read_appended(spark, root, tables.RUN_FORECASTS, "load_id").collect()))
    assert market.record_run_forecasts(raw.where("load_id < 4"), root) == 2
    first = stored()
    assert market.record_run_forecasts(raw.where("load_id < 4"), root) == 0 and stored() == first
    assert market.record_run_forecasts(raw, root) == 2 and set(first) < set(stored())


def test_completeness_equals_a_plain_loop(spark, folder):
    listing = {r.symbol: r for r in plain.table(spark, folder, "tickers")}
    closed = {(r.exchange, r.date) for r in plain.table(spark, folder, "exchange_holidays")}
    bars: dict = {}
    for r in filter(plain.is_valid, plain.table(spark, folder, "price_loads")):
        bars.setdefault((r.load_id, r.symbol.upper()), set()).add(r.date)
    want = []
    for run in plain.table(spark, folder, "load_runs"):
        days = 180 if run.window_days is None else run.window_days
        window = plain.days_between(run.run_date - dt.timedelta(days=days), run.run_date - dt.timedelta(days=1))
        for symbol in {s.strip().upper() for s in run.ticker_list.split(",")} - {""}:
            own, found = listing.get(symbol), bars.get((run.load_id, symbol), set()) & set(window)
            if own is None:
                want.append((run.load_id, symbol, None, len(found), None))
                continue
            asked = {d for d in window if d.weekday() < 5 and own.listed_on <= d <= (own.delisted_on or d) and (own.exchange, d) not in closed}
            want.append((run.load_id, symbol, len(asked), len(found), len(asked - found)))
    assert_same_rows([tuple(r) for r in market.extract_completeness(spark, folder).collect()], want, key_cols=2)


def plain_sectors(spark, folder: str, until: dt.date = dt.date.max) -> list[tuple]:
    sector = {r.symbol: r.sector for r in plain.table(spark, folder, "tickers")}
    days: dict = {}
    for symbol, bars in plain.series_of(plain.staged_winners(plain.table(spark, folder, "price_loads"))).items():
        for before, own in zip([None, *bars], bars):
            change = float(own["close_price"] - before["close_price"]) / float(before["close_price"]) if before and before["close_price"] and own["close_price"] else None
            days.setdefault((sector.get(symbol) or "Unknown", own["trade_date"]), []).append((change, own["volume"]))
    want, level = [], {}
    for (name, day), rows in sorted(days.items()):
        changes = [c for c, _ in rows if c is not None]
        mean = sum(changes) / len(changes) if changes else None
        level[name] = level.get(name, 100.0) * (1 + (mean or 0))
        if day <= until:
            want.append((name, day, len(rows), sum(c > 0 for c in changes), sum(c < 0 for c in changes), mean, sum(v for _, v in rows), level[name]))
    return want


def test_sectors_equal_a_plain_loop(spark, folder):
    assert_same_rows([tuple(r) for r in market.sector_performance(spark, folder).collect()], plain_sectors(spark, folder), key_cols=2)


def test_later_days_do_not_change_a_sector(spark, sf_small):
    from barwise.operators import market as reports

    staged, cut = batch.staged_bars(spark, sf_small), dt.date(2024, 6, 28)
    early = reports.sector_performance(staged.where(staged.trade_date <= cut), tables.tickers(spark, sf_small))
    assert_same_rows([tuple(r) for r in early.collect()], plain_sectors(spark, sf_small, cut), key_cols=2)


def test_running_product_of_signs_and_zeros(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from barwise.operators.market import running_product

    factors = [2.0, None, -0.5, -3.0, -1.0, 0.0, 5.0]
    rows = spark.createDataFrame(list(enumerate(factors)), "i int, f double")
    got = [r[0] for r in rows.select(running_product(F.col("f"), Window.orderBy("i")).alias("p"), "i").orderBy("i").collect()]
    assert got == pytest.approx([2, 2, -1, 3, -3, 0, 0])
