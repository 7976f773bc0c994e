"""Calendar gaps, resampled bars and interval calibration against plain loops over staged bars."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from barwise.plans import batch


@pytest.fixture(scope="module")
def bars(spark, sf_small):
    found = defaultdict(list)
    for r in batch.staged_bars(spark, sf_small).orderBy("symbol", "trade_date").collect():
        found[r["symbol"]].append(r)
    return found


def test_resampled_bars_equal_a_plain_loop(spark, sf_small, bars):
    want = {}
    for symbol, rows in bars.items():
        groups = defaultdict(list)
        for r in rows:
            day = r["trade_date"]
            groups["week", day - dt.timedelta(days=day.weekday())].append(r)
            groups["month", day.replace(day=1)].append(r)
        for (period, start), own in groups.items():
            want[symbol, period, start] = (
                own[0]["open_price"], max(r["high_price"] for r in own), min(r["low_price"] for r in own), own[-1]["close_price"], sum(r["volume"] for r in own), len(own),
            )
    assert {tuple(r[:3]): tuple(r[3:]) for r in batch.resample_bars(spark, sf_small).collect()} == want


def test_calendar_gaps_equal_a_plain_loop(spark, sf_small, bars):
    venue = {r["symbol"]: r["exchange"] for r in spark.read.parquet(f"{sf_small}/tickers.parquet").collect()}
    closed = {(r["exchange"], r["date"]) for r in spark.read.parquet(f"{sf_small}/exchange_holidays.parquet").collect()}
    want = []
    for symbol, rows in bars.items():
        days = {r["trade_date"] for r in rows}
        for n in range(1, (max(days) - min(days)).days):
            day, exchange = min(days) + dt.timedelta(days=n), venue.get(symbol)
            if day.weekday() < 5 and day not in days:
                want.append((symbol, day, exchange, "unknown" if exchange is None else "holiday" if (exchange, day) in closed else "missing"))
    assert sorted(map(tuple, batch.exchange_calendar_gaps(spark, sf_small).collect()), key=str) == sorted(want, key=str)


def test_interval_calibration_equals_a_refit_at_every_origin(spark, sf_small, bars):
    found = {r["series"]: tuple(r[1:]) for r in batch.forecast_interval_calibration(spark, sf_small).collect()}
    assert set(found) == {s for s, rows in bars.items() if len(rows) >= 4}
    for symbol in sorted(found, key=lambda s: len(bars[s]))[:4]:
        closes, hits = [float(r["close_price"]) for r in bars[symbol]], []
        for k in range(3, len(closes)):
            known = closes[:k]
            sigma = statistics.stdev(b - a for a, b in zip(known, known[1:]))
            for h, later in enumerate(closes[k : k + 7], 1):
                middle = known[-1] + h * (known[-1] - known[0]) / (k - 1)
                hits.append(abs(later - middle) <= 1.959963984540054 * sigma * math.sqrt(h * (1 + h / (k - 1))) + 1e-9 * (1 + abs(later)))
        assert found[symbol][:2] == (len(closes) - 3, len(hits)) and math.isclose(found[symbol][2], sum(hits) / len(hits))
