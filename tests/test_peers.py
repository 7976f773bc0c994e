"""Correlated peers against a plain loop over all pairs of symbols."""

import datetime as dt
import random
import statistics

import pytest

from barwise.operators import peers
from barwise.sources import tables
from tests import plain
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def closes():
    """Closes by symbol and day, made up for the test."""
    dice = random.Random(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(120)]
    market = [dice.gauss(0, 0.02) for _ in days]

    def walk(pull, first=0, last=120, gaps=0.0):
        close, found = 100.0, {}
        for n in range(first, last):
            close *= 1 + pull * market[n] + dice.gauss(0, 0.01)
            if dice.random() >= gaps:
                found[days[n]] = round(close, 2)
        return found

    found = {f"S{n:02}": walk(n / 6 - 1, gaps=n / 60) for n in range(14)}
    found |= {"COPY": dict(found["S12"]), "TWICE": {d: 2 * c for d, c in found["S12"].items()}}
    found |= {"FLAT": dict.fromkeys(days, 7.0), "LATE": walk(1, first=89), "FEW": walk(1, first=90), "ZERO": dict.fromkeys(days, 0.0), "ONE": {days[3]: 1.0}}
    # Moves early on, but never while LATE has bars; and one wild return among calm ones.
    found["STILL"] = {d: found["S01"][d] if n < 80 and d in found["S01"] else 50.0 for n, d in enumerate(days)}
    found["JUMP"] = {d: c * (1 if n < 60 else 9000) for n, (d, c) in enumerate(walk(1).items())}
    return found


def all_pairs(closes, top=10, least=30):
    days = {d: n for n, d in enumerate(sorted({d for own in closes.values() for d in own}))}
    returns = {}
    for symbol, own in closes.items():
        bars = [(days[d], round(c * 1e6)) for d, c in sorted(own.items()) if c > 0]
        returns[symbol] = {n: c / b - 1 for (m, b), (n, c) in zip(bars, bars[1:]) if n - m == 1}
    for symbol, own in returns.items():
        found = []
        for peer, other in returns.items():
            both = sorted(own.keys() & other.keys())
            x, y = [own[n] for n in both], [other[n] for n in both]
            if peer != symbol and len(both) >= least and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(statistics.correlation(x, y), 6), peer, len(both)))
        for rank, (value, peer, shared) in enumerate(sorted(found)[:top], 1):
            yield symbol, rank, peer, -value, shared


@pytest.mark.parametrize("block", [4, 500])
def test_peers_equal_a_plain_loop(spark, closes, block):
    rows = [(s, d, *[plain.price(c)] * 4, plain.Decimal(1)) for s, own in closes.items() for d, c in own.items()]
    staged = spark.createDataFrame(rows, tables.STAGED_BARS)
    want = list(all_pairs(closes))
    assert {"COPY", "TWICE", "LATE", "JUMP", "STILL"} <= {r[0] for r in want} and not {"FLAT", "FEW", "ZERO", "ONE"} & {r[0] for r in want}
    assert_same_rows([tuple(r) for r in peers.correlated_peers(staged, block=block).collect()], want, key_cols=2)


def test_no_bars_have_no_peers(spark):
    assert peers.correlated_peers(spark.createDataFrame([], tables.STAGED_BARS)).collect() == []
