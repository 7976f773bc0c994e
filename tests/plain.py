"""Row-at-a-time versions of staging, which the tests of later jobs build on."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

MEASURES = ("open", "max", "min", "close", "volume")


def table(spark, folder: str, name: str) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def is_valid(row) -> bool:
    return row["symbol"] is not None and row["date"] is not None and len(row["symbol"]) <= 5 and all(row[m] is not None and not math.isnan(row[m]) for m in MEASURES)


def price(value: float) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def bar(row) -> dict:
    """A valid landed row as staged: symbol, day and the values by name."""
    values = {f"{name}_price": price(row[m]) for name, m in (("open", "open"), ("high", "max"), ("low", "min"), ("close", "close"))}
    return {"symbol": row["symbol"].upper(), "trade_date": row["date"], **values, "volume": Decimal(repr(row["volume"])).quantize(Decimal(1), ROUND_HALF_UP)}


def value_order(staged: dict) -> tuple:
    return tuple(staged[c] for c in ("volume", "close_price", "open_price", "high_price", "low_price"))


def staged_winners(rows: list) -> dict:
    """(arrival, staged bar) of the winning row per symbol and day."""
    best: dict = {}
    for row in filter(is_valid, rows):
        own = bar(row)
        key, place = (own["symbol"], own["trade_date"]), (row["loaded_at"], row["load_id"], *value_order(own))
        if key not in best or place > best[key][0]:
            best[key] = (place, own)
    return {key: (place[0], own) for key, (place, own) in best.items()}


def series_of(winners: dict) -> dict[str, list[dict]]:
    """Staged bars of each symbol by day."""
    found: dict = {}
    for key in sorted(winners):
        found.setdefault(key[0], []).append(winners[key][1])
    return found


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
