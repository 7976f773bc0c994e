"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_MEASURES = ("open", "close", "min", "max", "volume")
MAX_SYMBOL_LENGTH = 5
PRICE_TYPE = "decimal(18,6)"
# Prices have six decimals, so this many times a price is a whole number.
MICROS = 1_000_000
VOLUME_TYPE = "decimal(38,0)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a double value is NULL or NaN (NaN counts as missing)."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def valid_bar() -> Column:
    """The raw table contract for one landed row.

    symbol, date and the five measures are present (not NULL, not NaN) and
    the symbol is at most five characters long.
    """
    cond = F.col("symbol").isNotNull() & F.col("date").isNotNull()
    for m in RAW_MEASURES:
        cond = cond & ~is_missing(m)
    return cond & (F.length("symbol") <= MAX_SYMBOL_LENGTH)


def invalid_reason() -> Column:
    """First raw-contract rule a row fails, NULL when it fails none."""
    checks = [
        ("symbol_null", F.col("symbol").isNull()),
        ("date_null", F.col("date").isNull()),
        ("symbol_too_long", F.length("symbol") > MAX_SYMBOL_LENGTH),
    ] + [(f"{m}_invalid", is_missing(m)) for m in RAW_MEASURES]
    expr = None
    for name, cond in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def to_price(c: str | Column) -> Column:
    """Double to decimal(18,6), rounding half up; NULL and NaN give NULL."""
    c = col_of(c)
    return F.when(~is_missing(c), c.cast(PRICE_TYPE))


def to_volume(c: str | Column) -> Column:
    """Double to a whole decimal(38,0), rounding half up (2.5 becomes 3)."""
    c = col_of(c)
    return F.when(~is_missing(c), c.cast(VOLUME_TYPE))


def ticker_from_column(name: str) -> str:
    """Wide-frame column name to ticker: upper case, '_' read as '.'."""
    return name.upper().replace("_", ".")


def column_from_ticker(ticker: str) -> str:
    """Ticker to wide-frame column name: lower case, '.' written as '_'."""
    return ticker.lower().replace(".", "_")


def utc_date(ts: str | Column, session_tz: str) -> Column:
    """Calendar date in UTC of a session-zone timestamp."""
    ts = col_of(ts)
    if session_tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, session_tz))


def midnight_ntz(d: str | Column) -> Column:
    """A date as a zone-free timestamp at midnight."""
    return col_of(d).cast("timestamp_ntz")
