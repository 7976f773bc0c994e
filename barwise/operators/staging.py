"""Normalize landed bars and keep one current bar per symbol and day.

Landed rows arrive many times: every extract run re-delivers the last N days,
reruns repeat whole loads, and later loads revise recent bars. Staging turns
that into one typed row per (symbol, trade_date).

The winner of a key is chosen with a grouped `max` over a struct of the
tiebreak columns rather than with `row_number` over a window. A grouped
aggregate runs a partial (map-side) step first, so a symbol that arrives in
every load is collapsed inside each input task before the shuffle, and the
shuffle is keyed by (symbol, trade_date), which spreads even the hottest
symbol across all reducers. `max` of a struct compares field by field and
ranks NULL below any value, which is "descending, NULLs last".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import invalid_reason, to_price, to_volume, valid_bar

KEY = ("symbol", "trade_date")
STAGED_COLUMNS = (
    "symbol",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
)
# Value tiebreak of a key's rows, compared in this order, larger wins.
VALUE_TIEBREAK = ("volume", "close_price", "open_price", "high_price", "low_price")
# Delivery tiebreak: the latest delivery wins, then the values decide.
DELIVERY_TIEBREAK = ("loaded_at", "load_id") + VALUE_TIEBREAK


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows that satisfy the raw table contract."""
    return raw.where(valid_bar())


def invalid_rows(raw: DataFrame) -> DataFrame:
    """Rows that break the raw table contract, with the first failing rule."""
    return raw.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def normalize(raw: DataFrame, delivery: tuple[str, ...] = ("load_id", "loaded_at")) -> DataFrame:
    """Typed staged columns for every landed row; repeats are kept.

    The symbol is upper-cased but not trimmed, so 'ABC ' stays a separate
    symbol. Prices become decimal(18,6) and volume decimal(38,0), both rounded
    half up; NULL and NaN become NULL. The `delivery` columns pass through
    when present, the last one at the end.
    """
    return raw.select(
        *[c for c in delivery[:-1] if c in raw.columns],
        F.upper("symbol").alias("symbol"),
        F.col("date").cast("date").alias("trade_date"),
        to_price("open").alias("open_price"),
        to_price("max").alias("high_price"),
        to_price("min").alias("low_price"),
        to_price("close").alias("close_price"),
        to_volume("volume").alias("volume"),
        *[c for c in delivery[-1:] if c in raw.columns],
    )


def keep_one_per_key(
    df: DataFrame, tiebreak: tuple[str, ...] = VALUE_TIEBREAK, key: tuple[str, ...] = KEY
) -> DataFrame:
    """One row per key: the row with the largest tiebreak tuple.

    Columns not in the key ride along inside the struct, so the survivor's
    whole row is returned with the input's column order.
    """
    rest = [c for c in df.columns if c not in key and c not in tiebreak]
    best = F.max(F.struct(*[F.col(c) for c in tiebreak], *[F.col(c) for c in rest])).alias("best")
    out = df.groupBy(*key).agg(best)
    return out.select(*[F.col(c) if c in key else F.col(f"best.{c}").alias(c) for c in df.columns])


def dedup(raw: DataFrame) -> DataFrame:
    """One normalized bar per (symbol, trade_date) by the value tiebreak.

    All landed rows with a symbol and a date take part, valid or not; load
    order plays no part.
    """
    norm = normalize(raw).where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    return keep_one_per_key(norm.select(*STAGED_COLUMNS))


def stage(raw: DataFrame) -> DataFrame:
    """The staged bars: valid rows, normalized, latest delivery per key.

    The winner is the row with the latest `loaded_at`, then the larger
    `load_id`, then the value tiebreak. Raw input without delivery columns
    (a plain raw price table) falls back to the value tiebreak alone.
    """
    norm = normalize(valid_rows(raw))
    tiebreak = tuple(c for c in DELIVERY_TIEBREAK if c in norm.columns)
    return keep_one_per_key(norm, tiebreak).select(*STAGED_COLUMNS)


def sorted_bars(df: DataFrame) -> DataFrame:
    """Presentation order of staged and indicator rows."""
    return df.orderBy(*KEY)


# Reference SQL (DuckDB dialect) over the landed table `price_loads`, stating
# what `normalize`, `dedup` and `stage` return; tests compare them with it.
NORMALIZED_BARS_SQL = """
SELECT load_id,
       upper(symbol) AS symbol,
       date AS trade_date,
       TRY_CAST(open AS DECIMAL(18, 6)) AS open_price,
       TRY_CAST(max AS DECIMAL(18, 6)) AS high_price,
       TRY_CAST(min AS DECIMAL(18, 6)) AS low_price,
       TRY_CAST(close AS DECIMAL(18, 6)) AS close_price,
       TRY_CAST(volume AS DECIMAL(38, 0)) AS volume,
       loaded_at
FROM price_loads
"""

VALUE_DEDUPLICATED_BARS_SQL = f"""
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY volume DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST,
                 high_price DESC NULLS LAST, low_price DESC NULLS LAST) AS rn
    FROM ({NORMALIZED_BARS_SQL}) n
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
) WHERE rn = 1
"""

STAGED_BARS_SQL = f"""
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY loaded_at DESC, load_id DESC, volume DESC, close_price DESC, open_price DESC,
                 high_price DESC, low_price DESC) AS rn
    FROM ({NORMALIZED_BARS_SQL}) n
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND length(symbol) <= 5
      AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
      AND close_price IS NOT NULL AND volume IS NOT NULL
) WHERE rn = 1
ORDER BY symbol, trade_date
"""
