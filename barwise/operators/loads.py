"""Reports on extract loads, requested ticker lists and delivered spellings.

These look at landed rows before staging: which run delivered what, which
bars came late or were revised, which requested tickers are unknown, and
which symbols arrive under several spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import to_price, to_volume, utc_date, valid_bar
from barwise.operators.staging import valid_rows


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only ' ')."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def load_summary(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per extract run: delivered, valid and invalid rows, symbols, dates.

    Landed rows are aggregated per load first (a partial aggregate runs in
    each input task), then joined to the run log, so runs that delivered
    nothing get zero counts.
    """
    ok = valid_bar()
    per_load = raw.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_distinct(F.when(ok, F.upper("symbol"))).alias("symbols"),
        F.min(F.when(ok, F.col("date"))).alias("first_date"),
        F.max(F.when(ok, F.col("date"))).alias("last_date"),
    )
    j = runs.select("load_id", "run_date").join(per_load, "load_id", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    valid = F.coalesce("valid_rows", F.lit(0)).cast("bigint")
    return j.select(
        "load_id",
        "run_date",
        rows.alias("rows"),
        valid.alias("valid_rows"),
        (rows - valid).alias("invalid_rows"),
        F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"),
        "first_date",
        "last_date",
    )


def late_bars(raw: DataFrame, session_tz: str, max_lag_days: int = 5) -> DataFrame:
    """Bars whose first delivery landed more than `max_lag_days` after the bar.

    The key is (upper-case symbol, date); the first delivery is the earliest
    `loaded_at`, then the smallest `load_id`. The lag is counted to the UTC
    calendar date of that landing time.
    """
    v = valid_rows(raw).select(F.upper("symbol").alias("symbol"), F.col("date").alias("trade_date"), "load_id", "loaded_at")
    first = v.groupBy("symbol", "trade_date").agg(F.min(F.struct("loaded_at", "load_id")).alias("f"))
    lag = F.datediff(utc_date(F.col("f.loaded_at"), session_tz), F.col("trade_date"))
    return first.select(
        "symbol",
        "trade_date",
        F.col("f.load_id").alias("first_load_id"),
        F.col("f.loaded_at").alias("first_loaded_at"),
        lag.cast("int").alias("lag_days"),
    ).where(F.col("lag_days") > max_lag_days)


def bar_revisions(raw: DataFrame) -> DataFrame:
    """Deliveries that changed a bar's close or volume from its previous delivery.

    Within one load a key counts once (the row the value tiebreak of dedup
    keeps); deliveries are then ordered by landing time and load id. The
    window is partitioned by the bar key, so even a symbol present in every
    load is spread over all tasks by its dates.
    """
    v = valid_rows(raw)
    pick = F.struct(
        to_volume("volume").alias("nv"),
        to_price("close").alias("nc"),
        to_price("open").alias("no"),
        to_price("max").alias("nh"),
        to_price("min").alias("nl"),
        "volume",
        "close",
        "open",
        "max",
        "min",
        "loaded_at",
    )
    per_load = (
        v.groupBy(F.upper("symbol").alias("symbol"), F.col("date").alias("trade_date"), "load_id")
        .agg(F.max(pick).alias("d"))
        .select("symbol", "trade_date", "load_id", "d.loaded_at", "d.close", "d.volume")
    )
    w = Window.partitionBy("symbol", "trade_date").orderBy("loaded_at", "load_id")
    with_prev = per_load.select(
        "*", F.lag("close").over(w).alias("prev_close"), F.lag("volume").over(w).alias("prev_volume")
    )
    changed = F.col("prev_close").isNotNull() & (
        (F.col("close") != F.col("prev_close")) | (F.col("volume") != F.col("prev_volume"))
    )
    return with_prev.where(changed).select(
        "symbol", "trade_date", "load_id", "loaded_at", "prev_close", "close", "prev_volume", "volume"
    )


def parse_ticker_list(runs: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each run's configured ticker list as clean, ranked symbols.

    Entries are trimmed and upper-cased, empty ones dropped and a repeated
    symbol kept at its first place; `known` marks symbols in the master.
    """
    entries = runs.select(
        "load_id", F.posexplode(F.split("ticker_list", ",")).alias("pos", "raw")
    ).select("load_id", "pos", F.upper(strip_blanks(F.col("raw"))).alias("symbol"))
    firsts = entries.where(F.col("symbol") != "").groupBy("load_id", "symbol").agg(F.min("pos").alias("pos"))
    w = Window.partitionBy("load_id").orderBy("pos")
    ranked = firsts.select("load_id", F.row_number().over(w).cast("int").alias("position"), "symbol")
    known = tickers.select("symbol").distinct().withColumn("known", F.lit(True))
    return ranked.join(known, "symbol", "left").select(
        "load_id", "position", "symbol", F.coalesce("known", F.lit(False)).alias("known")
    )


def unknown_tickers(runs: DataFrame, tickers: DataFrame) -> DataFrame:
    """Requested tickers the master does not know: how often and since when."""
    parsed = parse_ticker_list(runs, tickers).where(~F.col("known"))
    dated = parsed.join(runs.select("load_id", "run_date"), "load_id")
    return dated.groupBy("symbol").agg(
        F.count_distinct("load_id").cast("bigint").alias("runs"), F.min("run_date").alias("first_run_date")
    )


def symbol_case_conflicts(raw: DataFrame) -> DataFrame:
    """Symbols delivered under spellings that differ only in case or blanks."""
    counted = (
        raw.where(F.col("symbol").isNotNull())
        .groupBy(F.col("symbol").alias("variant"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("norm", F.upper(strip_blanks(F.col("variant"))))
    )
    spellings = counted.groupBy("norm").agg(F.count(F.lit(1)).alias("variants")).where("variants >= 2")
    return counted.join(spellings, "norm").select("norm", "variant", F.col("rows").cast("bigint"))


def ticker_coverage(tickers: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged bars per listed symbol, their range, and bars outside the listing."""
    listing = tickers.select("symbol", "listed_on", "delisted_on")
    bars = staged.select("symbol", "trade_date").join(listing, "symbol")
    outside = (F.col("trade_date") < F.col("listed_on")) | (
        F.col("delisted_on").isNotNull() & (F.col("trade_date") > F.col("delisted_on"))
    )
    per_symbol = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("trade_date").alias("first_bar"),
        F.max("trade_date").alias("last_bar"),
        F.count_if(outside).alias("outside_listing"),
    )
    return listing.select("symbol").join(per_symbol, "symbol", "left").select(
        "symbol",
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        "first_bar",
        "last_bar",
        F.coalesce("outside_listing", F.lit(0)).cast("bigint").alias("outside_listing"),
    )


def missing_trading_days(staged: DataFrame) -> DataFrame:
    """Market days inside a symbol's history on which it has no bar.

    Market days are the dates on which any symbol has a bar. For each pair of
    consecutive bars of a symbol the calendar days strictly between them are
    generated and kept when they are market days (an equi semi-join), so no
    range join of symbols against the calendar is needed.
    """
    bars = staged.select("symbol", "trade_date")
    market_days = bars.select(F.col("trade_date").alias("day")).distinct()
    w = Window.partitionBy("symbol").orderBy("trade_date")
    gaps = (
        bars.withColumn("prev", F.lag("trade_date").over(w))
        .where(F.datediff("trade_date", "prev") > 1)
        .select("symbol", F.explode(F.sequence(F.date_add("prev", 1), F.date_sub("trade_date", 1))).alias("day"))
    )
    return gaps.join(market_days, "day", "left_semi").select("symbol", F.col("day").alias("trade_date"))


# Reference SQL (DuckDB dialect) over `price_loads`, `load_runs` and, for
# ticker coverage, `tickers` and the relation `staged`; tests compare the
# operators above with it. NaN is tested on the value's text: DuckDB can fold
# `isnan` to false from Parquet column statistics.
VALID_ROW_SQL = """(symbol IS NOT NULL AND date IS NOT NULL AND length(symbol) <= 5
    AND open IS NOT NULL AND CAST(open AS VARCHAR) <> 'nan' AND close IS NOT NULL AND CAST(close AS VARCHAR) <> 'nan'
    AND min IS NOT NULL AND CAST(min AS VARCHAR) <> 'nan' AND max IS NOT NULL AND CAST(max AS VARCHAR) <> 'nan'
    AND volume IS NOT NULL AND CAST(volume AS VARCHAR) <> 'nan')"""

LOAD_SUMMARY_SQL = f"""
SELECT r.load_id, r.run_date,
       count(p.load_id) AS rows,
       count(p.load_id) FILTER (WHERE {VALID_ROW_SQL}) AS valid_rows,
       count(p.load_id) FILTER (WHERE NOT {VALID_ROW_SQL}) AS invalid_rows,
       count(DISTINCT upper(p.symbol)) FILTER (WHERE {VALID_ROW_SQL}) AS symbols,
       min(p.date) FILTER (WHERE {VALID_ROW_SQL}) AS first_date,
       max(p.date) FILTER (WHERE {VALID_ROW_SQL}) AS last_date
FROM load_runs r LEFT JOIN price_loads p USING (load_id)
GROUP BY r.load_id, r.run_date
"""

LATE_BARS_SQL = f"""
SELECT symbol, trade_date, first_load_id, first_loaded_at, lag_days FROM (
    SELECT upper(symbol) AS symbol, date AS trade_date, load_id AS first_load_id, loaded_at AS first_loaded_at,
           CAST(date_diff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS lag_days
    FROM price_loads WHERE {VALID_ROW_SQL}
    QUALIFY row_number() OVER (PARTITION BY upper(symbol), date ORDER BY loaded_at, load_id) = 1
) WHERE lag_days > 5
"""

BAR_REVISIONS_SQL = f"""
WITH per_load AS (
    SELECT upper(symbol) AS symbol, date AS trade_date, load_id, loaded_at, close, volume
    FROM price_loads WHERE {VALID_ROW_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY upper(symbol), date, load_id
        ORDER BY TRY_CAST(volume AS DECIMAL(38, 0)) DESC, TRY_CAST(close AS DECIMAL(18, 6)) DESC,
                 TRY_CAST(open AS DECIMAL(18, 6)) DESC, TRY_CAST(max AS DECIMAL(18, 6)) DESC,
                 TRY_CAST(min AS DECIMAL(18, 6)) DESC) = 1
), seq AS (
    SELECT *, lag(close) OVER w AS prev_close, lag(volume) OVER w AS prev_volume,
           row_number() OVER w AS k
    FROM per_load
    WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY loaded_at, load_id)
)
SELECT symbol, trade_date, load_id, loaded_at, prev_close, close, prev_volume, volume
FROM seq WHERE k > 1 AND (close <> prev_close OR volume <> prev_volume)
"""

TICKER_COVERAGE_SQL = """
SELECT t.symbol, count(s.trade_date) AS bars, min(s.trade_date) AS first_bar, max(s.trade_date) AS last_bar,
       count(s.trade_date) FILTER (
           WHERE s.trade_date < t.listed_on OR (t.delisted_on IS NOT NULL AND s.trade_date > t.delisted_on)
       ) AS outside_listing
FROM tickers t LEFT JOIN staged s ON s.symbol = t.symbol
GROUP BY t.symbol
"""
