"""The queries behind the dashboard figures.

Latest-row lookups use a grouped `max_by`, which aggregates partially before
the shuffle; a per-symbol "latest 30 rows" uses a ranked window that Spark
turns into a group limit. Nothing sorts globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, columns: list[str], key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Per key, the listed columns of its row with the greatest `order`."""
    best = F.max_by(F.struct(*[F.col(c) for c in [order, *columns]]), F.col(order)).alias("r")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"r.{c}").alias(c) for c in [order, *columns]])


def latest_close(indicators: DataFrame) -> DataFrame:
    return latest_rows(indicators, ["close_price"])


def pct_change(indicators: DataFrame) -> DataFrame:
    """Percent change of each symbol's latest close from the previous bar."""
    out = latest_rows(indicators, ["daily_return"])
    return out.select("symbol", "trade_date", (F.col("daily_return") * 100.0).alias("pct_change"))


def avg_volume_last(staged: DataFrame, rows: int = 30) -> DataFrame:
    """Mean volume over each symbol's latest `rows` bars (fewer if it has fewer).

    The decimal sum is exact; one division by the count gives the mean.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    recent = staged.select("symbol", "volume", F.row_number().over(w).alias("rn")).where(F.col("rn") <= rows)
    return recent.groupBy("symbol").agg(
        (F.sum("volume").cast("double") / F.count("volume")).alias(f"avg_volume_{rows}")
    )


def close_trend(indicators: DataFrame, start: str, end: str) -> DataFrame:
    """Closing prices of every symbol with start <= trade_date <= end."""
    in_range = F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return indicators.where(in_range).select("symbol", "trade_date", "close_price")


def moving_averages(indicators: DataFrame) -> DataFrame:
    return indicators.select("symbol", "trade_date", "close_price", "ma_7", "ma_30")


def rsi_vs_return(indicators: DataFrame) -> DataFrame:
    both = F.col("rsi_14").isNotNull() & F.col("daily_return").isNotNull()
    return indicators.where(both).select("symbol", "trade_date", "rsi_14", "daily_return")


def monthly_volume(staged: DataFrame) -> DataFrame:
    """Exact total volume per symbol and calendar month."""
    month = F.trunc("trade_date", "month").alias("month")
    return staged.groupBy("symbol", month).agg(F.sum("volume").cast("decimal(38,0)").alias("volume"))


def symbol_dashboard(indicators: DataFrame, staged: DataFrame, volume_rows: int = 30) -> DataFrame:
    """One line per symbol: latest close, percent change, means, RSI, volume."""
    latest = latest_rows(indicators, ["close_price", "daily_return", "ma_7", "ma_30", "rsi_14"])
    vol = avg_volume_last(staged, volume_rows)
    return latest.join(vol, "symbol", "left").select(
        "symbol",
        "trade_date",
        "close_price",
        (F.col("daily_return") * 100.0).alias("pct_change"),
        "ma_7",
        "ma_30",
        "rsi_14",
        f"avg_volume_{volume_rows}",
    )


def actual_vs_forecast(combined: DataFrame) -> DataFrame:
    """Actuals and forecasts on one time axis, labelled by kind."""
    is_actual = F.col("actual").isNotNull()
    return combined.select(
        "symbol",
        "date",
        F.when(is_actual, F.lit("actual")).otherwise(F.lit("forecast")).alias("kind"),
        F.when(is_actual, F.col("actual")).otherwise(F.col("forecast")).alias("value"),
    )


def forecast_range(combined: DataFrame) -> DataFrame:
    """Forecast rows with their band width."""
    fc = combined.where(F.col("actual").isNull())
    return fc.select(
        "symbol",
        "date",
        "forecast",
        "lower_bound",
        "upper_bound",
        (F.col("upper_bound") - F.col("lower_bound")).alias("width"),
    )


def forecast_position(staged: DataFrame, forecast: DataFrame, as_of: str) -> DataFrame:
    """Where each symbol's as-of close sits in the band of its next forecast step.

    An as-of match: the latest staged bar on or before `as_of`, then the
    forecast step of that series with the smallest time after that bar. Both
    sides are reduced to one row per symbol with grouped aggregates before
    the equi-join on the symbol.
    """
    last = (
        staged.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
        .groupBy("symbol")
        .agg(F.max_by(F.struct("trade_date", "close_price"), "trade_date").alias("b"))
        .select("symbol", "b.trade_date", F.col("b.close_price").cast("double").alias("close"))
    )
    steps = forecast.select(F.col("series").alias("symbol"), "ts", "lower_bound", "upper_bound")
    j = steps.join(last, "symbol").where(F.col("ts") > F.col("trade_date").cast("timestamp_ntz"))
    nxt = j.groupBy("symbol", "trade_date", "close").agg(
        F.min_by(F.struct("ts", "lower_bound", "upper_bound"), "ts").alias("s")
    )
    width = F.col("s.upper_bound") - F.col("s.lower_bound")
    pos = F.when(width != 0, (F.col("close") - F.col("s.lower_bound")) / width)
    return nxt.select("symbol", "trade_date", F.col("s.ts").alias("ts"), pos.alias("position"))


def return_quantiles(indicators: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each symbol's returns.

    `percentile_approx` keeps a bounded sketch per group and merges sketches
    across tasks; its rank error is at most n / accuracy.
    """
    r = indicators.where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    out = r.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "symbol", F.col("n").cast("bigint"), F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def distinct_symbols_per_month(raw: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct upper-cased symbols among valid rows, per calendar month.

    With `rsd` set, a HyperLogLog++ sketch per month gives an estimate with
    that relative standard deviation in one pass. Without it the count is
    exact: (month, symbol) pairs are pre-aggregated in every task, so only the
    distinct pairs are shuffled.
    """
    from barwise.operators.staging import valid_rows

    v = valid_rows(raw).select(F.trunc("date", "month").alias("month"), F.upper("symbol").alias("symbol"))
    if rsd is not None:
        return v.groupBy("month").agg(F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols"))
    pairs = v.distinct()
    return pairs.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("symbols"))


# Reference SQL (DuckDB dialect) for the dashboard queries, over relations
# `staged` (staged bars) and `indicators` (the indicator rows); tests compare
# the operators above with it.
LATEST_CLOSE_SQL = """
SELECT symbol, trade_date, close_price FROM indicators
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
"""

PCT_CHANGE_SQL = """
SELECT symbol, trade_date, 100 * daily_return AS pct_change FROM indicators
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
"""

AVG_VOLUME_30_SQL = """
SELECT symbol, CAST(sum(volume) AS DOUBLE) / count(*) AS avg_volume_30
FROM (SELECT symbol, volume FROM staged
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 30)
GROUP BY symbol
"""

CLOSE_TREND_2025_SQL = """
SELECT symbol, trade_date, close_price FROM indicators
WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

MOVING_AVERAGES_SQL = "SELECT symbol, trade_date, close_price, ma_7, ma_30 FROM indicators"

RSI_VS_RETURN_SQL = """
SELECT symbol, trade_date, rsi_14, daily_return FROM indicators
WHERE rsi_14 IS NOT NULL AND daily_return IS NOT NULL
"""

MONTHLY_VOLUME_SQL = """
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, CAST(sum(volume) AS DECIMAL(38, 0)) AS volume
FROM staged GROUP BY ALL
"""

SYMBOL_DASHBOARD_SQL = f"""
SELECT l.symbol, l.trade_date, l.close_price, 100 * l.daily_return AS pct_change, l.ma_7, l.ma_30, l.rsi_14,
       v.avg_volume_30
FROM (SELECT * FROM indicators
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1) l
LEFT JOIN ({AVG_VOLUME_30_SQL}) v USING (symbol)
"""


def resample_bars(staged: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars of every symbol, for long-range charts.

    A period is there if it has a daily bar; its first and last bars give the open and the close.
    """
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("trade_date", p).alias("period_start")) for p in ("week", "month"))))
    return (
        staged.select("*", periods.alias("in"))
        .groupBy("symbol", "in.period", "in.period_start")
        .agg(
            F.min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "trade_date").alias("close_price"),
            F.sum("volume").cast("decimal(38,0)").alias("volume"),
            F.count("*").alias("bars"),
        )
    )


def exchange_calendar_gaps(staged: DataFrame, tickers: DataFrame, holidays: DataFrame) -> DataFrame:
    """Weekdays without a bar between a symbol's first and last, as `holiday`, `missing` or, without an exchange, `unknown`."""
    span = staged.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    inner = span.where(F.date_diff("last", "first") > 1)
    days = inner.select("symbol", F.explode(F.sequence(F.date_add("first", 1), F.date_add("last", -1))).alias("trade_date"))
    gaps = days.where(F.weekday("trade_date") < 5).join(staged, ["symbol", "trade_date"], "left_anti")
    venues = tickers.groupBy("symbol").agg(F.max("exchange").alias("exchange"))
    closed = holidays.select("exchange", F.col("date").alias("trade_date"), F.lit("holiday").alias("closed")).distinct()
    kind = F.when(F.col("exchange").isNull(), "unknown").otherwise(F.coalesce("closed", F.lit("missing")))
    return gaps.join(venues, "symbol", "left").join(closed, ["exchange", "trade_date"], "left").select("symbol", "trade_date", "exchange", kind.alias("kind"))
