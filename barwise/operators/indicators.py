"""Per-symbol technical indicators over staged bars.

Every frame is a trailing ROWS frame ending at the current row, with no
minimum size: frames count observations, not calendar days. All windows share
one partitioning (symbol) and one order (trade_date), so Spark plans a single
exchange and a single sort for all of them.

Means are taken as an exact decimal sum divided by the row count, so the
result does not depend on the order in which a floating-point sum is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import PRICE_TYPE

INDICATOR_COLUMNS = (
    "symbol",
    "trade_date",
    "close_price",
    "prev_close_price",
    "daily_return",
    "ma_7",
    "ma_30",
    "vol_30",
    "rsi_14",
)


def series_window(symbol: str = "symbol", order: str = "trade_date"):
    return Window.partitionBy(symbol).orderBy(order)


def trailing_mean(c: str | Column, rows: int, w) -> Column:
    """Mean of up to `rows` values ending at the current row; NULLs skipped."""
    frame = w.rowsBetween(-(rows - 1), Window.currentRow)
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).over(frame).cast("double"), F.count(c).over(frame))


def with_gain_loss(staged: DataFrame, w=None) -> DataFrame:
    """Adds prev_close_price, gain and loss (NULL on a symbol's first row)."""
    w = w or series_window()
    prev = F.lag("close_price").over(w)
    out = staged.withColumn("prev_close_price", prev)
    diff = F.col("close_price") - F.col("prev_close_price")
    has_prev = F.col("prev_close_price").isNotNull()
    zero = F.lit(0).cast(PRICE_TYPE)
    gain = F.when(has_prev, F.when(diff > 0, diff).otherwise(zero)).cast(PRICE_TYPE)
    loss = F.when(has_prev, F.when(diff < 0, -diff).otherwise(zero)).cast(PRICE_TYPE)
    return out.withColumn("gain", gain).withColumn("loss", loss)


def daily_return(prev: Column) -> Column:
    """Change of the close from the one before, as a fraction of it; NULL if that is missing or 0."""
    return F.when(prev != 0, F.try_divide((F.col("close_price") - prev).cast("double"), prev.cast("double")))


def gain_loss(staged: DataFrame, rsi_rows: int = 14) -> DataFrame:
    """Gain, loss and their trailing means: the inputs of the RSI."""
    w = series_window()
    gl = with_gain_loss(staged, w)
    return gl.select(
        "symbol",
        "trade_date",
        "prev_close_price",
        "gain",
        "loss",
        trailing_mean("gain", rsi_rows, w).alias(f"avg_gain_{rsi_rows}"),
        trailing_mean("loss", rsi_rows, w).alias(f"avg_loss_{rsi_rows}"),
    )


def fact_indicators(
    staged: DataFrame,
    short_rows: int = 7,
    long_rows: int = 30,
    rsi_rows: int = 14,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Daily return, moving means, close volatility and RSI per symbol and day.

    - daily_return = (close - prev) / prev, NULL on the first row or when the
      previous close is 0.
    - ma_7, ma_30: mean close over up to 7 and 30 rows.
    - vol_30: sample standard deviation of the close over up to 30 rows
      (NULL on a one-row frame).
    - rsi_14 = 100 * G / (G + L), G and L being the sums of gains and losses
      over up to 14 rows; NULL when L is 0 or NULL. This is the simple-mean
      RSI (the frame counts cancel), not Wilder's smoothing.

    `by` names extra columns that split the series further (such as the run
    day of a replay); they lead the output columns.
    """
    w = Window.partitionBy(*by, "symbol").orderBy("trade_date")
    gl = with_gain_loss(staged.select(*by, "symbol", "trade_date", "close_price"), w)
    prev = F.col("prev_close_price")
    long_frame = w.rowsBetween(-(long_rows - 1), Window.currentRow)
    rsi_frame = w.rowsBetween(-(rsi_rows - 1), Window.currentRow)
    g = F.sum("gain").over(rsi_frame)
    loss_sum = F.sum("loss").over(rsi_frame)
    rsi = F.when(loss_sum > 0, 100.0 * g.cast("double") / (g + loss_sum).cast("double"))
    return gl.select(
        *by,
        "symbol",
        "trade_date",
        "close_price",
        "prev_close_price",
        daily_return(prev).alias("daily_return"),
        trailing_mean("close_price", short_rows, w).alias(f"ma_{short_rows}"),
        trailing_mean("close_price", long_rows, w).alias(f"ma_{long_rows}"),
        F.stddev_samp(F.col("close_price").cast("double")).over(long_frame).alias(f"vol_{long_rows}"),
        rsi.alias(f"rsi_{rsi_rows}"),
    )


# Reference SQL (DuckDB dialect) for `gain_loss` and `fact_indicators`, over a
# relation `staged` holding the staged bars; tests compare them with it.
GAIN_LOSS_SQL = """
WITH p AS (
    SELECT symbol, trade_date, close_price,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close_price
    FROM staged
), g AS (
    SELECT *,
           CASE WHEN prev_close_price IS NOT NULL THEN greatest(close_price - prev_close_price, 0) END AS gain,
           CASE WHEN prev_close_price IS NOT NULL THEN greatest(prev_close_price - close_price, 0) END AS loss
    FROM p
)
SELECT symbol, trade_date, prev_close_price,
       CAST(gain AS DECIMAL(18, 6)) AS gain,
       CAST(loss AS DECIMAL(18, 6)) AS loss,
       avg(CAST(gain AS DOUBLE)) OVER w14 AS avg_gain_14,
       avg(CAST(loss AS DOUBLE)) OVER w14 AS avg_loss_14
FROM g
WINDOW w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

DAILY_INDICATORS_SQL = """
WITH p AS (
    SELECT symbol, trade_date, close_price,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close_price
    FROM staged
), g AS (
    SELECT *,
           CASE WHEN prev_close_price IS NOT NULL THEN greatest(close_price - prev_close_price, 0) END AS gain,
           CASE WHEN prev_close_price IS NOT NULL THEN greatest(prev_close_price - close_price, 0) END AS loss
    FROM p
)
SELECT symbol, trade_date, close_price, prev_close_price,
       CASE WHEN prev_close_price <> 0
            THEN CAST(close_price - prev_close_price AS DOUBLE) / CAST(prev_close_price AS DOUBLE) END AS daily_return,
       avg(CAST(close_price AS DOUBLE)) OVER w7 AS ma_7,
       avg(CAST(close_price AS DOUBLE)) OVER w30 AS ma_30,
       stddev_samp(CAST(close_price AS DOUBLE)) OVER w30 AS vol_30,
       CASE WHEN sum(loss) OVER w14 > 0
            THEN 100.0 * CAST(sum(gain) OVER w14 AS DOUBLE)
                 / CAST(sum(gain) OVER w14 + sum(loss) OVER w14 AS DOUBLE) END AS rsi_14
FROM g
WINDOW w7 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
ORDER BY symbol, trade_date
"""
