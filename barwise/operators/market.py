"""Reports on the market: sectors, risk, and trades that follow the moving averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwise.functions.columns import MICROS
from barwise.operators.indicators import daily_return, series_window


def running_product(factor: Column, window: WindowSpec) -> Column:
    """Product of a window's factors up to the current row; missing ones count as 1.

    Spark has no such window function, so logarithms are added up, and signs and zeros counted.
    """
    size = F.sum(F.coalesce(F.ln(F.abs(F.when(factor != 0, factor))), F.lit(0.0))).over(window)
    negative = F.count_if(factor < 0).over(window) % 2 == 1
    return F.when(F.count_if(factor == 0).over(window) > 0, 0.0).when(negative, -F.exp(size)).otherwise(F.exp(size))


def sector_performance(staged: DataFrame, tickers: DataFrame) -> DataFrame:
    """Daily figures of each sector: symbols, advancers, decliners, mean_return, volume and a return index.

    Symbols that the master lacks, or that have no sector there, make up 'Unknown'. `mean_return` weighs every
    symbol alike. The index starts at 100 and grows by it from day to day. A close of 0 has no return here, or
    the index could never recover.
    """
    prev = F.lag("close_price").over(series_window())
    bars = staged.select("symbol", "trade_date", "volume", F.when(F.col("close_price") != 0, daily_return(prev)).alias("change"))
    sectors = tickers.select("symbol", "sector")
    daily = (
        bars.join(sectors, "symbol", "left")
        .groupBy(F.coalesce("sector", F.lit("Unknown")).alias("sector"), "trade_date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(F.col("change") > 0).alias("advancers"),
            F.count_if(F.col("change") < 0).alias("decliners"),
            F.avg("change").alias("mean_return"),
            F.sum("volume").cast("decimal(38,0)").alias("volume"),
        )
    )
    days = Window.partitionBy("sector").orderBy("trade_date")
    return daily.withColumn("index_level", 100 * running_product(1 + F.col("mean_return"), days))


def counted_returns(staged: DataFrame) -> DataFrame:
    """Bars with a positive close, with their return from the bar before: symbol, trade_date, close, change.

    `close` is in millionths, so ratios of equal value are equal numbers. `change` is NULL unless the bar
    before is from the market day before, a market day being one on which any symbol has a bar.
    """
    # One row per day of the calendar, so numbering them in one task stays small.
    days = staged.select("trade_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("trade_date")))
    bars = staged.where("close_price > 0").join(days, "trade_date").select("symbol", "trade_date", "day", (F.col("close_price") * MICROS).cast("double").alias("close"))
    own = series_window()
    follows = F.col("day") - F.lag("day").over(own) == 1
    return bars.select("symbol", "trade_date", "close", F.when(follows, F.col("close") / F.lag("close").over(own) - 1).alias("change"))


def risk_report(staged: DataFrame) -> DataFrame:
    """Volatility, beta against the mean return of all symbols, and the worst drawdown of every symbol.

    Returns symbol, volatility, beta, max_drawdown, peak_date, trough_date and recovered_on. Ties go to the
    earliest trough and to the latest peak before it. A symbol that never fell has a drawdown of 0 without dates.
    """
    bars = counted_returns(staged)
    market = bars.groupBy("trade_date").agg(F.avg("change").alias("market"))
    moves = bars.where("change IS NOT NULL").join(market, "trade_date").groupBy("symbol").agg(
        F.stddev_samp("change").alias("volatility"),
        F.when(F.var_samp("market") > 0, F.covar_samp("change", "market") / F.var_samp("market")).alias("beta"),
    )
    own = series_window()
    top = F.max("close").over(own)
    high = bars.select("symbol", "trade_date", (F.col("close") / top).alias("left"), F.when(F.col("close") == top, F.col("trade_date")).alias("high"))
    later = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    falls = high.select(
        "symbol", F.struct("left", "trade_date", F.last("high", ignorenulls=True).over(own).alias("peak"), F.last("high", ignorenulls=True).over(later).alias("recovered")).alias("fall")
    )
    worst = falls.groupBy("symbol").agg(F.min("fall").alias("worst"))
    fell = F.col("worst.left") < 1
    return worst.join(moves, "symbol", "left").select(
        "symbol", "volatility", "beta", (1 - F.col("worst.left")).alias("max_drawdown"), F.when(fell, F.col("worst.peak")).alias("peak_date"),
        F.when(fell, F.col("worst.trade_date")).alias("trough_date"), F.when(fell, F.col("worst.recovered")).alias("recovered_on"),
    )


def crossover_trades(staged: DataFrame, short_rows: int = 7, long_rows: int = 30) -> DataFrame:
    """Trades of holding a symbol while its short moving mean is above the long one.

    A crossover takes effect at the next bar's open; equal means change nothing. Means are compared as exact
    sums, free of rounding. Returns symbol, entry_date, entry_price, exit_date, exit_price, bars and
    trade_return; a trade that lasts to the last bar has no exit.
    """
    own = series_window()

    def scaled(rows: int, by: int) -> Column:
        """The mean over `rows`, times the number of rows in both frames."""
        return F.sum("close_price").over(own.rowsBetween(1 - rows, 0)) * F.count("*").over(own.rowsBetween(1 - by, 0)).cast("decimal(4,0)")

    short, long = scaled(short_rows, long_rows), scaled(long_rows, short_rows)
    signal = F.when(short > long, True).when(short < long, False)
    bars = staged.select("symbol", "trade_date", "open_price", signal.alias("signal"), F.lead(F.struct("trade_date", "open_price")).over(own).alias("next"))
    before = F.last("signal", ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, -1))
    held = bars.withColumn("held", F.coalesce(before, F.lit(False)))
    # All bars of a trade have seen the same number of bars that were not held.
    trades = held.withColumn("trade", F.count_if(~F.col("held")).over(own)).where("held").groupBy("symbol", "trade").agg(
        F.min(F.struct("trade_date", "open_price")).alias("entry"), F.max_by("next", "trade_date").alias("exit"), F.count("*").alias("bars")
    )
    price = lambda side: F.col(f"{side}.open_price").cast("double")
    return trades.select(
        "symbol", F.col("entry.trade_date").alias("entry_date"), F.col("entry.open_price").alias("entry_price"), F.col("exit.trade_date").alias("exit_date"),
        F.col("exit.open_price").alias("exit_price"), "bars", F.when(price("entry") != 0, price("exit") / price("entry") - 1).alias("trade_return"),
    )
