"""What each run day changed: bar versions, and what forecasts and indicators follow from them.

Staging happens once. A symbol is looked at again only on run days on which one of its bars changed, and
its indicators only around the changed bars, so no landed row is copied into later run days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators import forecast, indicators, staging

#: Rows before and after a changed bar that share an indicator frame with it.
REACH = 29


def bar_versions(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """The close of every staged bar from each run day on which it appeared or changed.

    Returns as_of (the run day), symbol, trade_date and micros (the close in millionths). A load is known
    from its run day on; loads without one are left out.
    """
    days = runs.where("run_date IS NOT NULL").select("load_id", F.col("run_date").alias("as_of"))
    landed = staging.normalize(staging.valid_rows(raw)).join(days, "load_id")
    # A bar's rows are brought together once, for its run days and for the steps from day to day.
    daily = staging.keep_one_per_key(landed.repartition(*staging.KEY), staging.DELIVERY_TIEBREAK, ("as_of", *staging.KEY))
    by_day = Window.partitionBy(*staging.KEY).orderBy("as_of")
    winner = F.max(F.struct(*staging.DELIVERY_TIEBREAK)).over(by_day)["close_price"]
    known = daily.select("as_of", *staging.KEY, winner.alias("close_price"))
    changed = known.withColumn("before", F.lag("close_price").over(by_day)).where(~F.col("close_price").eqNullSafe(F.col("before")))
    return changed.select("as_of", *staging.KEY, (F.col("close_price") * 1_000_000).cast("bigint").alias("micros"))


def _days(versions: pd.DataFrame) -> Iterator[tuple[object, np.ndarray, np.ndarray, np.ndarray]]:
    """For one symbol, each run day with the dates and closes known by then, and which of them changed."""
    dates, place = np.unique(versions["trade_date"].to_numpy(), return_inverse=True)
    close, known = np.zeros(len(dates), np.int64), np.zeros(len(dates), bool)
    for as_of, rows in versions.assign(place=place).groupby("as_of", sort=True):
        at, changed = rows["place"].to_numpy(), np.zeros(len(dates), bool)
        close[at], known[at], changed[at] = rows["micros"], True, True
        yield as_of, dates[known], close[known], changed[known]


def forecast_models(versions: DataFrame) -> DataFrame:
    """The drift model of every series as of each run day that changed it, with the columns of `fit_drift`."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for as_of, dates, close, _ in _days(rows):
            value, n = close / 1e6, len(close)
            ok = n >= forecast.MIN_ROWS
            drift, sigma = ((value[-1] - value[0]) / (n - 1), np.diff(value).std(ddof=1)) if ok else (None, None)
            out.append((as_of, rows["symbol"].iloc[0], n, dates[-1], value[-1], drift, sigma, forecast.STATUS_OK if ok else "too_short"))
        return pd.DataFrame(out, columns=["as_of", "series", "n", "last_day", "last_value", "drift", "sigma", "status"])

    schema = "as_of date, series string, n bigint, last_day date, last_value double, drift double, sigma double, status string"
    found = versions.groupBy("symbol").applyInPandas(fit, schema)
    return found.withColumn("last_ts", F.col("last_day").cast("timestamp_ntz")).drop("last_day")


def changed_indicators(versions: DataFrame) -> DataFrame:
    """Indicator rows as of each run day, for the rows that a change of that day can reach.

    Returns as_of and the indicator columns. Each stretch of changed rows is computed with the rows before
    it that its frames need.
    """

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for as_of, dates, close, changed in _days(rows):
            at = np.flatnonzero(changed)
            # Changes whose frames touch are computed in one stretch.
            for own in np.split(at, np.flatnonzero(np.diff(at) > 2 * REACH) + 1):
                here = slice(max(0, own[0] - REACH), own[-1] + REACH + 1)
                parts.append(pd.DataFrame({"as_of": as_of, "kept_from": dates[own[0]], "trade_date": dates[here], "micros": close[here]}))
        return pd.concat(parts).assign(symbol=rows["symbol"].iloc[0])

    schema = "as_of date, kept_from date, trade_date date, micros bigint, symbol string"
    found = versions.groupBy("symbol").applyInPandas(stretches, schema)
    bars = found.withColumn("close_price", (F.col("micros").cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)"))
    computed = indicators.fact_indicators(bars, by=("as_of", "kept_from")).where("trade_date >= kept_from")
    return computed.select("as_of", *indicators.INDICATOR_COLUMNS)
