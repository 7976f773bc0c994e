"""Symbols whose returns move together: exact correlations of all pairs, worked out in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.market import counted_returns

#: Symbols that are compared together. A task holds two blocks of them, each with one return per trading day.
BLOCK = 500
#: Variances below this share of the sum of squares are worked out again from the returns themselves.
UNSURE = 1e-4

CORRELATED_PEERS_SQL = """
WITH days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day FROM (SELECT DISTINCT trade_date FROM staged)),
bars AS (SELECT symbol, day, CAST(CAST(close_price * 1000000 AS BIGINT) AS DOUBLE) AS close FROM staged JOIN days USING (trade_date) WHERE close_price > 0),
moves AS (
  SELECT symbol, day, close / lag(close) OVER own - 1 AS change, day - lag(day) OVER own = 1 AS follows
  FROM bars WINDOW own AS (PARTITION BY symbol ORDER BY day)
),
returns AS (SELECT symbol, day, change FROM moves WHERE follows),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, round(corr(a.change, b.change), 6) AS correlation, count(*) AS days
  FROM returns a JOIN returns b ON a.day = b.day AND a.symbol <> b.symbol
  GROUP BY ALL
  HAVING count(*) >= 30 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank, peer, correlation, days
FROM pairs QUALIFY rank <= 10
"""


def correlations(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of every left row with every right one over the columns that both have, and their number.

    Each side is its values and a mask of those that exist. A pair with fewer than `least` common columns, or
    with one value throughout on either side, has NaN.
    """
    has, own = [], []
    for values, mask in (left, right):
        # Taking the median off keeps sums of squares close to the variance.
        middle = np.array([np.median(row[there]) for row, there in zip(values, mask)])
        has.append(mask.astype(float))
        own.append(np.where(mask, values - middle[:, None], 0.0))
    days = has[0] @ has[1].T
    count = np.maximum(days, 1)
    sums, squares = (own[0] @ has[1].T, has[0] @ own[1].T), (own[0] ** 2 @ has[1].T, has[0] @ (own[1] ** 2).T)
    spread = [square - total**2 / count for square, total in zip(squares, sums)]
    enough = (days >= least) & (squares[0] > 0) & (squares[1] > 0)
    unsure = enough & ((spread[0] < UNSURE * squares[0]) | (spread[1] < UNSURE * squares[1]))
    found = np.full(days.shape, np.nan)
    sure = enough & ~unsure
    found[sure] = ((own[0] @ own[1].T - sums[0] * sums[1] / count)[sure]) / np.sqrt(spread[0][sure] * spread[1][sure])
    for i, j in np.argwhere(unsure):
        both = left[1][i] & right[1][j]
        x, y = left[0][i, both], right[0][j, both]
        if np.ptp(x) > 0 and np.ptp(y) > 0:
            found[i, j] = np.corrcoef(x, y)[0, 1]
    return np.round(found, 6) + 0.0, days.astype(np.int64)


def best_of_blocks(top: int, least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Function that compares two blocks of series, or one with itself, and keeps each symbol's `top` peers."""

    def ranked(symbols: np.ndarray, peers: np.ndarray, found: np.ndarray, days: np.ndarray) -> pd.DataFrame:
        # Peers are in order, so a stable sort leaves ties to the first; NaN comes last.
        order = np.argsort(-found, axis=1, kind="stable")[:, :top]
        rows = np.repeat(np.arange(len(symbols)), order.shape[1])
        at = (rows, order.ravel())
        best = pd.DataFrame({"symbol": symbols[rows], "peer": peers[at[1]], "correlation": found[at], "days": days[at]})
        return best[best.correlation.notna()]

    def parts(group: pd.DataFrame) -> Iterator[pd.DataFrame]:
        group = group.sort_values("symbol", ignore_index=True)
        dates, column = np.unique(np.concatenate(group.dates.to_list()), return_inverse=True)
        row = np.repeat(np.arange(len(group)), group.dates.map(len))
        values, mask = np.zeros((len(group), len(dates))), np.zeros((len(group), len(dates)), dtype=bool)
        values[row, column], mask[row, column] = np.concatenate(group.changes.to_list()), True
        symbols, first = group.symbol.to_numpy(), (group.block == group.left).to_numpy()
        if first.all() and group.left[0] == group.right[0]:
            found, days = correlations((values, mask), (values, mask), least)
            above = np.triu(np.ones(found.shape, dtype=bool), 1)
            # One result for both directions, and none of a symbol with itself.
            yield ranked(symbols, symbols, np.where(above, found, np.where(above.T, found.T, np.nan)), days)
        elif first.any() and not first.all():
            found, days = correlations((values[first], mask[first]), (values[~first], mask[~first]), least)
            yield ranked(symbols[first], symbols[~first], found, days)
            yield ranked(symbols[~first], symbols[first], found.T, days.T)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = list(parts(group))
        return pd.concat(found) if found else pd.DataFrame(columns=["symbol", "peer", "correlation", "days"])

    return compare


def correlated_peers(staged: DataFrame, top: int = 10, least: int = 30, block: int = BLOCK) -> DataFrame:
    """The `top` symbols whose daily returns correlate most with each symbol's own: symbol, rank, peer, correlation, days.

    A pair is compared over the dates on which both have a return, and needs `least` of them. Correlations are
    rounded to 6 decimals; ties go to the peer that sorts first. Pairs in which one side never changes have none.

    Symbols are dealt into blocks, and every pair of blocks is one group of matrix products. A group's size
    depends on the calendar and `block` only, and just the best peers of each group are shuffled again.
    """
    blocks = -(-staged.select("symbol").distinct().count() // block) or 1
    series = (
        counted_returns(staged)
        .where("change IS NOT NULL")
        .groupBy("symbol")
        .agg(F.collect_list(F.struct(F.unix_date("trade_date").alias("date"), "change")).alias("moves"))
        .where(F.size("moves") >= least)
        .select("symbol", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"), F.col("moves.date").alias("dates"), F.col("moves.change").alias("changes"))
    )
    met = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    groups = met.select("*", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")).groupBy("left", "right")
    best = groups.applyInPandas(best_of_blocks(top, least), "symbol string, peer string, correlation double, days bigint")
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", place).where(F.col("rank") <= top).select("symbol", "rank", "peer", "correlation", "days")
