"""What extract runs and landed files delivered: two feeds in one table, and what each run lacks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import valid_bar
from barwise.operators.ingest import DEFAULT_WINDOW_DAYS
from barwise.operators.loads import parse_ticker_list
from barwise.operators.staging import KEY, STAGED_COLUMNS, VALUE_TIEBREAK, normalize


def merge_feeds(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """One staged bar per symbol and day from the extract loads and the landed files.

    `raw` holds landed load rows, `parsed` what `parse_landed_lines` returns. In each feed the latest
    delivery of a bar wins: for loads as in `stage`, for files by landing time, file and line. Of the two
    winners the later one supplies the bar, the loads' one on a tie. Returns the staged columns, `source`
    (`loads` or `files`) and `other_close`, the close that the other feed has for the bar.

    Both feeds go through one aggregate, so a bar's rows are reduced inside each task and shuffled once.
    """
    def feed(name: str, rows: DataFrame, arrived: str, delivery: str, line: Column) -> DataFrame:
        place = (F.col(arrived).alias("arrived"), F.col(delivery).alias("delivery"), line.cast("int").alias("line"))
        own = F.struct(*place, *VALUE_TIEBREAK)
        return rows.select(*KEY, *(F.when(F.lit(name == n), own).alias(n) for n in ("loads", "files")))

    files = normalize(parsed.where(F.col("status") == "ok"), ("file_id", "line_no", "landed_at"))
    both = feed("loads", normalize(raw.where(valid_bar())), "loaded_at", "load_id", F.lit(0)).union(feed("files", files, "landed_at", "file_id", F.col("line_no")))
    best = both.groupBy(*KEY).agg(F.max("loads").alias("loads"), F.max("files").alias("files"))
    later = F.col("loads").isNull() | F.coalesce(F.col("files.arrived") > F.col("loads.arrived"), F.lit(False))
    chosen = best.select(*KEY, "loads", "files", F.when(later, "files").otherwise("loads").alias("source"))
    pick = F.when(F.col("source") == "files", F.col("files")).otherwise(F.col("loads"))
    other = F.when(F.col("source") == "files", F.col("loads.close_price")).otherwise(F.col("files.close_price"))
    return chosen.select(*(F.col(c) if c in KEY else pick[c].alias(c) for c in STAGED_COLUMNS), "source", other.alias("other_close"))


def open_days(tickers: DataFrame, holidays: DataFrame, first: date, last: date) -> DataFrame:
    """Running number of days on which each exchange was open since `first`: exchange, day, opened.

    There is a row for every calendar day, so the open days of any window are the difference of two rows.
    """
    days = tickers.select("exchange").distinct().select("exchange", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    closed = holidays.select("exchange", F.col("date").alias("day"), F.lit(1).alias("closed")).distinct()
    is_open = (F.weekday("day") < 5) & F.col("closed").isNull()
    return days.join(closed, ["exchange", "day"], "left").select(
        "exchange", "day", F.sum(is_open.cast("int")).over(Window.partitionBy("exchange").orderBy("day")).alias("opened"), is_open.alias("open")
    )


def extract_completeness(runs: DataFrame, raw: DataFrame, tickers: DataFrame, holidays: DataFrame) -> DataFrame:
    """Days asked for, delivered and missing for every run and requested ticker: load_id, symbol, expected, delivered, missing.

    A run asks for the `window_days` before its run date (180 if not set). Expected are those on which the
    ticker was listed and its exchange open. Delivered are days with a valid row of the run itself, closed
    days included. For a ticker that the master lacks, `expected` and `missing` are NULL.
    """
    days = F.coalesce("window_days", F.lit(DEFAULT_WINDOW_DAYS))
    windows = runs.select("load_id", F.date_sub("run_date", days).alias("first"), F.date_sub("run_date", 1).alias("last"))
    start, end = windows.agg(F.date_sub(F.min("first"), 1), F.max("last")).first()
    listing = tickers.select("symbol", "exchange", "listed_on", "delisted_on")
    asked = parse_ticker_list(runs, tickers).join(windows, "load_id").join(listing, "symbol", "left")
    if start is None or start > end:
        start = end = date(1970, 1, 1)
    calendar = open_days(tickers, holidays, start, end)

    since = F.greatest("first", "listed_on")
    until = F.least("last", "delisted_on")
    before = calendar.select("exchange", F.date_add("day", 1).alias("since"), F.col("opened").alias("before"))
    upto = calendar.select("exchange", F.col("day").alias("until"), F.col("opened").alias("upto"))
    counted = asked.withColumns({"since": since, "until": until}).join(before, ["exchange", "since"], "left").join(upto, ["exchange", "until"], "left")
    expected = F.when(F.col("exchange").isNotNull(), F.when(F.col("since") <= F.col("until"), F.col("upto") - F.col("before")).otherwise(0))

    # One row per run, symbol and day, however often the run delivered the bar.
    bars = raw.where(valid_bar()).select("load_id", F.upper("symbol").alias("symbol"), F.col("date").alias("day")).distinct()
    inside = bars.join(windows, "load_id").where(F.col("day").between(F.col("first"), F.col("last"))).join(listing, "symbol", "left")
    listed = (F.col("day") >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (F.col("day") <= F.col("delisted_on")))
    found = inside.join(calendar.select("exchange", "day", "open"), ["exchange", "day"], "left").groupBy("load_id", "symbol").agg(
        F.count("*").alias("delivered"), F.count_if(F.col("open") & listed).alias("wanted")
    )
    return counted.withColumn("expected", expected).join(found, ["load_id", "symbol"], "left").select(
        "load_id", "symbol", F.col("expected").cast("bigint"), F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
        (F.col("expected") - F.coalesce("wanted", F.lit(0))).cast("bigint").alias("missing"),
    )


def refill_dates(missing: list[date], days: int = DEFAULT_WINDOW_DAYS) -> list[date]:
    """The fewest run dates whose windows of `days` before them cover all missing days, latest first."""
    found: list[date] = []
    for day in sorted(missing, reverse=True):
        if not found or day < found[-1] - timedelta(days=days):
            found.append(day + timedelta(days=1))
    return found


def gap_refill_plan(gaps: DataFrame, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Extract runs that fetch every missing bar again: run_date, symbol and the number of bars `missing`.

    `gaps` is what `exchange_calendar_gaps` returns. The driver gets the distinct missing days, at most one per
    day of the calendar.
    """
    missing = gaps.where("kind = 'missing'").select("symbol", "trade_date")
    dates = F.array(*map(F.lit, refill_dates([r[0] for r in missing.select("trade_date").distinct().collect()], days))).cast("array<date>")
    covers = F.filter(dates, lambda run: (F.date_sub(run, days) <= F.col("trade_date")) & (F.col("trade_date") < run))
    return missing.groupBy(F.get(covers, F.lit(0)).alias("run_date"), "symbol").agg(F.count("*").alias("missing"))
