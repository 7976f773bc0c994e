"""Jobs on deliveries and on the market as a whole, over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import deliveries, forecast, market, peers, reports
from barwise.operators.ingest import parse_landed_lines
from barwise.operators.staging import KEY, STAGED_COLUMNS, VALUE_TIEBREAK, keep_one_per_key, normalize, stage, valid_rows
from barwise.plans import incremental
from barwise.sources import store, tables

#: Start times of the extract runs whose deliveries were faulty.
FAULTY_FROM, FAULTY_UNTIL = "2022-01-01 00:00:00+00:00", "2023-01-01 00:00:00+00:00"


def staged_bars(spark: SparkSession, base: str) -> DataFrame:
    return stage(tables.price_loads(spark, base))


def merge_price_feeds(spark: SparkSession, base: str) -> DataFrame:
    """The price table of both feeds, replaced all or nothing, with the close that the other feed has."""
    merged = deliveries.merge_feeds(tables.price_loads(spark, base), parse_landed_lines(tables.landed_lines(spark, base)))
    return spark.read.parquet(store.replace_table(merged, store.new_folder(spark, "merged_prices"), allow_empty=True))


def record_run_forecasts(raw: DataFrame, root: str) -> int:
    """Add the forecasts of every load that has none yet to the forecast history; returns the number of loads added."""
    bars = keep_one_per_key(normalize(valid_rows(raw)).select("load_id", *STAGED_COLUMNS), VALUE_TIEBREAK, ("load_id", *KEY))
    return store.append_new(forecast.run_forecasts(bars).select(*tables.RUN_FORECASTS.names), root, "load_id")


def forecast_run_scores(spark: SparkSession, base: str) -> DataFrame:
    """Record the forecasts of every run, and score them against the closes that arrived since."""
    raw, root = tables.price_loads(spark, base), store.new_folder(spark, "run_forecasts")
    record_run_forecasts(raw, root)
    return forecast.score_runs(tables.load_runs(spark, base), store.read_appended(spark, root, tables.RUN_FORECASTS, "load_id"), stage(raw))


def extract_completeness(spark: SparkSession, base: str) -> DataFrame:
    """What every run lacks of each ticker that it asked for, to find the extracts worth repeating."""
    return deliveries.extract_completeness(tables.load_runs(spark, base), tables.price_loads(spark, base), tables.tickers(spark, base), tables.exchange_holidays(spark, base))


def sector_performance(spark: SparkSession, base: str) -> DataFrame:
    return market.sector_performance(staged_bars(spark, base), tables.tickers(spark, base))


def risk_report(spark: SparkSession, base: str) -> DataFrame:
    return market.risk_report(staged_bars(spark, base))


def crossover_trades(spark: SparkSession, base: str) -> DataFrame:
    return market.crossover_trades(staged_bars(spark, base))


def correlated_peers(spark: SparkSession, base: str) -> DataFrame:
    """The ten symbols that move most closely with each symbol, to compare peers and spread risk."""
    return peers.correlated_peers(staged_bars(spark, base))


def gap_refill_plan(spark: SparkSession, base: str) -> DataFrame:
    """The runs that would fetch all missing bars again; their ticker lists are written for the extract."""
    gaps = reports.exchange_calendar_gaps(staged_bars(spark, base), tables.tickers(spark, base), tables.exchange_holidays(spark, base))
    root = store.new_folder(spark, "refill")
    plan = spark.read.parquet(store.replace_table(deliveries.gap_refill_plan(gaps), f"{root}/plan", allow_empty=True))
    lists = plan.groupBy("run_date").agg(F.array_join(F.sort_array(F.collect_list("symbol")), ",").alias("ticker_list"))
    store.replace_table(lists, f"{root}/ticker_lists", allow_empty=True)
    return plan


def withdraw_loads(spark: SparkSession, base: str) -> DataFrame:
    """Publish prices and indicators of all loads, then take back those of the faulty delivery period."""
    raw, root = tables.price_loads(spark, base), store.new_folder(spark, "published")
    incremental.update_indicators(spark, raw, f"{root}/state", f"{root}/indicators")
    faulty = tables.load_runs(spark, base).where((F.col("started_at") >= F.lit(FAULTY_FROM).cast("timestamp")) & (F.col("started_at") < F.lit(FAULTY_UNTIL).cast("timestamp")))
    return incremental.withdraw_loads(spark, raw, faulty, f"{root}/state", f"{root}/indicators")
