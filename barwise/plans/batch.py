"""Batch jobs over a folder of landed tables.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame. Jobs that publish or write (staging view, indicator
table, forecast and model tables, raw table refreshes, history) do so under
the session's shared work folder (`spark.checkpoint.dir`) and return what
they read back from the written table, so the result is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import valid_bar
from barwise.operators import forecast as fc
from barwise.operators import history, indicators, ingest, learned, loads, quality, reports, staging
from barwise.sources import store, tables

AS_OF_INSTANT = "2022-06-30 00:00:00+00:00"
WIDE_AS_OF = "2026-12-31"
POSITION_AS_OF = "2026-12-31"
TREND_START, TREND_END = "2025-01-01", "2025-12-31"
EXTRACT_TICKERS = "zvxq, QX.B,,BLRT,ZVXQ"
HORIZON = 7
LEVEL = 0.95


def session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


# ---- staging and indicators ---------------------------------------------


def staged_bars(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage(tables.price_loads(spark, base))


def indicator_rows(spark: SparkSession, base: str) -> DataFrame:
    return indicators.fact_indicators(staged_bars(spark, base))


def stage_prices(spark: SparkSession, base: str) -> DataFrame:
    """Staged bars, published as the `stg_prices` view, in key order."""
    staged = staging.sorted_bars(staged_bars(spark, base))
    return store.publish_view(staged, "stg_prices")


def normalize_prices(spark: SparkSession, base: str) -> DataFrame:
    return staging.normalize(tables.price_loads(spark, base))


def dedup_prices(spark: SparkSession, base: str) -> DataFrame:
    return staging.dedup(tables.price_loads(spark, base))


def publish_indicators(spark: SparkSession, staged: DataFrame, root: str | None = None) -> DataFrame:
    """Replace the indicator table with the indicators of `staged`; read it back."""
    root = root or store.new_folder(spark, "fact_indicators")
    ind = indicators.fact_indicators(staged)
    version = store.replace_table(ind, root, allow_empty=True, sort_within=["symbol", "trade_date"])
    return spark.read.parquet(version)


def fact_indicators(spark: SparkSession, base: str) -> DataFrame:
    """The indicator table, replaced all or nothing, in key order."""
    return staging.sorted_bars(publish_indicators(spark, staged_bars(spark, base)))


def gain_loss(spark: SparkSession, base: str) -> DataFrame:
    return indicators.gain_loss(staged_bars(spark, base))


# ---- contract, quarantine, checks ---------------------------------------


def schema_contract(spark: SparkSession, base: str) -> DataFrame:
    return quality.schema_contract(tables.price_loads(spark, base))


def quarantine_invalid_bars(spark: SparkSession, base: str) -> DataFrame:
    """Split landed rows: valid ones to a table for later steps, invalid ones to a quarantine table, which is returned."""
    raw = tables.price_loads(spark, base)
    root = store.new_folder(spark, "quarantine")
    store.replace_table(staging.valid_rows(raw), f"{root}/valid", allow_empty=True)
    version = store.replace_table(staging.invalid_rows(raw), f"{root}/invalid", allow_empty=True)
    return spark.read.parquet(version)


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.price_loads(spark, base)
    staged = staging.stage(raw)
    return quality.check_not_null(raw, staged, indicators.fact_indicators(staged))


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_accepted_values(indicator_rows(spark, base), tables.tickers(spark, base))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique(tables.price_loads(spark, base))


def check_relationships(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.price_loads(spark, base)
    return quality.check_relationships(
        staging.stage(raw), tables.tickers(spark, base), raw, tables.load_runs(spark, base)
    )


def check_suite(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.price_loads(spark, base)
    staged = staging.stage(raw)
    return quality.check_suite(
        raw, staged, indicators.fact_indicators(staged), tables.tickers(spark, base), tables.load_runs(spark, base)
    )


def require_checks(spark: SparkSession, base: str) -> DataFrame:
    """Run every data test and stop with `FailedChecks`, which names the failed ones, unless all pass."""
    summary = check_suite(spark, base).collect()
    quality.raise_on_failure(summary)
    return spark.createDataFrame(summary, quality.SUMMARY_SCHEMA)


def bar_sanity_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.bar_sanity_check(tables.price_loads(spark, base))


# ---- load reports --------------------------------------------------------


def load_summary(spark: SparkSession, base: str) -> DataFrame:
    return loads.load_summary(tables.load_runs(spark, base), tables.price_loads(spark, base))


def late_bars(spark: SparkSession, base: str) -> DataFrame:
    return loads.late_bars(tables.price_loads(spark, base), session_tz(spark))


def bar_revisions(spark: SparkSession, base: str) -> DataFrame:
    return loads.bar_revisions(tables.price_loads(spark, base))


def parse_ticker_list(spark: SparkSession, base: str) -> DataFrame:
    return loads.parse_ticker_list(tables.load_runs(spark, base), tables.tickers(spark, base))


def unknown_tickers(spark: SparkSession, base: str) -> DataFrame:
    return loads.unknown_tickers(tables.load_runs(spark, base), tables.tickers(spark, base))


def symbol_case_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return loads.symbol_case_conflicts(tables.price_loads(spark, base))


def ticker_coverage(spark: SparkSession, base: str) -> DataFrame:
    return loads.ticker_coverage(tables.tickers(spark, base), staged_bars(spark, base))


def missing_trading_days(spark: SparkSession, base: str) -> DataFrame:
    return loads.missing_trading_days(staged_bars(spark, base))


# ---- dashboard queries ---------------------------------------------------


def latest_close(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_close(indicator_rows(spark, base))


def pct_change(spark: SparkSession, base: str) -> DataFrame:
    return reports.pct_change(indicator_rows(spark, base))


def avg_volume_30(spark: SparkSession, base: str) -> DataFrame:
    return reports.avg_volume_last(staged_bars(spark, base), 30)


def close_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.close_trend(indicator_rows(spark, base), TREND_START, TREND_END)


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return reports.moving_averages(indicator_rows(spark, base))


def rsi_vs_return(spark: SparkSession, base: str) -> DataFrame:
    return reports.rsi_vs_return(indicator_rows(spark, base))


def monthly_volume(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_volume(staged_bars(spark, base))


def symbol_dashboard(spark: SparkSession, base: str) -> DataFrame:
    staged = staged_bars(spark, base)
    return reports.symbol_dashboard(indicators.fact_indicators(staged), staged)


def approx_return_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.return_quantiles(indicator_rows(spark, base))


def approx_distinct_symbols(spark: SparkSession, base: str) -> DataFrame:
    return reports.distinct_symbols_per_month(tables.price_loads(spark, base))


# ---- forecasting ---------------------------------------------------------


def training_series(spark: SparkSession, base: str) -> DataFrame:
    return fc.as_series(fc.training_input(staged_bars(spark, base)))


def training_view(spark: SparkSession, base: str) -> DataFrame:
    """The forecast training input, published as the `train_input` view."""
    return store.publish_view(fc.training_input(staged_bars(spark, base)), "train_input")


def forecast_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit every staged series and write the parameter table."""
    model = fc.fit_drift(training_series(spark, base))
    root = store.new_folder(spark, "forecast_model")
    return spark.read.parquet(store.replace_table(model, root, allow_empty=True))


def forecast_skipped(spark: SparkSession, base: str) -> DataFrame:
    return fc.skipped_series(tables.price_loads(spark, base))


def forecast_predict(spark: SparkSession, base: str) -> DataFrame:
    """Forecast every trainable series and store the forecast table."""
    model = fc.fit_drift(training_series(spark, base))
    root = store.new_folder(spark, "forecast")
    out = fc.forecast_table(model, HORIZON, LEVEL)
    return spark.read.parquet(store.replace_table(out, root, allow_empty=True))


def forecast_weekday(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_table(fc.fit_drift(training_series(spark, base)), HORIZON, LEVEL, "weekday")


def forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_metrics(training_series(spark, base), HORIZON, LEVEL)


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    return fc.backtest(training_series(spark, base), 4, HORIZON, LEVEL)


def forecast_interval_calibration(spark: SparkSession, base: str) -> DataFrame:
    return fc.interval_calibration(training_series(spark, base), HORIZON, LEVEL)


def resample_bars(spark: SparkSession, base: str) -> DataFrame:
    return reports.resample_bars(staged_bars(spark, base))


def exchange_calendar_gaps(spark: SparkSession, base: str) -> DataFrame:
    return reports.exchange_calendar_gaps(staged_bars(spark, base), tables.tickers(spark, base), tables.exchange_holidays(spark, base))


def save_model(spark: SparkSession, model: DataFrame, models_root: str, name: str) -> str:
    """Write or replace the named model; returns the published version."""
    return store.replace_table(model, f"{models_root}/{name}", allow_empty=True)


def load_model(spark: SparkSession, models_root: str, name: str) -> DataFrame:
    model = store.read_current(spark, f"{models_root}/{name}")
    if model is None:
        raise LookupError(f"no saved model named {name!r}")
    return model


def forecast_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Save the fitted model by name, then forecast from the saved model alone."""
    models_root = store.new_folder(spark, "models")
    model = fc.fit_drift(training_series(spark, base))
    save_model(spark, model, models_root, "price_forecaster")
    return fc.forecast_table(load_model(spark, models_root, "price_forecaster"), HORIZON, LEVEL)


def learned_return_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Train the shared return model, save it, and forecast every long series.

    The errors that it and the drift model make on held-out rows are stored beside it.
    """
    folder, series = store.new_folder(spark, "learned_model"), training_series(spark, base)
    errors = learned.holdout_comparison(spark, series, f"{folder}/holdout", HORIZON, LEVEL)
    store.replace_table(errors, f"{folder}/metrics", allow_empty=True)
    return learned.train_and_forecast(spark, series, f"{folder}/model", HORIZON, LEVEL).select(*fc.FORECAST_COLUMNS)


def learned_forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out error of the learned model beside the drift baseline."""
    folder = store.new_folder(spark, "learned_holdout_model")
    return learned.holdout_comparison(spark, training_series(spark, base), folder, HORIZON, LEVEL)


def train_forecast_job(spark: SparkSession, staged: DataFrame, out_root: str, model_name: str = "price_forecaster") -> dict:
    """The forecast job: view, model, metrics, forecast and combined tables.

    Returns the published DataFrames by name. Skipped series are reported,
    not raised; the others are forecast.
    """
    train = store.publish_view(fc.training_input(staged), "train_input")
    series = fc.as_series(train)
    model_version = save_model(spark, fc.fit_drift(series), f"{out_root}/models", model_name)
    model = spark.read.parquet(model_version)
    publish = lambda df, name: spark.read.parquet(store.replace_table(df, f"{out_root}/{name}", allow_empty=True))
    skipped = publish(model.where(F.col("status") != fc.STATUS_OK).select("series", "n", "status"), "skipped")
    metrics = publish(fc.forecast_metrics(series, HORIZON, LEVEL), "metrics")
    forecast = publish(fc.forecast_table(model, HORIZON, LEVEL), "forecast")
    combined = publish(fc.actuals_and_forecast(train, forecast), "actuals_forecast")
    return {"train": train, "model": model, "skipped": skipped, "metrics": metrics, "forecast": forecast, "combined": combined}


def train_forecast(spark: SparkSession, base: str) -> DataFrame:
    out = train_forecast_job(spark, staged_bars(spark, base), store.new_folder(spark, "train_forecast"))
    return out["combined"]


def combined_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Actuals and forecasts stacked, without writing (for reports)."""
    train = fc.training_input(staged_bars(spark, base))
    forecast = fc.forecast_table(fc.fit_drift(fc.as_series(train)), HORIZON, LEVEL)
    return fc.actuals_and_forecast(train, forecast)


def actual_vs_forecast(spark: SparkSession, base: str) -> DataFrame:
    return reports.actual_vs_forecast(combined_forecast(spark, base))


def forecast_range(spark: SparkSession, base: str) -> DataFrame:
    return reports.forecast_range(combined_forecast(spark, base))


def forecast_position(spark: SparkSession, base: str) -> DataFrame:
    staged = staged_bars(spark, base)
    forecast = fc.forecast_table(fc.fit_drift(fc.as_series(fc.training_input(staged))), HORIZON, LEVEL)
    return reports.forecast_position(staged, forecast, POSITION_AS_OF)


# ---- history -------------------------------------------------------------


def write_history(spark: SparkSession, hist: DataFrame, root: str, meta: str | None = None) -> DataFrame:
    """Publish a history table all or nothing and read it back."""
    version = store.replace_table(hist, root, allow_empty=True, meta=meta)
    return spark.read.parquet(version)


def snapshot_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Replay every load into the bar history and write the history table."""
    hist = history.snapshot_replay(tables.price_loads(spark, base), tables.load_runs(spark, base))
    return write_history(spark, hist, store.new_folder(spark, "bar_history"))


def snapshot_as_of(spark: SparkSession, base: str) -> DataFrame:
    # Loads that start later can't have been known then.
    started = tables.load_runs(spark, base).where(F.col("started_at") <= F.lit(AS_OF_INSTANT).cast("timestamp"))
    hist = history.snapshot_replay(tables.price_loads(spark, base), started)
    return history.snapshot_as_of(hist, AS_OF_INSTANT)


def indicators_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Indicators computed from the bars the history knew at the instant."""
    bars = snapshot_as_of(spark, base)
    return indicators.fact_indicators(bars)


# ---- ingestion -----------------------------------------------------------


def extract_window(spark: SparkSession, base: str) -> DataFrame:
    return ingest.extract_window(tables.wide_bars(spark, base), EXTRACT_TICKERS, WIDE_AS_OF)


def unpivot_prices(spark: SparkSession, base: str) -> DataFrame:
    return ingest.unpivot_bars(tables.wide_bars(spark, base))


def wide_missing_bars(spark: SparkSession, base: str) -> DataFrame:
    return ingest.wide_missing_bars(tables.wide_bars(spark, base))


def refresh_raw_table(batch: DataFrame, root: str, policy: str = "reject") -> str:
    """All-or-nothing replace of the raw price table with a validated batch.

    Under `reject` any invalid row fails the job before anything is written;
    under `drop` invalid rows are left out. An empty batch is rejected. The
    written version is checked against the contract once more before it is
    published, so a published raw table always satisfies it.
    """
    checked = quality.enforce_contract(batch, policy).select(*ingest.RAW_COLUMNS)

    def validate(written: DataFrame) -> None:
        if "load_id" in written.columns:
            quality.enforce_contract(written, "reject")
        else:
            _check_raw(written)

    return store.replace_table(checked, root, validate=validate)


def _check_raw(written: DataFrame) -> None:
    bad = written.where(~valid_bar()).limit(1).count()
    if bad:
        raise store.RejectedWrite("written raw table breaks the raw contract")


def ingest_wide_extract(spark: SparkSession, base: str) -> DataFrame:
    """Extract the 180-day window of every ticker, reshape, validate, replace."""
    batch = ingest.wide_to_raw(tables.wide_bars(spark, base), WIDE_AS_OF)
    root = store.new_folder(spark, "raw_prices")
    return spark.read.parquet(refresh_raw_table(batch, root, policy="drop"))


def latest_load_id(runs: DataFrame) -> int | None:
    """The run with the latest start (ties: larger id): a single-row lookup."""
    row = runs.select(F.max(F.struct("started_at", "load_id")).alias("m")).first()
    return None if row["m"] is None else row["m"]["load_id"]


def ingest_load_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Replace the raw table with the latest load's valid rows."""
    load_id = latest_load_id(tables.load_runs(spark, base))
    batch = tables.price_loads(spark, base).where(F.col("load_id") == F.lit(load_id))
    root = store.new_folder(spark, "raw_prices")
    return spark.read.parquet(refresh_raw_table(batch, root, policy="drop"))


def ingest_landed_csv_job(spark: SparkSession, lines: DataFrame, raw_root: str, quarantine_root: str) -> DataFrame:
    """Parse lines; ok rows to the raw bars table, rejected lines to quarantine."""
    parsed = ingest.parse_landed_lines(lines)
    store.replace_table(
        parsed.where(F.col("status") == "ok").select("file_id", "line_no", *ingest.RAW_COLUMNS), raw_root, allow_empty=True
    )
    store.replace_table(
        parsed.where(F.col("status") == "rejected").select("file_id", "file_name", "line_no", "line"),
        quarantine_root,
        allow_empty=True,
    )
    return parsed.select(*ingest.PARSED_COLUMNS)


def ingest_landed_csv(spark: SparkSession, base: str) -> DataFrame:
    root = store.new_folder(spark, "landed_csv")
    return ingest_landed_csv_job(spark, tables.landed_lines(spark, base), f"{root}/raw", f"{root}/quarantine")
