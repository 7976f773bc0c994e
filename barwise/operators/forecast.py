"""Random walk with drift: fit, forecast, evaluate and backtest per series.

For a series y[1..n] ordered by time, with m = n - 1 first differences:

    drift       = (y[n] - y[1]) / m
    sigma       = sample standard deviation of the differences
    forecast(h) = y[n] + h * drift
    bounds      = forecast(h) -/+ z * sigma * sqrt(h * (1 + h / m))

(Hyndman and Athanasopoulos, Forecasting: Principles and Practice, 3rd ed.,
section 5.5). A step is one observation, so calendar gaps are ignored.

A fit is one window (for the differences) and one grouped aggregate per
series; a forecast is an `explode` of the horizon over the parameter table.
Both scale with the number of series and never gather a series in one place
beyond its own aggregate.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import is_missing, midnight_ntz

FORECAST_COLUMNS = ("series", "ts", "forecast", "lower_bound", "upper_bound")
STATUS_OK = "ok"
MIN_ROWS = 3


def z_value(level: float) -> float:
    """Two-sided standard normal quantile for a prediction interval level."""
    return NormalDist().inv_cdf((1.0 + level) / 2.0)


def training_input(staged: DataFrame) -> DataFrame:
    """The training view: midnight timestamp, close as double, series label."""
    return staged.select(
        midnight_ntz("trade_date").alias("date_v1"),
        F.col("close_price").cast("double").alias("close"),
        F.col("symbol"),
    )


def as_series(train: DataFrame, series: str = "symbol", time: str = "date_v1", value: str = "close") -> DataFrame:
    """Rename training columns to (series, ts, value)."""
    return train.select(F.col(series).alias("series"), F.col(time).alias("ts"), F.col(value).alias("value"))


def fit_drift(series_df: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Drift parameters and training status per series.

    Input columns: the key columns, `ts` and `value`. The status is the first
    that applies: `invalid_value` (a NULL time, or a NULL or non-finite
    value), `duplicate_timestamp`, `too_short` (fewer than 3 rows), else `ok`.
    Parameters are NULL unless the status is `ok`.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    diffed = series_df.select(
        *keys,
        "ts",
        "value",
        (F.col("value") - F.lag("value").over(w)).alias("diff"),
        (F.col("ts") == F.lag("ts").over(w)).alias("dup"),
    )
    bad_value = F.col("ts").isNull() | is_missing("value") | F.col("value").isin(float("inf"), float("-inf"))
    agg = diffed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"),
        F.min_by("value", "ts").alias("first_value"),
        F.stddev_samp("diff").alias("sd"),
        F.count_if(bad_value).alias("bad"),
        F.count_if(F.coalesce(F.col("dup"), F.lit(False))).alias("dups"),
    )
    status = (
        F.when(F.col("bad") > 0, F.lit("invalid_value"))
        .when(F.col("dups") > 0, F.lit("duplicate_timestamp"))
        .when(F.col("n") < MIN_ROWS, F.lit("too_short"))
        .otherwise(F.lit(STATUS_OK))
    )
    ok = F.col("status") == STATUS_OK
    drift = (F.col("last_value") - F.col("first_value")) / (F.col("n") - 1)
    return agg.withColumn("status", status).select(
        *keys,
        F.col("n").cast("bigint"),
        "last_ts",
        "last_value",
        F.when(ok, drift).alias("drift"),
        F.when(ok, F.col("sd")).alias("sigma"),
        "status",
    )


def step_time(last_ts: Column, h: Column, freq: str) -> Column:
    """Time of step h after `last_ts`: calendar days, or weekdays only.

    For weekdays, with Monday = 0 and k = least(wd, 4) + h, the offset is
    7 * (k div 5) + k mod 5 - wd days; a series ending on Friday, Saturday or
    Sunday gets h = 1 on the next Monday.
    """
    if freq == "day":
        return F.timestamp_add("DAY", h, last_ts)
    if freq != "weekday":
        raise ValueError(f"unknown frequency {freq!r}")
    wd = F.weekday(last_ts)
    k = F.least(wd, F.lit(4)) + h
    days = F.floor(k / 5) * 7 + (k % 5) - wd
    return F.timestamp_add("DAY", days.cast("int"), last_ts)


def predict(model: DataFrame, horizon: int = 7, level: float = 0.95, freq: str = "day", keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Forecast `horizon` steps for every series with status `ok`.

    Returns the key columns, `h`, `ts`, `forecast`, `lower_bound` and
    `upper_bound`. Bounds are symmetric and not clipped.
    """
    z = z_value(level)
    ok = model.where(F.col("status") == STATUS_OK)
    steps = ok.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    m = F.col("n") - 1
    fc = F.col("last_value") + F.col("h") * F.col("drift")
    half = F.lit(z) * F.col("sigma") * F.sqrt(F.col("h") * (1 + F.col("h") / m))
    return steps.select(
        *keys,
        "h",
        step_time(F.col("last_ts"), F.col("h"), freq).alias("ts"),
        fc.alias("forecast"),
        (fc - half).alias("lower_bound"),
        (fc + half).alias("upper_bound"),
    )


def forecast_table(model: DataFrame, horizon: int = 7, level: float = 0.95, freq: str = "day") -> DataFrame:
    """The stored forecast: series, ts, forecast, lower_bound, upper_bound."""
    return predict(model, horizon, level, freq).select(*FORECAST_COLUMNS)


def skipped_series(raw: DataFrame) -> DataFrame:
    """Per landed load and raw series, whether the forecaster can train on it.

    The series is the symbol exactly as delivered, time the date and value the
    close, as the forecast job reads the raw table.
    """
    s = raw.where(F.col("symbol").isNotNull()).select(
        "load_id", F.col("symbol").alias("series"), F.col("date").alias("ts"), F.col("close").alias("value")
    )
    fit = fit_drift(s, ("load_id", "series"))
    return fit.select("load_id", "series", F.col("n").alias("rows"), "status")


def holdout_pairs(series_df: DataFrame, origins: int = 1, horizon: int = 7, level: float = 0.95) -> DataFrame:
    """Forecasts from past origins matched to the actuals that followed.

    Origin j (1..origins) fits on the first n - horizon * j rows and forecasts
    steps 1..horizon, step h being matched to row n - horizon * j + h whatever
    its date. Every row is copied once into each origin whose training set
    holds it, so all origins are fitted by one grouped aggregate keyed by
    (series, origin). An origin needs at least 3 training rows.
    """
    w_all = Window.partitionBy("series")
    w = w_all.orderBy("ts")
    idx = series_df.select(
        "series", "ts", "value", F.row_number().over(w).alias("i"), F.count(F.lit(1)).over(w_all).alias("n")
    )
    # Largest origin whose training prefix still contains row i.
    top = F.least(F.lit(origins), F.floor((F.col("n") - F.col("i")) / horizon).cast("int"))
    train = idx.where(top >= 1).select(
        "series", "ts", "value", F.explode(F.sequence(F.lit(1), top)).alias("origin")
    )
    model = fit_drift(train, ("series", "origin"))
    fc = predict(model, horizon, level, "day", ("series", "origin")).drop("ts")
    # Row i is step h of origin j when n - horizon * j < i <= n - horizon * (j - 1).
    j = (F.floor((F.col("n") - F.col("i")) / horizon) + 1).cast("int")
    actual = idx.where(j <= origins).select(
        "series",
        j.alias("origin"),
        (F.col("i") - F.col("n") + j * horizon).alias("h"),
        F.col("value").alias("actual"),
    )
    origin_ts = model.where(F.col("status") == STATUS_OK).select("series", "origin", F.col("last_ts").alias("origin_ts"))
    return fc.join(actual, ["series", "origin", "h"]).join(origin_ts, ["series", "origin"])


def holdout_metrics(pairs: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """MAE, MSE, MAPE, sMAPE (fractions) and interval coverage per key."""
    err = F.col("forecast") - F.col("actual")
    ape = F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))
    denom = F.abs(F.col("forecast")) + F.abs(F.col("actual"))
    sape = F.when(denom > 0, 2 * F.abs(err) / denom)
    inside = (F.col("lower_bound") <= F.col("actual")) & (F.col("actual") <= F.col("upper_bound"))
    return pairs.groupBy(*keys).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.avg(ape).alias("mape"),
        F.avg(sape).alias("smape"),
        F.avg(inside.cast("double")).alias("coverage"),
    )


def forecast_metrics(series_df: DataFrame, horizon: int = 7, level: float = 0.95) -> DataFrame:
    """Hold out the last `horizon` rows of each series, refit and score."""
    pairs = holdout_pairs(series_df, 1, horizon, level)
    return holdout_metrics(pairs).select("series", "mae", "mse", "mape", "smape", "coverage")


def run_forecasts(bars: DataFrame, horizon: int = 7, level: float = 0.95) -> DataFrame:
    """Forecast every series of every load from that load alone: load_id, series, h, ts, forecast and the bounds.

    `bars` has one staged bar per load, symbol and day.
    """
    series = bars.select("load_id", F.col("symbol").alias("series"), midnight_ntz("trade_date").alias("ts"), F.col("close_price").cast("double").alias("value"))
    keys = ("load_id", "series")
    return predict(fit_drift(series, keys), horizon, level, "day", keys)


def score_runs(runs: DataFrame, forecasts: DataFrame, staged: DataFrame) -> DataFrame:
    """How each run's forecasts did against the closes that are known by now.

    Returns load_id, run_date, series (symbols forecast), scored (forecasts whose day has a bar), mape and
    coverage (fractions, NULL without anything to average); one row per run, also for one without forecasts.
    """
    actual = staged.select(F.col("symbol").alias("series"), F.col("trade_date").cast("timestamp_ntz").alias("ts"), F.col("close_price").cast("double").alias("actual"))
    a = F.col("actual")
    slack = 1e-9 * (1 + F.abs(a))
    inside = (F.col("lower_bound") - slack <= a) & (a <= F.col("upper_bound") + slack)
    scores = forecasts.join(actual, ["series", "ts"], "left").groupBy("load_id").agg(
        F.count_if(F.col("h") == 1).alias("series"),
        F.count("actual").alias("scored"),
        F.avg(F.when(a != 0, F.abs(F.col("forecast") - a) / F.abs(a))).alias("mape"),
        F.avg(inside.cast("double")).alias("coverage"),
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return runs.select("load_id", "run_date").join(scores, "load_id", "left").select("load_id", "run_date", count("series"), count("scored"), "mape", "coverage")


def backtest(series_df: DataFrame, origins: int = 4, horizon: int = 7, level: float = 0.95) -> DataFrame:
    """Rolling-origin backtest: MAE and coverage per series and origin."""
    pairs = holdout_pairs(series_df, origins, horizon, level)
    return holdout_metrics(pairs, ("series", "origin_ts")).select("series", "origin_ts", "mae", "coverage")


def actuals_and_forecast(train: DataFrame, forecast: DataFrame) -> DataFrame:
    """Stack actual closes and forecast steps; a row has one kind or the other."""
    actual = train.select(
        F.col("symbol"),
        F.col("date_v1").alias("date"),
        F.col("close").alias("actual"),
        F.lit(None).cast("double").alias("forecast"),
        F.lit(None).cast("double").alias("lower_bound"),
        F.lit(None).cast("double").alias("upper_bound"),
    )
    fc = forecast.select(
        F.replace(F.col("series"), F.lit('"'), F.lit("")).alias("symbol"),
        F.col("ts").alias("date"),
        F.lit(None).cast("double").alias("actual"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )
    return actual.unionByName(fc)


# Reference SQL (DuckDB dialect) for the drift fit and its 7-step forecast,
# over the relation `staged` (staged bars); tests compare the operators above
# with it.
DRIFT_FIT_SQL = """
WITH s AS (
    SELECT symbol AS series, CAST(trade_date AS TIMESTAMP) AS ts, CAST(close_price AS DOUBLE) AS value
    FROM staged
), d AS (
    SELECT *, value - lag(value) OVER (PARTITION BY series ORDER BY ts) AS diff FROM s
), a AS (
    SELECT series, count(*) AS n, max(ts) AS last_ts, arg_max(value, ts) AS last_value,
           arg_min(value, ts) AS first_value, stddev_samp(diff) AS sd
    FROM d GROUP BY series
)
SELECT series, n, last_ts, last_value,
       CASE WHEN n >= 3 THEN (last_value - first_value) / (n - 1) END AS drift,
       CASE WHEN n >= 3 THEN sd END AS sigma,
       CASE WHEN n >= 3 THEN 'ok' ELSE 'too_short' END AS status
FROM a
"""

DRIFT_FORECAST_SQL = f"""
WITH f AS ({DRIFT_FIT_SQL}), steps AS (
    SELECT f.*, h, last_value + h * drift AS fc,
           1.959963984540054 * sigma * sqrt(h * (1 + h / (n - 1))) AS half
    FROM f, range(1, 8) t(h) WHERE status = 'ok'
)
SELECT series, last_ts + h * INTERVAL 1 DAY AS ts, fc AS forecast, fc - half AS lower_bound, fc + half AS upper_bound
FROM steps
"""


def interval_calibration(series_df: DataFrame, horizon: int = 7, level: float = 0.95) -> DataFrame:
    """Share of later closes inside the forecast band, over every past origin: series, origins, scored, coverage.

    Each row from the third to the last but one is an origin, fitted on the rows up to it. Its forecasts
    are held against the closes of the next `horizon` rows. Running statistics give the parameters of all
    origins in one window, so no row is copied. Series with fewer than 4 rows are left out.
    """
    rows = Window.partitionBy("series").orderBy("ts")
    steps = series_df.withColumn("diff", F.col("value") - F.lag("value").over(rows))
    fitted = steps.select(
        "series",
        "value",
        F.row_number().over(rows).alias("n"),
        F.first("value").over(rows).alias("first"),
        F.stddev_samp("diff").over(rows).alias("sigma"),
        *(F.lead("value", h).over(rows).alias(f"later_{h}") for h in range(1, horizon + 1)),
    ).where((F.col("n") >= MIN_ROWS) & F.col("later_1").isNotNull())
    m = F.col("n") - 1

    def inside(h: int) -> Column:
        later, half = F.col(f"later_{h}"), z_value(level) * F.col("sigma") * F.sqrt(h * (1 + h / m))
        middle = F.col("value") + h * (F.col("value") - F.col("first")) / m
        return F.abs(later - middle) <= half + 1e-9 * (1 + F.abs(later))

    found = F.array_compact(F.array(*(inside(h) for h in range(1, horizon + 1))))
    hits = fitted.select("series", F.size(found).alias("scored"), F.size(F.filter(found, lambda x: x)).alias("hit"))
    return hits.groupBy("series").agg(F.count("*").alias("origins"), F.sum("scored").alias("scored"), (F.sum("hit") / F.sum("scored")).alias("coverage"))
