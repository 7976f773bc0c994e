"""One learned return model shared by every series: features, fit, forecast.

For a series ordered by time, row t has

    r[t]    = close[t] / close[t-1] - 1              daily return
    dist[t] = close[t] / mean(close[t-29..t]) - 1    distance from the 30-row mean

The features of row t are r[t], r[t-1], ..., r[t-4] and dist[t]; its label is
r[t+1]. A row trains the model only when all six features and the label
exist and are finite, so a series needs at least 31 rows to contribute, and
only series with 31 rows or more are forecast.

The model is an MLlib linear regression over the rows of all series at once.
Its fit is a distributed aggregate (the normal equations, or L-BFGS when they
are singular), so training grows with the rows and the fitted model is seven
numbers. It is saved with MLlib's writer, next to a one-row table holding the
residual standard deviation s of the training returns.

Forecasting reads the saved model back, keeps the last 30 closes of each
series as an array and steps seven times inside one SQL `aggregate`: each
step computes the features from the array, predicts the return p, and appends
close * (1 + p). The 95% band of step h is forecast -/+ z * s * sqrt(h) *
|forecast|, so it widens with h and always contains the forecast. Everything
runs as JVM expressions; nothing is collected but the coefficients.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import forecast as fc

RETURN_LAGS = 5
MEAN_ROWS = 30
MIN_ROWS = MEAN_ROWS + 1
FEATURES = tuple(f"ret_{k}" for k in range(RETURN_LAGS)) + ("dist_mean",)


def _finite(c: Column) -> Column:
    """The value when it is a finite double, else NULL."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def _ret(now: Column, before: Column) -> Column:
    return _finite(F.try_divide(now, before) - 1.0)


def feature_rows(series_df: DataFrame) -> DataFrame:
    """Features, label, row number `i` and length `n` for every row.

    Input columns: `series`, `ts`, `value`. One exchange and one sort serve
    all the lags, the 30-row mean and the lead.
    """
    w = Window.partitionBy("series").orderBy("ts")
    w_all = Window.partitionBy("series")
    frame = w.rowsBetween(-(MEAN_ROWS - 1), Window.currentRow)
    v = F.col("value")
    lags = [v] + [F.lag("value", k).over(w) for k in range(1, RETURN_LAGS + 1)]
    rets = [_ret(lags[k], lags[k + 1]).alias(FEATURES[k]) for k in range(RETURN_LAGS)]
    mean = F.avg("value").over(frame)
    full = F.count("value").over(frame) == MEAN_ROWS
    dist = F.when(full, _finite(F.try_divide(v, mean) - 1.0)).alias("dist_mean")
    label = _ret(F.lead("value").over(w), v).alias("label")
    return series_df.select(
        "series",
        "ts",
        "value",
        F.row_number().over(w).alias("i"),
        F.count(F.lit(1)).over(w_all).alias("n"),
        *rets,
        dist,
        label,
    )


def training_rows(features: DataFrame) -> DataFrame:
    """Rows usable for training: every feature and the label present."""
    cond = F.col("label").isNotNull()
    for name in FEATURES:
        cond = cond & F.col(name).isNotNull()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return assembler.transform(features.where(cond))


def fit(train: DataFrame) -> tuple[LinearRegressionModel, float] | None:
    """Fit the shared model; returns (model, residual sd), None without rows."""
    if train.limit(1).count() == 0:
        return None
    model = LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction").fit(train)
    summary = model.summary
    sd = summary.rootMeanSquaredError
    if summary.numInstances > len(FEATURES) + 1:
        sd *= (summary.numInstances / (summary.numInstances - len(FEATURES) - 1)) ** 0.5
    return model, float(sd)


def save(spark: SparkSession, model: LinearRegressionModel, sd: float, folder: str) -> None:
    """Write the model and its residual sd under `folder` (a new folder)."""
    model.write().save(f"{folder}/model")
    spark.createDataFrame([(sd,)], "residual_sd double").write.parquet(f"{folder}/residual")


def load(spark: SparkSession, folder: str) -> tuple[LinearRegressionModel, float]:
    model = LinearRegressionModel.load(f"{folder}/model")
    sd = spark.read.parquet(f"{folder}/residual").first()["residual_sd"]
    return model, float(sd)


def last_closes(features: DataFrame) -> DataFrame:
    """Per series with enough rows: last time and its last 30 values in order."""
    tail = features.where((F.col("n") >= MIN_ROWS) & (F.col("i") > F.col("n") - MEAN_ROWS))
    return tail.groupBy("series").agg(
        F.max("ts").alias("last_ts"),
        F.transform(F.array_sort(F.collect_list(F.struct("ts", "value"))), lambda s: s["value"]).alias("closes"),
    )


def _predict_return(closes: Column, coef: list[float], intercept: float) -> Column:
    """The model's predicted return from a 30-close array; missing features are 0."""
    last = [F.element_at(closes, -k) for k in range(1, RETURN_LAGS + 2)]
    feats = [_ret(last[k], last[k + 1]) for k in range(RETURN_LAGS)]
    mean = F.aggregate(closes, F.lit(0.0), lambda acc, x: acc + x) / MEAN_ROWS
    feats.append(_finite(F.try_divide(last[0], mean) - 1.0))
    out = F.lit(intercept)
    for c, x in zip(coef, feats):
        out = out + F.lit(c) * F.coalesce(x, F.lit(0.0))
    return out


def forecast_from(
    state: DataFrame, model: LinearRegressionModel, sd: float, horizon: int = 7, level: float = 0.95
) -> DataFrame:
    """Recursive forecast of `horizon` steps for every row of `state`.

    `state` has `series`, `last_ts` and `closes` (the last 30 values). Returns
    series, h, ts, forecast, lower_bound, upper_bound.
    """
    coef = [float(x) for x in model.coefficients.toArray()]
    intercept = float(model.intercept)
    z = fc.z_value(level)
    start = F.struct(F.col("closes").alias("closes"), F.array().cast("array<double>").alias("path"))

    def step(acc: Column, _h: Column) -> Column:
        closes = acc["closes"]
        nxt = F.element_at(closes, -1) * (1.0 + _predict_return(closes, coef, intercept))
        return F.struct(
            F.slice(F.concat(closes, F.array(nxt)), 2, MEAN_ROWS).alias("closes"),
            F.concat(acc["path"], F.array(nxt)).alias("path"),
        )

    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step)["path"]
    steps = state.select("series", "last_ts", F.posexplode(path).alias("pos", "forecast"))
    h = F.col("pos") + 1
    half = F.lit(z * sd) * F.sqrt(h.cast("double")) * F.abs(F.col("forecast"))
    return steps.select(
        "series",
        h.alias("h"),
        fc.step_time(F.col("last_ts"), h, "day").alias("ts"),
        "forecast",
        (F.col("forecast") - half).alias("lower_bound"),
        (F.col("forecast") + half).alias("upper_bound"),
    )


def train_and_forecast(
    spark: SparkSession, series_df: DataFrame, model_folder: str, horizon: int = 7, level: float = 0.95
) -> DataFrame:
    """Train on every series, save the model, reload it and forecast."""
    features = feature_rows(series_df)
    # The solver and its summary pass over the rows several times; keeping
    # them (memory, then disk) saves re-running staging and the windows.
    train = training_rows(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit(train)
    finally:
        train.unpersist()
    if fitted is None:
        return _empty_forecast(spark)
    save(spark, fitted[0], fitted[1], model_folder)
    model, sd = load(spark, model_folder)
    return forecast_from(last_closes(features), model, sd, horizon, level)


def _empty_forecast(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "series string, h int, ts timestamp_ntz, forecast double, lower_bound double, upper_bound double"
    )


def holdout_comparison(
    spark: SparkSession, series_df: DataFrame, model_folder: str, horizon: int = 7, level: float = 0.95
) -> DataFrame:
    """Learned model against the drift baseline on each series' last rows.

    The last `horizon` rows of every series are held out; both forecasters
    are fitted on the rest (the learned one across all series), forecast
    `horizon` steps, and step h is scored against held-out row h. Returns
    series, model (`learned` or `drift`), steps, mae, mse, mape, smape and
    coverage.
    """
    w_all = Window.partitionBy("series")
    w = w_all.orderBy("ts")
    idx = series_df.select(
        "series", "ts", "value", F.row_number().over(w).alias("i"), F.count(F.lit(1)).over(w_all).alias("n")
    )
    prefix = idx.where(F.col("i") <= F.col("n") - horizon).select("series", "ts", "value")
    actual = idx.where(F.col("i") > F.col("n") - horizon).select(
        "series", (F.col("i") - F.col("n") + horizon).alias("h"), F.col("value").alias("actual")
    )
    learned = train_and_forecast(spark, prefix, model_folder, horizon, level)
    learned_pairs = learned.join(actual, ["series", "h"])
    drift_pairs = fc.holdout_pairs(series_df, 1, horizon, level)
    cols = ["series", "h", "forecast", "lower_bound", "upper_bound", "actual"]
    both = learned_pairs.select(*cols, F.lit("learned").alias("model")).unionByName(
        drift_pairs.select(*cols, F.lit("drift").alias("model"))
    )
    scored = fc.holdout_metrics(both, ("series", "model"))
    steps = both.groupBy("series", "model").agg(F.count(F.lit(1)).alias("steps"))
    return scored.join(steps, ["series", "model"]).select(
        "series", "model", "steps", "mae", "mse", "mape", "smape", "coverage"
    )
