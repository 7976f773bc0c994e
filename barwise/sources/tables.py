"""Input tables and their schemas.

Every reader takes the folder that holds the Parquet tables as an argument and
reads with an explicit schema, so a scan never infers types and Catalyst can
push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_STRUCT = T.StructType(
    [T.StructField(f, T.DoubleType()) for f in ("open", "high", "low", "close", "volume")]
)

PRICE_LOADS = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LOAD_RUNS = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ticker_list", T.StringType()),
        T.StructField("window_days", T.IntegerType()),
        T.StructField("rerun_of", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)

TICKERS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LANDED_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RAW_PRICES = T.StructType([f for f in PRICE_LOADS.fields if f.name not in ("load_id", "loaded_at")])

PRICE = T.DecimalType(18, 6)
STAGED_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *(T.StructField(f"{c}_price", PRICE) for c in ("open", "high", "low", "close")),
        T.StructField("volume", T.DecimalType(38, 0)),
    ]
)
# Staged bars with the delivery that supplied each.
STAGED_STATE = T.StructType([*STAGED_BARS.fields, PRICE_LOADS["loaded_at"], PRICE_LOADS["load_id"]])
INDICATORS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *(T.StructField(f"{c}_price", PRICE) for c in ("close", "prev_close")),
        *(T.StructField(c, T.DoubleType()) for c in ("daily_return", "ma_7", "ma_30", "vol_30", "rsi_14")),
    ]
)

RUN_FORECASTS = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        *(T.StructField(c, T.DoubleType()) for c in ("forecast", "lower_bound", "upper_bound")),
    ]
)
EXCHANGE_HOLIDAYS = T.StructType(
    [T.StructField("exchange", T.StringType()), T.StructField("date", T.DateType()), T.StructField("name", T.StringType())]
)

SCHEMAS = {
    "price_loads": PRICE_LOADS,
    "load_runs": LOAD_RUNS,
    "tickers": TICKERS,
    "landed_lines": LANDED_LINES,
    "exchange_holidays": EXCHANGE_HOLIDAYS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the folder `base` with its declared schema.

    The wide frame has one struct column per ticker, so its schema is taken
    from the Parquet footer (no Spark job) rather than declared here.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def price_loads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_loads")


def load_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "load_runs")


def tickers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tickers")


def wide_bars(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "wide_bars")


def landed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_lines")


def exchange_holidays(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "exchange_holidays")
