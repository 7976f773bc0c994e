"""Data tests on landed, staged and indicator rows.

Every test is an aggregate or an anti-join, so it runs as one distributed job
and returns either failing rows or a count. A summary row is
(relation, test, columns, failures, passed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import MAX_SYMBOL_LENGTH, is_missing

RAW_RULES = (
    "symbol_null",
    "date_null",
    "open_null",
    "close_null",
    "min_null",
    "max_null",
    "volume_null",
    "symbol_too_long",
    "key_repeated",
)

# The project's not-null tests: (relation, column).
NOT_NULL_TESTS = (
    ("price_loads", "symbol"),
    ("price_loads", "date"),
    ("stg_prices", "symbol"),
    ("stg_prices", "trade_date"),
    ("stg_prices", "close_price"),
    ("fact_indicators", "symbol"),
    ("fact_indicators", "trade_date"),
    ("fact_indicators", "close_price"),
)

SUMMARY_SCHEMA = "relation string, test string, columns string, failures bigint, passed boolean"


class FailedChecks(Exception):
    """At least one data test failed; the failing summary rows are attached."""

    def __init__(self, failed: list):
        self.failed = failed
        names = ", ".join(f"{r['relation']}.{r['test']}({r['columns']})" for r in failed)
        super().__init__(f"data tests failed: {names}")


def _rows_from_counts(counts: DataFrame, names: list[str], name_col: str) -> DataFrame:
    """One-row frame of counts -> one row per count (name, failures)."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.select(F.expr(f"stack({len(names)}, {pairs}) as ({name_col}, failures)"))


def repeated_key_rows(raw: DataFrame, key: tuple[str, ...] = ("load_id", "symbol", "date")) -> DataFrame:
    """Groups of a non-NULL key with more than one row, and their size `n`."""
    cond = None
    for k in key:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return raw.where(cond).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def schema_contract(raw: DataFrame) -> DataFrame:
    """Violations of the raw table contract, one row per rule.

    Each rule is counted over all rows independently; NaN counts as NULL.
    `key_repeated` counts every row whose (load_id, symbol, date) occurs more
    than once; a batch without `load_id` is one load, keyed by (symbol, date).
    """
    key = tuple(c for c in ("load_id", "symbol", "date") if c in raw.columns)
    counts = raw.agg(
        F.count_if(F.col("symbol").isNull()).alias("symbol_null"),
        F.count_if(F.col("date").isNull()).alias("date_null"),
        *[F.count_if(is_missing(m)).alias(f"{m}_null") for m in ("open", "close", "min", "max", "volume")],
        F.count_if(F.length("symbol") > MAX_SYMBOL_LENGTH).alias("symbol_too_long"),
    )
    repeated = repeated_key_rows(raw, key).agg(
        F.lit("key_repeated").alias("rule"), F.coalesce(F.sum("n"), F.lit(0)).alias("failures")
    )
    per_row = _rows_from_counts(counts, list(RAW_RULES[:-1]), "rule")
    out = per_row.select("rule", F.col("failures").cast("bigint")).unionByName(
        repeated.select("rule", F.col("failures").cast("bigint"))
    )
    return out.withColumn("passed", F.col("failures") == 0)


def enforce_contract(raw: DataFrame, policy: str = "reject") -> DataFrame:
    """Apply the invalid-row policy to a batch.

    `reject` raises when any row breaks the contract (nothing is returned to
    write); `drop` keeps only the valid rows.
    """
    from barwise.operators.staging import valid_rows

    if policy == "drop":
        return valid_rows(raw)
    if policy != "reject":
        raise ValueError(f"unknown invalid-row policy {policy!r}")
    failed = [r for r in schema_contract(raw).collect() if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['rule']}={r['failures']}" for r in failed)
        raise ValueError(f"batch breaks the raw table contract: {detail}")
    return raw


def null_counts(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """(relation, column, failures) for NULLs in each column; NaN is a value."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    out = _rows_from_counts(counts, columns, "column")
    return out.select(F.lit(relation).alias("relation"), "column", F.col("failures").cast("bigint"))


def check_not_null(raw: DataFrame, staged: DataFrame, indicators: DataFrame) -> DataFrame:
    """The eight not-null tests with their failing-row counts."""
    frames = {"price_loads": raw, "stg_prices": staged, "fact_indicators": indicators}
    parts = []
    for relation in ("price_loads", "stg_prices", "fact_indicators"):
        cols = [c for r, c in NOT_NULL_TESTS if r == relation]
        parts.append(null_counts(frames[relation], relation, cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def check_accepted_values(indicators: DataFrame, tickers: DataFrame) -> DataFrame:
    """Indicator symbols outside the symbol master, with their row counts."""
    return orphans(indicators.select("symbol"), "symbol", tickers, "symbol")


def check_unique(raw: DataFrame) -> DataFrame:
    """Repeated (symbol, date) keys inside one load, with the group size."""
    return repeated_key_rows(raw.select("load_id", "symbol", "date"))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child keys that have no parent row, with their row counts.

    Child rows are counted per key first, a partial aggregate inside every
    task, so only the distinct keys meet the parent in the anti-join and a
    key holding most of the rows costs no more to move than any other.
    """
    counts = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull())
    return counts.join(keys, child_col, "left_anti")


def check_relationships(staged: DataFrame, tickers: DataFrame, raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Referential tests: staged symbols without a ticker, loads without a run."""
    sym = orphans(staged.select("symbol"), "symbol", tickers, "symbol").select(
        F.lit("stg_prices.symbol->tickers.symbol").alias("test"), F.col("symbol").alias("value"), "rows"
    )
    loads = orphans(raw.select("load_id"), "load_id", runs, "load_id").select(
        F.lit("price_loads.load_id->load_runs.load_id").alias("test"),
        F.col("load_id").cast("string").alias("value"),
        "rows",
    )
    return sym.unionByName(loads)


def _summary(relation: str, test: str, columns: str, failures: Column) -> list[Column]:
    return [
        F.lit(relation).alias("relation"),
        F.lit(test).alias("test"),
        F.lit(columns).alias("columns"),
        failures.cast("bigint").alias("failures"),
    ]


def count_nulls(df: DataFrame, relation: str) -> tuple[DataFrame, Observation]:
    """The same rows, whose not-null tests are counted while an action reads them."""
    seen = Observation()
    return df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for r, c in NOT_NULL_TESTS if r == relation]), seen


def counted_nulls(spark: SparkSession, seen: dict[str, Observation]) -> DataFrame:
    """What `check_not_null` returns, from counts that were taken while the relations were written."""
    rows = [(r, c, seen[r].get[c], seen[r].get[c] == 0) for r, c in NOT_NULL_TESTS]
    return spark.createDataFrame(rows, "relation string, column string, failures bigint, passed boolean")


def check_suite(
    raw: DataFrame, staged: DataFrame, indicators: DataFrame, tickers: DataFrame, runs: DataFrame, nulls: DataFrame | None = None
) -> DataFrame:
    """Every data test, one summary row each, in a fixed order.

    `nulls` are the not-null tests if they were counted before; else they are counted here.
    """
    nulls = check_not_null(raw, staged, indicators) if nulls is None else nulls
    nn = nulls.select("relation", F.lit("not_null").alias("test"), F.col("column").alias("columns"), "failures")
    accepted = check_accepted_values(indicators, tickers).agg(
        *_summary("fact_indicators", "accepted_values", "symbol", F.coalesce(F.sum("rows"), F.lit(0)))
    )
    unique = (
        staged.groupBy("symbol", "trade_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .agg(*_summary("stg_prices", "unique", "symbol,trade_date", F.coalesce(F.sum("n"), F.lit(0))))
    )
    sym = orphans(staged.select("symbol"), "symbol", tickers, "symbol").agg(
        *_summary("stg_prices", "relationships", "symbol", F.coalesce(F.sum("rows"), F.lit(0)))
    )
    loads = orphans(raw.select("load_id"), "load_id", runs, "load_id").agg(
        *_summary("price_loads", "relationships", "load_id", F.coalesce(F.sum("rows"), F.lit(0)))
    )
    out = nn
    for p in (accepted, unique, sym, loads):
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def raise_on_failure(summary_rows: list) -> None:
    """Raise FailedChecks when any collected summary row did not pass."""
    failed = [r for r in summary_rows if not r["passed"]]
    if failed:
        raise FailedChecks(failed)


def sanity_rules() -> list[tuple[str, Column]]:
    """Consistency rules of a valid bar: (name, condition that flags it)."""
    return [
        ("low_above_high", F.col("min") > F.col("max")),
        ("open_outside", (F.col("open") < F.col("min")) | (F.col("open") > F.col("max"))),
        ("close_outside", (F.col("close") < F.col("min")) | (F.col("close") > F.col("max"))),
        ("close_not_positive", F.col("close") <= 0),
        ("volume_negative", F.col("volume") < 0),
    ]


def bar_sanity_check(raw: DataFrame) -> DataFrame:
    """Valid bars with inconsistent prices or volume, counted per rule.

    A row failing several rules appears under each. The rule names are built
    into an array and exploded, so one pass over the rows serves every rule.
    """
    from barwise.operators.staging import valid_rows

    names = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in sanity_rules()]), lambda x: x.isNotNull()
    )
    flagged = valid_rows(raw).select("load_id", "symbol", "date", F.explode(names).alias("rule"))
    return flagged.groupBy("load_id", "symbol", "date", "rule").agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB dialect) over `price_loads` for the quarantine split
# and the per-load key test; tests compare the operators above with it. NaN
# is tested on the value's text, as in the load reports' SQL.
QUARANTINED_ROWS_SQL = """
SELECT * FROM (
    SELECT load_id, symbol, date, open, close, min, max, volume, loaded_at,
           CASE WHEN symbol IS NULL THEN 'symbol_null'
                WHEN date IS NULL THEN 'date_null'
                WHEN length(symbol) > 5 THEN 'symbol_too_long'
                WHEN open IS NULL OR CAST(open AS VARCHAR) = 'nan' THEN 'open_invalid'
                WHEN close IS NULL OR CAST(close AS VARCHAR) = 'nan' THEN 'close_invalid'
                WHEN min IS NULL OR CAST(min AS VARCHAR) = 'nan' THEN 'min_invalid'
                WHEN max IS NULL OR CAST(max AS VARCHAR) = 'nan' THEN 'max_invalid'
                WHEN volume IS NULL OR CAST(volume AS VARCHAR) = 'nan' THEN 'volume_invalid'
           END AS reason
    FROM price_loads
) WHERE reason IS NOT NULL
"""

REPEATED_LOAD_KEYS_SQL = """
SELECT load_id, symbol, date, count(*) AS n FROM price_loads
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY load_id, symbol, date HAVING count(*) > 1
"""
