"""Jobs that carry state between runs: raw history, current bars, staged
state, indicator refresh, the tested snapshot and the daily run.

State lives in published tables under a root folder. Every step is safe to
run again: appends skip loads already committed, merges are idempotent, and a
history batch at or below the stored high-water mark is not applied twice.
"""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import valid_bar
from barwise.operators import forecast as fc
from barwise.operators import history, indicators, quality, replay, staging
from barwise.sources import store, tables

CURRENT_COLUMNS = ("symbol", "date", "open", "close", "min", "max", "volume", "load_id", "loaded_at")
# Latest delivery wins; rows tied on both are identical copies.
CURRENT_TIEBREAK = ("loaded_at", "load_id")
CURRENT_BARS = T.StructType([tables.PRICE_LOADS[c] for c in CURRENT_COLUMNS])
STATE_COLUMNS = staging.STAGED_COLUMNS + ("loaded_at", "load_id")


# ---- raw history: one bulk append per load ------------------------------


def append_loads(raw: DataFrame, root: str) -> int:
    """Append every load's valid rows to the raw history, each load once; returns the number of new loads."""
    return store.append_new(raw.where(valid_bar()).select(*tables.PRICE_LOADS.fieldNames()), root, "load_id")


def read_raw_history(spark: SparkSession, root: str) -> DataFrame:
    return store.read_appended(spark, root, tables.PRICE_LOADS, "load_id")


def append_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw history after appending every load (a second pass adds nothing)."""
    raw = tables.price_loads(spark, base)
    root = store.new_folder(spark, "raw_history")
    append_loads(raw, root)
    append_loads(raw, root)
    return read_raw_history(spark, root)


# ---- current bars: latest delivery per raw key --------------------------


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of landed rows into the current-bars table.

    The key is the raw (symbol, date); the latest `loaded_at`, then the larger
    `load_id`, wins. The merge is a grouped max over the union, so it gives
    the same table whatever the order of batches, and a batch merged twice
    changes nothing.
    """
    rows = batch.where(valid_bar()).select(*CURRENT_COLUMNS)
    both = rows if current is None else current.select(*CURRENT_COLUMNS).unionByName(rows)
    tiebreak = CURRENT_TIEBREAK + ("volume", "close", "open", "max", "min")
    return staging.keep_one_per_key(both, tiebreak, ("symbol", "date"))


def upsert_current(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merge a batch into the published current-bars table; read it back.

    Only the buckets of the symbols and years in the batch are read and written.
    """
    buckets = store.touched_buckets(staging.valid_rows(batch), "symbol", "date")
    current = store.read_folders(spark, root, store.in_buckets(store.current_folders(spark, root), buckets), CURRENT_BARS)
    store.commit(spark, root, store.write_buckets(merge_current(current, batch), root, buckets, "symbol", "date"))
    return store.read_folders(spark, root, store.current_folders(spark, root), CURRENT_BARS)


def current_bars_upsert(spark: SparkSession, base: str) -> DataFrame:
    root = store.new_folder(spark, "current_bars")
    return upsert_current(spark, tables.price_loads(spark, base), root)


# ---- staged state and indicator refresh ---------------------------------


def stage_state(raw: DataFrame) -> DataFrame:
    """Staged bars with their winning delivery (loaded_at, load_id) kept."""
    norm = staging.normalize(staging.valid_rows(raw))
    return staging.keep_one_per_key(norm.select(*STATE_COLUMNS), staging.DELIVERY_TIEBREAK)


def merge_state(state: DataFrame, batch_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New staged state and the staged rows that changed.

    Each bar keeps its latest delivery, even one with the same values, so later batches are compared with it.
    The state's column `changed` marks new bars and those with other values, the ones that indicators must follow.
    """
    old, new = (rows.select(*staging.KEY, F.struct(*staging.DELIVERY_TIEBREAK).alias(name)) for name, rows in (("old", state), ("new", stage_state(batch_raw))))
    both = old.join(new, list(staging.KEY), "full_outer").withColumn("best", F.greatest("old", "new"))
    same = reduce(and_, (F.col(f"best.{c}").eqNullSafe(F.col(f"old.{c}")) for c in staging.VALUE_TIEBREAK))
    merged = both.select(*(c if c in staging.KEY else f"best.{c}" for c in STATE_COLUMNS), (F.col("old").isNull() | ~same).alias("changed"))
    return merged, merged.where("changed").select(*staging.STAGED_COLUMNS)


def indicator_reach(staged: DataFrame, changed: DataFrame, lookback: int = 29) -> DataFrame:
    """The days of each symbol whose indicators can differ after `changed` bars came, went or got other values.

    The longest frame reaches `lookback` rows back, so these are the days from the first changed bar to so many
    rows after the last one. Returns symbol, first_day, last_day and since, the day of the earliest row that
    their frames need.
    """
    span = changed.groupBy("symbol").agg(F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_changed"))
    around = staged.select(*staging.KEY).join(span, "symbol").where("trade_date < first_day OR trade_date > last_changed")
    w = Window.partitionBy("symbol", "later").orderBy(F.abs(F.datediff("trade_date", "first_day")))
    near = around.withColumn("later", F.expr("trade_date > last_changed")).withColumn("place", F.row_number().over(w)).where(F.col("place") <= lookback)
    ends = near.groupBy("symbol").agg(F.min("trade_date").alias("from"), F.max("trade_date").alias("to"))
    return span.join(ends, "symbol", "left").select("symbol", "first_day", F.greatest("last_changed", "to").alias("last_day"), F.least("first_day", "from").alias("since"))


def refresh_indicators(old: DataFrame, staged: DataFrame, changed: DataFrame, reach: DataFrame | None = None) -> DataFrame:
    """Indicator table after `changed` staged rows, recomputing only what moves.

    The days that `indicator_reach` finds (or found before, if given) replace the old ones. Other symbols,
    and earlier and later rows, are kept.
    """
    reach = indicator_reach(staged, changed) if reach is None else reach
    frames = staged.join(reach, "symbol").where("trade_date BETWEEN since AND last_day")
    recomputed = indicators.fact_indicators(frames.select(*staging.STAGED_COLUMNS))
    days = reach.select("symbol", "first_day", "last_day")
    recomputed = recomputed.join(days, "symbol").where("trade_date >= first_day")
    kept = old.join(days, "symbol", "left").where("first_day IS NULL OR trade_date < first_day OR trade_date > last_day")
    return kept.select(*indicators.INDICATOR_COLUMNS).unionByName(recomputed.select(*indicators.INDICATOR_COLUMNS))


def latest_run(runs: DataFrame) -> int:
    row = runs.select(F.max(F.struct("started_at", "load_id")).alias("m")).first()
    return row["m"]["load_id"]


def write_indicators(spark: SparkSession, changed: DataFrame, state_root: str, states: list[str], indicator_root: str) -> list[str]:
    """Write the indicators that `changed` bars move, given the folders of the new state; returns the folders, not yet published."""
    read = lambda folders: store.read_folders(spark, state_root, folders, tables.STAGED_STATE).select(*staging.STAGED_COLUMNS)
    symbols = store.touched_buckets(changed, *staging.KEY)
    # Written because several steps need it.
    found = indicator_reach(read(store.in_buckets(states, symbols, all_years=True)), changed)
    found.write.parquet(days := f"{state_root}/changes-{uuid.uuid4().hex[:12]}")
    reach = spark.read.schema(found.schema).parquet(days)
    years = reach.select("symbol", F.explode(F.sequence(F.year("first_day"), F.year("last_day"))).alias("year"))
    touched = sorted(r[0] for r in years.select(store.bucket_of("symbol", F.col("year"))).distinct().collect())
    old = store.read_folders(spark, indicator_root, store.in_buckets(store.current_folders(spark, indicator_root), touched), tables.INDICATORS)
    staged = read(store.in_buckets(states, touched, all_years=True))
    return store.write_buckets(refresh_indicators(old, staged, changed, reach), indicator_root, touched, *staging.KEY)


def update_indicators(spark: SparkSession, batch: DataFrame, state_root: str, indicator_root: str, name: str | None = None) -> None:
    """Merge landed rows into the staged state, and refresh the indicators that they change.

    Only the buckets of delivered symbols and years are read and written in the state, and only those of
    changed rows among the indicators; all others keep their files. The indicators are published before the
    state. If a job stops in between, the same batch finds the old state, derives the same changes and
    publishes the same indicators. Once the state carries the batch's `name`, a repeat does nothing.
    """
    if name is not None and store.current_meta(spark, state_root) == name:
        return
    delivered = store.touched_buckets(staging.normalize(staging.valid_rows(batch)), *staging.KEY)
    state = store.read_folders(spark, state_root, store.in_buckets(store.current_folders(spark, state_root), delivered), tables.STAGED_STATE)
    merged, _ = merge_state(state, batch)
    states = store.write_buckets(merged, state_root, delivered, *staging.KEY)
    written = store.read_folders(spark, state_root, store.in_buckets(states, delivered), merged.schema)
    rows = write_indicators(spark, written.where("changed"), state_root, states, indicator_root)
    store.commit(spark, indicator_root, rows, name)
    store.commit(spark, state_root, states, name)


def withdraw_loads(spark: SparkSession, raw: DataFrame, loads: DataFrame, state_root: str, indicator_root: str) -> DataFrame:
    """Take loads back out of the staged state and the indicators; returns every bar that changed.

    `raw` holds all landed rows, `loads` the load_ids to withdraw. Only bars that such a load supplied can
    change: the best row of the other loads takes their place, if there is one. Only the buckets of their
    symbols and years are written anew, and the old tables stay published until all is written. Returns symbol,
    trade_date, change (`removed` or `restored`) and the close and volume before and after.
    """
    gone = loads.select("load_id").distinct()
    folders = store.current_folders(spark, state_root)
    state = store.read_folders(spark, state_root, folders, tables.STAGED_STATE)
    # Written, as the report is read after the state has moved on.
    report_root = store.new_folder(spark, "withdrawn")
    lost = spark.read.parquet(store.replace_table(state.join(gone, "load_id", "left_semi").select(*STATE_COLUMNS), f"{report_root}/lost", allow_empty=True))
    keys = lost.select(*staging.KEY)
    # The calendar bounds the number of days, so every task can hold them and drop other rows before any are moved.
    days = F.broadcast(lost.select("trade_date").distinct())
    rest = raw.join(gone, "load_id", "left_anti").join(days, F.col("date").cast("date") == F.col("trade_date"), "left_semi")
    best = stage_state(rest).join(keys, list(staging.KEY), "left_semi")
    found = spark.read.parquet(store.replace_table(best, f"{report_root}/found", allow_empty=True))

    new = found.select(*staging.KEY, F.struct(*staging.STAGED_COLUMNS).alias("new"))
    both = lost.select(*staging.KEY, F.struct(*staging.STAGED_COLUMNS).alias("old")).join(new, list(staging.KEY), "left")
    changed = both.where(F.col("new").isNull() | (F.col("new") != F.col("old")))
    delivered = store.touched_buckets(keys, *staging.KEY)
    if delivered:
        own = store.read_folders(spark, state_root, store.in_buckets(folders, delivered), tables.STAGED_STATE)
        kept = own.join(gone, "load_id", "left_anti").select(*STATE_COLUMNS).unionByName(found)
        states = store.write_buckets(kept, state_root, delivered, *staging.KEY)
        rows = write_indicators(spark, changed, state_root, states, indicator_root)
        store.commit(spark, indicator_root, rows)
        store.commit(spark, state_root, states)
    return changed.select(
        *staging.KEY, F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("change"),
        F.col("old.close_price").alias("old_close"), F.col("new.close_price").alias("new_close"), F.col("old.volume").alias("old_volume"), F.col("new.volume").alias("new_volume"),
    )


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The staged bars that `update_indicators` keeps."""
    return store.read_folders(spark, root, store.current_folders(spark, root), tables.STAGED_STATE).select(*staging.STAGED_COLUMNS)


def read_indicators(spark: SparkSession, root: str) -> DataFrame:
    return store.read_folders(spark, root, store.current_folders(spark, root), tables.INDICATORS)


def refresh_indicators_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Indicators over all loads but the latest, then refreshed with it."""
    raw = tables.price_loads(spark, base)
    last = latest_run(tables.load_runs(spark, base))
    root = store.new_folder(spark, "incremental")
    for batch in (raw.where(~F.col("load_id").eqNullSafe(F.lit(last))), raw.where(F.col("load_id") == F.lit(last))):
        update_indicators(spark, batch, f"{root}/state", f"{root}/indicators")
    return read_indicators(spark, f"{root}/indicators")


# ---- tested snapshot -----------------------------------------------------


CLOSED = "part=closed"
#: Folders of closed versions that a history may have before they are joined into one.
CLOSED_FOLDERS = 64


def write_history(
    spark: SparkSession,
    root: str,
    batches: DataFrame,
    key: tuple[str, ...] = staging.KEY,
    check: tuple[str, ...] = ("close_price",),
    undo: tuple[list[str], Column] | None = None,
    years: list[int] | None = None,
) -> list[str]:
    """Apply batches to the history at `root`; returns the folders of its next version, not yet published.

    Only the versions that were open are rewritten, and with `years` only those whose day (the last key column)
    lies in these years, which must cover the batches. Versions that a batch closes go to a folder of their own
    beside the earlier ones. With `undo`, the batches since an instant are taken back first; it names the
    folders with the versions that they closed.
    """
    folders = store.current_folders(spark, root)
    rest = () if undo or years is None else tuple(f"part=open{year}" for year in years)
    kept = [f for f in folders if rest and "part=open" in f and not f.endswith(rest)]
    live = [f for f in folders if f not in kept and (not f.endswith(CLOSED) or undo and f in undo[0])]
    current = store.read_folders(spark, root, live) if live else None
    if undo and current is not None:
        current = history.before(current, undo[1])
    updated = history.apply_batches(current, batches, key, check, validate=False)
    closed = [f for f in folders if f not in live and f not in kept]
    if len(closed) >= CLOSED_FOLDERS:
        updated, closed = updated.unionByName(store.read_folders(spark, root, closed)), []
    new = store.write_parts(updated, root, F.when(F.col("valid_to").isNull(), F.concat(F.lit("open"), F.year(key[-1]))).otherwise("closed"))
    if not closed and not kept and not new:
        new = [f"{store.new_version(spark, root)}/empty"]  # an empty table has columns too
        updated.write.parquet(f"{root}/{new[0]}")
    return closed + kept + new


def history_watermark(spark: SparkSession, root: str) -> tuple[int, int] | None:
    """The last applied batch of a history: (run_ts in epoch microseconds, load_id)."""
    meta = store.current_meta(spark, root)
    if not meta:
        return None
    micros, load = meta.split("|")
    return int(micros), int(load)


def apply_to_history(
    spark: SparkSession, batches: DataFrame, root: str, key: tuple[str, ...] = staging.KEY, check: tuple[str, ...] = ("close_price",)
) -> DataFrame:
    """Apply batches to the published history, all or nothing; read it back.

    The batch applied last may come again and changes nothing. Batches of an earlier time can't be applied
    any more and raise a `HistoryError`. Times are compared as epoch microseconds worked out by Spark, so they
    don't depend on the time zone of the driver process.
    """
    us = F.unix_micros("run_ts")
    place = F.struct(us.alias("us"), F.col("load_id"))
    oldest, last = batches.agg(F.min(us), F.max(place)).first()
    mark = history_watermark(spark, root)
    if mark is not None:
        if oldest is not None and oldest < mark[0]:
            raise history.HistoryError(f"a batch is older than batch {mark[1]}, which was applied before")
        batches = batches.where((us > mark[0]) | (F.col("load_id") > mark[1]))
    if last is not None and tuple(last) != mark or not store.current_folders(spark, root):
        folders = write_history(spark, root, batches, key, check)
        store.commit(spark, root, folders, None if last is None else f"{last['us']}|{last['load_id']}")
    return store.read_current(spark, root)


def apply_load_parts(spark: SparkSession, batches: DataFrame, root: str, part: str) -> DataFrame:
    """Apply loads that may arrive in several parts to the published history.

    `part` names the delivery; the one applied last is skipped when it comes again. The rows of the newest
    instant are kept beside the history. If more of them arrive, that instant is undone and applied anew with
    all its rows, so the parts of a load give the same history as the whole load. Rows older than that
    instant can't be applied any more and raise a `HistoryError`.
    """
    meta, undo, latest = store.current_meta(spark, root), None, None
    if meta:
        done, kept = meta.split(" ")
        if done == part:
            return store.read_current(spark, root)
        latest = spark.read.parquet(f"{root}/{kept}")
    us = F.unix_micros("run_ts")

    def written(rows: DataFrame) -> tuple[str, DataFrame]:
        # One row per key and load, whichever part brought it.
        whole = staging.keep_one_per_key(rows, key=("load_id", "run_ts", *staging.KEY))
        history.without_repeats(whole).write.parquet(f"{root}/{(name := f'loads-{uuid.uuid4().hex[:12]}')}")
        return name, spark.read.schema(batches.schema).parquet(f"{root}/{name}")

    folder, merged = written(batches)
    if latest is not None and (top := latest.agg(F.max(us)).first()[0]) is not None:
        late = merged.where(us < top).agg(F.min("run_ts")).first()[0]
        if late is not None:
            raise history.HistoryError(f"a load of {late} arrived after later loads were applied")
        if not merged.where(us == top).isEmpty():
            folder, merged = written(latest.where(us == top).unionByName(batches))
            closed = [f for f in store.current_folders(spark, root) if f.endswith(CLOSED)]
            undo = ([f for f in closed if not store.read_folders(spark, root, [f]).where(F.unix_micros("valid_to") == top).isEmpty()], F.timestamp_micros(F.lit(top)))
    years = [r[0] for r in merged.select(F.year("trade_date")).distinct().collect()]
    store.commit(spark, root, write_history(spark, root, merged, undo=undo, years=years), f"{part} {folder}")
    return store.read_current(spark, root)


def test_and_snapshot(
    spark: SparkSession, raw: DataFrame, staged: DataFrame, ind: DataFrame, tickers: DataFrame, runs: DataFrame, history_root: str, run_ts: datetime, run_id: int,
    nulls: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    """Run the data tests, and take the snapshot only if all pass; returns their summary and whether it was taken."""
    rows = quality.check_suite(raw, staged, ind, tickers, runs, nulls).collect()
    passed = all(r["passed"] for r in rows)
    if passed:
        stamp = (F.lit(run_ts).cast("timestamp").alias("run_ts"), F.lit(run_id).cast("bigint").alias("load_id"))
        apply_to_history(spark, staged.select(*staging.STAGED_COLUMNS, *stamp), history_root)
    return spark.createDataFrame(rows, quality.SUMMARY_SCHEMA), passed


def transform_test_snapshot_job(
    spark: SparkSession, raw: DataFrame, tickers: DataFrame, runs: DataFrame, out_root: str, run_ts: datetime, run_id: int
) -> tuple[DataFrame, bool]:
    """Stage, publish indicators, test, and snapshot only if all tests pass.

    Returns the test summary rows and whether the snapshot was taken. The staged bars, as the view
    `stg_prices`, and the indicator table are published even when tests fail. Bars are staged once, and missing
    values are counted while the tables are written.
    """
    seen = {}
    landed, seen["price_loads"] = quality.count_nulls(raw, "price_loads")
    rows, seen["stg_prices"] = quality.count_nulls(staging.stage(landed), "stg_prices")
    staged = spark.read.parquet(store.replace_table(rows, f"{out_root}/staged", allow_empty=True))
    store.publish_view(staged, "stg_prices")
    rows, seen["fact_indicators"] = quality.count_nulls(indicators.fact_indicators(staged), "fact_indicators")
    ind = spark.read.parquet(store.replace_table(rows, f"{out_root}/fact_indicators", allow_empty=True))
    # Spark cuts a plan short once it finds no rows, and with it the counts.
    nulls = None if staged.isEmpty() else quality.counted_nulls(spark, seen)
    return test_and_snapshot(spark, raw, staged, ind, tickers, runs, f"{out_root}/bar_history", run_ts, run_id, nulls)


def transform_test_snapshot(spark: SparkSession, base: str) -> DataFrame:
    root = store.new_folder(spark, "transform")
    runs = tables.load_runs(spark, base)
    top = runs.select(F.max(F.struct("started_at", "load_id")).alias("m")).first()["m"]
    summary, _ = transform_test_snapshot_job(
        spark, tables.price_loads(spark, base), tables.tickers(spark, base), runs, root, top["started_at"], top["load_id"]
    )
    return summary


# ---- the daily run ---------------------------------------------------------


def runs_for_day(runs: DataFrame, as_of: date) -> DataFrame:
    """The extract runs whose as-of day is `as_of`."""
    return runs.where(F.col("run_date") == F.lit(as_of))


def daily_run_job(spark: SparkSession, base: str, root: str, as_of: date) -> DataFrame:
    """One day's run: ingest the day's loads, stage, indicators, forecast, tests and snapshot.

    The day's loads are merged into the staged bars kept from the days before, and only indicators that they
    change are worked out anew. Every step can be repeated, so running the latest day twice leaves the same
    tables. A day before one whose snapshot or forecasts are recorded raises a `HistoryError` before anything
    is written. Returns one status row per step.
    """
    run_ts, run_id = datetime.combine(as_of, datetime.min.time(), UTC), int(as_of.strftime("%Y%m%d"))
    for name in ("bar_history", "forecast_history"):
        mark = history_watermark(spark, f"{root}/{name}")
        if mark is not None and run_ts.timestamp() * 1_000_000 < mark[0]:
            raise history.HistoryError(f"{as_of} is older than the latest day in {name}")
    runs = tables.load_runs(spark, base)
    found = tables.price_loads(spark, base).join(runs_for_day(runs, as_of).select("load_id"), "load_id", "left_semi")
    # Written, so that the steps below read the day's rows and not all landed ones.
    day_loads = spark.read.schema(found.schema).parquet(store.replace_table(found, f"{root}/day_loads", allow_empty=True))
    appended = append_loads(day_loads, f"{root}/raw_history")
    update_indicators(spark, day_loads, f"{root}/staged", f"{root}/fact_indicators")
    staged = store.publish_view(read_state(spark, f"{root}/staged"), "stg_prices")
    summary, passed = test_and_snapshot(
        spark, read_raw_history(spark, f"{root}/raw_history"), staged, read_indicators(spark, f"{root}/fact_indicators"),
        tables.tickers(spark, base), runs.where(F.col("run_date") <= F.lit(as_of)), f"{root}/bar_history", run_ts, run_id,
    )
    from barwise.plans.batch import train_forecast_job

    outputs = train_forecast_job(spark, staged, f"{root}/forecast")
    record_forecast_runs(spark, outputs["forecast"].withColumn("as_of", F.lit(as_of)), f"{root}/forecast_history")
    steps = [
        ("ingest", appended, "loads appended"),
        ("tests", summary.where(~F.col("passed")).count(), "failed tests"),
        ("snapshot", int(passed), "applied" if passed else "held back by failed tests"),
        ("forecast", outputs["forecast"].count(), "forecast rows"),
    ]
    return spark.createDataFrame([(as_of, *step) for step in steps], "as_of date, step string, value bigint, detail string")


def completed_days(spark: SparkSession, root: str) -> set[str]:
    return {n.split("@", 1)[0] for n in store.list_names(spark, f"{root}/_days")}


def backfill(spark: SparkSession, base: str, root: str, start: date, end: date) -> DataFrame:
    """Daily runs for every as-of day from start to end, in order.

    A finished day leaves a marker; a restarted backfill skips marked days
    and resumes at the first unfinished one.
    """
    done = completed_days(spark, root)
    day = start
    results = []
    while day <= end:
        key = day.isoformat()
        if key not in done:
            status = daily_run_job(spark, base, root, day)
            results.append(status)
            store.write_text(spark, f"{root}/_days/{key}@done", "")
        day += timedelta(days=1)
    if not results:
        return spark.createDataFrame([], "as_of date, step string, value bigint, detail string")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def last_run_date(runs: DataFrame) -> date:
    return runs.agg(F.max("run_date").alias("d")).first()["d"]


def daily_run(spark: SparkSession, base: str) -> DataFrame:
    """The run for the latest as-of day in the run log, run twice; returns the first run's report."""
    runs = tables.load_runs(spark, base)
    as_of = last_run_date(runs)
    root = store.new_folder(spark, "daily")
    first = daily_run_job(spark, base, root, as_of)
    daily_run_job(spark, base, root, as_of)
    return first


def daily_run_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Backfill the last three as-of days, stopping after the first and resuming."""
    runs = tables.load_runs(spark, base)
    end = last_run_date(runs)
    start = end - timedelta(days=2)
    root = store.new_folder(spark, "backfill")
    backfill(spark, base, root, start, start)
    return backfill(spark, base, root, start, end)


# ---- forecast drift ---------------------------------------------------------


def forecasts_as_of(raw: DataFrame, runs: DataFrame, horizon: int = 7, level: float = 0.95) -> DataFrame:
    """The forecast of every series as of each run day that changed it.

    Returns as_of, series, h, ts, forecast and the bounds. On other run days the forecast is the same.
    """
    models = replay.forecast_models(replay.bar_versions(raw, runs))
    return fc.predict(models, horizon, level, "day", ("as_of", "series"))


def record_forecast_runs(spark: SparkSession, forecasts: DataFrame, root: str) -> DataFrame:
    """Apply forecast runs to the forecast history at `root`; read it back.

    The history is keyed by (series, ts) and watches the forecast value, so
    every revision of a forecast for a date is a new version. The run recorded
    last may come again and changes nothing; an older one raises a `HistoryError`.
    """
    batches = forecasts.select(
        "series",
        "ts",
        "forecast",
        "lower_bound",
        "upper_bound",
        F.col("as_of").cast("timestamp").alias("run_ts"),
        F.unix_date("as_of").cast("bigint").alias("load_id"),
    )
    return apply_to_history(spark, batches, root, ("series", "ts"), ("forecast",))


def forecast_drift(spark: SparkSession, base: str) -> DataFrame:
    """History of forecast values across all run days.

    Each run day forecasts from the staged bars known by then (loads with
    run_date <= day). The runs are recorded in a type-2 history keyed by
    (series, ts); each version carries the forecast it replaced.
    """
    root = store.new_folder(spark, "forecast_history")
    forecasts = forecasts_as_of(tables.price_loads(spark, base), tables.load_runs(spark, base))
    # Written first, because recording looks at the runs' days and then at their forecasts.
    forecasts = spark.read.parquet(store.replace_table(forecasts, f"{root}/runs", allow_empty=True))
    hist = record_forecast_runs(spark, forecasts, f"{root}/history")
    return history.revisions(hist, ("series", "ts"), "forecast")


# ---- indicator revisions ----------------------------------------------------

INDICATOR_VALUES = ("close_price", "prev_close_price", "daily_return", "ma_7", "ma_30", "vol_30", "rsi_14")


def indicator_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How indicator rows changed over all run days.

    Each run day's indicators follow from the bars known by then. They are
    recorded in a type-2 history keyed by (symbol, trade_date) that watches
    every indicator value, so a late or corrected bar shows up as a new
    version of its own row and of the later rows whose frames include it.
    Returns every version after a row's first, with the close, 30-row mean
    and RSI it replaced.
    """
    versions = replay.bar_versions(tables.price_loads(spark, base), tables.load_runs(spark, base))
    by_day = replay.changed_indicators(versions)
    batches = by_day.select(
        *indicators.INDICATOR_COLUMNS,
        F.col("as_of").cast("timestamp").alias("run_ts"),
        F.unix_date("as_of").cast("bigint").alias("load_id"),
    )
    # One row per (day, symbol, trade_date) with no NULL key: the batch checks are not needed.
    hist = history.apply_batches(None, batches, key=staging.KEY, check=INDICATOR_VALUES, validate=False)
    root = store.new_folder(spark, "indicator_history")
    hist = spark.read.parquet(store.replace_table(hist, root, allow_empty=True))
    w = Window.partitionBy(*staging.KEY).orderBy("valid_from")
    prev = {c: F.lag(c).over(w).alias(f"previous_{c}") for c in ("close_price", "ma_30", "rsi_14")}
    versions = hist.select(
        *indicators.INDICATOR_COLUMNS,
        "valid_from",
        "valid_to",
        *prev.values(),
        (F.row_number().over(w) - 1).alias("revision"),
    )
    return versions.where(F.col("revision") > 0)
