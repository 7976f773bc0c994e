"""Structured Streaming front ends for landed bars, landed CSV files and loads.

Each job reads a landing folder with `readStream` and an explicit schema,
processes it with `foreachBatch` into the same operators the batch jobs use,
and runs with `trigger(availableNow=True)`: it consumes everything present,
records its progress in the checkpoint folder and stops. Started again, it
resumes from the checkpoint. Every batch write is idempotent, so a batch
replayed after a stop (Spark re-runs the last uncommitted batch) changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import history, ingest, staging
from barwise.plans import incremental
from barwise.sources import store, tables


def _run(query_builder, checkpoint: str, max_files: int | None) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_key(batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch; a new checkpoint numbers its batches anew, so the key holds the query's id too."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _reader(spark: SparkSession, schema, max_files: int | None):
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r


# ---- current bars -----------------------------------------------------------


def stream_current_bars(
    spark: SparkSession, landing: str, table_root: str, quarantine_root: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Keep the current-bars table up to date from landed bar files.

    Valid rows are merged into the table (latest delivery wins); invalid rows
    go to the quarantine once per batch.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_current(spark, batch, table_root)
        store.write_batch_once(staging.invalid_rows(batch), quarantine_root, batch_key(batch, batch_id))

    stream = _reader(spark, tables.PRICE_LOADS, max_files).parquet(landing)
    _run(stream.writeStream.foreachBatch(apply), checkpoint, max_files)


# ---- landed CSV files ---------------------------------------------------------


def stream_landed_csv(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Parse landed CSV line files as they arrive; each file once.

    A file already parsed (its file_id is in the parsed table) is skipped if
    offered again. Ok rows and rejected lines go to their own tables.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = store.read_batches(spark, f"{out_root}/parsed", parsed_schema())
        fresh = batch.join(done.select("file_id").distinct(), "file_id", "left_anti")
        parsed = ingest.parse_landed_lines(fresh)
        key = batch_key(batch, batch_id)
        # The parsed table marks a file as done, so it comes last: a stop in between repeats the file.
        store.write_batch_once(
            parsed.where(F.col("status") == "rejected").select("file_id", "file_name", "line_no", "line"),
            f"{out_root}/quarantine",
            key,
        )
        store.write_batch_once(parsed.select(*ingest.PARSED_COLUMNS), f"{out_root}/parsed", key)

    stream = _reader(spark, tables.LANDED_LINES, max_files).parquet(landing)
    _run(stream.writeStream.foreachBatch(apply), checkpoint, max_files)


def parsed_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("status", T.StringType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("date", T.DateType()),
            *[T.StructField(c, T.DoubleType()) for c in ("open", "close", "min", "max", "volume")],
        ]
    )


def read_parsed_csv(spark: SparkSession, out_root: str) -> DataFrame:
    """Parsed lines of every file, one row per (file_id, line_no)."""
    parsed = store.read_batches(spark, f"{out_root}/parsed", parsed_schema())
    return staging.keep_one_per_key(parsed, ("status", "symbol", "date"), ("file_id", "line_no"))


# ---- indicators -----------------------------------------------------------------


def stream_fact_indicators(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Keep the indicator table current as landed bars stream in.

    Each batch is merged into the staged state, and only what it changes is
    recomputed and written; see `incremental.update_indicators`, which also
    makes a replayed batch harmless.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        incremental.update_indicators(spark, batch, f"{root}/state", f"{root}/indicators", batch_key(batch, batch_id))

    stream = _reader(spark, tables.PRICE_LOADS, max_files).parquet(landing)
    _run(stream.writeStream.foreachBatch(apply), checkpoint, max_files)


# ---- history ----------------------------------------------------------------------


def stream_snapshot(
    spark: SparkSession, landing: str, runs: DataFrame, root: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Apply each arriving load to the bar history as it lands.

    Loads must arrive in start order; one that comes after a later load stops
    the stream with an error. Each micro-batch may hold several loads, or only
    a part of one. They are applied in (started_at, load_id) order, and the
    history is replaced all or nothing per batch together with the batch's
    name, so a replayed batch is skipped.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batches = history.load_batches(batch, runs)
        incremental.apply_load_parts(spark, batches, root, batch_key(batch, batch_id))

    stream = _reader(spark, tables.PRICE_LOADS, max_files).parquet(landing)
    _run(stream.writeStream.foreachBatch(apply), checkpoint, max_files)
