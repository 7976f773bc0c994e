"""Published tables: all-or-nothing replace, append once, views.

Plain Parquet has no transactions, and a failed `mode("overwrite")` destroys
the old files. A published table is therefore a set of folders that are never
changed, and a log of commits that say which of them make up the table:

    <root>/v-000007-<uuid>/        one complete Parquet write
    <root>/_commits/000007         the folders of the version, and a note

A replace writes a new folder, reads it back, validates it, and only then adds
the next commit. Readers take the highest commit. A failed or rejected write
adds none, so the previous version stays readable. A version may keep folders
of the one before it, so a job can write only the buckets that it changes.

An append-only table takes each part (a load, a micro-batch) once:

    <root>/rows/batch=<uuid>/      one bulk write of several parts
    <root>/done/                   a table of finished parts and their batch

What is new is found by an anti-join with the finished parts, and rows count
only if their part and batch are among them. So no list of parts passes
through the driver, and a write that stopped half way is never seen.

One writer per table is assumed. File-system calls go through Hadoop's
FileSystem API, so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A table that is replaced in part has so many buckets for each year. A commit names one folder for each.
BUCKETS = 8


class RejectedWrite(Exception):
    """A batch failed validation; nothing was published."""


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs.

    Uses the cluster's `spark.checkpoint.dir`. Only when that is unset (a
    local session, as in tests) does it take a fresh local temporary folder
    and record it as the session's checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        # `spark.checkpoint.dir` is fixed once the session starts, so the
        # folder is recorded on the context, where later calls find it.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barwise-"))
        conf_dir = spark.sparkContext.getCheckpointDir()
    return conf_dir.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder under the work dir that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists (no overwrite)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _commits(spark: SparkSession, root: str) -> list[str]:
    return [n for n in list_names(spark, f"{root}/_commits") if n.isdigit()]


def _latest(spark: SparkSession, root: str) -> dict:
    commits = _commits(spark, root)
    return json.loads(read_text(spark, f"{root}/_commits/{commits[-1]}")) if commits else {"folders": [], "meta": None}


def current_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of the published version of a table, below its root; none if it was never published."""
    return _latest(spark, root)["folders"]


def current_meta(spark: SparkSession, root: str) -> str | None:
    """The note stored with the published version (e.g. a high-water mark)."""
    return _latest(spark, root)["meta"]


def read_folders(spark: SparkSession, root: str, folders: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Rows of some folders of a table; without folders, an empty table of the given schema."""
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*(f"{root}/{folder}" for folder in folders))


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    folders = current_folders(spark, root)
    return read_folders(spark, root, folders, schema) if folders else None


def commit(spark: SparkSession, root: str, folders: list[str], meta: str | None = None) -> None:
    """Publish the table that the folders below `root` make up, in place of the version before."""
    commits = _commits(spark, root)
    number = int(commits[-1]) + 1 if commits else 1
    write_text(spark, f"{root}/_commits/{number:06d}", json.dumps({"folders": folders, "meta": meta}))


def new_version(spark: SparkSession, root: str) -> str:
    """Name of a folder for the next version's files."""
    commits = _commits(spark, root)
    return f"v-{int(commits[-1]) + 1 if commits else 1:06d}-{uuid.uuid4().hex[:8]}"


def replace_table(
    df: DataFrame,
    root: str,
    validate: Callable[[DataFrame], None] | None = None,
    allow_empty: bool = False,
    sort_within: list[str] | None = None,
    meta: str | None = None,
) -> str:
    """All-or-nothing replace of the table at `root`; returns the new version's path.

    The batch is written once to a new version folder, read back and checked
    there (emptiness, then `validate`, which raises to reject), so the checks
    see exactly the published bytes and the input plan runs only once. Any
    exception leaves the previous version published.
    """
    spark, name = df.sparkSession, new_version(df.sparkSession, root)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(f"{root}/{name}")
    written = spark.read.schema(df.schema).parquet(f"{root}/{name}")
    if not allow_empty and written.isEmpty():
        raise RejectedWrite(f"empty batch for {root}; previous version kept")
    if validate is not None:
        validate(written)
    commit(spark, root, [name], meta)
    return f"{root}/{name}"


def bucket_of(key: str | Column, year: Column) -> Column:
    """The bucket that a key's rows of a year lie in."""
    return (year * BUCKETS + F.pmod(F.xxhash64(key), F.lit(BUCKETS))).cast("int")


def touched_buckets(rows: DataFrame, key: str, day: str) -> list[int]:
    """Buckets that rows lie in: at most `BUCKETS` numbers for each year."""
    return sorted(r[0] for r in rows.select(bucket_of(key, F.year(day))).distinct().collect())


def _bucket(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def in_buckets(folders: list[str], buckets: list[int], all_years: bool = False) -> list[str]:
    """Those of a bucketed table's folders that hold the given buckets, or with `all_years` all rows of their keys."""
    if all_years:
        keys = {b % BUCKETS for b in buckets}
        return [f for f in folders if _bucket(f) % BUCKETS in keys]
    return [f for f in folders if _bucket(f) in buckets]


def write_parts(df: DataFrame, root: str, part: Column, gather: bool = False) -> list[str]:
    """Write rows for the next version, a folder for each value of `part`; returns the folders, not yet published.

    Every task writes its own rows, which saves moving them once more. With `gather` they are moved, so that
    a part's rows lie in few files.
    """
    name = new_version(df.sparkSession, root)
    parted = df.withColumn("part", part)
    (parted.hint("rebalance", "part") if gather else parted).write.partitionBy("part").parquet(f"{root}/{name}")
    return [f"{name}/{folder}" for folder in list_names(df.sparkSession, f"{root}/{name}") if folder.startswith("part=")]


def write_buckets(df: DataFrame, root: str, buckets: list[int], key: str, day: str) -> list[str]:
    """Write all rows that some buckets hold from now on; returns the folders of the next version, not yet published.

    The other buckets keep their files. Rows of more than four years are gathered by bucket first, as every
    task would write many small files otherwise.
    """
    folders = current_folders(df.sparkSession, root)
    kept = [f for f in folders if f not in in_buckets(folders, buckets)]
    return kept + (write_parts(df, root, bucket_of(key, F.year(day)), len(buckets) > 4 * BUCKETS) if buckets else [])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy query under a name for SQL users of the session."""
    df.createOrReplaceTempView(name)
    return df


def _finished(spark: SparkSession, root: str, part: T.StructField) -> DataFrame:
    """Parts of an append-only table that were written whole, and the batch that holds each."""
    schema = T.StructType([part, T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).parquet(f"{root}/done") if path_exists(spark, f"{root}/done") else spark.createDataFrame([], schema)


def append_new(df: DataFrame, root: str, part: str) -> int:
    """Append the rows whose part (a value of the column `part`) the table lacks; returns the number of parts added.

    Appending the same input twice, or again after a stop, adds nothing twice. Rows without a part are left out.
    """
    spark, batch = df.sparkSession, uuid.uuid4().hex[:12]
    new = df.where(F.col(part).isNotNull()).join(_finished(spark, root, df.schema[part]), part, "left_anti").select(*df.columns)
    new.write.parquet(f"{root}/rows/batch={batch}")
    added = spark.read.schema(df.schema).parquet(f"{root}/rows/batch={batch}").select(part, F.lit(batch).alias("batch")).distinct()
    added.write.mode("append").parquet(f"{root}/done")
    return _finished(spark, root, df.schema[part]).where(F.col("batch") == batch).count()


def read_appended(spark: SparkSession, root: str, schema: T.StructType, part: str) -> DataFrame:
    """Rows of all finished parts of an append-only table."""
    if not path_exists(spark, f"{root}/rows"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType())])).parquet(f"{root}/rows")
    return rows.join(_finished(spark, root, schema[part]), [part, "batch"], "left_semi").select(*schema.names)


def write_batch_once(df: DataFrame, root: str, batch_key: str) -> bool:
    """Write one micro-batch's output once, keyed by `batch_key`.

    Returns False when that key was written before, as when a stream replays a batch after a restart, or if
    there is nothing to write.
    """
    return append_new(df.withColumn("batch_key", F.lit(batch_key)), root, "batch_key") > 0


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every micro-batch output that was written whole under `root`."""
    keyed = T.StructType([*schema.fields, T.StructField("batch_key", T.StringType())])
    return read_appended(spark, root, keyed, "batch_key").select(*schema.names)
