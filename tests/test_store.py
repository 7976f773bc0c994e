"""Published tables: all-or-nothing replace, append-once parts, exactly-once batches."""

import pytest
from pyspark.sql import types as T

from barwise.sources import store


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_keeps_previous_version_on_rejection(spark):
    root = store.new_folder(spark, "replace")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    store.replace_table(first, root)
    with pytest.raises(store.RejectedWrite):
        store.replace_table(spark.createDataFrame([], "k int, v string"), root)

    def reject(df):
        raise ValueError("bad batch")

    with pytest.raises(ValueError):
        store.replace_table(spark.createDataFrame([(9, "z")], "k int, v string"), root, validate=reject)
    assert _rows(store.read_current(spark, root)) == [(1, "a"), (2, "b")]
    store.replace_table(spark.createDataFrame([(3, "c")], "k int, v string"), root, meta="mark")
    assert _rows(store.read_current(spark, root)) == [(3, "c")]
    assert store.current_meta(spark, root) == "mark"


LOADS = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("x", T.IntegerType())])


def test_append_adds_each_part_once(spark):
    root = store.new_folder(spark, "append")
    assert store.read_appended(spark, root, LOADS, "load_id").count() == 0
    first = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (None, 5)], LOADS)
    assert store.append_new(first, root, "load_id") == 2
    assert store.append_new(first, root, "load_id") == 0
    # Load 2 again with a changed row, and a new load 3: only load 3 is added.
    assert store.append_new(spark.createDataFrame([(2, 99), (3, 30)], LOADS), root, "load_id") == 1
    assert _rows(store.read_appended(spark, root, LOADS, "load_id")) == [(1, 10), (1, 11), (2, 20), (3, 30)]


def test_rows_of_a_stopped_append_are_not_seen(spark):
    root = store.new_folder(spark, "append")
    store.append_new(spark.createDataFrame([(1, 10)], LOADS), root, "load_id")
    # The rows of load 7 were written, but the job stopped before it noted the load as done.
    spark.createDataFrame([(7, 1)], LOADS).write.parquet(f"{root}/rows/batch=stopped")
    assert _rows(store.read_appended(spark, root, LOADS, "load_id")) == [(1, 10)]
    assert store.append_new(spark.createDataFrame([(7, 2)], LOADS), root, "load_id") == 1
    assert _rows(store.read_appended(spark, root, LOADS, "load_id")) == [(1, 10), (7, 2)]


def test_write_batch_once(spark):
    root = store.new_folder(spark, "batches")
    df = spark.createDataFrame([(1,)], "a int")
    assert store.write_batch_once(df, root, "batch-0")
    assert not store.write_batch_once(df, root, "batch-0")
    assert store.write_batch_once(df, root, "batch-1")
    assert _rows(store.read_batches(spark, root, df.schema)) == [(1,), (1,)]


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.folder, self.master = None, master

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/ctx"


class _Session:
    def __init__(self, master="local[2]"):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_work_dir_without_a_configured_folder_is_stable():
    session = _Session()
    first = store.work_dir(session)
    assert first.startswith("file:")
    assert store.work_dir(session) == first


def test_a_cluster_session_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        store.work_dir(_Session("spark://host:7077"))


def test_work_dir_uses_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert store.work_dir(spark) == configured.rstrip("/")


def test_raw_refresh_is_all_or_nothing(spark):
    import datetime as dt

    from barwise.plans import batch

    schema = "symbol string, date date, open double, close double, min double, max double, volume double"
    d = dt.date(2024, 1, 2)
    good = spark.createDataFrame([("AAA", d, 1.0, 1.5, 0.5, 2.0, 10.0), ("BBB", d, 2.0, 2.5, 1.5, 3.0, 5.0)], schema)
    # A made-up bad row: NaN close and a symbol longer than five characters.
    bad = spark.createDataFrame([("TOOLONG", d, 1.0, float("nan"), 1.0, 1.0, 1.0)], schema)
    root = store.new_folder(spark, "raw")
    batch.refresh_raw_table(good, root)
    first = _rows(store.read_current(spark, root))
    with pytest.raises(ValueError):
        batch.refresh_raw_table(good.unionByName(bad), root, policy="reject")
    with pytest.raises(store.RejectedWrite):
        batch.refresh_raw_table(good.limit(0), root)
    assert _rows(store.read_current(spark, root)) == first
    batch.refresh_raw_table(good.unionByName(bad), root, policy="drop")
    assert _rows(store.read_current(spark, root)) == first
    batch.refresh_raw_table(good.where("symbol = 'AAA'"), root)
    assert [r[0] for r in _rows(store.read_current(spark, root))] == ["AAA"]
