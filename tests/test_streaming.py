"""Stream jobs over small landing folders built by the test, with a restart between runs."""

import os
import time

from barwise.operators import indicators, staging
from barwise.sources import store
from barwise.streaming import feeds
from tests.frames import assert_same_rows
from tests.test_incremental import RAW, _raw_loads


def _land(spark, rows, folder, start):
    """Write each load as its own file, with file times in load order."""
    for load in sorted({r[0] for r in rows}):
        path = f"{folder}/.tmp-{load}"
        spark.createDataFrame([r for r in rows if r[0] == load], RAW).coalesce(1).write.parquet(path)
        part = next(n for n in os.listdir(path) if n.endswith(".parquet"))
        target = f"{folder}/load-{load:04d}.parquet"
        os.rename(f"{path}/{part}", target)
        os.utime(target, (start + load, start + load))


def test_stream_fact_indicators_resumes_and_matches_batch(spark, tmp_path):
    rows = _raw_loads(4)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    root = store.new_folder(spark, "stream_ind")
    checkpoint = f"{root}/checkpoint"
    start = int(time.time()) - 10_000
    _land(spark, [r for r in rows if r[0] <= 3], landing, start)
    feeds.stream_fact_indicators(spark, landing, root, checkpoint, max_files=1)
    _land(spark, [r for r in rows if r[0] > 3], landing, start)
    feeds.stream_fact_indicators(spark, landing, root, checkpoint, max_files=2)
    got = store.read_current(spark, f"{root}/indicators")
    # A run with nothing new leaves the table as it is.
    feeds.stream_fact_indicators(spark, landing, root, checkpoint, max_files=2)
    again = store.read_current(spark, f"{root}/indicators")
    expected = indicators.fact_indicators(staging.stage(spark.createDataFrame(rows, RAW)))
    exp_rows = [tuple(r) for r in expected.collect()]
    assert_same_rows([tuple(r) for r in got.collect()], exp_rows, key_cols=2)
    assert_same_rows([tuple(r) for r in again.collect()], exp_rows, key_cols=2)


def test_stream_fact_indicators_survives_a_stop_between_its_writes(spark, tmp_path, monkeypatch):
    from barwise.plans import incremental

    rows = [r for r in _raw_loads(8) if r[0] <= 4]
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    root = store.new_folder(spark, "stream_ind")
    checkpoint = f"{root}/checkpoint"
    start = int(time.time()) - 10_000
    _land(spark, [r for r in rows if r[0] <= 3], landing, start)
    feeds.stream_fact_indicators(spark, landing, root, checkpoint, max_files=1)  # batches 0, 1, 2
    # Batch 3 published its indicators and stopped before publishing the state.
    published = store.commit
    monkeypatch.setattr(store, "commit", lambda spark, root, *rest: published(spark, root, *rest) if root.endswith("indicators") else None)
    incremental.update_indicators(spark, spark.createDataFrame([r for r in rows if r[0] == 4], RAW), f"{root}/state", f"{root}/indicators", "3")
    monkeypatch.undo()
    assert store.current_meta(spark, f"{root}/indicators") == "3"
    # Restarted, the stream runs batch 3 again over the same file.
    _land(spark, [r for r in rows if r[0] == 4], landing, start)
    feeds.stream_fact_indicators(spark, landing, root, checkpoint, max_files=1)
    assert store.current_meta(spark, f"{root}/state").endswith("-3")
    expected = indicators.fact_indicators(staging.stage(spark.createDataFrame(rows, RAW)))
    got = store.read_current(spark, f"{root}/indicators")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], key_cols=2)
