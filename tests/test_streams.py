"""Streams give the batch result, whatever the micro-batch split, across restarts."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from gradeworks.operators import history as hist
from gradeworks.operators import notifications as notes
from gradeworks.operators.validation import split_valid, validate_marks
from gradeworks.streaming import outbox
from gradeworks.sources.stored_tables import StoredTables
from gradeworks.streaming.history import history_changes, run_history_stream, store_arrival, stored_history
from tests.compare import _norm
from tests.test_history_and_pipeline import moves


def _rows(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def _split_table(spark, data_root, table, parts, order):
    """Copy a table into a folder of ``parts`` files, in ``order`` (arrival) order."""
    df = spark.read.parquet(f"{data_root}/sf0.01/{table}.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(f"{folder}/{table}.parquet/part={i:03d}")
    return df, folder


def _stage_files(spark, folder, table, keep, reverse=False):
    """A source folder that holds only the first ``keep`` parts (for a restart test)."""
    import os
    import shutil
    src = f"{folder}/{table}.parquet"
    dst_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dst = f"{dst_root}/{table}.parquet"
    os.makedirs(dst)
    parts = sorted(os.listdir(src), reverse=reverse)
    for p in parts[:keep]:
        for f in os.listdir(f"{src}/{p}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{src}/{p}/{f}", f"{dst}/{p}-{f}")
    return dst_root, parts


def _add_parts(folder, table, dst_root, parts):
    import os
    import shutil
    src = f"{folder}/{table}.parquet"
    dst = f"{dst_root}/{table}.parquet"
    for p in parts:
        for f in os.listdir(f"{src}/{p}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{src}/{p}/{f}", f"{dst}/{p}-{f}")


@pytest.mark.parametrize("stream,table,batch", [
    (outbox.SCORE_EVENTS, "score_events", notes.render_score_posted),
    (outbox.RISK_EVENTS, "risk_events", notes.render_risk_alerts),
    (outbox.MESSAGE_REQUESTS, "message_requests", notes.fan_out),
])
def test_outbox_stream_equals_batch_across_restart(spark, data_root, stream, table, batch):
    df, folder = _split_table(spark, data_root, table, 6, F.col("ts"))
    staged, parts = _stage_files(spark, folder, table, 2)
    paths = outbox.StreamPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stream.run(spark, staged, paths, max_files_per_trigger=1)      # first run stops here
    _add_parts(folder, table, staged, parts[2:])
    got = stream.run(spark, staged, paths, max_files_per_trigger=2)  # restart, same checkpoint
    assert _rows(got) == _rows(batch(df).select(*notes.OUTBOX_COLUMNS))


@pytest.mark.parametrize("reverse", [False, True])
def test_history_stream_equals_batch_load(spark, data_root, reverse):
    # Parts arrive in seq order, or later uploads first; uploads are cut across parts.
    df, folder = _split_table(spark, data_root, "mark_rows", 5, F.col("seq"))
    staged, parts = _stage_files(spark, folder, "mark_rows", 3, reverse)
    paths = outbox.StreamPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run_history_stream(spark, staged, paths, max_files_per_trigger=1)
    _add_parts(folder, "mark_rows", staged, parts[3:])
    got = run_history_stream(spark, staged, paths, max_files_per_trigger=1)
    want = hist.new_versions(split_valid(validate_marks(df))[0]).select(*hist.HISTORY_COLUMNS)
    assert _rows(got) == _rows(want, got.columns)


HISTORY_STREAM_ROW = "seq long, batch_id string, business_key string, record_hash string"


def _arrivals(spark, data_root, parts):
    """Marks with the given (seq, upload, content) of each part; the values are made up for the test."""
    plain = hist.fingerprint_rows(split_valid(validate_marks(spark.read.parquet(f"{data_root}/sf0.001/mark_rows.parquet")))[0])
    rest = plain.drop("seq", "batch_id", "business_key", "record_hash").limit(1)
    for part in parts:
        rows = [(seq, upload, content[0], content) for seq, upload, content in part]
        yield spark.createDataFrame(rows, HISTORY_STREAM_ROW).crossJoin(rest).select(*plain.columns)


def test_history_takes_late_uploads_in_any_parts(spark, data_root):
    # Upload b holds k1 until a turns up with a smaller seq; then b proves to be the earlier one after all.
    parts = [[(20, "b", "k1"), (21, "b", "k2")], [(15, "a", "k1"), (15, "a", "k1"), (16, "a", "k3")],
             [(10, "b", "k3")], [(30, "c", "k1"), (31, "c", "k4"), (22, "b", "k1")], [(5, "a", "k4"), (40, None, "k5")]]
    mixed = random.Random(4)
    parts += [[(mixed.randrange(100), mixed.choice("abcdef"), f"k{mixed.randrange(8)}") for _ in range(6)] for _ in range(3)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    so_far = None
    for number, rows in enumerate(_arrivals(spark, data_root, parts)):
        so_far = rows if so_far is None else so_far.unionByName(rows)
        store_arrival(rows, number, root)
        columns = ["seq", "batch_id", "record_hash", "bronze_batch_id"]
        assert _rows(stored_history(spark, root), columns) == _rows(hist.new_versions(so_far), columns), number


def test_first_arrival_moves_its_rows_once(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store_arrival(*_arrivals(spark, data_root, [[(20, "b", "k1")]]), 0, root)
    store = StoredTables(spark, root)
    changes = history_changes(store.read("log"), store.read("log", []), store.read("uploads"), 0)
    assert moves(changes) == 2  # the other one sums up the small table of uploads
    assert moves(stored_history(spark, root)) == 0


def test_a_stopped_arrival_is_completed_once(spark, data_root, monkeypatch):
    first, second = _arrivals(spark, data_root, [[(20, "b", "k1")], [(10, "a", "k1"), (11, "a", "k2")]])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store_arrival(first, 0, root)
    write = StoredTables.append
    for stopped in ["uploads", "history"]:
        def stop(self, df, name, *args, stopped=stopped, **kwargs):
            if name == stopped:
                raise InterruptedError(name)
            write(self, df, name, *args, **kwargs)

        monkeypatch.setattr(StoredTables, "append", stop)
        with pytest.raises(InterruptedError):
            store_arrival(second, 1, root)
        assert _rows(stored_history(spark, root), ["seq"]) == [(20,)]
    monkeypatch.undo()
    for _ in range(2):
        store_arrival(second, 1, root)
        assert _rows(stored_history(spark, root), ["seq"]) == [(10,), (11,)]
