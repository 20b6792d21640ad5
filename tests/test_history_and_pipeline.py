"""Version history semantics, the staged pipeline and its run log."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gradeworks.operators import history as hist
from gradeworks.plans.warehouse import GOLD_TABLES, Warehouse, run_pipeline

ROW_DDL = ("seq bigint, batch_id string, source_file string, semester string, loaded_at timestamp, "
           "student_id bigint, name string, age int, gender string, quiz1_marks double, "
           "quiz2_marks double, quiz3_marks double, midterm_marks double, final_marks double, "
           "previous_gpa double, lectures_attended int, labs_attended int")
T = dt.datetime(2024, 3, 1)


def mark(seq, batch, quiz1, student=7, semester="2024-1", hours=0):
    # Made-up uploads for the test; only quiz1 varies between versions.
    return (seq, batch, f"/landing/{batch}.csv", semester, T + dt.timedelta(hours=hours), student,
            "Ann Lee", 20, "F", quiz1, 5.0, 5.0, 20.0, 40.0, 3.0, 8, 4)


def test_replay_adds_nothing_and_aba_keeps_first_a(spark):
    a, b = 6.0, 7.0
    rows = [mark(1, "u1", a, hours=0), mark(2, "u1", a, hours=0),    # a repeat in one upload
            mark(3, "u2", b, hours=1),
            mark(4, "u3", a, hours=2),                               # A again: already seen
            mark(5, "u4", b, student=8, hours=3)]
    staged = spark.createDataFrame(rows, ROW_DDL)
    first = hist.new_versions(staged).select(*hist.HISTORY_COLUMNS).collect()
    assert sorted(r.seq for r in first) == [1, 2, 3, 5]
    again = hist.new_versions(staged, spark.createDataFrame(first)).collect()
    assert again == []
    latest = hist.latest_per_key(spark.createDataFrame(first)).collect()
    assert {(r.student_id, r.seq) for r in latest} == {(7, 3), (8, 5)}  # silver stays at B


def test_upload_order_is_by_smallest_seq(spark):
    # The same content in two uploads: the upload whose first row came first keeps it.
    rows = [mark(10, "late", 6.0, hours=5), mark(3, "early", 9.0, hours=0),
            mark(11, "early", 6.0, hours=0)]
    kept = hist.new_versions(spark.createDataFrame(rows, ROW_DDL)).collect()
    assert sorted((r.batch_id, r.seq) for r in kept) == [("early", 3), ("early", 11)]


def moves(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_current_rows_move_once(spark):
    staged = spark.createDataFrame([mark(1, "u1", 6.0), mark(2, "u2", 7.0, hours=1), mark(3, "u3", 6.0, hours=2)], ROW_DDL)
    latest = hist.latest_per_key(hist.new_versions(staged))
    assert moves(latest) == 1
    assert [r.seq for r in latest.collect()] == [2]


def test_current_rows_move_once_when_spark_broadcasts_nothing_by_itself(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staged = spark.createDataFrame([mark(1, "u1", 6.0), mark(2, "u2", 7.0, hours=1), mark(3, "u3", 6.0, hours=2)], ROW_DDL)
        latest = hist.latest_per_key(hist.new_versions(staged))
        assert moves(latest) == 1
        assert [r.seq for r in latest.collect()] == [2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_replayed_rows_stay_where_they_are(spark):
    staged = hist.fingerprint_rows(spark.createDataFrame([mark(1, "u1", 6.0), mark(1, "u1", 6.0), mark(2, "u2", 7.0)], ROW_DDL))
    history = hist.new_versions(staged.filter("seq = 2"))
    missing = hist.missing_rows(staged, history)
    assert moves(missing) == 0
    assert [r.seq for r in missing.collect()] == [1, 1]


def test_stored_hashes_are_derived_after_rows_have_moved(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    new = hist.new_versions(spark.createDataFrame([mark(1, "u1", 6.0)], ROW_DDL)).select(*hist.HISTORY_COLUMNS)
    placed = wh.placed(new, "bronze", ["semester"])
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan.split("RebalancePartitions")[0]
    assert placed.collect() == new.collect()


def test_rows_to_store_move_once_to_their_semester(spark):
    rows = [mark(i, f"u{i % 3}", float(i % 4), student=i % 5, semester=f"202{i % 4}-1") for i in range(40)]
    staged = spark.createDataFrame(rows, ROW_DDL)
    new = hist.new_versions(staged, rows=40).select(*hist.HISTORY_COLUMNS)
    assert moves(new) == 1
    places = new.select("semester", F.spark_partition_id()).distinct().collect()
    assert len(places) == len({r.semester for r in places}) == 4
    assert sorted(new.collect()) == sorted(hist.new_versions(staged).select(*hist.HISTORY_COLUMNS).collect())


def test_load_time_decides_latest_not_seq(spark):
    rows = [mark(1, "u1", 6.0, hours=10), mark(2, "u2", 7.0, hours=1)]
    history = hist.new_versions(spark.createDataFrame(rows, ROW_DDL))
    assert [r.seq for r in hist.latest_per_key(history).collect()] == [1]


def test_fingerprint_text_forms(spark):
    rows = [mark(1, "u1", 8.0)]
    fp = hist.fingerprint_rows(spark.createDataFrame(rows, ROW_DDL)).first()
    import hashlib
    text = "|".join(["7", "Ann Lee", "20", "F", "8.0", "5.0", "5.0", "20.0", "40.0", "3.0", "8", "4",
                     "2024-1"])
    assert fp.record_hash == hashlib.md5(text.encode()).hexdigest()
    assert fp.business_key == hashlib.md5(b"7|2024-1").hexdigest()


@pytest.fixture()
def uploads(spark):
    rows = [mark(1, "u1", 6.0, hours=0), mark(2, "u1", 9.5, student=8, hours=0),
            mark(3, "u2", 7.0, hours=30), mark(4, "u2", 11.0, student=9, hours=30),
            mark(5, "u3", 2.0, student=8, semester="2024-2", hours=60)]
    return spark.createDataFrame(rows, ROW_DDL)


def test_full_run_then_rerun_leaves_tables_as_one_run(spark, uploads):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    clock = dt.datetime(2026, 1, 1)
    log = run_pipeline(wh, uploads, "r1", "full", clock=clock).first()
    assert log.pipeline_status == "SUCCESS"
    assert [s.stage for s in log.stages] == ["marks_ingest", "bronze_history_load",
                                             "silver_refresh", "gold_refresh"]
    snapshot = {t: sorted(map(tuple, wh.read(t).collect()))
                for t in ["bronze", "silver"] + GOLD_TABLES}
    run_pipeline(wh, uploads, "r2", "full", clock=clock)
    for table, rows in snapshot.items():
        assert sorted(map(tuple, wh.read(table).collect())) == rows, table
    assert wh.read("quarantine").count() == 1  # quiz1 of 11.0
    silver = {(r.student_id, r.semester): r for r in wh.read("silver").collect()}
    assert silver[(7, "2024-1")].seq == 3 and len(silver) == 3
    assert wh.read("run_log").count() == 2


def test_modes_and_failures_are_logged(spark, uploads):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    failed = run_pipeline(wh, uploads, "r0", "gold_only").first()
    assert failed.pipeline_status == "FAILED"
    assert [(s.stage, s.status) for s in failed.stages] == [("gold_refresh", "FAILED")]
    assert failed.stages[0].error
    unknown = run_pipeline(wh, uploads, "r1", "everything").first()
    assert unknown.pipeline_status == "FAILED" and unknown.stages == []
    bronze = run_pipeline(wh, uploads, "r2", "bronze_only").first()
    assert [s.stage for s in bronze.stages] == ["marks_ingest", "bronze_history_load"]
    assert not wh.exists("silver")
    run_pipeline(wh, uploads, "r3", "silver_only")
    run_pipeline(wh, uploads, "r4", "gold_only")
    assert all(wh.exists(t) for t in GOLD_TABLES)
    assert wh.read("run_log").filter(F.col("pipeline_status") == "SUCCESS").count() == 3


def test_regraded_row_leaves_no_stale_copy(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    run_pipeline(wh, spark.createDataFrame([mark(1, "u1", 0.0)], ROW_DDL), "a", "full")
    first = wh.read("silver").select("letter_grade").first().letter_grade
    run_pipeline(wh, spark.createDataFrame([mark(2, "u2", 10.0, hours=5)], ROW_DDL), "b", "full")
    rows = wh.read("silver").collect()
    assert len(rows) == 1 and rows[0].seq == 2 and rows[0].letter_grade != first


def test_stamp_ingestion_adds_lineage(spark):
    row = hist.stamp_ingestion(spark.createDataFrame([mark(1, "u1", 6.0)], ROW_DDL),
                               dt.datetime(2026, 2, 3)).first()
    assert (row._semester, row._source_file, row._pipeline_stage) == ("2024-1", "/landing/u1.csv", "staging")
    assert row._ingestion_ts == dt.datetime(2026, 2, 3)


def test_ingest_writes_summary_beside_staging(spark, uploads):
    from gradeworks.plans.warehouse import ingest
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    ingest(wh, uploads, uploads=["u1", "u2"])
    row = wh.read("validation_summary").first()
    assert (row.total, row.valid, row.invalid, row.pass_rate) == (4, 3, 1, 75.0)
    assert sorted(r.seq for r in wh.read("staging").collect()) == [1, 2, 3]
    assert [r.errors for r in wh.read("quarantine").collect()] == [["invalid quiz1_marks"]]
