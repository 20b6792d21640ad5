"""Withdrawn uploads, finished semesters and erased students, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gradeworks.operators.history import most_rejected_uploads
from gradeworks.plans.warehouse import BRONZE_PARTITIONS, GOLD_TABLES, Warehouse, load_history, run_pipeline
from tests.test_cross_service import  T, note, score
from tests.test_history_and_pipeline import ROW_DDL, mark
from tests.test_incremental import folder, rows_of

CLOCK = dt.datetime(2026, 1, 1)
TABLES = ["bronze", "silver", "silver_dedup_stats", *GOLD_TABLES]


def loaded(spark, marks):
    wh = Warehouse(spark, folder() + "/wh")
    assert run_pipeline(wh, marks, "a", clock=CLOCK).first().pipeline_status == "SUCCESS"
    return wh


def uploads(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "batch_id string")


# u3 repeats u1's content for student 7 and counts once u1 is gone; u4 repeats it again.
UPLOADED = [mark(1, "u1", 6.0), mark(2, "u1", 6.0, student=8), mark(3, "u2", 7.0, hours=1), mark(4, "u3", 6.0, hours=2),
            mark(5, "u4", 6.0, hours=3), mark(6, "u4", 9.0, student=9, hours=3), mark(7, "u5", 5.0, semester="2024-2"),
            mark(8, "u5", 11.0, student=9, semester="2024-2")]


@pytest.fixture(scope="module")
def without_u1_and_u3(spark):
    wh = loaded(spark, spark.createDataFrame(UPLOADED, ROW_DDL).filter("batch_id not in ('u1', 'u3')"))
    return {table: rows_of(wh.read(table)) for table in TABLES}


def test_most_rejected_upload_per_semester(spark):
    bad = 11.0
    rows = [mark(1, "b", bad), mark(1, "b", bad), mark(2, "a", bad), mark(3, "c", 5.0), mark(4, "d", 5.0, semester="2024-2"),
            mark(5, "e", bad, semester="2025-1"), mark(6, "f", bad, semester="2025-1"), mark(7, "f", bad, semester="2025-1")]
    assert rows_of(most_rejected_uploads(spark.createDataFrame(rows, ROW_DDL))) == [("2024-1", "a"), ("2025-1", "f")]


def test_rows_beside_deleted_ones_do_not_move(spark, monkeypatch):
    wh = loaded(spark, spark.createDataFrame(UPLOADED, ROW_DDL))
    gone = F.broadcast(spark.createDataFrame([(7,)], "student_id long"))
    monkeypatch.setattr(Warehouse, "placed", None)  # rows are moved there
    wh.delete("bronze", lambda rows, how: rows.join(gone, "student_id", how), BRONZE_PARTITIONS, gathered=True)
    assert {(r.student_id, r.seq) for r in wh.read("bronze").collect()} == {(8, 2), (9, 6)}
