"""Results of whole jobs on small hand-written tables."""

from __future__ import annotations

import tempfile

import pytest

from gradeworks.plans import notification_queries, service_queries, warehouse_queries
from tests.test_cross_service import SCORE_DDL, STUDENT_DDL, T, score, student

REQUEST_DDL = ("seq long, requested_at timestamp, op string, student_id long, name string, age int, gender string, "
               "quiz1_marks double, quiz2_marks double, quiz3_marks double, midterm_marks double, final_marks double, "
               "previous_gpa double, lectures_attended int, labs_attended int")
ROSTER_DDL = ("seq long, requested_at timestamp, op string, student_id long, name string, age int, gender string, "
              "email string, previous_gpa double, status string")


def enter(seq, sid, final=40.0, op="create"):
    return (seq, T, op, sid, "Ann", 20, "F", 8.0, 8.0, 8.0, 24.0, final, 3.0, 12, 6)


def register(seq, sid, name="Ann", email=None):
    return (seq, T, "create", sid, name, 20, "F", email, 3.0, None)


@pytest.fixture()
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    content = {
        "score_records": ([score(1, 1, 50), score(2, 2, 50, deleted=True), score(3, 3, 5)], SCORE_DDL),
        # Made-up requests: new, live, deleted before, repeated, out of range, no id, and a patch.
        "score_requests": ([enter(1, 7), enter(2, 1), enter(3, 2), enter(4, 7), enter(5, 8, 51.0), enter(6, None),
                            enter(7, 3, op="patch")], REQUEST_DDL),
        "students": ([(*student(1, 1)[:5], "one@example.org", *student(1, 1)[6:]), student(2, 2, deleted=True)], STUDENT_DDL),
        "student_requests": ([register(1, 5), register(2, 5), register(3, 2), register(4, 6, " "),
                              register(5, 7, email="one@example.org")], ROSTER_DDL)}
    for name, (rows, ddl) in content.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_load_outcomes_are_counted(spark, tables):
    got = {(r.target, r.outcome): r.rows for r in service_queries.load_outcomes_job(spark, tables).collect()}
    assert got == {("scores", "created"): 2, ("scores", "duplicate"): 2, ("scores", "failed"): 2,
                   ("students", "created"): 1, ("students", "duplicate"): 3, ("students", "failed"): 1}


def test_each_created_score_is_announced_once(spark, tables):
    rows = service_queries.score_submission_job(spark, tables).collect()
    assert sorted((r.recipient_id, r.channel, r.event_type, r.sent_at) for r in rows) == [
        ("2", "in_app", "score_posted", T), ("7", "in_app", "score_posted", T)]
    assert all("PASS" in r.title and r.body.startswith(f"Student {r.recipient_id}: total_score=") for r in rows)


def test_students_at_risk_are_alerted(spark, tables):
    rows = notification_queries.risk_alerts_from_scores_job(spark, tables).collect()
    assert [(r.recipient_id, r.channel, r.event_type) for r in rows] == [("3", "in_app", "at_risk_alert")]
    assert rows[0].title.endswith("At-Risk Alert — Student 3")


def test_exported_files_are_staged_by_position(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ",".join(warehouse_queries.MARK_SOURCE_COLUMNS)
    lines = [header, '7,"Lee, Ann",20,F,8,8,8,24,40,3.0,12,6', "", "8,Bo,20,M,8,8,8,24,51,3.0,12,6", "9,Cy,20,M,8,x,8,24,40,3.0,12,6"]
    spark.createDataFrame([("exports/2024-1/a.csv", i, line) for i, line in enumerate(lines, 1)],
                          "file_name string, line_no int, line string").coalesce(1).write.parquet(f"{folder}/mark_lines.parquet")
    rows = warehouse_queries.csv_marks_ingest_job(spark, folder).collect()
    assert [(r.line_no, r.semester, r.student_id, r.name, r.final_marks) for r in rows] == [(2, "2024-1", 7, "Lee, Ann", 40.0)]
