"""Missed messages, the audit of roster against scores, student overviews, and outbox appends, on made-up rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gradeworks.operators.cross_service import roster_score_audit, student_overview
from gradeworks.operators.reports import live_scores
from gradeworks.plans.cross_service_queries import send_missed_notices
from gradeworks.plans.notification_queries import append_to_outbox, notification_outbox_build_job
from gradeworks.plans.service_queries import roster_seed_job
from gradeworks.plans.warehouse import Warehouse
from gradeworks.sources.tables import SCORE_RECORD_COLUMNS, STUDENT_COLUMNS

T = dt.datetime(2025, 5, 1, 12, 0)
STUDENT_DDL = ("id long, student_id long, name string, age int, gender string, email string, previous_gpa double, "
               "role string, status string, created_at timestamp, updated_at timestamp, is_deleted boolean")
SCORE_DDL = ("id long, student_id long, name string, age int, gender string, quiz1_marks double, quiz2_marks double, "
             "quiz3_marks double, midterm_marks double, final_marks double, previous_gpa double, "
             "lectures_attended int, labs_attended int, created_at timestamp, updated_at timestamp, is_deleted boolean")
NOTE_DDL = ("id long, recipient_id string, recipient_email string, channel string, event_type string, title string, "
            "body string, status string, error_msg string, sent_at timestamp, created_at timestamp, is_read boolean, "
            "source string, source_id long, position int")


def student(i, sid, name="Ann", age=20, role="student", deleted=False):
    return (i, sid, name, age, "F", None, 3.0, role, "active", T, None, deleted)


def score(i, sid, mark, name="Ann", age=20, deleted=False):
    return (i, sid, name, age, None, mark / 5, mark / 5, mark / 5, mark * 0.6, float(mark), 3.0, 12, 6, T, None, deleted)


def note(i, to, kind, read=False):
    return (i, to, None, "in_app", kind, "t", "b", "failed", None, T, T, read, None, None, None)


@pytest.fixture()
def outbox(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    wh.replace(spark.createDataFrame([note(1, "7", "score_posted"), note(2, " 8", "score_posted"),
                                      note(3, "7", "other", None)], NOTE_DDL), "notifications")
    return wh


def test_missed_notices_are_sent_once(spark, outbox):
    live = live_scores(spark.createDataFrame([score(1, 7, 5), score(2, 8, 50), score(3, 9, 50, deleted=True)], SCORE_DDL))
    sent = {(r.source_id, r.event_type, r.recipient_id, r.channel) for r in send_missed_notices(outbox, live).collect()}
    assert sent == {(1, "at_risk_alert", "7", "in_app"), (2, "score_posted", "8", "in_app")}
    assert send_missed_notices(outbox, live).count() == 0
    after = outbox.read("notifications")
    assert after.count() == after.select("id").distinct().count() == 5


def test_partly_written_appends_are_completed(spark, outbox):
    row = note(0, "5", "score_posted")
    # Event 1 came twice; an earlier run stored one copy only.
    rendered = spark.createDataFrame([(*row[:12], "score_events", e, 0) for e in (1, 1, 2)], NOTE_DDL)
    assert append_to_outbox(outbox, rendered.where("source_id = 1").limit(1), "notifications") == 1
    assert append_to_outbox(outbox, rendered, "notifications") == 2
    assert append_to_outbox(outbox, rendered, "notifications") == 0


def test_roster_and_score_table_are_compared(spark):
    students = spark.createDataFrame([
        student(1, 1, " ann "), student(2, 2, "Bob", 21), student(3, 3, deleted=True), student(4, 4),
        student(5, 5, role="lecturer"), student(6, 6, role=None), student(7, 7, deleted=None)], STUDENT_DDL)
    scores = spark.createDataFrame([
        score(1, 1, 50), score(2, 2, 50, age=None), score(3, 3, 50), score(4, 4, 50, deleted=True), score(9, 2, 50, deleted=True),
        score(8, 8, 50)], SCORE_DDL)
    got = {r.student_id: tuple(r)[1:] for r in roster_score_audit(students, scores).collect()}
    assert got == {
        1: ("live", "live", None, []), 2: ("live", "live", None, ["name"]),
        3: ("deleted", "live", "orphan score", []), 4: ("live", "deleted", "no score", []),
        5: ("live", "missing", None, []), 6: ("live", "missing", "no score", []),
        7: ("deleted", "missing", None, []), 8: ("missing", "live", "orphan score", [])}


def test_overview_keeps_students_without_facts(spark, outbox):
    students = spark.createDataFrame([student(1, 7), student(2, 8), student(3, 9, deleted=True)], STUDENT_DDL)
    graded = spark.createDataFrame([(7, "2024-1", 5.0, "C"), (7, "2024-2", 8.0, "B")],
                                   "student_id long, semester string, grade_10 double, letter_grade string")
    live = live_scores(spark.createDataFrame([score(1, 7, 50)], SCORE_DDL))
    got = {r.id: r for r in student_overview(students, live, graded, outbox.read("notifications")).collect()}
    assert set(got) == {1, 2}
    assert tuple(got[1])[4:] == (100.0, got[1].grade, "PASS", 2, "2024-2", 8.0, "B", 1)
    assert tuple(got[2])[4:] == (None, None, None, 0, None, None, None, 0)


def test_messages_about_seeded_scores_name_the_written_rows(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr("gradeworks.plans.service_queries.work_dir", lambda spark, name: written.append(
        tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh") or written[-1])
    roster_seed_job(spark, sf0001).collect()
    scores, posted = (spark.read.parquet(f"{written[0]}/{t}") for t in ("score_records", "outbox"))
    named = posted.join(scores, (F.col("source_id") == F.col("id"))
                        & (F.col("recipient_id") == F.col("student_id").cast("string")))
    assert 0 < posted.count() == named.count()


def test_outbox_build_keeps_rejected_list_elements(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr("gradeworks.plans.notification_queries.work_dir", lambda spark, name: written.append(
        tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh") or written[-1])
    notification_outbox_build_job(spark, sf0001)
    events = spark.read.parquet(f"{sf0001}/risk_events.parquet")
    missing = events.select(F.explode("students").alias("s")).where("s.student_id is null").count()
    assert spark.read.parquet(f"{written[0]}/rejected").where("source = 'risk_events'").count() == missing
