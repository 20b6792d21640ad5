"""Facts that need the tables of several services at once.

The roster, the score table, the warehouse and the outbox are kept apart and
drift.  These operators reduce each table to one row per student first, so a
student with a large share of one table adds one row to the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.operators.notifications import OUTBOX_COLUMNS, render_alerts_from_risk_list, render_score_posted
from gradeworks.operators.records import DEFAULT_ROLE, is_live
from gradeworks.operators.reports import at_risk_students

COPIED_FIELDS = ["name", "age", "gender", "previous_gpa"]


def missed_notices(live: DataFrame, outbox: DataFrame, clock: Column) -> DataFrame:
    """Result messages and at-risk alerts that live scores owe and the outbox lacks.

    Any outbox row of the event type to the student counts as sent, whatever
    its channel or status.
    """
    posted = live.select("id", F.col("student_id").cast("string").alias("student_id"),
                         F.lit(None).cast("string").alias("student_email"), "total_score", "grade", "pass_fail",
                         clock.alias("sent_at"))
    owed = render_score_posted(posted, source="score_records", source_id="id", sent_at="sent_at").unionByName(
        render_alerts_from_risk_list(at_risk_students(live), clock))
    sent = outbox.select("recipient_id", "event_type").distinct()
    return owed.join(sent, ["recipient_id", "event_type"], "left_anti").select(*OUTBOX_COLUMNS)


def _state_per_student(table: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Whether each student has a live row, and the given fields of it."""
    live = is_live(F.col("is_deleted"))
    return table.groupBy("student_id").agg(
        F.when(F.count_if(live) > 0, F.lit("live")).otherwise(F.lit("deleted")).alias(f"{name}_state"),
        F.max_by(F.struct(*fields), F.when(live, F.col("id"))).alias(name))


def roster_score_audit(students: DataFrame, records: DataFrame) -> DataFrame:
    """Compare roster and score table per student: their states, a missing side, stale copied data.

    A student is live in a table that holds a live row of theirs, even beside
    deleted ones.  Copied fields are compared between live rows only; a
    missing value is no difference, nor are case and surrounding spaces.
    """
    roster = _state_per_student(students, [*COPIED_FIELDS, "role"], "roster")
    scores = _state_per_student(records, COPIED_FIELDS, "score")
    both = roster.join(scores, "student_id", "full").withColumns({
        c: F.coalesce(c, F.lit("missing")) for c in ("roster_state", "score_state")})

    def stale(field: str) -> Column:
        one, two = (F.col(f"{side}.{field}") for side in ("roster", "score"))
        if field in ("name", "gender"):
            one, two = F.lower(F.trim(one)), F.lower(F.trim(two))
        return F.when(one != two, F.lit(field))

    roster_live, score_live = F.col("roster_state") == "live", F.col("score_state") == "live"
    is_student = F.coalesce(F.col("roster.role"), F.lit(DEFAULT_ROLE)) == DEFAULT_ROLE
    return both.select(
        "student_id", "roster_state", "score_state",
        F.when(score_live & ~roster_live, F.lit("orphan score"))
        .when(roster_live & is_student & ~score_live, F.lit("no score")).alias("issue"),
        F.array_compact(F.array(*[stale(f) for f in COPIED_FIELDS])).alias("stale_fields"))


def student_overview(students: DataFrame, live: DataFrame, graded: DataFrame, outbox: DataFrame) -> DataFrame:
    """One row per live roster entry: its score, warehouse grades and unread messages.

    ``live`` holds live scores and ``graded`` the current graded table.
    Entries without any of these stay, with counts of 0.
    """
    score = live.groupBy("student_id").agg(
        F.max_by(F.struct("total_score", "grade", "pass_fail"), "id").alias("score"))
    grades = graded.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("semesters"),
        F.max_by(F.struct("semester", "grade_10", "letter_grade"), "semester").alias("latest"))
    unread = outbox.filter(F.col("is_read") == F.lit(False)).groupBy(F.col("recipient_id").alias("_recipient")) \
        .agg(F.count(F.lit(1)).alias("unread_total"))
    entries = students.filter(is_live(F.col("is_deleted"))).select("id", "student_id", "name", "email")
    return entries.join(score, "student_id", "left").join(grades, "student_id", "left") \
        .join(unread, F.col("student_id").cast("string") == F.col("_recipient"), "left").select(
            "id", "student_id", "name", "email", "score.total_score", "score.grade", "score.pass_fail",
            F.coalesce("semesters", F.lit(0)).cast("long").alias("semesters"),
            F.col("latest.semester").alias("latest_semester"), F.col("latest.grade_10").alias("latest_grade_10"),
            F.col("latest.letter_grade").alias("latest_letter"),
            F.coalesce("unread_total", F.lit(0)).cast("long").alias("unread_total"))
