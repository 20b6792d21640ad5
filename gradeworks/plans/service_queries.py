"""Score, roster and report jobs over a folder of tables, each taking ``(spark, base)``.

``base`` holds ``score_records``, ``score_requests``, ``students`` and
``student_requests`` (and ``mark_lines`` for the roster seed).  Jobs that
change a table write the next version below the session's shared folder
and return what the job reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.operators import records as rec
from gradeworks.operators import reports
from gradeworks.operators.grading import SERVICE_COLUMNS, service_scores
from gradeworks.operators.notifications import OUTBOX_COLUMNS, render_score_posted
from gradeworks.operators.validation import validate_score_entries
from gradeworks.plans.warehouse import Warehouse
from gradeworks.session import work_dir
from gradeworks.sources import csv_lines, json_pages
from gradeworks.sources.tables import read_table


def score_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_records")


def score_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_requests")


def students(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "students")


def student_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "student_requests")


def live(spark: SparkSession, base: str) -> DataFrame:
    return reports.live_scores(score_records(spark, base))


# ------------------------------------------------------------------ reports

def service_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return service_scores(score_records(spark, base)).select("id", "student_id", *SERVICE_COLUMNS)


def class_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.class_summary(live(spark, base))


def class_overview_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.class_overview(live(spark, base))


def score_bands_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.score_bands(live(spark, base))


def gender_breakdown_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.gender_breakdown(live(spark, base))


def attendance_impact_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.attendance_impact(live(spark, base))


def at_risk_students_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.at_risk_students(live(spark, base))


def top_students_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_students(live(spark, base), 10)


def pass_fail_verdicts_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.pass_fail_verdicts(live(spark, base))


def student_reports_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.student_reports(live(spark, base))


def filter_scores_job(spark: SparkSession, base: str, pass_fail: str | None = None,
                      grade: str | None = None, gender: str | None = None) -> DataFrame:
    """Live scores matching the given criteria (none given: every live score)."""
    return reports.filter_scores(live(spark, base), pass_fail=pass_fail, grade=grade, gender=gender)


def search_students_job(spark: SparkSession, base: str, gender: str | None = None,
                        search: str | None = None) -> DataFrame:
    """Live roster rows matching the given texts (none given: every live row)."""
    return reports.search_students(students(spark, base), gender=gender, search=search)


def paginate_scores_job(spark: SparkSession, base: str, page: int = 1,
                        page_size: int = 20) -> DataFrame:
    return reports.paginate(live(spark, base), page=page, page_size=page_size)


def lookup_live_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return rec.lookup_live_scores(score_records(spark, base), score_requests(spark, base))


def lookup_live_students_job(spark: SparkSession, base: str) -> DataFrame:
    """Live roster entries of all students that a batch of roster requests names."""
    return rec.lookup_live_students(read_table(spark, base, "students"), read_table(spark, base, "student_requests"))


def read_scores_json_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the live rows as JSON pages of 100, then parse the pages back."""
    path = work_dir(spark, "score_pages")
    json_pages.write_score_pages(live(spark, base), path, page_size=100)
    return json_pages.read_scores_json(spark, path)


# ------------------------------------------------------------------ changes

def validate_score_entries_job(spark: SparkSession, base: str) -> DataFrame:
    creates = score_requests(spark, base).filter(F.col("op") == "create")
    return validate_score_entries(creates).select(
        "seq", "errors", "is_valid", "quiz1_marks", "quiz2_marks", "quiz3_marks",
        "midterm_marks", "final_marks", "lectures_attended", "labs_attended")


def _persist(spark: SparkSession, name: str, tables: dict[str, DataFrame], result=None) -> Warehouse:
    """Write the tables to a fresh folder, then release what the result held in memory."""
    wh = Warehouse(spark, work_dir(spark, name))
    for table, df in tables.items():
        wh.replace(df, table)
    if result is not None:
        result.release()
    return wh


def insert_scores_job(spark: SparkSession, base: str) -> DataFrame:
    result = rec.insert_scores(score_records(spark, base), score_requests(spark, base))
    wh = _persist(spark, "insert_scores", {"score_records": result.table,
                                           "outcomes": result.outcomes}, result)
    return wh.read("outcomes").filter(F.col("op") == "create").select("seq", "student_id", "outcome")


def patch_scores_job(spark: SparkSession, base: str) -> DataFrame:
    result = rec.patch_scores(score_records(spark, base), score_requests(spark, base))
    wh = _persist(spark, "patch_scores", {"score_records": result.table,
                                          "rejected": result.outcomes.filter(
                                              F.col("outcome").startswith("rejected"))}, result)
    return wh.read("score_records").filter(rec.is_live(F.col("is_deleted")))


def score_changes_apply_job(spark: SparkSession, base: str) -> DataFrame:
    result = rec.apply_score_changes(score_records(spark, base), score_requests(spark, base))
    wh = _persist(spark, "score_changes_apply", {"score_records": result.table,
                                                 "outcomes": result.outcomes}, result)
    return wh.read("score_records")


def score_submission_job(spark: SparkSession, base: str) -> DataFrame:
    """Insert valid new scores and render one score-posted message per created score."""
    result = rec.insert_scores(score_records(spark, base), score_requests(spark, base))
    wh = _persist(spark, "score_submission", {"score_records": result.table,
                                              "quarantine": result.outcomes.filter(
                                                  F.col("outcome") == "failed"),
                                              "created": result.created})
    result.release()
    created = service_scores(wh.read("created")).select(
        "seq", "requested_at", F.col("student_id").cast("string").alias("student_id"),
        F.lit(None).cast("string").alias("student_email"), "total_score", "grade", "pass_fail")
    outbox = render_score_posted(created, source="score_requests", source_id="seq",
                                 sent_at="requested_at").select(*OUTBOX_COLUMNS)
    wh.append(outbox, "outbox")
    return wh.read("outbox")


def register_students_job(spark: SparkSession, base: str) -> DataFrame:
    result = rec.register_students(students(spark, base), student_requests(spark, base))
    wh = _persist(spark, "register_students", {"students": result.table,
                                               "outcomes": result.outcomes})
    return wh.read("outcomes").filter(F.col("op") == "create").select("seq", "student_id", "outcome")


def patch_students_job(spark: SparkSession, base: str) -> DataFrame:
    result = rec.patch_students(students(spark, base), student_requests(spark, base))
    wh = _persist(spark, "patch_students", {"students": result.table,
                                            "rejected": result.outcomes.filter(
                                                F.col("outcome").startswith("rejected"))})
    return wh.read("students")


def roster_changes_apply_job(spark: SparkSession, base: str) -> DataFrame:
    result = rec.apply_roster_changes(students(spark, base), student_requests(spark, base))
    wh = _persist(spark, "roster_changes_apply", {"students": result.table,
                                                  "outcomes": result.outcomes})
    return wh.read("students")


def soft_delete_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Score deletes and student deletes, each against its own table only."""
    scores = rec.delete_scores(score_records(spark, base), score_requests(spark, base))
    roster = rec.delete_students(students(spark, base), student_requests(spark, base))
    outcomes = scores.outcomes.select(F.lit("score_records").alias("table_name"), "seq", "student_id",
                                      "outcome").unionByName(
        roster.outcomes.select(F.lit("students").alias("table_name"), "seq", "student_id", "outcome"))
    wh = _persist(spark, "soft_delete_records", {"score_records": scores.table,
                                                 "students": roster.table, "outcomes": outcomes},
                  scores)
    return wh.read("outcomes")


def load_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    scores = rec.insert_scores(score_records(spark, base), score_requests(spark, base))
    roster = rec.register_students(students(spark, base), student_requests(spark, base))
    wh = _persist(spark, "load_outcomes",
                  {"outcomes": rec.load_outcomes(scores.outcomes, roster.outcomes)}, scores)
    return wh.read("outcomes")


def derive_roster_job(spark: SparkSession, base: str) -> DataFrame:
    return rec.derive_roster(read_table(spark, base, "mark_rows"))


def roster_seed_job(spark: SparkSession, base: str, domain: str = "uni.example.edu") -> DataFrame:
    """Seed roster and scores from the CSV exports; count outcomes per target."""
    lines = read_table(spark, base, "mark_lines")
    raw = csv_lines.bind_by_header(lines)
    seeded = csv_lines.coerce_marks(lines)
    result = rec.seed_from_exports(students(spark, base), score_records(spark, base),
                                   raw, seeded, domain)
    wh = _persist(spark, "roster_seed", {"students": result.students,
                                         "score_records": result.scores})
    outbox = render_score_posted(
        result.created_scores.select(
            "seq", "requested_at", F.col("student_id").cast("string").alias("student_id"),
            F.lit(None).cast("string").alias("student_email"), "total_score", "grade", "pass_fail"),
        source="mark_lines", source_id="seq", sent_at="requested_at").select(*OUTBOX_COLUMNS)
    wh.append(outbox, "outbox")
    return result.counts
