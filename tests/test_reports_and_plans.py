"""Class reports and the export seed against plain Python; plans stay in the JVM."""

from __future__ import annotations

import csv
import re
from collections import Counter

import pytest

from gradeworks.operators import reports
from gradeworks.plans import notification_queries as N
from gradeworks.plans import service_queries as S
from gradeworks.plans import warehouse_queries as W
from tests.sequential import service_columns


def _live_rows(spark, base):
    rows = [r.asDict() for r in spark.read.parquet(f"{base}/score_records.parquet").collect()]
    live = [r for r in rows if r["is_deleted"] is False]
    for r in live:
        r.update(service_columns(r))
    return live


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_class_summary_and_overview(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    live = _live_rows(spark, base)
    n = len(live)
    passes = sum(1 for r in live if r["is_pass"])
    nonzero = [r["total_score"] for r in live if r["total_score"] != 0]
    got = S.class_summary_job(spark, base).first()
    assert (got.total_students, got.pass_count, got.fail_count) == (n, passes, n - passes)
    assert got.pass_rate_pct == round(passes / n * 100, 2)
    assert got.avg_total_score == pytest.approx(round(sum(nonzero) / len(nonzero), 2), abs=0.011)
    assert dict(got.grade_breakdown) == dict(Counter(r["grade"] for r in live))
    over = S.class_overview_job(spark, base).first()
    assert over.max_total_score == max(r["total_score"] for r in live)
    assert dict(over.performance_distribution) == dict(Counter(r["performance_tier"] for r in live))


def test_reports_on_empty_input(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/score_records.parquet").limit(0)
    live = reports.live_scores(records)
    summary = reports.class_summary(live).first()
    assert (summary.total_students, summary.pass_rate_pct, summary.avg_total_score) == (0, None, 0.0)
    assert dict(summary.grade_breakdown) == {}
    bands = reports.score_bands(live).collect()
    assert len(bands) == 8 and all(b["count"] == 0 and b.pct == 0.0 for b in bands)


def test_verdicts_and_reports(spark, sf001):
    rows = {r.id: r for r in S.pass_fail_verdicts_job(spark, sf001).collect()}
    nested = {r.id: r for r in S.student_reports_job(spark, sf001).collect()}
    live = {r["id"]: r for r in _live_rows(spark, sf001)}
    assert set(rows) == set(live) == set(nested)
    for i, r in live.items():
        word = "PASSED" if r["is_pass"] else "FAILED"
        icon = "✅" if r["is_pass"] else "❌"
        assert rows[i].message == f"{icon} {word} with {r['total_score']!r}/100"
        assert nested[i].message == f"{icon} {word} — {r['total_score']!r}/100"
        assert nested[i].score_breakdown.quiz_weighted == r["quiz_score"]
        assert nested[i].attendance.attendance_rate == r["attendance_rate"]


def test_search_matches_reference_sql_with_parameters(spark, sf001):
    from gradeworks.plans import reference_sql
    from tests.compare import duck, rows_of_duck, rows_of_spark
    df = S.search_students_job(spark, sf001, gender="male", search="an")
    assert rows_of_spark(df, df.columns) == rows_of_duck(duck(sf001), reference_sql.SEARCH_STUDENTS_MALE_AN,
                                                         df.columns)


def test_second_page(spark, sf001):
    page = [r.id for r in S.paginate_scores_job(spark, sf001, page=2, page_size=20).collect()]
    live = sorted(r["id"] for r in _live_rows(spark, sf001))
    assert sorted(page) == live[20:40]


def test_filters_and_search(spark, sf001):
    live = _live_rows(spark, sf001)
    got = {r.id for r in S.filter_scores_job(spark, sf001, pass_fail="pass", gender="female").collect()}
    want = {r["id"] for r in live if r["pass_fail"] == "PASS" and r["gender"] is not None
            and r["gender"].lower() == "female"}
    assert got == want
    students = [r.asDict() for r in spark.read.parquet(f"{sf001}/students.parquet").collect()]
    found = {r.id for r in S.search_students_job(spark, sf001, gender="male", search="an").collect()}
    assert found == {r["id"] for r in students if r["is_deleted"] is False and r["gender"] is not None
                     and "male" in r["gender"].lower() and r["name"] is not None
                     and "an" in r["name"].lower()}


_INT = re.compile(r"\s*[+-]?[0-9]+\s*")
_DEC = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def _seed_counts(spark, base):
    """Seed outcomes by applying each export line in (file, line) order."""
    lines = sorted((r.file_name, r.line_no, r.line) for r in
                   spark.read.parquet(f"{base}/mark_lines.parquet").collect())
    students = [r.asDict() for r in spark.read.parquet(f"{base}/students.parquet").collect()]
    known = {r["student_id"] for r in students}
    held = {r["email"] for r in students if r["email"] is not None}
    live = {r["student_id"] for r in spark.read.parquet(f"{base}/score_records.parquet").collect()
            if r["is_deleted"] is False}
    headers, counts = {}, Counter()
    for name, line_no, line in lines:
        text = line.removesuffix("\r")
        if line_no == 1:
            headers[name] = text.removeprefix("﻿").split(",")
            continue
        if text == "":
            continue
        cells = dict(zip(headers[name], next(csv.reader([text]))))
        sid_text = cells.get("student_id") or ""
        sid = int(sid_text) if _INT.fullmatch(sid_text) else None
        person = (cells.get("name") or "").strip()
        if sid is None or person == "":
            counts[("students", "failed")] += 1
        elif sid in known or f"s{sid}@uni.example.edu" in held:
            counts[("students", "duplicate")] += 1
        else:
            known.add(sid)
            counts[("students", "created")] += 1
        marks = {c: float(cells[c]) if _DEC.fullmatch(cells.get(c) or "") else 0.0
                 for c in ["quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks", "final_marks"]}
        ok = sid is not None and all(0 <= marks[c] <= hi for c, hi in
                                     [("quiz1_marks", 10), ("quiz2_marks", 10), ("quiz3_marks", 10),
                                      ("midterm_marks", 30), ("final_marks", 50)])
        if not ok:
            counts[("scores", "failed")] += 1
        elif sid in live:
            counts[("scores", "duplicate")] += 1
        else:
            live.add(sid)
            counts[("scores", "created")] += 1
    return counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roster_seed_counts(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = {(r.target, r.outcome): r.rows for r in S.roster_seed_job(spark, base).collect()}
    want = _seed_counts(spark, base)
    assert got == {k: want.get(k, 0) for k in got} and len(got) == 6


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.mark.parametrize("job", [
    W.cohort_report_from_raw_job, W.student_summary_job, W.attendance_analytics_job,
    W.regrade_audit_job, S.class_overview_job, S.gender_breakdown_job, N.notification_inbox_job,
    N.read_receipts_apply_job, W.coerce_marks_job,
])
def test_plans_have_no_python_evaluation(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
