"""Validation rules, both grading policies and both roundings on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gradeworks.functions.numeric import mean_half_up, pct_half_up, round_half_even, round_half_up
from gradeworks.functions.text import double_text
from gradeworks.operators.grading import clean_marks, service_scores, warehouse_scores
from gradeworks.operators.validation import validate_marks, validation_summary

MARK_DDL = ("seq bigint, semester string, student_id bigint, name string, age int, gender string, "
            "quiz1_marks double, quiz2_marks double, quiz3_marks double, midterm_marks double, "
            "final_marks double, previous_gpa double, lectures_attended int, labs_attended int")
NAN = float("nan")


def _marks(spark, rows):
    return spark.createDataFrame(rows, MARK_DDL)


def test_rounding_ties(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (0.125,), (8.495,), (-0.125,)], "x double")
    got = df.select(round_half_up(F.col("x"), 2).alias("w"), round_half_even(F.col("x"), 2).alias("s")).collect()
    assert [r.w for r in got] == [2.68, 1.01, 0.13, 8.5, -0.13]
    assert [r.s for r in got] == [2.67, 1.0, 0.12, 8.49, -0.12]


def test_exact_mean_and_percent_ties(spark):
    # 0.125 is a tie at two places; a float sum of these values is not exact.
    df = spark.createDataFrame([(0.1, 1), (0.15, 1), (0.125, 1), (0.125, 0)], "x double, k int")
    row = df.agg(mean_half_up(F.col("x"), 2, 3).alias("m"),
                 pct_half_up(F.sum("k"), F.count(F.lit(1)), 1).alias("p")).first()
    assert row.m == 0.13 and row.p == 75.0
    one_third = spark.createDataFrame([(1,), (0,), (0,)], "k int") \
        .agg(pct_half_up(F.sum("k"), F.count(F.lit(1)), 1).alias("p")).first()
    assert one_third.p == 33.3


def test_double_text(spark):
    df = spark.createDataFrame([(80.0,), (2.675,), (1e7,), (0.0001,), (-0.0,), (None,)], "x double")
    assert [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()] == \
        ["80.0", "2.675", "10000000.0", "0.0001", "-0.0", None]


def test_rules_in_order_with_edges(spark):
    ok = ("Ann", 20, "F", 10.0, 0.0, 5.0, 30.0, 50.0, 4.0, 0, 0)
    rows = [
        (1, "2024-1", 1, *ok),
        (2, "2024-1", None, "   ", None, None, 10.1, -0.1, NAN, 30.1, None, 4.01, -1, -2),
        (3, "2024-1", 3, "\t", None, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0),
        (4, "2024-1", 4, None, 99, "?", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1),
    ]
    out = {r.seq: r for r in validate_marks(_marks(spark, rows)).collect()}
    assert out[1].errors == [] and out[1].is_valid
    assert out[2].errors == ["missing student_id", "missing name", "invalid quiz1_marks",
                             "invalid quiz2_marks", "invalid quiz3_marks", "invalid midterm_marks",
                             "invalid final_marks", "invalid previous_gpa",
                             "invalid lectures_attended", "invalid labs_attended"]
    assert out[3].is_valid  # a name of tabs is not blank
    assert out[4].errors == ["missing name"]
    summary = validation_summary(validate_marks(_marks(spark, rows))).first()
    assert (summary.total, summary.valid, summary.invalid, summary.pass_rate) == (4, 2, 2, 50.0)


def test_empty_input_summary(spark):
    summary = validation_summary(validate_marks(_marks(spark, []))).first()
    assert (summary.total, summary.valid, summary.invalid, summary.pass_rate) == (0, 0, 0, 0.0)


# Worked rows: quizzes, midterm, final, prior GPA, lectures, labs ->
# warehouse total, grade_10, letter, GPA change, attendance ratio;
# service total, grade, attendance rate.
WORKED = [
    ((8, 5.7, 7.4, 30, 36.5, 2.57, 4, 1), (77.6, 7.76, "B", 0.53, 0.25), (80.57, "B", 0.278)),
    ((10, 7.9, 4.1, 25.4, 33, 2.4, 1, 5), (71.93, 7.19, "B", 0.48, 0.3), (73.07, "B", 0.333)),
    ((7.5, 1.2, 0.3, 14.4, 24.8, 2.99, 0, 0), (43.4, 4.34, "D", -1.25, 0.0), (45.2, "F", 0.0)),
    ((5.8, 10, 5.5, 9.4, 50, 1.83, 11, 3), (77.57, 7.76, "B", 1.27, 0.7), (73.6, "B", 0.778)),
    ((10, 10, 4.8, 29.7, 49.7, 3.78, 11, 4), (94.3, 9.43, "A", -0.01, 0.75), (95.93, "A", 0.833)),
    ((5.7, 7.4, 3.2, 2, 15.6, 2.79, 10, 1), (33.23, 3.32, "F", -1.46, 0.55), (28.47, "F", 0.611)),
]


@pytest.mark.parametrize("marks,warehouse,service", WORKED)
def test_worked_rows_under_both_policies(spark, marks, warehouse, service):
    q1, q2, q3, m, f, gpa, lec, lab = marks
    row = (1, "2024-1", 1, "ann", 20, "f", float(q1), float(q2), float(q3), float(m), float(f),
           float(gpa), lec, lab)
    df = clean_marks(_marks(spark, [row]))
    w = warehouse_scores(df).first()
    assert (w.total_score_100, w.grade_10, w.letter_grade, w.gpa_delta, w.attendance_ratio) == warehouse
    s = service_scores(df).first()
    assert (s.total_score, s.grade, s.attendance_rate) == service


def test_cleaning_keeps_tabs_and_clamps(spark):
    row = (1, "2024-1", 1, "  jOHN smith MD  ", None, "\tfemale", 11.0, -1.0, 5.0, 31.0, 51.0,
           4.5, -3, 2)
    c = clean_marks(_marks(spark, [row])).first()
    assert c.name == "John Smith Md" and c.gender == "\tfemale"
    assert (c.quiz1_marks, c.quiz2_marks, c.midterm_marks, c.final_marks, c.previous_gpa) == \
        (10.0, 0.0, 30.0, 50.0, 4.0)
    assert c.lectures_attended == 0


SCORE_DDL = ("id bigint, student_id bigint, quiz1_marks double, quiz2_marks double, "
             "quiz3_marks double, midterm_marks double, final_marks double, "
             "lectures_attended int, labs_attended int")


@pytest.mark.parametrize("total,grade", [(49.99, "F"), (50.0, "D"), (55.0, "C"), (70.0, "B"),
                                         (85.0, "A")])
def test_service_cuts(spark, total, grade):
    # A final mark alone carries the total.
    df = spark.createDataFrame([(1, 1, 0.0, 0.0, 0.0, 0.0, total, None, None)], SCORE_DDL)
    s = service_scores(df).first() if total <= 50 else None
    if s is None:
        df = spark.createDataFrame([(1, 1, 0.0, 0.0, 0.0, total - 50, 50.0, None, None)], SCORE_DDL)
        s = service_scores(df).first()
    assert s.total_score == total and s.grade == grade
    assert s.is_pass == (total >= 50) and s.attendance_rate == 0.0


def test_warehouse_preview_differs_from_silver(spark):
    from gradeworks.operators.grading import preview_letter
    # 84.96 previews as B (8.496) but grades as A (r2(8.496) = 8.5).
    row = (1, "2024-1", 1, "a", 20, "f", 10.0, 10.0, 4.96, 30.0, 40.0, 3.0, 1, 1)
    df = _marks(spark, [row])
    assert df.select(preview_letter(df).alias("p")).first().p == "B"
    assert warehouse_scores(clean_marks(df)).first().letter_grade == "A"


def test_clock_column_is_timestamp(spark):
    from gradeworks.plans.warehouse_queries import clock_column
    value = spark.range(1).select(clock_column(dt.datetime(2026, 1, 2, 3, 4, 5)).alias("c")).first().c
    assert value == dt.datetime(2026, 1, 2, 3, 4, 5)
