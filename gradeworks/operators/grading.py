"""The two grading policies.

The warehouse policy turns marks into a 100-point total and a ten-point
grade, rounding half away from zero at each step.  The service policy
weights the same marks differently, grades the total directly and rounds
half to even on the binary value.  Cuts, labels and weights are data, so
both policies are built by the same helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.numeric import ladder, round_half_even, round_half_up
from gradeworks.functions.text import title_words
from gradeworks.operators.validation import MARK_RANGES

# Letter and tier labels shared by both policies, best first.
LETTERS = ["A", "B", "C", "D"]
TIERS = ["Excellent", "Good", "Average", "Below Average"]

# Warehouse cuts on the ten-point grade for A, B, C, D (else F / Fail).
WAREHOUSE_CUTS = [8.5, 7.0, 5.5, 4.0]
# Service cuts on the 100-point total for A, B, C, D (else F / Fail).
SERVICE_CUTS = [85.0, 70.0, 55.0, 50.0]
SERVICE_GRADE_POINTS = {"A": 4.0, "B": 3.0, "C": 2.0, "D": 1.0, "F": 0.0}
SERVICE_PASS_MARK = 50.0

# Attendance labels on the warehouse attendance ratio.
ATTENDANCE_CATEGORIES = [(0.9, "Full"), (0.75, "Regular"), (0.5, "Irregular")]
ATTENDANCE_OTHERWISE = "Absent Risk"
# Sessions the two policies divide attendance by.
WAREHOUSE_SESSIONS = 20
SERVICE_SESSIONS = 18


def letter_grade(value: Column, cuts: list[float]) -> Column:
    return ladder(value, list(zip(cuts, LETTERS)), "F")


def performance_tier(value: Column, cuts: list[float]) -> Column:
    return ladder(value, list(zip(cuts, TIERS)), "Fail")


# ---------------------------------------------------------------- warehouse

def clean_marks(df: DataFrame) -> DataFrame:
    """Tidy name and gender, clamp marks and GPA, floor attendance at 0.

    Clamping also turns a NULL mark into 0 (the lower bound).
    """
    clamped = {}
    for rule in MARK_RANGES:
        col = F.coalesce(F.col(rule.column), F.lit(rule.low).cast(df.schema[rule.column].dataType))
        col = F.greatest(col, F.lit(rule.low).cast(df.schema[rule.column].dataType))
        if rule.high is not None:
            col = F.least(col, F.lit(rule.high).cast(df.schema[rule.column].dataType))
        clamped[rule.column] = col
    clamped["name"] = title_words(F.col("name"))
    clamped["gender"] = title_words(F.col("gender"))
    return df.withColumns(clamped)


def warehouse_scores(df: DataFrame) -> DataFrame:
    """Weighted parts, total, ten-point grade, GPA progress, attendance, labels."""
    def r2(c: Column) -> Column:
        return round_half_up(c, 2)

    parts = df.withColumns({
        "quiz_total_30": r2(F.col("quiz1_marks") + F.col("quiz2_marks") + F.col("quiz3_marks")),
        "midterm_component_20": r2(F.col("midterm_marks") / 30 * 20),
        "final_component_50": r2(F.col("final_marks") / 50 * 50),
        "attendance_total": F.col("lectures_attended") + F.col("labs_attended"),
    })
    total = parts.withColumn(
        "total_score_100",
        r2(F.col("quiz_total_30") + F.col("midterm_component_20") + F.col("final_component_50")))
    graded = total.withColumn("grade_10", r2(F.col("total_score_100") / 10))
    gpa = graded.withColumn("gpa_est_4", r2(F.col("grade_10") / 10 * 4))
    return gpa.withColumns({
        "gpa_delta": r2(F.col("gpa_est_4") - F.col("previous_gpa")),
        "attendance_ratio": round_half_up(F.col("attendance_total") / WAREHOUSE_SESSIONS, 3),
        "letter_grade": letter_grade(F.col("grade_10"), WAREHOUSE_CUTS),
        "performance_tier": performance_tier(F.col("grade_10"), WAREHOUSE_CUTS),
    }).withColumns({
        "attendance_category": ladder(F.col("attendance_ratio"), ATTENDANCE_CATEGORIES,
                                      ATTENDANCE_OTHERWISE),
        "is_improved": F.col("gpa_delta") > 0,
    })


SILVER_COLUMNS = [
    "seq", "batch_id", "semester", "student_id", "name", "age", "gender",
    "quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks", "final_marks",
    "previous_gpa", "lectures_attended", "labs_attended",
    "bronze_loaded_at", "business_key", "record_hash",
    "quiz_total_30", "midterm_component_20", "final_component_50", "total_score_100",
    "grade_10", "gpa_est_4", "gpa_delta", "attendance_total", "attendance_ratio",
    "letter_grade", "performance_tier", "attendance_category", "is_improved",
]


def silver_grades(latest: DataFrame) -> DataFrame:
    """Clean and grade the current history rows under the warehouse policy."""
    return warehouse_scores(clean_marks(latest)).select(*SILVER_COLUMNS)


def preview_letter(df: DataFrame) -> Column:
    """Letter of the unrounded preview grade r2(q1+q2+q3 + m/30*20 + f) / 10."""
    raw = F.col("quiz1_marks") + F.col("quiz2_marks") + F.col("quiz3_marks") \
        + F.col("midterm_marks") / 30 * 20 + F.col("final_marks")
    return letter_grade(round_half_up(raw, 2) / 10, WAREHOUSE_CUTS)


# ------------------------------------------------------------------ service

SERVICE_COLUMNS = [
    "quiz_score", "midterm_score", "final_score", "total_score", "grade", "grade_point",
    "pass_fail", "is_pass", "performance_tier", "attendance_rate",
]


def service_scores(df: DataFrame) -> DataFrame:
    """Add the score service's derived columns, computed in doubles left to right."""
    def s2(c: Column) -> Column:
        return round_half_even(c, 2)

    parts = df.withColumns({
        "quiz_score": s2((F.col("quiz1_marks") + F.col("quiz2_marks") + F.col("quiz3_marks")) / 3 / 10 * 20),
        "midterm_score": s2(F.col("midterm_marks") / 30 * 30),
        "final_score": s2(F.col("final_marks") / 50 * 50),
        "attendance_rate": round_half_even(
            (F.coalesce(F.col("lectures_attended"), F.lit(0))
             + F.coalesce(F.col("labs_attended"), F.lit(0))) / SERVICE_SESSIONS, 3),
    })
    total = parts.withColumn(
        "total_score", s2(F.col("quiz_score") + F.col("midterm_score") + F.col("final_score")))
    points = F.create_map(*[x for k, v in SERVICE_GRADE_POINTS.items() for x in (F.lit(k), F.lit(v))])
    graded = total.withColumns({
        "grade": letter_grade(F.col("total_score"), SERVICE_CUTS),
        "is_pass": F.col("total_score") >= SERVICE_PASS_MARK,
        "performance_tier": performance_tier(F.col("total_score"), SERVICE_CUTS),
    })
    return graded.withColumns({
        "grade_point": points[F.col("grade")],
        "pass_fail": F.when(F.col("is_pass"), F.lit("PASS")).otherwise(F.lit("FAIL")),
    })
