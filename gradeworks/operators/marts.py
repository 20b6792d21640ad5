"""Reporting tables built from the current graded table.

All means are exact (decimal sums) and rounded half away from zero;
percentages are exact integer ratios rounded the same way.  Ranks within a
semester never sort a whole semester in one task: the ranked values are
few (grades have two decimals in a bounded range), so the rank of each
value is computed on a per-value count table and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gradeworks.functions.numeric import (
    exact_mean,
    mean_half_up,
    pct_half_up,
    round_half_even,
    round_half_up,
    safe_corr,
)
from gradeworks.operators.grading import WAREHOUSE_CUTS, letter_grade, preview_letter
from gradeworks.session import materialize

AGE_BANDS = [(19, "≤19"), (21, "20-21"), (23, "22-23")]
AGE_BAND_OTHERWISE = "24+"
ATTENDANCE_BINS = [(0.9, "90-100%"), (0.75, "75-89%"), (0.5, "50-74%")]
ATTENDANCE_BIN_OTHERWISE = "<50%"
DIFFICULTY = [(30.0, "High Risk"), (15.0, "Medium Risk")]
DIFFICULTY_OTHERWISE = "Low Risk"
AT_RISK_GRADE = 5.5


def age_band(age: Column) -> Column:
    """Age bands at or below 19, 21 and 23, else (NULL included) 24+."""
    expr = None
    for upper, label in AGE_BANDS:
        cond = age <= upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(AGE_BAND_OTHERWISE)


def attendance_bin(ratio: Column) -> Column:
    expr = None
    for lower, label in ATTENDANCE_BINS:
        cond = ratio >= lower
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(ATTENDANCE_BIN_OTHERWISE)


def dense_value_rank(df: DataFrame, partition: list[str], value: str, rank_name: str) -> DataFrame:
    """Add ``rank_name`` = 1 + rows of the same partition with a larger ``value``.

    Ties share a rank and leave gaps, as SQL ``rank()`` does.  The rank is
    computed on the per-(partition, value) count table, whose size is
    bounded by the number of distinct values, then joined back.  Both steps
    read ``df``, so it is written once instead of being derived twice.
    """
    df = materialize(df, "ranked")
    counts = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*partition).orderBy(F.desc_nulls_last(value)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    cols = partition + [value]
    ranks = counts.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)],
                          (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_name))
    keys = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(cols)]
    joined = df.join(F.broadcast(ranks), keys, "left")
    return joined.select(*df.columns, rank_name)


def student_summary(silver: DataFrame, clock: Column) -> DataFrame:
    """One row per student semester with means, overall grade and semester rank."""
    keys = ["student_id", "name", "gender", "age", "semester"]
    latest = F.max_by(F.struct("previous_gpa", "performance_tier", "letter_grade"), F.col("seq"))
    grouped = silver.groupBy(*keys).agg(
        mean_half_up(F.col("grade_10"), 2, 2).alias("avg_grade_10"),
        mean_half_up(F.col("total_score_100"), 2, 2).alias("avg_total_score"),
        mean_half_up(F.col("quiz_total_30"), 2, 2).alias("avg_quiz_total"),
        mean_half_up(F.col("midterm_marks"), 2).alias("avg_midterm"),
        mean_half_up(F.col("final_marks"), 2).alias("avg_final"),
        mean_half_up(F.col("attendance_ratio"), 2, 3).alias("avg_attendance_ratio"),
        mean_half_up(F.col("gpa_est_4"), 2, 2).alias("avg_gpa_est_4"),
        mean_half_up(F.col("gpa_delta"), 2, 2).alias("avg_gpa_delta"),
        latest.alias("_latest"),
        F.count_if("is_improved").alias("semesters_improved"),
    )
    summary = grouped.select(
        *keys, "avg_grade_10", "avg_total_score", "avg_quiz_total", "avg_midterm", "avg_final",
        "avg_attendance_ratio", "avg_gpa_est_4", "avg_gpa_delta",
        F.col("_latest.previous_gpa").alias("previous_gpa"),
        F.col("_latest.performance_tier").alias("performance_tier"),
        F.col("_latest.letter_grade").alias("overall_letter_grade"),
        "semesters_improved",
        letter_grade(F.col("avg_grade_10"), WAREHOUSE_CUTS).alias("overall_grade"),
    )
    ranked = dense_value_rank(summary, ["semester"], "avg_grade_10", "rank_in_semester")
    return ranked.withColumn("gold_updated_at", clock)


def cohort_analytics(silver: DataFrame, clock: Column) -> DataFrame:
    """Per semester, gender and age band: counts, grade statistics and rank."""
    banded = silver.withColumn("age_band", age_band(F.col("age")))
    n = F.count(F.lit(1))
    cohorts = banded.groupBy("semester", "gender", "age_band").agg(
        n.alias("student_count"),
        mean_half_up(F.col("grade_10"), 2, 2).alias("avg_grade_10"),
        F.max("grade_10").alias("max_grade_10"),
        F.min("grade_10").alias("min_grade_10"),
        round_half_up(F.stddev_samp("grade_10"), 2).alias("_sd"),
        mean_half_up(F.col("attendance_ratio"), 2, 3).alias("avg_attendance_ratio"),
        mean_half_up(F.col("gpa_delta"), 2, 2).alias("avg_gpa_delta"),
        pct_half_up(F.count_if(F.col("letter_grade") == "A"), n, 1).alias("pct_grade_A"),
        pct_half_up(F.count_if(F.col("letter_grade") == "F"), n, 1).alias("pct_fail"),
        pct_half_up(F.count_if("is_improved"), n, 1).alias("pct_improved"),
    )
    cohorts = cohorts.withColumn(
        "grade_10_stddev", F.when(F.col("student_count") > 1, F.col("_sd")))
    # A semester has few cohorts, so ranking the aggregated rows is cheap.
    order = Window.partitionBy("semester").orderBy(F.desc("avg_grade_10"))
    return cohorts.select(
        "semester", "gender", "age_band", "student_count", "avg_grade_10", "max_grade_10",
        "min_grade_10", "grade_10_stddev", "avg_attendance_ratio", "avg_gpa_delta",
        "pct_grade_A", "pct_fail", "pct_improved",
        F.rank().over(order).cast("int").alias("performance_rank"),
        clock.alias("gold_updated_at"))


def attendance_analytics(silver: DataFrame, clock: Column) -> DataFrame:
    """Per semester and attendance bin: means, A and F rates, correlation, label."""
    binned = silver.withColumn("attendance_bin", attendance_bin(F.col("attendance_ratio")))
    n = F.count(F.lit(1))
    grouped = binned.groupBy("semester", "attendance_bin").agg(
        n.alias("student_count"),
        mean_half_up(F.col("grade_10"), 2, 2).alias("avg_grade_10"),
        mean_half_up(F.col("total_score_100"), 2, 2).alias("avg_total_score"),
        mean_half_up(F.col("quiz_total_30"), 2, 2).alias("avg_quiz_total"),
        mean_half_up(F.col("midterm_marks"), 2).alias("avg_midterm"),
        mean_half_up(F.col("final_marks"), 2).alias("avg_final"),
        pct_half_up(F.count_if(F.col("letter_grade") == "A"), n, 1).alias("pass_A_rate"),
        pct_half_up(F.count_if(F.col("letter_grade") == "F"), n, 1).alias("fail_rate"),
        round_half_up(safe_corr(F.col("attendance_ratio"), F.col("grade_10")), 3)
        .alias("attendance_grade_corr"),
    )
    label = F.when(F.col("fail_rate") >= DIFFICULTY[0][0], DIFFICULTY[0][1]) \
        .when(F.col("fail_rate") >= DIFFICULTY[1][0], DIFFICULTY[1][1]) \
        .otherwise(DIFFICULTY_OTHERWISE)
    return grouped.withColumns({"difficulty_label": label, "gold_updated_at": clock})


ML_FEATURE_COLUMNS = [
    "student_id", "semester", "name", "age", "gender",
    "quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks", "final_marks",
    "quiz_total_30", "midterm_component_20", "final_component_50", "total_score_100",
    "grade_10", "gpa_est_4", "previous_gpa", "gpa_delta",
    "lectures_attended", "labs_attended", "attendance_total", "attendance_ratio",
    "letter_grade", "performance_tier", "is_improved",
]


def ml_features(silver: DataFrame, clock: Column) -> DataFrame:
    """One model-ready row per graded student semester, with the at-risk label."""
    return silver.select(
        *ML_FEATURE_COLUMNS,
        (F.col("grade_10") < AT_RISK_GRADE).cast("int").alias("label_at_risk"),
        clock.alias("gold_updated_at"))


def at_risk_share(features: DataFrame) -> DataFrame:
    """At-risk rows, all rows and their percentage (one place, half to even)."""
    agg = features.agg(F.count_if(F.col("label_at_risk") == 1).alias("at_risk"),
                       F.count(F.lit(1)).alias("total"))
    pct = F.col("at_risk").cast("double") / F.col("total") * F.lit(100.0)
    return agg.select("at_risk", "total",
                      F.when(F.col("total") > 0, round_half_even(pct, 1)).alias("pct_at_risk"))


def grade_dashboard(summary: DataFrame) -> DataFrame:
    return summary.groupBy("overall_grade").agg(
        F.count(F.lit(1)).alias("students"),
        mean_half_up(F.col("avg_grade_10"), 2, 2).alias("mean_grade_10"),
        mean_half_up(F.col("avg_attendance_ratio"), 2, 2).alias("mean_attendance_ratio"),
    )


def top_cohorts(cohorts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best cohorts of all semesters by mean grade."""
    order = [F.desc("avg_grade_10"), F.asc("semester"), F.asc_nulls_first("gender"), F.asc("age_band")]
    top = cohorts.orderBy(*order).limit(n)
    # ``n`` rows at most: numbering them in one partition is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "semester", "gender", "age_band", "avg_grade_10", "student_count", "pct_fail")


def tier_distribution(silver: DataFrame) -> DataFrame:
    return silver.groupBy("performance_tier").agg(F.count(F.lit(1)).alias("rows"))


def grade_stats(silver: DataFrame) -> DataFrame:
    return silver.agg(
        F.min("grade_10").alias("min_grade_10"),
        exact_mean(F.col("grade_10"), 2).cast("double").alias("mean_grade_10"),
        F.max("grade_10").alias("max_grade_10"),
        F.stddev_samp("grade_10").alias("stddev_grade_10"),
    )


PERCENTILES = [0.25, 0.5, 0.75, 0.9]


def grade_percentiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per-semester quartiles and 90th percentile of grade_10 (rank error <= n/accuracy)."""
    wide = silver.groupBy("semester").agg(
        F.percentile_approx("grade_10", PERCENTILES, accuracy).alias("_q"))
    return wide.select("semester", F.posexplode("_q").alias("_i", "grade_10")).select(
        "semester", F.element_at(F.array(*[F.lit(p) for p in PERCENTILES]), F.col("_i") + 1)
        .alias("p"), "grade_10")


def approx_students_per_semester(valid: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct students per semester by HyperLogLog++ (relative std. error ``rsd``)."""
    return valid.groupBy("semester").agg(
        F.approx_count_distinct("student_id", rsd).alias("students"))


def grade_preview(valid: DataFrame) -> DataFrame:
    """Rows per preview letter of the valid rows, before cleaning."""
    return valid.groupBy(preview_letter(valid).alias("letter_grade")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, for the columns that hold any NULL (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns
    ])).alias("_c")).select("_c.*")
    return stacked.filter(F.col("null_count") > 0)


def student_progress(silver: DataFrame) -> DataFrame:
    """Per student across semesters: first and latest ten-point grade and the change.

    Semesters are 'YYYY-1' or 'YYYY-2' and sort as text.  One aggregate per
    student (partial, then final), so a student with many rows costs no
    more than a small group.
    """
    first = F.min_by(F.struct("semester", "grade_10"), F.col("semester"))
    last = F.max_by(F.struct("semester", "grade_10"), F.col("semester"))
    grouped = silver.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("semesters"), first.alias("_first"), last.alias("_last"),
        F.max("grade_10").alias("best_grade_10"),
        mean_half_up(F.col("grade_10"), 2, 2).alias("mean_grade_10"),
        F.count_if("is_improved").alias("semesters_improved"))
    return grouped.select(
        "student_id", "semesters",
        F.col("_first.semester").alias("first_semester"), F.col("_last.semester").alias("last_semester"),
        F.col("_first.grade_10").alias("first_grade_10"), F.col("_last.grade_10").alias("last_grade_10"),
        round_half_up(F.col("_last.grade_10") - F.col("_first.grade_10"), 2).alias("grade_change"),
        "best_grade_10", "mean_grade_10", "semesters_improved")


def semester_comparison(silver: DataFrame) -> DataFrame:
    """Per semester: head count, mean grade, fail rate, and their change from the previous semester.

    The per-semester table has one row per semester, so ordering it in one
    window is cheap whatever the size of the graded table.
    """
    n = F.count(F.lit(1))
    per = silver.groupBy("semester").agg(
        n.alias("students"),
        mean_half_up(F.col("grade_10"), 2, 2).alias("mean_grade_10"),
        pct_half_up(F.count_if(F.col("letter_grade") == "F"), n, 1).alias("fail_pct"))
    order = Window.orderBy("semester")
    return per.select(
        "semester", "students", "mean_grade_10", "fail_pct",
        F.lag("semester").over(order).alias("previous_semester"),
        round_half_up(F.col("mean_grade_10") - F.lag("mean_grade_10").over(order), 2)
        .alias("mean_grade_change"),
        round_half_up(F.col("fail_pct") - F.lag("fail_pct").over(order), 1).alias("fail_pct_change"))


# Assessments of a semester: mark column and highest possible mark.
ASSESSMENTS = {"quiz1": ("quiz1_marks", 10), "quiz2": ("quiz2_marks", 10), "quiz3": ("quiz3_marks", 10),
               "midterm": ("midterm_marks", 30), "final": ("final_marks", 50)}


def assessment_analysis(silver: DataFrame) -> DataFrame:
    """Per semester and assessment: how hard it was and how well it tells strong from weak students.

    ``discrimination`` correlates the mark with the sum of the student's other
    marks.  Those sums are exact decimals, so students with equal marks have
    equal sums and a constant side is seen as constant.  All five assessments
    are aggregated in one pass, without multiplying the rows.
    """
    exact = {c: F.col(c).cast(DecimalType(28, 16)) for c, _ in ASSESSMENTS.values()}
    n = F.count(F.lit(1))
    figures = []
    for name, (column, highest) in ASSESSMENTS.items():
        mark = F.col(column)
        others = sum((v for c, v in exact.items() if c != column), F.lit(0).cast(DecimalType(1, 0))).cast("double")
        figures.append(F.struct(
            F.lit(name).alias("assessment"), n.alias("students"),
            (exact_mean(mark).cast("double") / highest * 100).alias("mean_percent"),
            (F.count_if(mark == 0) / n * 100).alias("zero_percent"),
            (F.count_if(mark == highest) / n * 100).alias("full_percent"),
            safe_corr(mark, others).alias("discrimination")))
    return silver.groupBy("semester").agg(F.array(*figures).alias("_figures")).select("semester", F.inline("_figures"))
