"""Class reports over the live rows of the score table.

Every report is one aggregation (map-side partial, then final) over the
whole live table; nothing is fetched page by page or collected.  Rates and
means use the service rounding: half to even on the binary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeworks.functions.numeric import exact_mean, round_half_even
from gradeworks.functions.text import double_text
from gradeworks.operators.grading import SERVICE_COLUMNS, service_scores
from gradeworks.operators.records import is_live
from gradeworks.sources.tables import SCORE_RECORD_COLUMNS

# Total-score bands, highest first, lower bounds inclusive.
SCORE_BANDS = [(90, "90-100"), (80, "80-89"), (70, "70-79"), (60, "60-69"),
               (50, "50-59"), (40, "40-49"), (30, "30-39")]
SCORE_BAND_OTHERWISE = "0-29"
ATTENDANCE_BUCKETS = [(0.9, "90-100%"), (0.75, "75-89%"), (0.5, "50-74%")]
ATTENDANCE_BUCKET_OTHERWISE = "<50%"
RISK_PASS_MARK = 50.0
RISK_HIGH_BELOW = 40.0
RISK_ATTENDANCE = 0.5
UNKNOWN = "?"
PASS_ICON = "✅"
FAIL_ICON = "❌"


def live_scores(records: DataFrame) -> DataFrame:
    """Rows with ``is_deleted`` false, with the service columns computed."""
    live = records.filter(is_live(F.col("is_deleted")))
    if "total_score" in live.columns:
        return live
    return service_scores(live.select(*SCORE_RECORD_COLUMNS)) \
        .select(*SCORE_RECORD_COLUMNS, *SERVICE_COLUMNS)


def _rate(part: Column, whole: Column, places: int) -> Column:
    return F.when(whole > 0, round_half_even(part.cast("double") / whole * F.lit(100.0), places))


def _histogram(df: DataFrame, column: str) -> DataFrame:
    """One-row frame with a label -> count map ('?' for NULL), from grouped counts."""
    counts = df.groupBy(F.coalesce(F.col(column), F.lit(UNKNOWN)).alias("_k")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("_k", "_n"))))
                      .alias(column))


def _with_empty_map(hist: DataFrame, column: str) -> Column:
    return F.coalesce(F.col(column), F.create_map().cast("map<string,bigint>"))


def class_summary(live: DataFrame) -> DataFrame:
    """Head count, pass and fail counts and rates, mean of non-zero totals, grades."""
    n = F.count(F.lit(1))
    totals = live.agg(
        n.alias("total_students"),
        F.count_if(F.coalesce(F.col("is_pass"), F.lit(False))).alias("pass_count"),
        exact_mean(F.when(F.col("total_score") != 0, F.col("total_score")), 6).alias("_mean"),
    )
    hist = _histogram(live, "grade").withColumnRenamed("grade", "grade_breakdown")
    out = totals.crossJoin(hist)  # one row each
    total = F.col("total_students")
    fail = total - F.col("pass_count")
    return out.select(
        "total_students", "pass_count", fail.alias("fail_count"),
        _rate(F.col("pass_count"), total, 2).alias("pass_rate_pct"),
        _rate(fail, total, 2).alias("fail_rate_pct"),
        F.coalesce(round_half_even(F.col("_mean").cast("double"), 2), F.lit(0.0))
        .alias("avg_total_score"),
        _with_empty_map(out, "grade_breakdown").alias("grade_breakdown"))


def class_overview(live: DataFrame) -> DataFrame:
    """Counts, rates, mean/max/min total and grade and tier distributions."""
    n = F.count(F.lit(1))
    totals = live.agg(
        n.alias("total_students"),
        F.count_if(F.col("pass_fail") == "PASS").alias("pass_count"),
        F.count_if(F.col("pass_fail") == "FAIL").alias("fail_count"),
        exact_mean(F.col("total_score"), 6).alias("_mean"),
        F.max("total_score").alias("max_total_score"),
        F.min("total_score").alias("min_total_score"),
    )
    grades = _histogram(live, "grade").withColumnRenamed("grade", "grade_distribution")
    tiers = _histogram(live, "performance_tier") \
        .withColumnRenamed("performance_tier", "performance_distribution")
    out = totals.crossJoin(grades).crossJoin(tiers)  # one row each
    total = F.col("total_students")
    return out.select(
        "total_students", "pass_count", "fail_count",
        _rate(F.col("pass_count"), total, 2).alias("pass_rate_pct"),
        _rate(F.col("fail_count"), total, 2).alias("fail_rate_pct"),
        round_half_even(F.col("_mean").cast("double"), 2).alias("avg_total_score"),
        "max_total_score", "min_total_score",
        _with_empty_map(out, "grade_distribution").alias("grade_distribution"),
        _with_empty_map(out, "performance_distribution").alias("performance_distribution"))


def _ladder_labels(value: Column, cuts, otherwise: str) -> Column:
    expr = None
    for lower, label in cuts:
        cond = value >= lower
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def score_bands(live: DataFrame) -> DataFrame:
    """Eight bands of the total score with count and share; empty bands kept."""
    spark = live.sparkSession
    labels = [label for _, label in SCORE_BANDS] + [SCORE_BAND_OTHERWISE]
    banded = live.select(_ladder_labels(F.coalesce(F.col("total_score"), F.lit(0.0)),
                                        SCORE_BANDS, SCORE_BAND_OTHERWISE).alias("band"))
    counts = banded.groupBy("band").agg(F.count(F.lit(1)).alias("_n"))
    everyone = live.agg(F.count(F.lit(1)).alias("_all"))
    bands = spark.createDataFrame([(i, b) for i, b in enumerate(labels)], "_order int, band string")
    joined = bands.join(counts, "band", "left").crossJoin(everyone)  # eight rows by one
    count = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.orderBy("_order").select(
        "band", count.alias("count"),
        F.coalesce(_rate(count, F.col("_all"), 1), F.lit(0.0)).alias("pct"))


def gender_breakdown(live: DataFrame) -> DataFrame:
    """Per stored gender (NULL or empty as 'Unknown'): count, mean, passes, rate."""
    gender = F.when(F.col("gender").isNull() | (F.col("gender") == ""), F.lit("Unknown")) \
        .otherwise(F.col("gender"))
    grouped = live.groupBy(gender.alias("gender")).agg(
        F.count(F.lit(1)).alias("count"),
        exact_mean(F.col("total_score"), 6).alias("_mean"),
        F.count_if(F.col("pass_fail") == "PASS").alias("pass_count"))
    return grouped.select(
        "gender", "count",
        F.coalesce(round_half_even(F.col("_mean").cast("double"), 2), F.lit(0.0)).alias("avg_score"),
        "pass_count", (F.col("count") - F.col("pass_count")).alias("fail_count"),
        _rate(F.col("pass_count"), F.col("count"), 1).alias("pass_rate_pct"))


def attendance_impact(live: DataFrame) -> DataFrame:
    """Per attendance bucket: head count, mean total and pass rate."""
    bucket = _ladder_labels(F.coalesce(F.col("attendance_rate"), F.lit(0.0)),
                            ATTENDANCE_BUCKETS, ATTENDANCE_BUCKET_OTHERWISE)
    grouped = live.groupBy(bucket.alias("attendance_bucket")).agg(
        F.count(F.lit(1)).alias("student_count"),
        exact_mean(F.col("total_score"), 6).alias("_mean"),
        F.count_if(F.col("pass_fail") == "PASS").alias("_passes"))
    return grouped.select(
        "attendance_bucket", "student_count",
        F.coalesce(round_half_even(F.col("_mean").cast("double"), 2), F.lit(0.0))
        .alias("avg_total_score"),
        _rate(F.col("_passes"), F.col("student_count"), 1).alias("pass_rate_pct"))


def at_risk_students(live: DataFrame) -> DataFrame:
    """Live scores below the pass mark or under half attendance, with level and reason."""
    t = F.coalesce(F.col("total_score"), F.lit(0.0))
    a = F.coalesce(F.col("attendance_rate"), F.lit(0.0))
    return live.filter((t < RISK_PASS_MARK) | (a < RISK_ATTENDANCE)).select(
        "id", "student_id", "name", t.alias("total_score"), "pass_fail", "grade",
        a.alias("attendance_rate"),
        F.when(t < RISK_HIGH_BELOW, F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("risk_level"),
        F.when(t < RISK_PASS_MARK, F.lit("Low score")).otherwise(F.lit("Low attendance"))
        .alias("reason"))


def top_students(live: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best totals (1..50), ties by student id then row id."""
    if not 1 <= n <= 50:
        raise ValueError("n must be between 1 and 50")
    order = [F.desc(F.coalesce(F.col("total_score"), F.lit(0.0))), F.asc("student_id"), F.asc("id")]
    top = live.orderBy(*order).limit(n)
    # At most 50 rows remain: numbering them in one partition is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "student_id", "name", "total_score", "grade", "pass_fail")


def verdict_message(passed: Column, total: Column, joiner: str) -> Column:
    """'✅ PASSED{joiner}{total}/100' or '❌ FAILED{joiner}{total}/100'."""
    text = F.coalesce(double_text(total), F.lit("None"))
    return F.when(passed, F.concat(F.lit(f"{PASS_ICON} PASSED{joiner}"), text, F.lit("/100"))) \
        .otherwise(F.concat(F.lit(f"{FAIL_ICON} FAILED{joiner}"), text, F.lit("/100")))


def pass_fail_verdicts(live: DataFrame) -> DataFrame:
    return live.select(
        "id", "student_id", "name", "total_score", "pass_fail", "is_pass", "grade",
        "grade_point", "performance_tier",
        F.struct("quiz_score", "midterm_score", "final_score",
                 F.col("total_score").alias("total")).alias("score_breakdown"),
        verdict_message(F.col("is_pass"), F.col("total_score"), " with ").alias("message"))


def student_reports(live: DataFrame) -> DataFrame:
    return live.select(
        "id", "student_id", "name",
        F.struct(F.col("quiz1_marks").alias("quiz1"), F.col("quiz2_marks").alias("quiz2"),
                 F.col("quiz3_marks").alias("quiz3"), F.col("midterm_marks").alias("midterm"),
                 F.col("final_marks").alias("final"), F.col("quiz_score").alias("quiz_weighted"),
                 F.col("midterm_score").alias("midterm_weighted"),
                 F.col("final_score").alias("final_weighted"), "total_score")
        .alias("score_breakdown"),
        F.struct("grade", "grade_point", "pass_fail", "is_pass", "performance_tier").alias("result"),
        F.struct("lectures_attended", "labs_attended", "attendance_rate").alias("attendance"),
        "previous_gpa",
        verdict_message(F.col("is_pass"), F.col("total_score"), " — ").alias("message"))


def filter_scores(live: DataFrame, pass_fail: str | None = None, grade: str | None = None,
                  gender: str | None = None) -> DataFrame:
    """Optional ANDed filters: exact upper-cased pass/fail and grade, gender pattern."""
    out = live
    if pass_fail is not None:
        out = out.filter(F.col("pass_fail") == F.lit(pass_fail.upper()))
    if grade is not None:
        out = out.filter(F.col("grade") == F.lit(grade.upper()))
    if gender is not None:
        out = out.filter(F.col("gender").ilike(gender))
    return out.select("id", "student_id", "name", "gender", "total_score", "grade", "pass_fail")


def search_students(students: DataFrame, gender: str | None = None,
                    search: str | None = None) -> DataFrame:
    """Live roster rows whose gender and name contain the given text, ignoring case."""
    out = students.filter(is_live(F.col("is_deleted")))
    if gender is not None:
        out = out.filter(F.col("gender").ilike(f"%{gender}%"))
    if search is not None:
        out = out.filter(F.col("name").ilike(f"%{search}%"))
    return out.select("id", "student_id", "name", "gender", "email")


def paginate(live: DataFrame, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of live rows ordered by id, with the total before paging."""
    if page < 1 or not 1 <= page_size <= 100:
        raise ValueError("page must be >= 1 and page_size between 1 and 100")
    start = (page - 1) * page_size
    rows = live.select("id", "student_id").orderBy("id").offset(start).limit(page_size)
    total = live.agg(F.count(F.lit(1)).alias("total_count"))
    # A page holds at most 100 rows: numbering them in one partition is cheap.
    numbered = rows.withColumn("page_position",
                               F.row_number().over(Window.orderBy("id")).cast("int"))
    # A page by one row.
    return numbered.crossJoin(total).select("id", "student_id", "total_count", "page_position")
