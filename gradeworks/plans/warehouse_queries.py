"""Warehouse jobs over a folder of tables, each taking ``(spark, base)``.

``base`` is the folder that holds ``mark_rows.parquet`` (and, for the CSV
jobs, ``mark_lines.parquet``).  Jobs that persist tables write them below
the session's shared folder (``spark.checkpoint.dir``) in a fresh
sub-folder per run; the others return lazy DataFrames.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeworks.operators import history as hist
from gradeworks.operators import marts
from gradeworks.operators.grading import (
    clean_marks,
    service_scores,
    silver_grades,
    warehouse_scores,
)
from gradeworks.operators.validation import (
    split_valid,
    validate_marks,
    validation_error_counts as error_counts,
    validation_summary as summary,
)
from gradeworks.plans.warehouse import (
    Warehouse,
    ingest,
    load_history,
    refresh_gold,
    refresh_silver,
    summary_row,
)
from gradeworks.plans.warehouse import run_pipeline
from gradeworks.session import materialize, work_dir
from gradeworks.sources import csv_lines
from gradeworks.sources.tables import MARK_SOURCE_COLUMNS, read_table


def run_clock() -> datetime:
    """The run's clock: now, to the second, in UTC (naive, as Spark stores it)."""
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


def clock_column(clock: datetime | None = None) -> Column:
    return F.lit(clock or run_clock()).cast("timestamp")


def marks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mark_rows")


def valid_marks(spark: SparkSession, base: str) -> DataFrame:
    return split_valid(validate_marks(marks(spark, base)))[0]


def history_rows(spark: SparkSession, base: str) -> DataFrame:
    """The version history a load of every upload produces (not persisted)."""
    return hist.new_versions(valid_marks(spark, base)).select(*hist.HISTORY_COLUMNS)


def current_rows(spark: SparkSession, base: str) -> DataFrame:
    """The current graded table (latest history row per key, graded)."""
    return silver_grades(hist.latest_per_key(history_rows(spark, base)))


# ------------------------------------------------------------- validation

def validate_marks_job(spark: SparkSession, base: str) -> DataFrame:
    return validate_marks(marks(spark, base)).select("seq", "errors", "is_valid")


def validation_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return summary(validate_marks(marks(spark, base)))


def validation_error_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return error_counts(validate_marks(marks(spark, base)))


def marks_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Validate every upload, write staging and quarantine; return staging."""
    wh = Warehouse(spark, work_dir(spark, "marks_ingest"))
    ingest(wh, marks(spark, base))
    return wh.read("staging")


def grade_preview_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.grade_preview(valid_marks(spark, base))


def null_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.null_profile(valid_marks(spark, base))


def approx_students_per_semester_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.approx_students_per_semester(valid_marks(spark, base))


# ---------------------------------------------------------------- history

def fingerprint_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return hist.fingerprint_rows(marks(spark, base)).select("seq", "business_key", "record_hash")


def bronze_history_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Ingest and load every upload into a fresh history, then replay: nothing is added."""
    wh = Warehouse(spark, work_dir(spark, "bronze_history_load"))
    ingest(wh, marks(spark, base))
    load_history(wh)
    return load_history(wh)


def upload_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Data quality per upload: invalid share, repeated deliveries and versions kept."""
    return hist.upload_quality(marks(spark, base))


def latest_per_key_job(spark: SparkSession, base: str) -> DataFrame:
    return hist.latest_per_key(history_rows(spark, base)).select("student_id", "semester", "seq")


def dedup_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return hist.dedup_stats(history_rows(spark, base))


def rows_per_semester_job(spark: SparkSession, base: str) -> DataFrame:
    return hist.rows_per_semester(history_rows(spark, base))


def load_history_job(spark: SparkSession, base: str) -> DataFrame:
    return hist.load_history(history_rows(spark, base))


# ----------------------------------------------------------------- silver

def silver_grades_job(spark: SparkSession, base: str) -> DataFrame:
    return current_rows(spark, base)


def silver_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, work_dir(spark, "silver_refresh"))
    ingest(wh, marks(spark, base))
    load_history(wh)
    return refresh_silver(wh)


def tier_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.tier_distribution(current_rows(spark, base))


def grade_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.grade_stats(current_rows(spark, base))


def grade_percentiles_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.grade_percentiles(current_rows(spark, base))


def policy_grade_gap_job(spark: SparkSession, base: str) -> DataFrame:
    """Grade current rows under both policies and flag differing letters."""
    # Silver marks are already clamped, the input the service formulas take.
    silver = current_rows(spark, base)
    both = service_scores(silver.select("student_id", "semester", "total_score_100", "letter_grade",
                                        *MARK_SOURCE_COLUMNS[4:]))
    return both.select(
        "student_id", "semester", "total_score_100", "letter_grade",
        F.col("total_score").alias("service_total"), F.col("grade").alias("service_grade"),
        F.col("attendance_rate").alias("service_attendance_rate"),
        (F.col("letter_grade") != F.col("grade")).alias("grades_differ"))


def regrade_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Compare the first and latest graded versions of keys with several versions."""
    history = history_rows(spark, base)  # placed by student and semester, as all steps below need it
    keys = ["student_id", "semester"]
    payload = [c for c in history.columns if c not in keys]
    per_key = history.groupBy(*keys).agg(
        F.count_distinct("record_hash").alias("versions"),
        F.min(F.struct(F.col("bronze_loaded_at"), F.col("seq"), F.struct(*payload).alias("_row")))
        .alias("_first"))
    first = per_key.filter(F.col("versions") >= 2) \
        .select(*keys, "versions", "_first._row.*")
    latest = hist.latest_per_key(history).join(per_key.filter(F.col("versions") >= 2).select(*keys),
                                               keys, "left_semi")
    graded_first = warehouse_scores(clean_marks(first)).select(
        *keys, "versions", F.col("total_score_100").alias("first_total"),
        F.col("letter_grade").alias("first_letter"))
    graded_latest = warehouse_scores(clean_marks(latest)).select(
        *keys, F.col("total_score_100").alias("latest_total"),
        F.col("letter_grade").alias("latest_letter"))
    return graded_first.join(graded_latest, keys).select(
        *keys, "versions", "first_total", "latest_total", "first_letter", "latest_letter",
        (F.col("first_letter") != F.col("latest_letter")).alias("letter_changed"))


def cohort_report_from_raw_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows -> valid -> latest per key (by load time, then seq) -> cohorts."""
    valid = valid_marks(spark, base).withColumns({
        "bronze_loaded_at": F.col("loaded_at"),
        "business_key": F.lit(None).cast("string"),
        "record_hash": F.lit(None).cast("string"),
    })
    latest = hist.latest_per_key(valid, recency=["loaded_at", "seq"])
    return marts.cohort_analytics(silver_grades(latest), clock_column())


def current_grade_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Every grade that each upload added to the current graded table or replaced in it.

    Uploads count in order of their smallest seq, invalid rows included.
    """
    rows = marks(spark, base)
    arrival = hist.upload_order(rows).withColumnRenamed("_upload_order", "arrival")
    valid = split_valid(validate_marks(rows))[0].join(arrival, "batch_id")
    history = hist.new_versions(valid, order="arrival").select(*hist.HISTORY_COLUMNS, "arrival")
    changes = hist.current_row_changes(history)
    graded = warehouse_scores(clean_marks(changes))
    order = Window.partitionBy(*hist.KEY_COLUMNS).orderBy("arrival")
    before = F.lag("batch_id").over(order)
    return graded.select(
        "batch_id", "student_id", "semester", F.when(before.isNull(), "insert").otherwise("update").alias("change"),
        F.lag("total_score_100").over(order).alias("old_total"), F.col("total_score_100").alias("new_total"),
        F.lag("letter_grade").over(order).alias("old_letter"), F.col("letter_grade").alias("new_letter"))


# ------------------------------------------------------------------- gold

def student_progress_job(spark: SparkSession, base: str) -> DataFrame:
    """Each student's first and latest graded semester and how the grade moved."""
    return marts.student_progress(current_rows(spark, base))


def semester_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    """Each semester's mean grade and fail rate against the semester before."""
    return marts.semester_comparison(current_rows(spark, base))


def assessment_analysis_job(spark: SparkSession, base: str) -> DataFrame:
    """How hard each quiz and exam was, and how well it separated the students."""
    return marts.assessment_analysis(current_rows(spark, base))


def student_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.student_summary(current_rows(spark, base), clock_column())


def cohort_analytics_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.cohort_analytics(current_rows(spark, base), clock_column())


def attendance_analytics_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.attendance_analytics(current_rows(spark, base), clock_column())


def ml_features_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.ml_features(current_rows(spark, base), clock_column())


def at_risk_share_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.at_risk_share(marts.ml_features(current_rows(spark, base), clock_column()))


def grade_dashboard_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.grade_dashboard(marts.student_summary(current_rows(spark, base), clock_column()))


def top_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.top_cohorts(marts.cohort_analytics(current_rows(spark, base), clock_column()))


def gold_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, work_dir(spark, "gold_refresh"))
    ingest(wh, marks(spark, base))
    load_history(wh)
    refresh_silver(wh)
    return refresh_gold(wh, run_clock())


def warehouse_run_job(spark: SparkSession, base: str) -> DataFrame:
    """A full run into a fresh warehouse; returns its run-log row."""
    wh = Warehouse(spark, work_dir(spark, "warehouse_run"))
    clock = run_clock()
    return run_pipeline(wh, marks(spark, base), run_id=f"run-{clock:%Y%m%d%H%M%S}",
                        run_mode="full", clock=clock)


# -------------------------------------------------------------------- CSV

def mark_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mark_lines")


def read_marks_csv_job(spark: SparkSession, base: str) -> DataFrame:
    return csv_lines.read_marks_csv(mark_lines(spark, base))


def csv_header_check_job(spark: SparkSession, base: str) -> DataFrame:
    return csv_lines.csv_header_check(mark_lines(spark, base))


def coerce_marks_job(spark: SparkSession, base: str) -> DataFrame:
    return csv_lines.coerce_marks(mark_lines(spark, base))


def csv_marks_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Parse exports by position, validate, write staging and quarantine; return staging."""
    parsed = csv_lines.read_marks_csv(mark_lines(spark, base)) \
        .withColumn("semester", csv_lines.semester_of(F.col("file_name")))
    annotated = validate_marks(parsed)
    valid, invalid = split_valid(annotated)
    wh = Warehouse(spark, work_dir(spark, "csv_marks_ingest"))
    wh.replace(valid.select("file_name", "line_no", "semester", *MARK_SOURCE_COLUMNS), "staging")
    wh.replace(invalid, "quarantine")
    wh.replace(summary_row(spark, wh.rows("staging"), wh.rows("quarantine")),
               "validation_summary")
    return wh.read("staging")


def refresh_from_csv(wh: Warehouse, folder: str, clock: datetime | None = None) -> DataFrame:
    """Load a folder of exported CSV files into the warehouse; return the current grades with their files.

    Each file is one upload, and later file names replace earlier ones.  Every
    staged row names its file, semester, ingestion time and stage.  Loading
    the same files again changes nothing.
    """
    clock = clock or run_clock()
    name = F.col("file_name")
    rows = csv_lines.read_marks_csv(csv_lines.read_csv_folder(wh.spark, folder)).select(
        F.col("line_no").alias("seq"), name.alias("batch_id"), name.alias("source_file"),
        csv_lines.semester_of(F.concat(F.lit("exports/"), F.regexp_replace("file_name", "^exports/", ""))).alias("semester"),
        clock_column(clock).alias("loaded_at"), *MARK_SOURCE_COLUMNS)
    ingest(wh, hist.stamp_ingestion(rows, clock))
    load_history(wh, order="source_file")
    current = refresh_silver(wh, recency=["batch_id", "seq"])
    return current.select("student_id", "semester", F.col("batch_id").alias("source_file"), "name", "total_score_100",
                          "grade_10", "letter_grade", "attendance_ratio")


def at_risk_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Train the early-warning model on the current rows and score every row."""
    from gradeworks.operators.model import score_at_risk, train_at_risk

    features = materialize(marts.ml_features(current_rows(spark, base), clock_column()),
                           "at_risk_features")
    trained = train_at_risk(features)
    return score_at_risk(trained, features)
