"""The warehouse pipeline: raw uploads -> staging -> history -> current -> reports.

Each stage reads the tables the previous stage wrote, so any stage can be
rerun on its own.  Tables live under one root folder:

* ``staging`` and ``quarantine``: the valid and invalid rows of the last
  ingest, replaced each run, with ``validation_summary`` beside them;
* ``bronze``: the append-only version history, partitioned by semester and
  load date;
* ``silver``: the current graded row per student and semester, partitioned
  by semester and letter grade.  A refresh adds only rows that changed; a key's
  newest row counts, so no stale copy of a regraded row shows.  When changes
  make up a good part of the table, it is written anew without old rows;
* ``student_summary``, ``cohort_analytics``, ``attendance_analytics`` and
  ``ml_features``: reporting tables, replaced whole;
* ``withdrawn_uploads``: uploads that never enter the history again (see ``plans.upkeep``);
* ``run_log``: one appended row per pipeline run.

A table's files count once a commit names them (see ``sources.stored_tables``),
so a run that stopped anywhere is completed by running it again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from gradeworks.operators import history as hist
from gradeworks.operators import marts
from gradeworks.operators.grading import silver_grades
from gradeworks.operators.validation import split_valid, validate_marks
from gradeworks.sources.stored_tables import StoredTables

GOLD_TABLES = ["student_summary", "cohort_analytics", "attendance_analytics", "ml_features"]
STAGES = ["marks_ingest", "bronze_history_load", "silver_refresh", "gold_refresh"]
# Stages each run mode runs, in order.
RUN_MODES = {
    "full": STAGES,
    "ingest_only": STAGES[:1],
    "bronze_only": STAGES[:2],
    "silver_only": STAGES[2:3],
    "gold_only": STAGES[3:],
}
BRONZE_PARTITIONS = ["semester", "bronze_loaded_date"]
SILVER_PARTITIONS = ["semester", "letter_grade"]
RUN_LOG_DDL = ("run_id string, run_mode string, pipeline_status string, "
               "stages array<struct<stage:string,status:string,duration_s:double,error:string>>, "
               "total_duration double, run_timestamp timestamp")


class Warehouse(StoredTables):
    """The warehouse tables below one root folder."""

    def read(self, name: str, folders: Sequence[str] | None = None, folder_column: str | None = None) -> DataFrame:
        if name != "silver" or folders or folder_column or len(self._changes()) < 2:
            return super().read(name, folders, folder_column)
        table = super().read(name, folder_column="_change")
        newest = Window.partitionBy(*hist.KEY_COLUMNS).orderBy(F.desc("_change"))
        return table.withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1").drop("_rank", "_change")

    def placed(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> DataFrame:
        # Hashes make up half of a compressed row, so they are derived again after the rows have moved.
        if name == "silver":  # marks are cleaned there, so the content hash has to move too
            return hist.add_key(super().placed(df.drop("business_key"), name, partition_by)).select(*df.columns)
        if name != "bronze":
            return super().placed(df, name, partition_by)
        rows = super().placed(df.drop(*hist.VERSION_COLUMNS), name, partition_by)
        return hist.fingerprint_rows(rows).select(*df.columns)

    def _changes(self) -> list[int]:
        """The rows of each refresh since the current table was last written whole."""
        commit = self.last_commit("silver")
        return list(commit.rows.values()) if commit else []


# --------------------------------------------------------------------- stages

def ingest(wh: Warehouse, marks: DataFrame, uploads: Sequence[str] | None = None) -> DataFrame:
    """Validate raw rows; write valid rows as staging and the rest to quarantine.

    Returns the validation summary (total, valid, invalid, pass rate).
    """
    if uploads is not None:
        marks = marks.filter(F.col("batch_id").isin(list(uploads)))
    annotated = validate_marks(marks)
    valid, invalid = split_valid(annotated)
    wh.replace(valid, "staging")
    wh.replace(invalid, "quarantine")
    summary = summary_row(wh.spark, wh.rows("staging"), wh.rows("quarantine"))
    wh.replace(summary, "validation_summary")
    return summary


def summary_row(spark: SparkSession, valid: int, invalid: int) -> DataFrame:
    """The validation summary from the two counts.

    Python's ``round`` is half to even on the binary value, the service
    rounding the rate uses.
    """
    total = valid + invalid
    rate = round(valid / total * 100, 2) if total else 0.0
    return spark.createDataFrame([(total, valid, invalid, float(rate))],
                                 "total long, valid long, invalid long, pass_rate double")


def is_among(column: str, values: Sequence[str | None]) -> Column:
    """Whether a column has one of ``values``, of which one may be NULL."""
    found = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in values else found


def load_history(wh: Warehouse, order: str = "seq") -> DataFrame:
    """Append the staging rows whose (key, hash) pair is new to the history.

    Only history partitions of the staged semesters are read for the
    comparison.  Replaying an upload appends nothing, and rerunning a load
    that stopped partway appends what is missing.  ``order`` is the column
    whose smallest value orders the uploads.
    """
    staged = wh.read("staging")
    if wh.exists("withdrawn_uploads"):
        staged = staged.join(wh.read("withdrawn_uploads"), "batch_id", "left_anti")
    current = None
    if wh.exists("bronze"):
        semesters = [r[0] for r in staged.select("semester").distinct().collect()]
        current = wh.read("bronze").filter(is_among("semester", semesters))
    new_rows = hist.new_versions(staged, current, order, rows=wh.rows("staging")).select(*hist.HISTORY_COLUMNS)
    wh.append(new_rows, "bronze", partition_by=BRONZE_PARTITIONS, gathered=True)
    return wh.read("bronze").select(*hist.HISTORY_COLUMNS)


def refresh_silver(wh: Warehouse, recency: list[str] | None = None) -> DataFrame:
    """Bring the current graded table up to date with the history.

    Only history that no refresh has covered yet is read.  Of each key there, the
    newest row by ``recency`` is graded and written if it is newer than the
    key's current row, so a small load writes few rows.  No key is ever removed.
    """
    recency = recency or hist.RECENCY
    history, current = wh.last_commit("bronze"), wh.last_commit("silver")
    if history is None:
        raise FileNotFoundError("the history has not been loaded yet")
    covered = current.note if current else []
    fresh = [folder for folder in history.rows if folder not in covered]
    if fresh or current is None:
        changed = hist.add_key(hist.latest_per_key(wh.read("bronze", fresh).drop("business_key"), recency))
        if current:
            semesters = [r[0] for r in changed.select("semester").distinct().collect()]
            known = wh.read("silver").filter(is_among("semester", semesters)).select(
                *[F.col(k).alias(f"_{k}") for k in hist.KEY_COLUMNS], F.struct(*recency).alias("_recency"))
            same = [changed[k].eqNullSafe(known[f"_{k}"]) for k in hist.KEY_COLUMNS]
            changed = changed.join(known, [*same, known["_recency"] >= F.struct(*[changed[c] for c in recency])], "left_anti")
        wh.append(silver_grades(changed), "silver", SILVER_PARTITIONS, note=list(history.rows))
        whole, *changes = wh._changes()
        if 2 * sum(changes) > whole:
            wh.replace(wh.read("silver"), "silver", SILVER_PARTITIONS, note=list(history.rows))
    silver = wh.read("silver")
    kept = silver.count()
    wh.replace(wh.spark.createDataFrame([(wh.rows("bronze") - kept, kept)], "rows_removed long, rows_kept long"),
               "silver_dedup_stats")
    return silver


def refresh_gold(wh: Warehouse, clock: datetime) -> DataFrame:
    """Replace the four reporting tables; return (table_name, row_count)."""
    silver = wh.read("silver")
    stamp = F.lit(clock).cast("timestamp")
    builders: dict[str, Callable[[DataFrame], DataFrame]] = {
        "student_summary": lambda s: marts.student_summary(s, stamp),
        "cohort_analytics": lambda s: marts.cohort_analytics(s, stamp),
        "attendance_analytics": lambda s: marts.attendance_analytics(s, stamp),
        "ml_features": lambda s: marts.ml_features(s, stamp),
    }
    counts = []
    for name in GOLD_TABLES:
        wh.replace(builders[name](silver), name)
        counts.append((name, wh.rows(name)))
    return wh.spark.createDataFrame(counts, "table_name string, row_count long")


# ------------------------------------------------------------------- pipeline

def run_pipeline(wh: Warehouse, marks: DataFrame, run_id: str, run_mode: str = "full",
                 uploads: Sequence[str] | None = None, clock: datetime | None = None) -> DataFrame:
    """Run the stages of ``run_mode`` in order, stop at the first failure, log the run.

    An unknown mode runs nothing and is logged as FAILED with no stages.
    The run-log row is appended to ``run_log`` and returned.
    """
    clock = clock or datetime.now().replace(microsecond=0)
    actions: dict[str, Callable[[], object]] = {
        "marks_ingest": lambda: ingest(wh, marks, uploads),
        "bronze_history_load": lambda: load_history(wh),
        "silver_refresh": lambda: refresh_silver(wh),
        "gold_refresh": lambda: refresh_gold(wh, clock),
    }
    started = time.monotonic()
    stages: list[Row] = []
    status = "SUCCESS" if run_mode in RUN_MODES else "FAILED"
    for stage in RUN_MODES.get(run_mode, []):
        t0 = time.monotonic()
        try:
            actions[stage]()
            stages.append(Row(stage=stage, status="SUCCESS",
                              duration_s=round(time.monotonic() - t0, 3), error=None))
        except Exception as exc:  # the log records the failure, then stops
            stages.append(Row(stage=stage, status="FAILED",
                              duration_s=round(time.monotonic() - t0, 3),
                              error=f"{type(exc).__name__}: {exc}"))
            status = "FAILED"
            break
    log = wh.spark.createDataFrame(
        [(run_id, run_mode, status, stages, round(time.monotonic() - started, 3), clock)], RUN_LOG_DDL)
    wh.append(log, "run_log")
    return wh.read("run_log").filter(F.col("run_id") == run_id)
