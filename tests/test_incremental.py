"""Small loads change only what they touch, and leave the tables as one whole load does."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from gradeworks.operators.records import apply_roster_changes
from gradeworks.plans import warehouse_queries as jobs
from gradeworks.plans.warehouse import GOLD_TABLES, Warehouse, run_pipeline
from gradeworks.sources.stored_tables import StoredTables
from gradeworks.sources.tables import MARK_SOURCE_COLUMNS
from gradeworks.streaming.board import run_result_board
from gradeworks.streaming.outbox import StreamPaths
from tests.test_history_and_pipeline import ROW_DDL, mark


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_writes_only_changed_rows(spark):
    first = [mark(i, "u1", 6.0, student=i) for i in range(1, 9)] + [mark(9, "u1", 6.0, semester="02024"), mark(10, "u1", 6.0, semester="2024")]
    wh = Warehouse(spark, folder() + "/wh")
    run_pipeline(wh, spark.createDataFrame(first, ROW_DDL), "a", "full")
    # Of three rows one is a correction, one a new student and one is older than what is known.
    second = [mark(11, "u2", 10.0, student=1, hours=4), mark(12, "u2", 5.0, student=20, hours=4), mark(13, "u3", 9.0, student=2, hours=-4)]
    run_pipeline(wh, spark.createDataFrame(second, ROW_DDL), "b", "full")
    assert list(wh.last_commit("silver").rows.values()) == [10, 2]
    want = {(1, "2024-1"): 11, (20, "2024-1"): 12, (7, "02024"): 9, (7, "2024"): 10, **{(i, "2024-1"): i for i in range(2, 9)}}
    assert {(r.student_id, r.semester): r.seq for r in wh.read("silver").collect()} == want
    assert tuple(wh.read("silver_dedup_stats").first()) == (2, 11)
    # Many corrections are merged into the table at once.
    third = [mark(20 + i, "u4", 3.0, student=i, hours=9) for i in range(1, 9)]
    run_pipeline(wh, spark.createDataFrame(third, ROW_DDL), "c", "full")
    assert list(wh.last_commit("silver").rows.values()) == [11]
    assert {(r.student_id, r.semester): r.seq for r in wh.read("silver").collect()} == {
        **want, **{(i, "2024-1"): 20 + i for i in range(1, 9)}}


class Stop(BaseException):
    """Ends a run as if its process had been killed."""


def stop_at(monkeypatch, number: int, error: type[BaseException] = Stop) -> None:
    """Stop before the commit with this number, counted from now."""
    commits = iter(range(1, 1000))

    def commit(self, name, content, plain=StoredTables.commit):
        if next(commits) == number:
            raise error
        plain(self, name, content)

    monkeypatch.setattr(StoredTables, "commit", commit)


def test_stops_at_any_write_leave_the_tables_of_one_run(spark, monkeypatch):
    rows = spark.createDataFrame([mark(1, "u1", 6.0), mark(2, "u1", 11.0, student=9), mark(3, "u2", 7.0, hours=3)], ROW_DDL)
    clock = dt.datetime(2026, 1, 1)
    clean, stopped = Warehouse(spark, folder() + "/wh"), Warehouse(spark, folder() + "/wh")
    run_pipeline(clean, rows, "a", clock=clock)
    # A killed first write leaves such folders.
    tables = ["staging", "quarantine", "validation_summary", "bronze", "silver", "silver_dedup_stats", *GOLD_TABLES, "run_log"]
    for table in tables:
        Path(stopped.path(table), "data", "_folder=0000000001-x", "_temporary", "0").mkdir(parents=True)
    for number in (1, 4, 5, 8):  # the first staging, history, current and reporting tables
        with monkeypatch.context() as patch, pytest.raises(Stop):
            stop_at(patch, number)
            run_pipeline(stopped, rows, "a", clock=clock)
    run_pipeline(stopped, rows, "a", clock=clock)
    for table in tables[:-1]:
        assert rows_of(stopped.read(table)) == rows_of(clean.read(table)), table
    assert stopped.read("run_log").count() == 1


def test_grade_changes_replay_uploads_one_by_one(spark):
    # u3 was loaded before u2 though it arrived later, so it never becomes current; u4 repeats u1's content.
    uploads = [mark(1, "u1", 6.0, hours=1), mark(2, "u2", 7.0, hours=5), mark(3, "u3", 9.0, hours=2),
               mark(4, "u4", 6.0, hours=9), mark(5, "u5", 8.0, hours=9), mark(6, "u5", 8.5, student=8, hours=9)]
    base = folder()
    spark.createDataFrame(uploads, ROW_DDL).write.parquet(f"{base}/mark_rows.parquet")
    got = {(r.batch_id, r.student_id): r for r in jobs.current_grade_changes_job(spark, base).collect()}
    assert {k: r.change for k, r in got.items()} == {
        ("u1", 7): "insert", ("u2", 7): "update", ("u5", 7): "update", ("u5", 8): "insert"}
    assert got["u1", 7].old_total is None and got["u5", 7].old_total == got["u2", 7].new_total


def test_last_grade_changes_equal_current_table(spark, sf0001):
    changes = jobs.current_grade_changes_job(spark, sf0001)
    arrival = jobs.marks(spark, sf0001).groupBy("batch_id").agg(F.min("seq").alias("arrival"))
    last = changes.join(arrival, "batch_id").groupBy("student_id", "semester").agg(
        F.max_by(F.struct("batch_id", "new_total", "new_letter"), "arrival").alias("r"), F.count_if(F.col("change") == "insert"))
    want = jobs.current_rows(spark, sf0001).select(
        "student_id", "semester", F.struct("batch_id", "total_score_100", "letter_grade"), F.lit(1))
    assert rows_of(last) == rows_of(want)


HEADER = ",".join(MARK_SOURCE_COLUMNS)


def write_file(root: str, name: str, *lines: str) -> None:
    path = Path(root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (HEADER, *lines)))


def test_csv_folder_in_parts_equals_one_load(spark):
    # Made-up students; the second file corrects student 1 twice and has an invalid row.
    one = ("exports/2024-1/a.csv", "1,Ann,20,F,5,5,5,20,40,3.0,8,4", "2,Bo Li,20,M,5,5,5,20,40,3.0,8,4")
    two = ("exports/2024-1/b c.csv", "1,Ann,20,F,9,5,5,20,40,3.0,8,4", "", "1,Ann,20,F,7,5,5,20,40,3.0,8,4",
           "3,Cy,20,M,99,5,5,20,40,3.0,8,4")
    parts, whole = folder(), folder()
    by_parts, at_once = Warehouse(spark, folder() + "/wh"), Warehouse(spark, folder() + "/wh")
    write_file(parts, *one)
    jobs.refresh_from_csv(by_parts, parts, dt.datetime(2026, 1, 1))
    write_file(parts, *two)
    got = rows_of(jobs.refresh_from_csv(by_parts, parts, dt.datetime(2026, 1, 2)))
    write_file(whole, *one)
    write_file(whole, *two)
    assert got == rows_of(jobs.refresh_from_csv(at_once, whole)) == rows_of(jobs.refresh_from_csv(at_once, whole))
    assert [(r[0], r[2]) for r in got] == [(1, "exports/2024-1/b c.csv"), (2, "exports/2024-1/a.csv")]
    assert at_once.read("silver").filter("student_id = 1").first().quiz1_marks == 7.0
    assert [r.errors for r in at_once.read("quarantine").collect()] == [["invalid quiz1_marks"]]
    assert at_once.read("staging").filter("_source_file is null or _ingestion_ts is null").count() == 0


def test_result_board_across_restart(spark, monkeypatch):
    ddl = "event_id long, ts timestamp, student_id string, total_score double, grade string, pass_fail string"
    base, paths = folder(), StreamPaths(folder())
    day = [dt.datetime(2025, 1, d) for d in range(1, 9)]

    def send(*events):
        spark.createDataFrame(events, ddl).coalesce(1).write.mode("append").parquet(f"{base}/score_events.parquet")

    # Made-up events: padded ids, a late one, a repeated one, and two that do not count.
    send((1, day[3], " 0100", 70.0, "B", "PASS"), (2, day[1], "7", 50.0, "D", "PASS"), (3, day[5], "x1", 1.0, "F", "FAIL"))
    for number in (1, 2):  # stop before the first events, then before the first board, are stored
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            stop_at(patch, number, ValueError)
            run_result_board(spark, base, paths)
    run_result_board(spark, base, paths)
    send((4, day[2], "100", 90.0, "A", "PASS"), (1, day[3], " 0100", 70.0, "B", "PASS"), (5, day[1], "7 ", 60.0, "C", "PASS"))
    send((6, day[7], "7", None, "C", "PASS"), (4, day[2], "100", 90.0, "A", "PASS"))
    got = rows_of(run_result_board(spark, base, paths, max_files_per_trigger=1))
    assert got == [(100, 1, day[3], 70.0, "B", "PASS", 2), (7, 5, day[1], 60.0, "C", "PASS", 2)]
    assert rows_of(run_result_board(spark, base, paths)) == got


def test_many_claims_of_one_address(spark, sf0001):
    students = spark.read.parquet(f"{sf0001}/students.parquet")
    form = spark.read.parquet(f"{sf0001}/student_requests.parquet")
    made = spark.range(10_000).select(
        F.col("id").alias("seq"), F.lit(dt.datetime(2026, 1, 1)).alias("requested_at"), F.lit("create").alias("op"),
        (F.col("id") + 10**12).alias("student_id"), F.lit("Ann Lee").alias("name"), F.lit("one@example.org").alias("email"))
    requests = form.limit(0).unionByName(made, allowMissingColumns=True)
    outcomes = apply_roster_changes(students, requests).outcomes
    assert {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()} == {
        "created": 1, "duplicate_email": 9_999}
    assert outcomes.filter("outcome = 'created'").first().seq == 0
