"""Loads in parts, wide and oversized CSV cells, means, correlations, and live lookups."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gradeworks.functions.numeric import mean_half_up, safe_corr
from gradeworks.operators.history import HISTORY_COLUMNS, new_versions
from gradeworks.operators.notifications import notification_inbox
from gradeworks.operators.records import lookup_live_students
from gradeworks.sources.tables import MARK_SOURCE_COLUMNS


def test_uploads_in_parts_and_stopped_loads_end_as_one_clean_load(spark, sf0001):
    marks = spark.read.parquet(os.path.join(sf0001, "mark_rows.parquet"))
    clean = new_versions(marks).select(*HISTORY_COLUMNS)
    part = clean.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == 0).persist()
    again = new_versions(marks, part).select(*HISTORY_COLUMNS).persist()
    both = part.union(again)
    assert 0 < again.count() < clean.count() == both.count()
    assert both.exceptAll(clean).count() == 0
    assert new_versions(marks, clean).count() == 0


def test_means_round_once_and_constant_columns_have_no_correlation(spark):
    assert spark.createDataFrame([(12.3449999999,)], "x double").select(mean_half_up(F.col("x"), 2)).first()[0] == 12.34
    frame = spark.range(200).select(F.lit(0.1).alias("x"), (F.col("id") / 7).alias("y")).repartition(8)
    assert frame.select(safe_corr(F.col("x"), F.col("y"))).first()[0] is None


def test_unread_inbox_is_numbered_anew(spark):
    rows = [(1, "a", False, "2024-01-01"), (2, "a", True, "2024-01-02"), (3, "a", False, "2024-01-03"), (4, "a", None, "2024-01-04")]
    notes = spark.createDataFrame(rows, "id long, recipient_id string, is_read boolean, created_at string") \
        .withColumn("created_at", F.col("created_at").cast("timestamp"))
    got = notification_inbox(notes, unread_only=True).collect()
    assert {(r.id, r.inbox_position, r.unread_total) for r in got} == {(3, 1, 2), (1, 2, 2)}


def test_only_live_students_are_found(spark, sf0001):
    students = spark.read.parquet(os.path.join(sf0001, "students.parquet"))
    keys = students.select("student_id").union(spark.createDataFrame([(-5,), (None,)], "student_id long"))
    got = lookup_live_students(students, keys)
    assert got.count() == students.count() + 1
    assert got.where("found").count() == students.where("is_deleted = false").count()
