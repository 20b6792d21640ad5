"""Estimates stay within their stated error; the early-warning model beats the base rate."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gradeworks.operators.model import score_at_risk, train_at_risk
from gradeworks.plans import warehouse_queries as W
from gradeworks.operators import marts


def test_distinct_students_within_three_percent(spark, sf001):
    exact = {r.semester: r.n for r in W.valid_marks(spark, sf001).groupBy("semester")
             .agg(F.countDistinct("student_id").alias("n")).collect()}
    got = {r.semester: r.students for r in W.approx_students_per_semester_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.03 * exact[s] for s in exact)


def test_percentiles_within_rank_error(spark, sf001):
    grades = {}
    for r in W.current_rows(spark, sf001).select("semester", "grade_10").collect():
        grades.setdefault(r.semester, []).append(r.grade_10)
    got = W.grade_percentiles_job(spark, sf001).collect()
    assert len(got) == 4 * len(grades)
    for r in got:
        values = sorted(grades[r.semester])
        n = len(values)
        target = math.ceil(r.p * n)
        slack = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.grade_10]
        assert any(abs(p - target) <= slack for p in positions), (r, target)


def test_early_warning_model_beats_base_rate(spark, sf001):
    features = marts.ml_features(W.current_rows(spark, sf001), F.current_timestamp()).cache()
    trained = train_at_risk(features)
    share = features.agg(F.avg("label_at_risk")).first()[0]
    assert trained.holdout_accuracy > max(share, 1 - share)
    scored = score_at_risk(trained, features)
    assert scored.count() == features.count()
    assert scored.filter((F.col("risk_probability") < 0) | (F.col("risk_probability") > 1)).count() == 0
