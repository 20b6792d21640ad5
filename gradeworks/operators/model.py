"""At-risk prediction before final marks exist.

A logistic regression (Spark ML, trained across the cluster) learns the
at-risk label of the model-ready features from what is known before the
final exam: quizzes, midterm, prior GPA and attendance.  Students are split
into training and held-out sets by a hash of their id, so every semester of
one student lands on the same side and the held-out accuracy is honest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inputs known before the final exam.
EARLY_FEATURES = [
    "quiz1_marks", "quiz2_marks", "quiz3_marks", "quiz_total_30", "midterm_marks",
    "midterm_component_20", "previous_gpa", "lectures_attended", "labs_attended",
    "attendance_ratio",
]
LABEL = "label_at_risk"
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


@dataclass
class AtRiskModel:
    model: PipelineModel
    holdout_accuracy: float | None


def holdout_flag(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "is_holdout", F.pmod(F.xxhash64("student_id"), F.lit(HOLDOUT_BUCKETS)) == 0)


def train_at_risk(features: DataFrame, max_iter: int = 50) -> AtRiskModel:
    """Fit on the training students; report accuracy on the held-out ones."""
    data = holdout_flag(features).withColumn(LABEL, F.col(LABEL).cast("double")).cache()
    stages = [
        VectorAssembler(inputCols=EARLY_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol=LABEL, maxIter=max_iter,
                           regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(data.filter(~F.col("is_holdout")))
    scored = model.transform(data.filter("is_holdout"))
    acc = scored.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0]
    data.unpersist()
    return AtRiskModel(model, acc)


def score_at_risk(trained: AtRiskModel, features: DataFrame) -> DataFrame:
    """Per feature row: the predicted at-risk probability and label."""
    scored = trained.model.transform(holdout_flag(features).withColumn(LABEL, F.col(LABEL).cast("double")))
    return scored.select(
        "student_id", "semester", F.col(LABEL).cast("int").alias(LABEL),
        vector_to_array("probability")[1].alias("risk_probability"),
        F.col("prediction").cast("int").alias("predicted_at_risk"),
        "is_holdout")
