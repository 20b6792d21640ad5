"""Paged JSON score listings: ``{"total": n, "items": [score, ...]}`` per line.

Pages are formed inside each partition (at most ``page_size`` rows each),
so writing them needs no global ordering, and parsing them is a plain
schema-on-read JSON scan followed by ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gradeworks.sources.tables import MARK_SOURCE_SCHEMA

SCORE_ITEM_DDL = (
    "id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MARK_SOURCE_SCHEMA.fields)
    + ", quiz_score double, midterm_score double, final_score double, total_score double, "
      "grade string, grade_point double, pass_fail string, is_pass boolean, "
      "performance_tier string, attendance_rate double, is_deleted boolean"
)
SCORE_ITEM_COLUMNS = [c.split(" ")[0] for c in SCORE_ITEM_DDL.split(", ")]


def page_schema(spark: SparkSession) -> StructType:
    item = spark.createDataFrame([], SCORE_ITEM_DDL).schema
    return StructType([StructField("total", LongType()), StructField("items", ArrayType(item))])


def write_score_pages(scores: DataFrame, path: str, page_size: int = 100) -> None:
    """Write ``scores`` as JSON pages of at most ``page_size`` items."""
    if not 1 <= page_size <= 100:
        raise ValueError("page_size must be between 1 and 100")
    rows = scores.select(*SCORE_ITEM_COLUMNS)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    row_id = F.monotonically_increasing_id()
    local = row_id - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    paged = rows.withColumns({"_part": F.spark_partition_id(),
                              "_page": F.floor(local / page_size)})
    pages = paged.groupBy("_part", "_page").agg(
        F.collect_list(F.struct(*SCORE_ITEM_COLUMNS)).alias("items"))
    pages.crossJoin(total).select("total", "items").write.mode("errorifexists").json(path)  # one row


def read_scores_json(spark: SparkSession, path: str) -> DataFrame:
    """Parse every page under ``path`` into one score row per item."""
    pages = spark.read.schema(page_schema(spark)).json(path)
    return pages.select(F.inline("items")).select(*SCORE_ITEM_COLUMNS)


def page_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per page: the stated total and the number of items it holds."""
    pages = spark.read.schema(page_schema(spark)).json(path)
    return pages.select("total", F.size("items").alias("items"))
