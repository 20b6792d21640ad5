"""Parquet table access by name, as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The twelve source columns of a raw mark row, in file order.
MARK_SOURCE_COLUMNS = [
    "student_id", "name", "age", "gender",
    "quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks", "final_marks",
    "previous_gpa", "lectures_attended", "labs_attended",
]

MARK_SOURCE_SCHEMA = StructType([
    StructField("student_id", LongType()),
    StructField("name", StringType()),
    StructField("age", IntegerType()),
    StructField("gender", StringType()),
    StructField("quiz1_marks", DoubleType()),
    StructField("quiz2_marks", DoubleType()),
    StructField("quiz3_marks", DoubleType()),
    StructField("midterm_marks", DoubleType()),
    StructField("final_marks", DoubleType()),
    StructField("previous_gpa", DoubleType()),
    StructField("lectures_attended", IntegerType()),
    StructField("labs_attended", IntegerType()),
])

MARK_SOURCE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MARK_SOURCE_SCHEMA.fields)

# Upload metadata that precedes the source columns in mark_rows.
MARK_ROW_COLUMNS = ["seq", "batch_id", "source_file", "semester", "loaded_at"] + MARK_SOURCE_COLUMNS

SCORE_MARK_COLUMNS = ["quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks", "final_marks"]

SCORE_RECORD_COLUMNS = [
    "id", "student_id", "name", "age", "gender", *SCORE_MARK_COLUMNS,
    "previous_gpa", "lectures_attended", "labs_attended",
    "created_at", "updated_at", "is_deleted",
]

STUDENT_COLUMNS = [
    "id", "student_id", "name", "age", "gender", "email", "previous_gpa",
    "role", "status", "created_at", "updated_at", "is_deleted",
]

NOTIFICATION_COLUMNS = [
    "id", "recipient_id", "recipient_email", "channel", "event_type", "title",
    "body", "status", "error_msg", "sent_at", "created_at", "is_read",
]

BOOLEAN = BooleanType()


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan the table ``name`` stored under ``base``; fail clearly if it is absent."""
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    return spark.read.parquet(path)


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table ``name`` under ``base`` as a file stream.

    The table may be a single Parquet file or a folder of them; new files
    that appear later are picked up by the running stream.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    # A single file: watch its folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
