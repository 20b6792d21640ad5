"""Every student's latest result, kept current by a stream of score events.

Each micro-batch stores the events it brings for the first time and then the
board with them, and notes its number with both.  A batch repeated after a stop
does only what is not noted yet, so no event is lost or counted twice.  Events never expire: late ones count like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.sources.stored_tables import StoredTables
from gradeworks.sources.tables import stream_table
from gradeworks.streaming.outbox import StreamPaths

RESULT_COLUMNS = ["event_id", "ts", "total_score", "grade", "pass_fail"]
BOARD_DDL = ("student_id long, latest struct<ts:timestamp,event_id:long,total_score:double,grade:string,"
             "pass_fail:string>, results long")


def usable_results(events: DataFrame) -> DataFrame:
    """Events with a numeric student id and a full result; spaces and leading zeros of the id are dropped."""
    number = F.when(F.col("student_id").rlike(r"^ *[0-9]+ *\z"), F.trim("student_id").try_cast("long"))
    return events.select(number.alias("student_id"), *RESULT_COLUMNS) \
        .dropna(subset=["student_id", "total_score", "grade", "pass_fail"])


def _merge(batch: DataFrame, number: int, root: str) -> None:
    """Add the events of ``batch`` that were not seen before to the board; a repeated batch adds nothing."""
    store = StoredTables(batch.sparkSession, root)
    seen, board = store.last_commit("seen"), store.last_commit("board")
    if seen is None or seen.note < number:
        fresh = batch.dropDuplicates(["event_id"])
        if seen:
            fresh = fresh.join(store.read("seen").select("event_id"), "event_id", "left_anti")
        store.append(fresh, "seen", note=number)
    if board is None or board.note < number:
        newest = list(store.last_commit("seen").rows)[-1]
        rows = store.read("seen", [newest]).select(
            "student_id", F.struct("ts", "event_id", "total_score", "grade", "pass_fail").alias("latest"),
            F.lit(1).cast("long").alias("results"))
        if board:
            rows = rows.unionByName(store.read("board"))
        store.replace(rows.groupBy("student_id").agg(F.max("latest").alias("latest"), F.sum("results").alias("results")),
                      "board", note=number)


def run_result_board(spark: SparkSession, base: str, paths: StreamPaths,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed every available score event into the board and return it: one row per student."""
    root = paths.output("results")
    events = usable_results(stream_table(spark, base, "score_events", max_files_per_trigger))
    (events.writeStream.foreachBatch(lambda batch, number: _merge(batch, number, root))
     .option("checkpointLocation", paths.checkpoint("results")).trigger(availableNow=True).start().awaitTermination())
    store = StoredTables(spark, root)
    board = store.read("board") if store.exists("board") else spark.createDataFrame([], BOARD_DDL)
    return board.select("student_id", *[F.col(f"latest.{c}").alias(c) for c in RESULT_COLUMNS], "results")
