"""The mark history fed by a stream of uploads.

The stream validates each arriving row and sends failures to a quarantine
sink.  Every micro-batch then appends the valid rows to a log and its changes to
the history: the rows that now belong to it and, should an earlier upload
turn up late, a mark for the versions that another upload no longer holds.
Nothing is ever rewritten, and reading the history only leaves marked rows out.

For every (business key, content hash) pair the history holds the rows of the
first upload (by its smallest seq) that brought it, as if all uploads had been
loaded in that order.  How uploads are split into micro-batches, and in
which order their parts arrive, makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeworks.operators import history as hist
from gradeworks.operators.validation import validate_marks
from gradeworks.session import materialize
from gradeworks.sources.stored_tables import StoredTables
from gradeworks.sources.tables import stream_table
from gradeworks.streaming.outbox import StreamPaths, run_to_sink

HOLDING = [*hist.VERSION_COLUMNS, "batch_id"]


def history_changes(new: DataFrame, known: DataFrame, uploads: DataFrame, arrival: int) -> DataFrame:
    """What the history gains and loses with the rows ``new`` of number ``arrival``.

    ``known`` holds the log's earlier rows, and ``uploads`` the smallest seq that each
    arrival brought of an upload.  Only versions in the new rows, or in uploads that
    turn out to be earlier than they seemed, can change hands.  Those rows move once, by
    version; of all other rows only the keys are read.  A loss may be marked repeatedly.
    """
    older = F.col("arrival") < arrival
    order = uploads.groupBy("batch_id").agg(
        F.min("first_seq").alias("now"), F.min(F.when(older, F.col("first_seq"))).alias("before"),
        F.bool_or(older).alias("known"))
    moved = order.where(F.col("known") & F.coalesce(F.col("now") < F.col("before"), F.col("now").isNotNull()))
    rows = new.unionByName(known.join(moved, "batch_id", "left_semi"))
    others = known.join(moved, "batch_id", "left_anti").select(*HOLDING, "arrival") \
        .join(rows.select(*hist.VERSION_COLUMNS), hist.VERSION_COLUMNS, "left_semi").distinct()

    version, holding = Window.partitionBy(*hist.VERSION_COLUMNS), Window.partitionBy(*HOLDING)
    holders = rows.withColumn("is_row", F.lit(True)).unionByName(others, allowMissingColumns=True) \
        .join(order.drop("known"), "batch_id").repartition(*hist.VERSION_COLUMNS)
    judged = holders.withColumn("since", F.min("arrival").over(holding)) \
        .withColumn("before", F.when(F.col("since") < arrival, F.col("before"))) \
        .withColumns({"holds": F.coalesce(F.col("now") == F.min("now").over(version), F.lit(False)),
                      "held": F.coalesce(F.col("before") == F.min("before").over(version), F.lit(False))})
    gained = F.col("is_row") & F.col("holds") & (~older | ~F.col("held"))
    changes = hist.stamp_batch(judged.where(gained | (F.col("held") & ~F.col("holds"))))
    named = [c if c in HOLDING else F.when(F.col("holds"), F.col(c)).alias(c) for c in hist.HISTORY_COLUMNS]
    return changes.select(*named, (~F.col("holds")).alias("lost"), F.lit(arrival).cast("long").alias("arrival"))


def store_arrival(valid: DataFrame, number: int, root: str) -> None:
    """Add the fingerprinted rows of one micro-batch to the tables below ``root``.

    Each table notes the number of its last micro-batch, so a micro-batch that
    is repeated after a stop does only what is still missing.
    """
    store = StoredTables(valid.sparkSession, root)

    def lacks(table: str) -> bool:
        last = store.last_commit(table)
        return last is None or last.note < number

    if lacks("log"):
        store.append(valid.withColumn("arrival", F.lit(number).cast("long")), "log", note=number)
    if lacks("uploads"):
        newest = list(store.last_commit("log").rows)[-1]
        brought = store.read("log", [newest]).groupBy("batch_id", "arrival").agg(F.min("seq").alias("first_seq"))
        store.append(brought, "uploads", note=number)
    if lacks("history"):
        *earlier, newest = store.last_commit("log").rows
        changes = history_changes(store.read("log", [newest]), store.read("log", earlier), store.read("uploads"), number)
        store.append(changes, "history", ["lost"], note=number, gathered=True)


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The version history as of the last micro-batch.

    What it lost is written first.  Spark then knows how little that is and joins it
    without moving the history.
    """
    changes = StoredTables(spark, root).read("history")
    lost = changes.where("lost").select(*[F.col(c).alias(f"_{c}") for c in [*HOLDING, "arrival"]]).distinct()
    lost = materialize(lost, "lost_versions")
    same = [F.col(c) == F.col(f"_{c}") for c in HOLDING]
    return changes.where("not lost").join(lost, [*same, F.col("arrival") < F.col("_arrival")], "left_anti") \
        .select(*hist.HISTORY_COLUMNS)


def run_history_stream(spark: SparkSession, base: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed every available upload into the history and return it."""
    root = paths.output("marks")
    annotated = validate_marks(stream_table(spark, base, "mark_rows", max_files_per_trigger))
    valid = hist.fingerprint_rows(annotated.filter("is_valid").drop("errors", "is_valid"))
    (valid.writeStream.foreachBatch(lambda batch, number: store_arrival(batch, number, root))
     .option("checkpointLocation", paths.checkpoint("marks")).trigger(availableNow=True).start().awaitTermination())
    run_to_sink(annotated.filter(~F.col("is_valid")).drop("is_valid"), paths, "quarantine")
    if not StoredTables(spark, root).exists("history"):  # nothing has arrived yet
        empty = spark.createDataFrame([], valid.schema)
        return hist.stamp_batch(empty).select(*hist.HISTORY_COLUMNS)
    return stored_history(spark, root)
