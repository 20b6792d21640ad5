"""Notification jobs over a folder of tables, each taking ``(spark, base)``.

``base`` holds ``score_events``, ``risk_events``, ``message_requests``,
``notifications``, ``read_requests`` and ``score_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeworks.operators import notifications as notes
from gradeworks.operators import reports
from gradeworks.plans.warehouse import Warehouse
from gradeworks.plans.warehouse_queries import clock_column
from gradeworks.session import materialize, work_dir
from gradeworks.sources.tables import read_table


def create_notifications_job(spark: SparkSession, base: str) -> DataFrame:
    return notes.create_notifications(read_table(spark, base, "message_requests"))


def fan_out_notifications_job(spark: SparkSession, base: str) -> DataFrame:
    """Fan out accepted requests; record sent counts and rejected requests beside the rows."""
    requests = read_table(spark, base, "message_requests")
    wh = Warehouse(spark, work_dir(spark, "fan_out_notifications"))
    wh.replace(notes.sent_per_request(requests), "sent_per_request")
    wh.replace(notes.judge_message_requests(requests).filter(~F.col("accepted")), "rejected")
    return notes.fan_out(requests)


def score_posted_notifications_job(spark: SparkSession, base: str) -> DataFrame:
    return notes.render_score_posted(read_table(spark, base, "score_events"))


def at_risk_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """Render alerts; record the sent count per event beside the rows."""
    events = read_table(spark, base, "risk_events")
    wh = Warehouse(spark, work_dir(spark, "at_risk_alerts"))
    wh.replace(notes.alerts_sent_per_event(events), "sent_per_event")
    return notes.render_risk_alerts(events)


def risk_alerts_from_scores_job(spark: SparkSession, base: str) -> DataFrame:
    live = reports.live_scores(read_table(spark, base, "score_records"))
    return notes.render_alerts_from_risk_list(reports.at_risk_students(live), clock_column())


def mark_read_job(spark: SparkSession, base: str) -> DataFrame:
    """Outcome per single-message request; the next outbox is written beside it."""
    outbox = read_table(spark, base, "notifications")
    singles = read_table(spark, base, "read_requests").filter(F.col("notification_id").isNotNull())
    wh = Warehouse(spark, work_dir(spark, "mark_read"))
    wh.replace(notes.apply_read_receipts(outbox, singles), "notifications")
    return notes.mark_read(outbox, singles)


def mark_all_read_job(spark: SparkSession, base: str) -> DataFrame:
    """Messages per mark-all recipient; the next outbox is written beside it."""
    outbox = read_table(spark, base, "notifications")
    everyone = read_table(spark, base, "read_requests").filter(F.col("notification_id").isNull())
    wh = Warehouse(spark, work_dir(spark, "mark_all_read"))
    wh.replace(notes.apply_read_receipts(outbox, everyone), "notifications")
    return notes.mark_all_read(outbox, everyone)


def read_receipts_apply_job(spark: SparkSession, base: str) -> DataFrame:
    """Apply read requests and write the next outbox; return it."""
    before = read_table(spark, base, "notifications")
    requests = read_table(spark, base, "read_requests")
    wh = Warehouse(spark, work_dir(spark, "read_receipts_apply"))
    wh.replace(notes.apply_read_receipts(before, requests), "notifications")
    after = wh.read("notifications")
    wh.replace(notes.read_receipt_counts(before, after, requests), "changed_per_kind")
    return after


def notification_inbox_job(spark: SparkSession, base: str) -> DataFrame:
    return notes.notification_inbox(read_table(spark, base, "notifications"))


def add_to_outbox(wh: Warehouse, rows: DataFrame, table: str) -> int:
    """Append stored rendered rows with ids above the largest in use; return their count."""
    current = wh.read(table)
    added = rows.count()
    if added:
        base = current.agg(F.max("id")).first()[0] or 0
        wh.append(rows.withColumns({
            "id": F.lit(base + 1) + F.monotonically_increasing_id(),
            "error_msg": F.lit(None).cast("string"),
            "created_at": F.col("sent_at"),
        }).select(*current.columns), table)
    return added


def append_to_outbox(wh: Warehouse, rendered: DataFrame, table: str) -> int:
    """Append the rendered rows that the outbox does not hold yet; return the count.

    Rows are known by their origin (source, source_id, position).  Of a
    redelivered event's equal copies, as many are added as the outbox lacks,
    so a rerun completes an append that stopped partway.
    """
    origin = ["source", "source_id", "position"]
    held = wh.read(table).filter(F.col("source").isNotNull()).groupBy(*origin).agg(F.count(F.lit(1)).alias("_held"))
    copies = Window.partitionBy(*origin).orderBy("recipient_id")
    fresh = rendered.withColumn("_copy", F.row_number().over(copies)).join(held, origin, "left") \
        .filter(F.col("_copy") > F.coalesce("_held", F.lit(0))).drop("_copy", "_held")
    return add_to_outbox(wh, materialize(fresh, "outbox_candidates"), table)


def outbox_rows(spark: SparkSession, base: str) -> DataFrame:
    """All outbox rows the three event sources render."""
    return notes.render_score_posted(read_table(spark, base, "score_events")).unionByName(
        notes.render_risk_alerts(read_table(spark, base, "risk_events"))).unionByName(
        notes.fan_out(read_table(spark, base, "message_requests")))


def notification_outbox_build_job(spark: SparkSession, base: str) -> DataFrame:
    """Render all three sources and append them to a copy of the outbox, twice.

    The second append adds nothing: rows already appended from the same
    source rows are recognised by their origin columns.
    """
    wh = Warehouse(spark, work_dir(spark, "notification_outbox_build"))
    existing = read_table(spark, base, "notifications")
    wh.replace(existing.withColumns({
        "source": F.lit(None).cast("string"), "source_id": F.lit(None).cast("long"),
        "position": F.lit(None).cast("int")}), "notifications")
    rendered = outbox_rows(spark, base)
    rejected = notes.rejected_score_events(read_table(spark, base, "score_events")).select(
        F.lit("score_events").alias("source"), F.col("event_id").alias("source_id"), "reason") \
        .unionByName(notes.judge_message_requests(read_table(spark, base, "message_requests"))
                     .filter(~F.col("accepted")).select(
                         F.lit("message_requests").alias("source"),
                         F.col("request_id").alias("source_id"), "reason")) \
        .unionByName(notes.rejected_risk_items(read_table(spark, base, "risk_events")).select(
            F.lit("risk_events").alias("source"), F.col("event_id").alias("source_id"), "reason"))
    wh.replace(rejected, "rejected")
    for _ in range(2):
        append_to_outbox(wh, rendered, "notifications")
    return wh.read("notifications").filter(F.col("source").isNotNull()).select(*notes.OUTBOX_COLUMNS)


def inbox_unread_view_job(spark: SparkSession, base: str) -> DataFrame:
    """Every recipient's unread messages, newest first and numbered anew."""
    return notes.notification_inbox(read_table(spark, base, "notifications"), unread_only=True).drop("inbox_total")


def message_reach_job(spark: SparkSession, base: str) -> DataFrame:
    """How many messages of each kind are read, and how soon."""
    return notes.message_reach(read_table(spark, base, "notifications"), read_table(spark, base, "read_requests"))
