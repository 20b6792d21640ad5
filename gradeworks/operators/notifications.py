"""Outbox rows from events and message requests, and read receipts.

Every renderer returns rows of one outbox shape, keyed by where they came
from (``source``, ``source_id``, ``position``), so the same event always
renders the same row and a rerun can be recognised.  Delivery itself is
out of scope: rows are written with status 'sent'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.text import double_text
from gradeworks.operators.ordered import next_after, position_in_key, sum_before

OUTBOX_COLUMNS = [
    "source", "source_id", "position", "recipient_id", "recipient_email", "channel",
    "event_type", "title", "body", "status", "sent_at", "is_read",
]
CHANNELS = ["email", "push", "in_app"]
DEFAULT_CHANNEL = "in_app"
DEFAULT_RISK_LEVEL = "MEDIUM"
PASS_ICON = "✅"
FAIL_ICON = "❌"
ALERT_ICON = "⚠️"


def outbox_row(source: str, source_id: Column, position: Column, recipient_id: Column,
               recipient_email: Column, channel: Column, event_type: Column, title: Column,
               body: Column, sent_at: Column) -> list[Column]:
    """The outbox columns, in order, for one rendered message."""
    return [
        F.lit(source).alias("source"), source_id.cast("long").alias("source_id"),
        position.cast("int").alias("position"), recipient_id.cast("string").alias("recipient_id"),
        recipient_email.cast("string").alias("recipient_email"), channel.alias("channel"),
        event_type.alias("event_type"), title.alias("title"), body.alias("body"),
        F.lit("sent").alias("status"), sent_at.cast("timestamp").alias("sent_at"),
        F.lit(False).alias("is_read"),
    ]


# ------------------------------------------------------------- score posted

def score_posted_accepted(events: DataFrame) -> Column:
    return F.col("total_score").isNotNull() & F.col("grade").isNotNull() \
        & F.col("pass_fail").isNotNull()


def render_score_posted(events: DataFrame, source: str = "score_events",
                        source_id: str = "event_id", sent_at: str = "ts") -> DataFrame:
    """One score-posted message per accepted event (total, grade and verdict present).

    By e-mail when an address is given, else in-app.  A redelivered event
    renders an identical second row.
    """
    email = F.col("student_email")
    total = double_text(F.col("total_score"))
    icon = F.when(F.col("pass_fail") == "PASS", F.lit(PASS_ICON)).otherwise(F.lit(FAIL_ICON))
    title = F.concat(icon, F.lit(" Result: "), F.col("pass_fail"), F.lit(" — "), total, F.lit("/100"))
    body = F.concat(F.lit("Student "), F.col("student_id"), F.lit(": total_score="), total,
                    F.lit(", grade="), F.col("grade"), F.lit(", result="), F.col("pass_fail"),
                    F.lit("."))
    channel = F.when(email.isNotNull() & (email != ""), F.lit("email")).otherwise(F.lit("in_app"))
    return events.filter(score_posted_accepted(events)).select(*outbox_row(
        source, F.col(source_id), F.lit(0), F.col("student_id"), email, channel,
        F.lit("score_posted"), title, body, F.col(sent_at)))


def rejected_score_events(events: DataFrame) -> DataFrame:
    """Quarantine: events missing a total, grade or verdict."""
    return events.filter(~score_posted_accepted(events)) \
        .withColumn("reason", F.lit("missing field"))


# ------------------------------------------------------------------ at risk

def alert_text(student_id: Column, level: Column, total: Column) -> tuple[Column, Column]:
    level = F.coalesce(level, F.lit(DEFAULT_RISK_LEVEL))
    total_text = F.coalesce(double_text(total), F.lit("?"))
    title = F.concat(F.lit(f"{ALERT_ICON} At-Risk Alert — Student "), student_id)
    body = F.concat(F.lit("Student "), student_id, F.lit(" is "), level,
                    F.lit(" risk. Total score: "), total_text,
                    F.lit(". Please contact for support."))
    return title, body


def render_risk_alerts(events: DataFrame) -> DataFrame:
    """One in-app alert per listed student with an id, in list order."""
    items = events.select("event_id", "ts", F.posexplode("students").alias("_pos", "_s"))
    items = items.filter(F.col("_s.student_id").isNotNull())
    sid = F.col("_s.student_id")
    title, body = alert_text(sid, F.col("_s.risk_level"), F.col("_s.total_score"))
    return items.select(*outbox_row(
        "risk_events", F.col("event_id"), F.col("_pos"), sid, F.lit(None), F.lit("in_app"),
        F.lit("at_risk_alert"), title, body, F.col("ts")))


def rejected_risk_items(events: DataFrame) -> DataFrame:
    """Quarantine: list elements without a student id, with their event and position."""
    items = events.select("event_id", "ts", F.posexplode("students").alias("position", "student"))
    return items.filter(F.col("student.student_id").isNull()) \
        .withColumn("reason", F.lit("missing student_id"))


def alerts_sent_per_event(events: DataFrame) -> DataFrame:
    """Alerts rendered per at-risk event (0 for empty lists)."""
    listed = F.filter(F.coalesce(F.col("students"), F.array()), lambda s: s["student_id"].isNotNull())
    return events.select("event_id", F.size(listed).cast("long").alias("sent"))


def render_alerts_from_risk_list(at_risk: DataFrame, clock: Column) -> DataFrame:
    """Alerts for the at-risk list of live scores (one per row)."""
    sid = F.col("student_id").cast("string")
    title, body = alert_text(sid, F.col("risk_level"), F.col("total_score"))
    return at_risk.select(*outbox_row(
        "score_records", F.col("id"), F.lit(0), sid, F.lit(None), F.lit("in_app"),
        F.lit("at_risk_alert"), title, body, clock))


# ------------------------------------------------------------- bulk messages

def judge_message_requests(requests: DataFrame) -> DataFrame:
    """Resolve the channel and accept or reject each bulk message request."""
    channel = F.coalesce(F.col("channel"), F.lit(DEFAULT_CHANNEL))
    missing = F.col("event_type").isNull() | F.col("title").isNull() | F.col("body").isNull()
    bad_recipient = F.exists(F.coalesce(F.col("recipient_ids"), F.array()), lambda r: r.isNull())
    reason = F.when(~channel.isin(*CHANNELS), F.lit("bad channel")) \
        .when(missing, F.lit("missing field")) \
        .when(bad_recipient, F.lit("bad recipient"))
    return requests.withColumns({"channel": channel, "reason": reason}) \
        .withColumn("accepted", F.col("reason").isNull())


def create_notifications(requests: DataFrame) -> DataFrame:
    return judge_message_requests(requests).select("request_id", "channel", "accepted", "reason")


def fan_out(requests: DataFrame) -> DataFrame:
    """One outbox row per recipient of each accepted request, repeats included."""
    judged = judge_message_requests(requests).filter("accepted")
    items = judged.select("request_id", "ts", "channel", "event_type", "title", "body",
                          F.posexplode("recipient_ids").alias("_pos", "_rid"))
    return items.select(*outbox_row(
        "message_requests", F.col("request_id"), F.col("_pos"), F.col("_rid"), F.lit(None),
        F.col("channel"), F.col("event_type"), F.col("title"), F.col("body"), F.col("ts")))


def sent_per_request(requests: DataFrame) -> DataFrame:
    """Rows sent per accepted request (0 for an empty list)."""
    judged = judge_message_requests(requests).filter("accepted")
    return judged.select("request_id", F.size("recipient_ids").cast("long").alias("sent"))


# ------------------------------------------------------------ read receipts

def mark_read(notifications: DataFrame, requests: DataFrame) -> DataFrame:
    """Per single-message request: 'updated' when id and owner match, else 'not_found'."""
    singles = requests.filter(F.col("notification_id").isNotNull())
    owners = notifications.select(F.col("id").alias("notification_id"),
                                  F.col("recipient_id").alias("_owner"))
    joined = singles.join(owners, "notification_id", "left")
    hit = F.coalesce(F.col("_owner") == F.col("recipient_id"), F.lit(False))
    return joined.select("seq", "notification_id",
                         F.when(hit, F.lit("updated")).otherwise(F.lit("not_found")).alias("outcome"))


def mark_all_read(notifications: DataFrame, requests: DataFrame) -> DataFrame:
    """Per distinct recipient of mark-all requests: how many messages they own."""
    wanted = requests.filter(F.col("notification_id").isNull()).select("recipient_id").distinct()
    owned = notifications.groupBy("recipient_id").agg(F.count(F.lit(1)).alias("messages"))
    return wanted.join(owned, "recipient_id", "left") \
        .select("recipient_id", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))


def apply_read_receipts(notifications: DataFrame, requests: DataFrame) -> DataFrame:
    """The outbox after all read requests; only ``is_read`` can change, to true."""
    singles = requests.filter(F.col("notification_id").isNotNull()) \
        .select(F.col("notification_id").alias("id"), "recipient_id").distinct() \
        .withColumn("_single", F.lit(True))
    everyone = requests.filter(F.col("notification_id").isNull()) \
        .select("recipient_id").distinct().withColumn("_all", F.lit(True))
    marked = notifications.join(singles, ["id", "recipient_id"], "left") \
        .join(everyone, "recipient_id", "left")
    is_read = F.when(F.col("_single") | F.col("_all"), F.lit(True)).otherwise(F.col("is_read"))
    return marked.withColumn("is_read", is_read).select(*notifications.columns)


def read_receipt_counts(before: DataFrame, after: DataFrame, requests: DataFrame) -> DataFrame:
    """Messages turned read, by request kind (single message or whole inbox)."""
    singles = requests.filter(F.col("notification_id").isNotNull()) \
        .select(F.col("notification_id").alias("id"), "recipient_id").distinct() \
        .withColumn("_single", F.lit(True))
    changed = after.filter("is_read").join(
        before.filter(~F.coalesce(F.col("is_read"), F.lit(False))).select("id"), "id", "left_semi")
    kinds = changed.join(singles, ["id", "recipient_id"], "left").select(
        F.when(F.col("_single"), F.lit("single")).otherwise(F.lit("inbox")).alias("kind"))
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("messages"))


def notification_inbox(notifications: DataFrame, unread_only: bool = False) -> DataFrame:
    """Each recipient's messages newest first, with inbox and unread totals.

    Positions are computed per recipient and hour, then offset by the
    recipient's counts of newer hours, so neither a recipient with a large share
    of the outbox nor one busy day lands in one task.
    """
    rows = notifications
    if unread_only:
        rows = rows.filter(F.col("is_read") == F.lit(False))
    ranked = position_in_key(rows, ["recipient_id"], F.date_trunc("hour", "created_at"),
                             [F.desc_nulls_last("created_at"), F.desc("id")], "inbox_position")
    totals = notifications.groupBy("recipient_id").agg(
        F.count(F.lit(1)).alias("inbox_total"),
        F.count_if(F.col("is_read") == F.lit(False)).alias("unread_total"))
    return ranked.join(totals, "recipient_id").select(
        "recipient_id", "id", F.col("inbox_position").cast("long"), "inbox_total", "unread_total")


MICROS_PER_HOUR = 3_600_000_000


def reading_times(notifications: DataFrame, requests: DataFrame) -> DataFrame:
    """Each message's kind, ``is_read`` and ``reading_time``: when a request first read it, else NULL.

    A request reads one message of its recipient, or all that exist by then.
    For the latter, messages and requests are put in one order of time per
    recipient, scanned hour by hour, so no inbox lands in one task whole.
    """
    singles = requests.filter(F.col("notification_id").isNotNull()).select(
        F.col("notification_id").alias("id"), "recipient_id", "ts")
    messages = notifications.select("id", "recipient_id", "event_type", "channel", "is_read", "created_at")
    one = messages.join(singles, ["id", "recipient_id"]).filter(F.col("ts") >= F.col("created_at")) \
        .groupBy("id").agg(F.min("ts").alias("_one"))
    inboxes = requests.filter(F.col("notification_id").isNull()).select("recipient_id", "ts").distinct()
    # At the same instant a message comes before the request, which reads it.
    events = messages.withColumn("_at", F.unix_micros("created_at") * 2).unionByName(
        inboxes.withColumn("_at", F.unix_micros("ts") * 2 + 1), allowMissingColumns=True)
    timed = next_after(events, ["recipient_id"], "_at", F.col("ts"), "_all", width=2 * MICROS_PER_HOUR)
    return timed.filter(F.col("ts").isNull()).join(one, "id", "left").select(
        "id", "event_type", "channel", "is_read", "created_at", F.least("_one", "_all").alias("reading_time"))


def message_reach(notifications: DataFrame, requests: DataFrame) -> DataFrame:
    """Per event type and channel: messages, how many were read, and the median hours until then.

    The median is exact.  It is found by running counts over the distinct
    waiting times, minute by minute, so a frequent kind is never sorted whole
    in one task.
    """
    read = reading_times(notifications, requests).withColumns({
        "kind": F.struct("event_type", "channel"),
        "wait": F.unix_micros("reading_time") - F.unix_micros("created_at")})
    counts = read.groupBy("kind").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce("is_read", F.lit(False)) | F.col("wait").isNotNull()).alias("read_messages"),
        F.count("wait").alias("timed_messages"))
    waits = read.filter(F.col("wait").isNotNull()).groupBy("kind", "wait").agg(F.count(F.lit(1)).alias("n"))
    placed = sum_before(waits, ["kind"], "wait", "n", "before", width=MICROS_PER_HOUR // 60)
    # The middle of an even number of messages lies between two of them.
    middle = (2 * F.col("before") <= F.col("timed_messages")) & (2 * (F.col("before") + F.col("n")) >= F.col("timed_messages"))
    medians = placed.join(counts, "kind").filter(middle).groupBy("kind").agg(
        ((F.min("wait") + F.max("wait")) / 2 / MICROS_PER_HOUR).alias("median_hours"))
    return counts.join(medians, "kind", "left").select(
        "kind.event_type", "kind.channel", "messages", "read_messages",
        (F.col("read_messages") / F.col("messages") * 100).alias("read_percent"), "timed_messages", "median_hours")
