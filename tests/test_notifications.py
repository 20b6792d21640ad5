"""Message rendering, channel checks, fan-out, read receipts, inboxes and JSON pages."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from gradeworks.operators import notifications as notes
from gradeworks.operators import reports
from gradeworks.sources import json_pages

T = dt.datetime(2025, 5, 1, 12, 0)
EVENT_DDL = ("event_id bigint, ts timestamp, student_id string, student_email string, "
             "subject string, total_score double, grade string, pass_fail string")


def test_score_posted_rendering(spark):
    # Made-up events and addresses for the test.
    events = spark.createDataFrame([
        (1, T, "42", "a@example.test", None, 80.0, "B", "PASS"),
        (2, T, " 43", "", "Maths", 12.5, "F", "fail"),
        (3, T, "44", None, None, None, "F", "FAIL"),      # rejected: no total
        (1, T, "42", "a@example.test", None, 80.0, "B", "PASS"),  # redelivered
    ], EVENT_DDL)
    rows = sorted(notes.render_score_posted(events).collect(), key=lambda r: (r.source_id, r.channel))
    assert len(rows) == 3
    assert rows[0].title == "✅ Result: PASS — 80.0/100" and rows[0].channel == "email"
    assert rows[0].body == "Student 42: total_score=80.0, grade=B, result=PASS."
    assert rows[2].title == "❌ Result: fail — 12.5/100" and rows[2].channel == "in_app"
    assert rows[2].recipient_id == " 43" and rows[2].sent_at == T and rows[2].is_read is False
    assert notes.rejected_score_events(events).count() == 1


def test_risk_alerts_keep_list_order_and_defaults(spark):
    schema = ("event_id bigint, ts timestamp, "
              "students array<struct<student_id:string,total_score:double,risk_level:string>>")
    events = spark.createDataFrame([
        (1, T, [("7", 31.0, "HIGH"), (None, 1.0, "LOW"), ("9", None, None)]),
        (2, T, []),
    ], schema)
    rows = sorted(notes.render_risk_alerts(events).collect(), key=lambda r: r.position)
    assert [(r.position, r.recipient_id) for r in rows] == [(0, "7"), (2, "9")]
    assert rows[0].title == "⚠️ At-Risk Alert — Student 7"
    assert rows[1].body == "Student 9 is MEDIUM risk. Total score: ?. Please contact for support."
    sent = {r.event_id: r.sent for r in notes.alerts_sent_per_event(events).collect()}
    assert sent == {1: 2, 2: 0}


def test_channel_rules_and_fan_out(spark):
    schema = ("request_id bigint, ts timestamp, recipient_ids array<string>, channel string, "
              "event_type string, title string, body string")
    requests = spark.createDataFrame([
        (1, T, ["a", "b", "a"], None, "note", "t", "b"),
        (2, T, ["a"], "sms", "note", "t", "b"),
        (3, T, ["a"], "Email", "note", "t", "b"),
        (4, T, ["a"], "push", None, "t", "b"),
        (5, T, ["a", None], "email", "note", "t", "b"),
        (6, T, [], "push", "note", "t", "b"),
    ], schema)
    judged = {r.request_id: (r.channel, r.accepted, r.reason)
              for r in notes.create_notifications(requests).collect()}
    assert judged == {1: ("in_app", True, None), 2: ("sms", False, "bad channel"),
                      3: ("Email", False, "bad channel"), 4: ("push", False, "missing field"),
                      5: ("email", False, "bad recipient"), 6: ("push", True, None)}
    fan = sorted((r.source_id, r.position, r.recipient_id) for r in notes.fan_out(requests).collect())
    assert fan == [(1, 0, "a"), (1, 1, "b"), (1, 2, "a")]
    assert {r.request_id: r.sent for r in notes.sent_per_request(requests).collect()} == {1: 3, 6: 0}


NOTE_DDL = ("id bigint, recipient_id string, recipient_email string, channel string, "
            "event_type string, title string, body string, status string, error_msg string, "
            "sent_at timestamp, created_at timestamp, is_read boolean")
READ_DDL = "seq bigint, ts timestamp, notification_id bigint, recipient_id string"


def _note(i, who, hours, read=False):
    return (i, who, None, "in_app", "x", "t", "b", "sent", None, T, T + dt.timedelta(hours=hours), read)


def test_read_receipts_and_inbox(spark):
    outbox = spark.createDataFrame([_note(1, "u", 1), _note(2, "u", 3), _note(3, "v", 2),
                                    _note(4, " u", 5), _note(5, "w", 1, None)], NOTE_DDL)
    requests = spark.createDataFrame([
        (1, T, 1, "u"), (2, T, 3, "u"),          # second names the wrong owner
        (3, T, 1, "u"), (4, T, None, "w"), (5, T, None, "nobody"),
    ], READ_DDL)
    assert {r.seq: r.outcome for r in notes.mark_read(outbox, requests).collect()} == \
        {1: "updated", 2: "not_found", 3: "updated"}
    assert {r.recipient_id: r.messages for r in notes.mark_all_read(outbox, requests).collect()} == \
        {"w": 1, "nobody": 0}
    after = {r.id: r.is_read for r in notes.apply_read_receipts(outbox, requests).collect()}
    assert after == {1: True, 2: False, 3: False, 4: False, 5: True}
    inbox = {r.id: (r.inbox_position, r.inbox_total, r.unread_total)
             for r in notes.notification_inbox(outbox).collect()}
    assert inbox == {2: (1, 2, 2), 1: (2, 2, 2), 3: (1, 1, 1), 4: (1, 1, 1), 5: (1, 1, 0)}


def test_inbox_positions_span_many_days(spark):
    rows = [_note(i, "hot", hours=i * 7) for i in range(1, 60)] + [_note(100, "hot", 7)]
    ranked = {r.id: r.inbox_position for r in notes.notification_inbox(
        spark.createDataFrame(rows, NOTE_DDL)).collect()}
    expected = sorted(rows, key=lambda r: (r[10], r[0]), reverse=True)
    assert [ranked[r[0]] for r in expected] == list(range(1, 61))


def test_json_pages_round_trip(spark, sf001):
    live = reports.live_scores(spark.read.parquet(f"{sf001}/score_records.parquet"))
    for size in (1, 7, 100):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pages"
        json_pages.write_score_pages(live, path, page_size=size)
        back = json_pages.read_scores_json(spark, path)
        cols = json_pages.SCORE_ITEM_COLUMNS
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, live.select(*cols).collect()))
        totals = json_pages.page_totals(spark, path)
        total = live.count()
        assert totals.filter((F.col("total") != total) | (F.col("items") > size)).count() == 0


def test_json_pages_tolerate_missing_and_mistyped_fields(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up page: the first item lacks most fields, the second has a text grade point.
    with open(f"{folder}/page.json", "w") as out:
        out.write('{"total": 2, "items": [{"id": 1, "student_id": 7}, '
                  '{"id": 2, "student_id": 8, "grade_point": "high", "grade": "A"}]}\n')
    rows = {r.id: r for r in json_pages.read_scores_json(spark, folder).collect()}
    assert rows[1].student_id == 7 and rows[1].total_score is None
    assert rows[2].grade == "A" and rows[2].grade_point is None


def test_risk_items_without_id_are_quarantined(spark):
    schema = ("event_id bigint, ts timestamp, "
              "students array<struct<student_id:string,total_score:double,risk_level:string>>")
    events = spark.createDataFrame([(1, T, [("7", 31.0, "HIGH"), (None, 1.0, "LOW")]), (2, T, [])], schema)
    rejected = notes.rejected_risk_items(events).collect()
    assert [(r.event_id, r.position, r.reason) for r in rejected] == [(1, 1, "missing student_id")]
