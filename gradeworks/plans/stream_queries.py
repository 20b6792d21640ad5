"""Streaming jobs over a folder of tables, each taking ``(spark, base)``.

Each run streams the whole table through a fresh set of sinks and
checkpoints below the session's shared folder and returns the sink's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeworks.session import work_dir
from gradeworks.streaming import outbox
from gradeworks.streaming.board import run_result_board
from gradeworks.streaming.history import run_history_stream


def score_event_stream_job(spark: SparkSession, base: str) -> DataFrame:
    paths = outbox.StreamPaths(work_dir(spark, "score_event_stream"))
    return outbox.SCORE_EVENTS.run(spark, base, paths)


def risk_alert_stream_job(spark: SparkSession, base: str) -> DataFrame:
    paths = outbox.StreamPaths(work_dir(spark, "risk_alert_stream"))
    return outbox.RISK_EVENTS.run(spark, base, paths)


def message_fanout_stream_job(spark: SparkSession, base: str) -> DataFrame:
    paths = outbox.StreamPaths(work_dir(spark, "message_fanout_stream"))
    return outbox.MESSAGE_REQUESTS.run(spark, base, paths)


def result_board_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Each student's latest result and number of results, from the stream of score events."""
    return run_result_board(spark, base, outbox.StreamPaths(work_dir(spark, "result_board_stream")))


def mark_upload_stream_job(spark: SparkSession, base: str) -> DataFrame:
    paths = outbox.StreamPaths(work_dir(spark, "mark_upload_stream"))
    return run_history_stream(spark, base, paths)
