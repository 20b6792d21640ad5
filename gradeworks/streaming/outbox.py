"""Streams that append rendered messages to an outbox, exactly once.

The renderers are stateless, so each stream is a plain projection from a
file source to a file sink.  The sink's commit log and the query's
checkpoint make every row land once across stops and restarts, and the
result does not depend on how input is split into micro-batches.
Rejected input goes to a quarantine sink by a second query over the same
source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.operators import notifications as notes
from gradeworks.sources.tables import stream_table


@dataclass
class StreamPaths:
    """Folders of one stream: its outputs and their checkpoints."""

    root: str

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def run_to_sink(df: DataFrame, paths: StreamPaths, name: str, query_name: str | None = None) -> None:
    """Process everything available now into the Parquet sink ``name``, then stop."""
    query = (df.writeStream.format("parquet")
             .option("path", paths.output(name))
             .option("checkpointLocation", paths.checkpoint(name))
             .outputMode("append")
             .trigger(availableNow=True))
    if query_name:
        query = query.queryName(query_name)
    query.start().awaitTermination()


def read_sink(spark: SparkSession, paths: StreamPaths, name: str, schema) -> DataFrame:
    """The rows a sink holds, read through its commit log."""
    return spark.read.schema(schema).parquet(paths.output(name))


@dataclass
class OutboxStream:
    """A stateless event stream: a renderer and an optional quarantine filter."""

    table: str
    render: Callable[[DataFrame], DataFrame]
    reject: Callable[[DataFrame], DataFrame] | None = None

    def run(self, spark: SparkSession, base: str, paths: StreamPaths,
            max_files_per_trigger: int | None = None) -> DataFrame:
        events = stream_table(spark, base, self.table, max_files_per_trigger)
        rendered = self.render(events).select(*notes.OUTBOX_COLUMNS)
        run_to_sink(rendered, paths, "outbox")
        if self.reject is not None:
            run_to_sink(self.reject(events), paths, "quarantine")
        return read_sink(spark, paths, "outbox", rendered.schema)


def _rejected_messages(requests: DataFrame) -> DataFrame:
    return notes.judge_message_requests(requests).filter(~F.col("accepted"))


SCORE_EVENTS = OutboxStream("score_events", notes.render_score_posted, notes.rejected_score_events)
RISK_EVENTS = OutboxStream("risk_events", notes.render_risk_alerts, notes.rejected_risk_items)
MESSAGE_REQUESTS = OutboxStream("message_requests", notes.fan_out, _rejected_messages)
