"""Jobs over the tables of several services, each taking ``(spark, base)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeworks.operators import cross_service as cross
from gradeworks.operators.notifications import OUTBOX_COLUMNS
from gradeworks.operators.reports import live_scores
from gradeworks.plans.notification_queries import add_to_outbox
from gradeworks.plans.warehouse import Warehouse
from gradeworks.plans.warehouse_queries import clock_column, current_rows
from gradeworks.session import materialize, work_dir
from gradeworks.sources.tables import read_table


def send_missed_notices(wh: Warehouse, live: DataFrame, table: str = "notifications") -> DataFrame:
    """Append the messages that live scores still owe to the outbox ``table``; return them.

    Another run finds them in the outbox and appends nothing.
    """
    missing = materialize(cross.missed_notices(live, wh.read(table), clock_column()), "missed_notices")
    add_to_outbox(wh, missing, table)
    return missing.select(*OUTBOX_COLUMNS)


def missed_notices_job(spark: SparkSession, base: str) -> DataFrame:
    """Send what live scores owe their students on a copy of the outbox; return the new messages."""
    wh = Warehouse(spark, work_dir(spark, "missed_notices"))
    wh.replace(read_table(spark, base, "notifications"), "notifications")
    return send_missed_notices(wh, live_scores(read_table(spark, base, "score_records")))


def roster_score_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Where the roster and the score table disagree about a student."""
    return cross.roster_score_audit(read_table(spark, base, "students"), read_table(spark, base, "score_records"))


def student_overview_job(spark: SparkSession, base: str) -> DataFrame:
    """Each live student's score, grades and unread messages."""
    return cross.student_overview(
        read_table(spark, base, "students"), live_scores(read_table(spark, base, "score_records")),
        current_rows(spark, base), read_table(spark, base, "notifications"))
