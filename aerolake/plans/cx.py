"""Jobs of the CX console: triage, replies, worklist, aggregates and keyed write-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import cx, writeback
from aerolake.plans.context import AS_OF, Lake
from aerolake.session import job_dir
from aerolake.sources import storage


def _context(lake: Lake) -> DataFrame:
    return cx.feedback_context(lake.feedback_classified(), lake.silver_customers(), lake.silver_flights())


def feedback_context(spark: SparkSession, root: str) -> DataFrame:
    """Classified feedback with the customer's name and tier and the flight's route and delay."""
    return _context(Lake(spark, root))


def feedback_triage(spark: SparkSession, root: str) -> DataFrame:
    """The ten most urgent severe complaints of the last seven days."""
    return cx.feedback_triage(_context(Lake(spark, root)), AS_OF, days=7, min_severity=4, top_n=10)


def suggest_replies(spark: SparkSession, root: str) -> DataFrame:
    """A suggested reply for each triaged complaint; nothing is sent."""
    return cx.suggest_replies(feedback_triage(spark, root))


def delay_outreach(spark: SparkSession, root: str) -> DataFrame:
    """Drafted replies to all passengers of flights that were more than half an hour late."""
    lake = Lake(spark, root)
    return cx.delay_outreach(lake.silver_flights(), lake.silver_bookings(), lake.silver_customers())


def final_actions(lake: Lake) -> DataFrame:
    """The actions table after every save request has been merged, in batch order."""
    merged = writeback.upsert_actions(None, writeback.action_edits(lake.raw.cx_requests))
    return merged.select(*writeback.ACTION_COLUMNS)


def _worklist(lake: Lake) -> DataFrame:
    return cx.cx_worklist(lake.feedback_classified(), lake.silver_customers(), final_actions(lake), AS_OF,
                          days=30, min_severity=1)


def _worklist_rows(lake: Lake) -> DataFrame:
    """The worklist without its handling order, for aggregates."""
    return cx.cx_worklist_rows(lake.feedback_classified(), lake.silver_customers(), final_actions(lake), AS_OF,
                               days=30, min_severity=1)


def cx_worklist(spark: SparkSession, root: str, export: bool = True) -> DataFrame:
    """The 30-day negative-feedback worklist, exported as CSV next to the job's other outputs."""
    worklist = _worklist(Lake(spark, root))
    if export:
        cx.export_csv(worklist, job_dir(spark, root, "exports", "cx_worklist_csv"))
    return worklist


def cx_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Top 30 groups of the worklist for every allowed dimension and metric."""
    lake = Lake(spark, root)
    return cx.cx_aggregate(_worklist_rows(lake), lake.silver_flights(), lake.raw.airports, limit=30)


def cx_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline CX figures of the worklist: total, pending and mean severity."""
    return cx.cx_kpis(_worklist_rows(Lake(spark, root)))


def complaint_categories(spark: SparkSession, root: str) -> DataFrame:
    """Negative feedback per category with count and mean severity, largest first."""
    return cx.complaint_categories(Lake(spark, root).feedback_classified())


def ticket_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Support tickets with the customer's tier and CX status, pending first."""
    lake = Lake(spark, root)
    return cx.ticket_worklist(lake.raw.support_tickets.dropDuplicates(), lake.silver_customers(),
                              final_actions(lake), lake.silver_bookings())


def prepare_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Validated notification requests with their stable id and preview."""
    prepared = writeback.prepare_notifications(Lake(spark, root).raw.cx_requests)
    return prepared.drop("received_at")


def apply_notifications(spark: SparkSession, table_root: str, requests: DataFrame) -> DataFrame:
    """Merge a set of request batches into the notification table at ``table_root``."""
    existing = storage.read_latest(spark, table_root)
    merged = writeback.record_notifications(existing, writeback.prepare_notifications(requests))
    version = storage.write_new_version(merged, table_root)
    return spark.read.parquet(storage.version_path(table_root, version))


def record_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Record every accepted notification request once (creating the table when absent)."""
    table_root = job_dir(spark, root, "cx_notifications")
    return apply_notifications(spark, table_root, Lake(spark, root).raw.cx_requests).select(*writeback.NOTIFICATION_COLUMNS)


def apply_action_edits(spark: SparkSession, table_root: str, requests: DataFrame) -> DataFrame:
    """Merge a set of request batches into the actions table at ``table_root``."""
    existing = storage.read_latest(spark, table_root)
    merged = writeback.upsert_actions(existing, writeback.action_edits(requests))
    version = storage.write_new_version(merged, table_root)
    return spark.read.parquet(storage.version_path(table_root, version))


def upsert_actions(spark: SparkSession, root: str) -> DataFrame:
    """Merge every reply edit into the actions table (creating it when absent)."""
    table_root = job_dir(spark, root, "cx_actions")
    return apply_action_edits(spark, table_root, Lake(spark, root).raw.cx_requests).select(*writeback.ACTION_COLUMNS)
