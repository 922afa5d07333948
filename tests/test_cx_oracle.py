"""CX console jobs equal their reference SQL (DuckDB) on the test tables."""

from __future__ import annotations

import os

import pytest

from aerolake.plans import cx
from aerolake.plans import reference_sql as ref

from .oracle import compare, duck

CASES = {
    "feedback_context": ref.FEEDBACK_CONTEXT,
    "feedback_triage": ref.FEEDBACK_TRIAGE,
    "cx_worklist": ref.CX_WORKLIST,
    "cx_kpis": ref.CX_KPIS,
    "cx_aggregate": ref.CX_AGGREGATE,
    "complaint_categories": ref.COMPLAINT_CATEGORIES,
    "record_notifications": ref.RECORD_NOTIFICATIONS,
    "upsert_actions": ref.UPSERT_ACTIONS,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_cx_job_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    compare(getattr(cx, name)(spark, root), duck(root), CASES[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prepare_notifications_matches_reference_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    compare(cx.prepare_notifications(spark, root), duck(root), ref.PREPARE_NOTIFICATIONS)
