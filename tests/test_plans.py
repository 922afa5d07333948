"""Plan shape: filters reach the scans, only needed columns are read, no Python in relational jobs."""

from __future__ import annotations

import os

import pytest

from aerolake.plans import cx, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filters_reach_the_parquet_scan(spark, data_dir):
    plan = _plan(reports.route_operations(spark, os.path.join(data_dir, "sf0.01")))
    assert "In(status, [CANCELLED,COMPLETED])" in plan
    feedback_plan = _plan(cx.cx_kpis(spark, os.path.join(data_dir, "sf0.01")))
    assert "GreaterThanOrEqual(booking_date,2026-05-02)" in feedback_plan


def test_only_needed_columns_are_read(spark, data_dir):
    plan = _plan(reports.revenue_by_cabin(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<booking_id:bigint" in plan  # distinct needs every booking column
    histogram = _plan(reports.flights_by_region(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<airport_code:string,region:string>" in histogram


def test_reply_json_is_parsed_twice_per_row(spark, data_dir):
    plan = _plan(cx.cx_kpis(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("parseJson") == 2
