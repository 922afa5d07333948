"""Bronze, silver and gold builds: written tables, counts, reruns that replace."""

from __future__ import annotations

import os

from aerolake.plans import layers, reports
from aerolake.session import job_dir


def test_bronze_is_all_text_and_reruns_replace(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    first = {r["source"]: r["rows_written"] for r in layers.bronze_ingest(spark, root).collect()}
    second = {r["source"]: r["rows_written"] for r in layers.bronze_ingest(spark, root).collect()}
    assert first == second
    for name, rows in second.items():
        table = spark.read.parquet(job_dir(spark, root, "bronze", f"bronze_{name}"))
        assert table.count() == rows == spark.read.parquet(f"{root}/{name}.parquet").count()
        assert {t for _, t in table.dtypes} == {"string"}


def test_silver_build_writes_tables_and_rule_counts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    counts = {r["table_name"]: r["rows"] for r in layers.silver_build(spark, root).collect()}
    assert counts["silver_flights"] == reports.silver_flights(spark, root).count()
    assert counts["silver_customers"] == reports.silver_customers(spark, root).count()
    written = spark.read.parquet(job_dir(spark, root, "silver", "silver_flight_expectations"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, reports.expectation_report(spark, root).collect()))


def test_gold_build_counts_match_the_queries(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    counts = {r["table_name"]: r["rows"] for r in layers.gold_build(spark, root).collect()}
    assert counts["gold_daily_route_kpis"] == reports.daily_route_kpis(spark, root).count()
    assert counts["gold_tickets_structured"] == reports.tickets_structured(spark, root).count()
    table = spark.read.parquet(job_dir(spark, root, "gold", "gold_feedback_classified"))
    assert table.count() == counts["gold_feedback_classified"]


def test_jobs_read_prebuilt_silver_when_configured(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    layers.silver_build(spark, root)
    direct = sorted(map(tuple, reports.route_operations(spark, root).collect()))
    spark.conf.set("spark.aerolake.silverRoot", job_dir(spark, root, "silver"))
    try:
        prebuilt = reports.route_operations(spark, root)
        plan = prebuilt._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(scheduled_departure" in plan  # the window reaches the typed scan
        assert sorted(map(tuple, prebuilt.collect())) == direct
    finally:
        spark.conf.unset("spark.aerolake.silverRoot")
