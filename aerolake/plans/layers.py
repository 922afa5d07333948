"""Whole-layer jobs: bronze ingestion, the silver build and the gold build.

Each writes its tables under the job folder of the source set (replacing earlier runs) and
returns one row per table with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from aerolake.operators import dashboards, enrichment, silver
from aerolake.plans.context import Lake
from aerolake.session import job_dir
from aerolake.sources.bronze import bronze_ingest as write_bronze, materialize_all
from aerolake.sources.tables import OPERATIONAL_SOURCES, read_table


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the seven operational sources unchanged into bronze tables, every column as text."""
    sources = {name: read_table(spark, root, name) for name in OPERATIONAL_SOURCES}
    written = write_bronze(sources, job_dir(spark, root, "bronze"))
    return spark.createDataFrame(written, "source string, rows_written long")


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven silver tables and the flight expectation report; return row counts.

    The pass counts of the flight rules are observed on the distinct raw flights while silver
    flights are written, so the report needs no extra scan. All tables come from the raw sources, never
    from stored silver tables, which may be the ones that are replaced.
    """
    lake = Lake(spark, root)
    target = job_dir(spark, root, "silver")
    rules = silver.flight_rules()
    checks = Observation()
    distinct_flights = lake.raw.flights.dropDuplicates().observe(checks, *silver.expectation_counts(rules))
    tables = {
        "silver_flights": silver.type_flights(silver.expect_drop(distinct_flights, rules)),
        "silver_customers": silver.silver_customers(lake.raw.customers),
        "silver_bookings": silver.silver_bookings(lake.raw.bookings),
        "silver_airports": silver.silver_distinct(lake.raw.airports),
        "silver_aircraft": silver.silver_distinct(lake.raw.aircraft),
        "silver_maintenance": silver.silver_distinct(lake.raw.maintenance),
        "silver_support_tickets": silver.silver_distinct(lake.raw.support_tickets),
    }
    metrics = materialize_all({name: (df, f"{target}/{name}") for name, df in tables.items()})
    counts = [(name, int(metrics[name]["rows"])) for name in tables]
    observed = checks.get
    report = [(r.name, r.action, int(observed[r.name]), int(observed["_rows"] - observed[r.name])) for r in rules]
    spark.createDataFrame(report, "rule string, action string, passed long, failed long") \
        .write.mode("overwrite").parquet(f"{target}/silver_flight_expectations")
    return spark.createDataFrame(counts, "table_name string, rows long")


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Write route KPIs, cabin revenue, classified feedback and structured tickets; return row counts."""
    lake = Lake(spark, root)
    target = job_dir(spark, root, "gold")
    tables = {
        "gold_daily_route_kpis": dashboards.daily_route_kpis(lake.silver_flights()),
        "gold_revenue_by_cabin": dashboards.revenue_by_cabin(lake.silver_bookings()),
        "gold_feedback_classified": lake.feedback_classified(),
        "gold_tickets_structured": enrichment.tickets_structured(lake.raw.support_tickets, lake.raw.model_replies),
    }
    metrics = materialize_all({name: (df, f"{target}/{name}") for name, df in tables.items()})
    counts = [(name, int(metrics[name]["rows"])) for name in tables]
    return spark.createDataFrame(counts, "table_name string, rows long")
