"""Every report job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from aerolake.plans import reference_sql as ref
from aerolake.plans import reports

from .oracle import compare, duck

CASES = {
    "silver_flights": ref.SILVER_FLIGHTS,
    "silver_customers": ref.SILVER_CUSTOMERS,
    "silver_bookings": ref.SILVER_BOOKINGS,
    "expectation_report": ref.EXPECTATION_REPORT,
    "daily_route_kpis": ref.DAILY_ROUTE_KPIS,
    "revenue_by_cabin": ref.REVENUE_BY_CABIN,
    "route_delay_heatmap": ref.ROUTE_DELAY_HEATMAP,
    "kpi_cards": ref.KPI_CARDS,
    "flights_by_region": ref.FLIGHTS_BY_REGION,
    "punctuality_by_region": ref.PUNCTUALITY_BY_REGION,
    "region_flows": ref.REGION_FLOWS,
    "delay_histogram": ref.DELAY_HISTOGRAM,
    "busiest_routes": ref.BUSIEST_ROUTES,
    "worst_routes": ref.WORST_ROUTES,
    "worst_of_busiest": ref.WORST_OF_BUSIEST,
    "dashboard_filter": ref.DASHBOARD_FILTER,
    "route_operations": ref.ROUTE_OPERATIONS,
    "route_revenue": ref.ROUTE_REVENUE,
    "route_fleet": ref.ROUTE_FLEET,
    "route_delay_reasons": ref.ROUTE_DELAY_REASONS,
    "route_complaints": ref.ROUTE_COMPLAINTS,
    "bookings_with_flight": ref.BOOKINGS_WITH_FLIGHT,
    "flight_status": ref.FLIGHT_STATUS,
    "customer_loyalty": ref.CUSTOMER_LOYALTY,
    "feedback_classified": ref.FEEDBACK_CLASSIFIED,
    "tickets_structured": ref.TICKETS_STRUCTURED,
    "intent_by_brand": ref.INTENT_BY_BRAND,
    "sentiment_by_brand": ref.SENTIMENT_BY_BRAND,
    "top_intents": ref.TOP_INTENTS,
    "urgent_tickets": ref.URGENT_TICKETS,
    "pii_safe_tickets": ref.PII_SAFE_TICKETS,
    "fleet_maintenance": ref.FLEET_MAINTENANCE,
    "delay_reason_trend": ref.DELAY_REASON_TREND,
    "feedback_by_channel": ref.FEEDBACK_BY_CHANNEL,
    "ticket_response_time": ref.TICKET_RESPONSE_TIME,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    compare(getattr(reports, name)(spark, root), duck(root), CASES[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_route_report_fixed_columns(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    fixed = ["origin", "destination", "operated", "voos", "cancelamentos", "pontualidade_pct",
             "receita_total_brl", "receita_fmt", "top_motivos", "escalar"]
    compare(reports.route_report(spark, root).select(*fixed), duck(root), ref.ROUTE_REPORT_FIXED_COLUMNS)
