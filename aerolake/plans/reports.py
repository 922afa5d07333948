"""Jobs for the silver tables, dashboards, route analytics, lookups and ticket analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import dashboards, enrichment, lookups, routes, silver, tickets
from aerolake.plans.context import AS_OF, Lake


def silver_flights(spark: SparkSession, root: str) -> DataFrame:
    """Typed flights after the drop rules."""
    return Lake(spark, root).silver_flights()


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer, the most recent record winning."""
    return Lake(spark, root).silver_customers()


def silver_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bookings with prices as decimals."""
    return Lake(spark, root).silver_bookings()


def expectation_report(spark: SparkSession, root: str) -> DataFrame:
    """Pass and fail counts of the flight quality rules over the distinct raw flights."""
    return silver.expectation_report(Lake(spark, root).raw.flights.dropDuplicates(), silver.flight_rules())


def daily_route_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Flights, 15-minute delays, completions and cancellations per day and route."""
    return Lake(spark, root).daily_route_kpis()


def revenue_by_cabin(spark: SparkSession, root: str) -> DataFrame:
    """Booking revenue per calendar month of booking date and cabin."""
    return dashboards.revenue_by_cabin(Lake(spark, root).silver_bookings())


def route_delay_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Delayed share per weekday on the 20 busiest routes (completed flights)."""
    return dashboards.route_delay_heatmap(Lake(spark, root).silver_flights(), top_n=20)


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """Last-month dashboard cards: flights, on-time share, their revenue, severe complaints."""
    lake = Lake(spark, root)
    return dashboards.kpi_cards(lake.silver_flights(), lake.silver_bookings(), lake.feedback_classified(), AS_OF)


def flights_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Total flights per origin region, for the dashboard map."""
    lake = Lake(spark, root)
    return dashboards.flights_by_region(lake.daily_route_kpis(), lake.raw.airports)


def punctuality_by_region(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate of completed flights per origin region (cancellations excluded)."""
    lake = Lake(spark, root)
    return dashboards.punctuality_by_region(lake.silver_flights(), lake.raw.airports)


def region_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flights between each pair of origin and destination regions, for a flow chart."""
    lake = Lake(spark, root)
    return dashboards.region_flows(lake.silver_flights(), lake.raw.airports)


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Flights per 15-minute bin of delay, for a histogram."""
    return dashboards.delay_histogram(Lake(spark, root).silver_flights(), width=15)


def busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten routes with most flights in the last month."""
    return dashboards.busiest_routes(Lake(spark, root).daily_route_kpis(), AS_OF, months=1, n=10)


def worst_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten routes with the highest delayed fraction among routes with over 50 flights."""
    return dashboards.worst_routes(Lake(spark, root).daily_route_kpis(), min_flights=50, n=10)


def worst_of_busiest(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest routes of the last 30 days, from worst to best punctuality."""
    return dashboards.worst_of_busiest(Lake(spark, root).daily_route_kpis(), AS_OF, days=30, n=10)


def dashboard_filter(spark: SparkSession, root: str) -> DataFrame:
    """Flights of May 2026 that carry at least one Business booking (the dashboard's global filters)."""
    lake = Lake(spark, root)
    return dashboards.dashboard_filter(lake.silver_flights(), lake.silver_bookings(), month="2026-05", cabin="Business")


def route_operations(spark: SparkSession, root: str) -> DataFrame:
    """Per route over the last three months: flights, delayed %, mean delay, cancellations."""
    return routes.route_operations(Lake(spark, root).silver_flights(), AS_OF)


def route_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per route and cabin over the last three months: bookings, revenue and mean fare."""
    lake = Lake(spark, root)
    return routes.route_revenue(lake.silver_bookings(), lake.silver_flights(), AS_OF)


def route_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights per aircraft model on each route, over the whole period."""
    lake = Lake(spark, root)
    return routes.route_fleet(lake.silver_flights(), lake.raw.aircraft)


def route_delay_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent delay reasons per route over the last three months."""
    return routes.route_delay_reasons(Lake(spark, root).silver_flights(), AS_OF)


def route_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Top five negative feedback categories per route, windowed on booking date."""
    lake = Lake(spark, root)
    return routes.route_complaints(lake.feedback_classified(), lake.silver_flights(), AS_OF)


def route_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per route; silver flights are derived once and read by every section."""
    lake = Lake(spark, root)
    flights = lake.silver_flights() if lake.silver_root else lake.materialized("silver_flights", lake.silver_flights())
    return routes.route_report(flights, lake.silver_bookings(), lake.feedback_classified(), lake.raw.aircraft, AS_OF)


def bookings_with_flight(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with their flight's route, schedule and status."""
    lake = Lake(spark, root)
    return lookups.bookings_with_flight(lake.silver_bookings(), lake.silver_flights())


def flight_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of every flight id that bookings refer to (unknown ids come back not found)."""
    lake = Lake(spark, root)
    return lookups.flight_status(lake.raw.bookings.select("flight_id"), lake.silver_flights())


def customer_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty profile of every customer that opened a support ticket."""
    lake = Lake(spark, root)
    return lookups.customer_loyalty(lake.raw.support_tickets.select("customer_id"), lake.silver_customers(),
                                    lake.silver_bookings())


def feedback_classified(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with feedback, classified from the newest logged model reply."""
    return Lake(spark, root).feedback_classified()


def tickets_structured(spark: SparkSession, root: str) -> DataFrame:
    """Support tickets with the model's structured analysis as JSON and flat columns."""
    return Lake(spark, root).tickets_structured()


def intent_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Support tickets per brand and intent."""
    return tickets.intent_by_brand(Lake(spark, root).tickets_structured())


def sentiment_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment counts and shares of support tickets per brand."""
    return tickets.sentiment_by_brand(Lake(spark, root).tickets_structured())


def top_intents(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent ticket intents (unreadable analyses form the NULL group)."""
    return tickets.top_intents(Lake(spark, root).tickets_structured())


def urgent_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Structured tickets at high or critical urgency."""
    return tickets.urgent_tickets(Lake(spark, root).tickets_structured())


def pii_safe_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Support tickets with e-mail addresses and tax ids masked, for analytics."""
    return tickets.pii_safe_tickets(Lake(spark, root).raw.support_tickets)


def fleet_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance events, hours and cost per aircraft model, with completed flights flown."""
    lake = Lake(spark, root)
    return routes.fleet_maintenance(lake.raw.maintenance, lake.raw.aircraft, lake.silver_flights())


def delay_reason_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count of each delay reason per origin region."""
    lake = Lake(spark, root)
    return dashboards.delay_reason_trend(lake.silver_flights(), lake.raw.airports)


def feedback_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share of negative feedback per booking channel and cabin."""
    lake = Lake(spark, root)
    return enrichment.feedback_by_channel(lake.silver_bookings(), lake.raw.model_replies)


def ticket_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Hours from a support ticket's receipt to its first action, per brand and channel."""
    raw = Lake(spark, root).raw
    return tickets.ticket_response_time(raw.support_tickets, raw.ticket_actions)
