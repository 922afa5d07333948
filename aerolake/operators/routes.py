"""Route analytics: operations, revenue, fleet, delay reasons, complaints and the route report.

``route=None`` analyses every route in one job (grouped by origin and destination) instead of
one query per route; pass ``route=(origin, destination)`` to restrict to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import format_brl, mean_half_up_decimal, ratio_half_up
from aerolake.operators.dashboards import ROUTE, months_back
from aerolake.operators.dimensions import bounded


def _on_route(df: DataFrame, route) -> DataFrame:
    if route is None:
        return df
    origin, destination = route
    return df.filter((F.col("origin") == origin) & (F.col("destination") == destination))


def _since(flights: DataFrame, as_of, months: int) -> DataFrame:
    return flights.filter(F.col("scheduled_departure") >= months_back(as_of, months))


def route_operations(flights: DataFrame, as_of, route=None, months: int = 3) -> DataFrame:
    """Per route: flights, delayed %, mean delay (minutes) and cancellations; cancellations count."""
    window = _on_route(_since(flights, as_of, months), route)
    agg = window.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("voos"),
        F.sum("is_delayed_15").alias("_late"),
        F.sum("delay_minutes").alias("_delay_sum"),
        F.count("delay_minutes").alias("_delay_n"),
        F.sum("is_cancelled").cast("long").alias("cancelamentos"),
    )
    return agg.select(
        *ROUTE, "voos",
        ratio_half_up("_late", "voos", 1, 100).alias("pct_atraso"),
        ratio_half_up("_delay_sum", "_delay_n", 1, 1).alias("atraso_medio_min"),
        "cancelamentos",
    )


def route_revenue(bookings: DataFrame, flights: DataFrame, as_of, route=None, months: int = 3) -> DataFrame:
    """Per route and cabin: bookings, revenue and mean fare, ranked by revenue within the route.

    Bookings are first reduced to (flight, cabin) sums, so the join with flights carries one
    row per flight and cabin instead of one per booking.
    """
    per_flight = bookings.groupBy("flight_id", "cabin").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price_brl").alias("_sum"), F.count("price_brl").alias("_priced")
    )
    window = _on_route(_since(flights, as_of, months), route).select("flight_id", *ROUTE)
    per_cabin = (
        per_flight.join(window, "flight_id")
        .groupBy(*ROUTE, "cabin")
        .agg(F.sum("_n").cast("long").alias("reservas"), F.sum("_sum").alias("_sum"), F.sum("_priced").alias("_priced"))
        .select(
            *ROUTE, "cabin", "reservas",
            F.col("_sum").cast("decimal(18,2)").alias("receita_brl"),
            mean_half_up_decimal("_sum", "_priced", 2).alias("ticket_medio"),
        )
    )
    order = Window.partitionBy(*ROUTE).orderBy(F.desc_nulls_last("receita_brl"), "cabin")
    return per_cabin.withColumn("rank", F.row_number().over(order).cast("int")).select(
        *ROUTE, "cabin", "rank", "reservas", "receita_brl", "ticket_medio"
    )


def route_fleet(flights: DataFrame, aircraft: DataFrame, route=None) -> DataFrame:
    """Distinct flights per aircraft model on each route, over the whole period."""
    models = bounded(aircraft.select("tail_number", "model").dropDuplicates(["tail_number"]), source=aircraft)
    return (
        _on_route(flights, route).select("flight_id", "tail_number", *ROUTE)
        .join(models, "tail_number")
        .groupBy(*ROUTE, "model").agg(F.countDistinct("flight_id").alias("voos"))
    )


def route_delay_reasons(flights: DataFrame, as_of, route=None, months: int = 3, n: int = 5) -> DataFrame:
    """The ``n`` most frequent delay reasons per route (``none`` and NULL excluded)."""
    counts = (
        _on_route(_since(flights, as_of, months), route)
        .filter(F.col("delay_reason").isNotNull() & (F.col("delay_reason") != "none"))
        .groupBy(*ROUTE, "delay_reason").agg(F.count(F.lit(1)).alias("qtd"))
    )
    order = Window.partitionBy(*ROUTE).orderBy(F.desc("qtd"), "delay_reason")
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= n)
        .select(*ROUTE, "rank", "delay_reason", "qtd")
    )


def route_complaints(feedback: DataFrame, flights: DataFrame, as_of, route=None, months: int = 3, n: int = 5) -> DataFrame:
    """Top negative feedback categories per route, windowed on booking date."""
    per_flight = (
        feedback.filter((F.col("sentimento") == "negativo") & (F.col("booking_date") >= months_back(as_of, months)))
        .groupBy("flight_id", "categoria")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("severidade").alias("_sev"), F.count("severidade").alias("_sev_n"))
    )
    per_route = (
        per_flight.join(_on_route(flights, route).select("flight_id", *ROUTE), "flight_id")
        .groupBy(*ROUTE, "categoria")
        .agg(F.sum("_n").cast("long").alias("qtd"), F.sum("_sev").alias("_sev"), F.sum("_sev_n").alias("_sev_n"))
    )
    order = Window.partitionBy(*ROUTE).orderBy(F.desc("qtd"), F.asc_nulls_last("categoria"))
    return (
        per_route.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= n)
        .select(*ROUTE, "rank", "categoria", "qtd", ratio_half_up("_sev", "_sev_n", 1, 1).alias("sev"))
    )


def _ordered_text(df: DataFrame, order_col: str, text: F.Column, name: str, limit: int | None = None) -> DataFrame:
    """Per route, the texts of ``df`` joined with ', ' in ``order_col`` order."""
    rows = df.select(*ROUTE, F.col(order_col).alias("_o"), text.alias("_t"))
    if limit is not None:
        rows = rows.filter(F.col("_o") <= limit)
    return rows.groupBy(*ROUTE).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_o", "_t"))), lambda s: s["_t"]), ", ").alias(name)
    )


def route_report(flights: DataFrame, bookings: DataFrame, feedback: DataFrame, aircraft: DataFrame, as_of,
                 route=None, months: int = 3, escalation_pct: float = 25.0, escalation_reason: str = "atc") -> DataFrame:
    """One row per route: operations, punctuality, revenue, cabin mix, delay reasons, complaints, fleet.

    Every part is a per-route aggregate (a few rows per route), joined on the route key.
    A route seen in flights but without flights in the window is marked not operated.
    """
    routes = _on_route(flights, route).select(*ROUTE).distinct()
    ops = route_operations(flights, as_of, route, months)
    revenue = route_revenue(bookings, flights, as_of, route, months)
    reasons = route_delay_reasons(flights, as_of, route, months)
    complaints = route_complaints(feedback, flights, as_of, route, months)
    fleet = route_fleet(flights, aircraft, route)

    revenue_total = revenue.groupBy(*ROUTE).agg(
        F.sum("receita_brl").cast("decimal(18,2)").alias("receita_total_brl"),
        F.sum("reservas").alias("_reservas"),
    )
    mix = revenue.join(revenue_total, ROUTE).select(
        *ROUTE, "rank",
        F.concat("cabin", F.lit(" "), F.format_number(F.col("reservas") * 100.0 / F.col("_reservas"), 1), F.lit("%")).alias("_t"),
    )
    fleet_ranked = fleet.withColumn(
        "_o", F.row_number().over(Window.partitionBy(*ROUTE).orderBy(F.desc("voos"), "model"))
    )
    top_reason = reasons.filter(F.col("rank") == 1).select(*ROUTE, F.col("delay_reason").alias("_top_reason"))

    report = (
        routes.join(ops, ROUTE, "left")
        .join(revenue_total, ROUTE, "left")
        .join(_ordered_text(mix, "rank", F.col("_t"), "cabin_mix"), ROUTE, "left")
        .join(_ordered_text(reasons, "rank", F.col("delay_reason"), "top_motivos"), ROUTE, "left")
        .join(top_reason, ROUTE, "left")
        .join(_ordered_text(
            complaints, "rank",
            F.concat(F.coalesce("categoria", F.lit("sem categoria")), F.lit(" ("), F.col("qtd").cast("string"),
                     F.lit(", sev "), F.coalesce(F.col("sev").cast("string"), F.lit("-")), F.lit(")")),
            "top_reclamacoes", limit=3), ROUTE, "left")
        .join(_ordered_text(fleet_ranked, "_o", F.concat("model", F.lit(" ("), F.col("voos").cast("string"), F.lit(")")), "frota"), ROUTE, "left")
    )
    operated = F.col("voos").isNotNull()
    return report.select(
        *ROUTE,
        operated.alias("operated"),
        F.coalesce("voos", F.lit(0)).cast("long").alias("voos"),
        F.coalesce("cancelamentos", F.lit(0)).cast("long").alias("cancelamentos"),
        F.round(F.lit(100.0) - F.col("pct_atraso"), 1).alias("pontualidade_pct"),
        F.when(operated, F.col("receita_total_brl")).alias("receita_total_brl"),
        F.when(operated, format_brl("receita_total_brl")).alias("receita_fmt"),
        F.when(operated, F.col("top_motivos")).alias("top_motivos"),
        F.when(operated, (F.col("pct_atraso") > escalation_pct) & F.coalesce(F.col("_top_reason") == escalation_reason, F.lit(False))).alias("escalar"),
        F.when(operated, F.col("cabin_mix")).alias("cabin_mix"),
        F.when(operated, F.col("top_reclamacoes")).alias("top_reclamacoes"),
        F.when(operated, F.col("frota")).alias("frota"),
    )


def fleet_maintenance(maintenance: DataFrame, aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Upkeep per aircraft model next to the flying it supports.

    Per model: maintenance events, hours (negative hours are recording errors and are left
    out of the sum), cost, completed flights flown, and cost per completed flight. Events of
    tails missing from the aircraft table form the NULL model. Maintenance and flights are
    reduced per tail before the (bounded) aircraft table is joined.
    """
    models = bounded(aircraft.select("tail_number", "model").dropDuplicates(["tail_number"]), source=aircraft)
    upkeep = maintenance.groupBy("tail_number").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("hours") >= 0, F.col("hours"))).alias("hours"),
        F.sum(F.col("cost_brl").cast("decimal(18,2)")).alias("cost"),
    )
    flown = flights.filter(F.col("status") == "COMPLETED").groupBy("tail_number").agg(F.count(F.lit(1)).alias("flown"))
    upkeep_by_model = upkeep.join(models, "tail_number", "left").groupBy("model").agg(
        F.sum("events").cast("long").alias("events"), F.sum("hours").cast("double").alias("maintenance_hours"),
        F.sum("cost").cast("decimal(18,2)").alias("maintenance_cost_brl"),
    )
    flown_by_model = flown.join(models, "tail_number").groupBy(F.col("model").alias("_flown_model")).agg(
        F.sum("flown").cast("long").alias("completed_flights"))
    joined = upkeep_by_model.join(flown_by_model, F.col("model").eqNullSafe(F.col("_flown_model")), "left")
    return joined.select(
        "model", "events", "maintenance_hours", "maintenance_cost_brl",
        F.coalesce("completed_flights", F.lit(0)).cast("long").alias("completed_flights"),
        F.when(F.col("completed_flights") > 0,
               (F.col("maintenance_cost_brl") / F.col("completed_flights")).cast("decimal(18,2)")).alias("cost_per_flight_brl"),
    )
