"""Operations and revenue dashboards over silver flights and bookings.

Each aggregate first reduces the fact table on its own keys (partial aggregation runs before
the shuffle) and only then joins the small dimension tables, so a join never sees raw facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import ratio_half_up, route_label
from aerolake.functions.ordering import with_position
from aerolake.operators.dimensions import with_regions

ROUTE = ["origin", "destination"]


def as_date(value) -> F.Column:
    """A date literal from a date or an ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def months_back(as_of, months: int) -> F.Column:
    """Inclusive lower bound ``as_of`` minus whole calendar months; there is no upper bound."""
    return F.add_months(as_date(as_of), -months)


def days_back(as_of, days: int) -> F.Column:
    """Inclusive lower bound ``as_of`` minus ``days`` days."""
    return F.date_sub(as_date(as_of), days)


def trailing_window(df: DataFrame, column: str, as_of, days: int | None = None, months: int | None = None) -> DataFrame:
    """Rows whose ``column`` is on or after ``as_of`` minus the period; there is no upper bound."""
    if (days is None) == (months is None):
        raise ValueError("give exactly one of days or months")
    start = days_back(as_of, days) if days is not None else months_back(as_of, months)
    return df.filter(F.col(column) >= start)


def daily_route_kpis(flights: DataFrame) -> DataFrame:
    """Per flight date and route: flights, delayed (15+ min), completed, completed delayed, cancelled."""
    completed = F.col("status") == "COMPLETED"
    return (
        flights.filter(F.col("flight_date").isNotNull())
        .groupBy("flight_date", *ROUTE)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("is_delayed_15").cast("long").alias("delayed_15plus"),
            F.count_if(completed).alias("completed"),
            F.count_if(completed & (F.col("is_delayed_15") == 1)).alias("completed_delayed"),
            F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        )
    )


def revenue_by_cabin(bookings: DataFrame) -> DataFrame:
    """Sum of booking prices per calendar month of booking date and cabin."""
    return bookings.groupBy(F.trunc("booking_date", "month").alias("month"), "cabin").agg(
        F.sum("price_brl").cast("decimal(18,2)").alias("revenue_brl")
    )


def route_delay_heatmap(flights: DataFrame, top_n: int = 20) -> DataFrame:
    """Delayed share per weekday for the ``top_n`` routes with most completed flights.

    Completed flights are reduced once to (route, weekday) cells; the route ranking and the
    heatmap both read that small aggregate, so the fact table is scanned and shuffled once.
    """
    cells = (
        flights.filter(F.col("status") == "COMPLETED")
        .groupBy(*ROUTE, "dep_dow")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("is_delayed_15").alias("delayed"))
    )
    top = (
        cells.groupBy(*ROUTE).agg(F.sum("n").alias("route_flights"))
        .orderBy(F.desc("route_flights"), *ROUTE)
        .limit(top_n)
        .select(*ROUTE)
    )
    return (
        cells.filter(F.col("dep_dow").isNotNull())
        .join(F.broadcast(top), ROUTE, "left_semi")
        .select(
            route_label().alias("rota"),
            F.col("dep_dow").cast("int"),
            ratio_half_up("delayed", "n", 1, 100).alias("pct_atraso"),
        )
    )


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row frames with disjoint columns into one row, without a cross join."""
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame, allowMissingColumns=True)
    return combined.agg(*[F.max(c).alias(c) for c in combined.columns])


def kpi_cards(flights: DataFrame, bookings: DataFrame, feedback: DataFrame, as_of, months: int = 1) -> DataFrame:
    """Last-month cards: flights, on-time % of completed flights, their revenue, severe complaints."""
    start = months_back(as_of, months)
    window = flights.filter(F.col("scheduled_departure") >= start)
    completed = F.col("status") == "COMPLETED"
    flight_cards = window.agg(
        F.count(F.lit(1)).alias("flights"),
        ratio_half_up(F.count_if(completed & (F.col("is_delayed_15") == 0)), F.count_if(completed), 1, 100).alias("on_time_pct"),
    )
    revenue = bookings.join(window.select("flight_id"), "flight_id", "left_semi").agg(
        F.sum("price_brl").cast("decimal(18,2)").alias("revenue_brl")
    )
    complaints = feedback.filter(
        (F.col("sentimento") == "negativo") & (F.col("severidade") >= 4) & (F.col("booking_date") >= start)
    ).agg(F.count(F.lit(1)).alias("complaints"))
    return _one_row(flight_cards, revenue, complaints).select(
        F.col("flights").cast("long"), F.col("on_time_pct").cast("double"),
        F.col("revenue_brl").cast("decimal(18,2)"), F.col("complaints").cast("long"),
    )


def flights_by_region(kpis: DataFrame, airports: DataFrame, as_of=None, months: int = 1) -> DataFrame:
    """Total flights per origin region (unknown origins form the NULL region), overall or recent."""
    if as_of is not None:
        kpis = trailing_window(kpis, "flight_date", as_of, months=months)
    per_origin = kpis.groupBy("origin").agg(F.sum("flights").alias("flights"))
    return (
        with_regions(per_origin, airports, destination=None, origin_name="region")
        .groupBy("region").agg(F.sum("flights").cast("long").alias("flights"))
    )


def punctuality_by_region(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """On-time rate of completed flights per origin region; cancellations excluded."""
    per_origin = (
        flights.filter(F.col("status") == "COMPLETED").groupBy("origin")
        .agg(F.count(F.lit(1)).alias("completed"), F.count_if(F.col("is_delayed_15") == 0).alias("on_time"))
    )
    per_region = (
        with_regions(per_origin, airports, destination=None, origin_name="region")
        .groupBy("region").agg(F.sum("completed").cast("long").alias("completed"), F.sum("on_time").cast("long").alias("on_time"))
    )
    return per_region.withColumn("on_time_pct", ratio_half_up("on_time", "completed", 1, 100))


def region_flows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights between each pair of origin and destination regions."""
    per_route = flights.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("flights"))
    return (
        with_regions(per_route, airports)
        .groupBy("origin_region", "dest_region").agg(F.sum("flights").cast("long").alias("flights"))
    )


def delay_histogram(flights: DataFrame, width: int = 15) -> DataFrame:
    """Flights per fixed-width bin of delay minutes."""
    start = (F.floor(F.col("delay_minutes") / width) * width).cast("int")
    return (
        flights.filter(F.col("delay_minutes").isNotNull())
        .groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("flights"))
        .select("bin_start", (F.col("bin_start") + width).cast("int").alias("bin_end"), "flights")
    )


def _ranked_top(df: DataFrame, order: list, n: int, name: str = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return with_position(top, order, name, small=True)


def busiest_routes(kpis: DataFrame, as_of, months: int = 1, n: int = 10) -> DataFrame:
    """Routes with most flights since ``as_of`` minus ``months``."""
    per_route = (
        kpis.filter(F.col("flight_date") >= months_back(as_of, months))
        .groupBy(*ROUTE).agg(F.sum("flights").cast("long").alias("voos"))
    )
    ranked = _ranked_top(per_route, [F.desc("voos"), *ROUTE], n)
    return ranked.select("rank", *ROUTE, "voos")


def worst_routes(kpis: DataFrame, min_flights: int = 50, n: int = 10) -> DataFrame:
    """Highest delayed fraction among routes with more than ``min_flights`` flights."""
    per_route = kpis.groupBy(*ROUTE).agg(
        F.sum("flights").cast("long").alias("flights"), F.sum("delayed_15plus").alias("_delayed")
    )
    qualified = per_route.filter(F.col("flights") > min_flights).withColumn(
        "pct_atraso", (F.col("_delayed") / F.col("flights")).cast("double")
    )
    ranked = _ranked_top(qualified, [F.desc("pct_atraso"), *ROUTE], n)
    return ranked.select("rank", *ROUTE, "flights", "pct_atraso")


def worst_of_busiest(kpis: DataFrame, as_of, days: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` busiest routes of the last ``days`` days, ranked from worst to best on-time rate."""
    per_route = (
        kpis.filter(F.col("flight_date") >= days_back(as_of, days))
        .groupBy(*ROUTE).agg(
            F.sum("flights").cast("long").alias("flights"),
            F.sum("completed").alias("_completed"),
            F.sum("completed_delayed").alias("_late"),
        )
    )
    busiest = per_route.orderBy(F.desc("flights"), *ROUTE).limit(n).withColumn(
        "on_time_pct", ratio_half_up(F.col("_completed") - F.col("_late"), F.col("_completed"), 1, 100)
    )
    ranked = with_position(busiest, [F.asc_nulls_last("on_time_pct"), *ROUTE], "rank", small=True)
    return ranked.select("rank", *ROUTE, "flights", "on_time_pct")


def dashboard_filter(flights: DataFrame, bookings: DataFrame, month: str | None = None, cabin: str | None = None) -> DataFrame:
    """Flights of one calendar month (``yyyy-MM``) that have a booking in the given cabin."""
    out = flights
    if month is not None:
        start = dt.date.fromisoformat(f"{month}-01")
        out = out.filter((F.col("flight_date") >= F.lit(start)) & (F.col("flight_date") < F.add_months(F.lit(start), 1)))
    if cabin is not None:
        out = out.join(bookings.filter(F.col("cabin") == cabin).select("flight_id"), "flight_id", "left_semi")
    return out.select("flight_id", "flight_date", "origin", "destination", "status", "delay_minutes", "is_delayed_15")


def share_within(df: DataFrame, count_col: str, group: list, name: str = "share") -> DataFrame:
    """Each row's share of its group's total (applied to an already aggregated frame)."""
    return df.withColumn(name, (F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group))).cast("double"))


def delay_reason_trend(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights per month, origin region and delay reason, cancelled ones too; the reason ``none`` is no reason."""
    delayed = flights.filter(F.col("scheduled_departure").isNotNull() & (F.col("delay_reason") != "none"))
    month = F.trunc("scheduled_departure", "month").alias("month")
    per_origin = delayed.groupBy(month, "origin", "delay_reason").agg(F.count("*").alias("flights"))
    return (
        with_regions(per_origin, airports, destination=None, origin_name="region")
        .groupBy("month", "region", "delay_reason").agg(F.sum("flights").cast("long").alias("flights"))
    )
