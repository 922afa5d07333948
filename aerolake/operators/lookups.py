"""Batch lookups: flights with their bookings, flight status and customer loyalty.

A lookup tool answers one id at a time; here the ids arrive as a DataFrame of requests, so a
whole batch is one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLIGHT_STATUS_COLUMNS = [
    "flight_number", "origin", "destination", "status", "scheduled_departure",
    "actual_departure", "delay_minutes", "delay_reason", "tail_number",
]


def bookings_with_flight(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Bookings paired with their flight's route, schedule and status (inner join)."""
    flight_side = flights.select("flight_id", "origin", "destination", "scheduled_departure", "status", "delay_minutes")
    return bookings.join(flight_side, "flight_id").select(
        "booking_id", "flight_id", "customer_id", "booking_date", "cabin", "price_brl",
        "origin", "destination", "scheduled_departure", "status", "delay_minutes",
    )


def flight_status(requests: DataFrame, flights: DataFrame, key: str = "flight_id") -> DataFrame:
    """Status columns for each requested id; ``found`` is false (with NULLs) when there is no match."""
    wanted = requests.select(key).filter(F.col(key).isNotNull()).distinct()
    matched = flights.select(key, F.lit(True).alias("_hit"), *[c for c in FLIGHT_STATUS_COLUMNS if c != key])
    joined = wanted.join(matched, key, "left")
    return joined.select(
        key, F.coalesce("_hit", F.lit(False)).alias("found"), *[c for c in FLIGHT_STATUS_COLUMNS if c != key]
    )


def customer_loyalty(requests: DataFrame, customers: DataFrame, bookings: DataFrame,
                     key: str = "customer_id", include_pii: bool = False) -> DataFrame:
    """Profile and booking history per requested customer; e-mail only with ``include_pii``.

    Bookings are aggregated per customer before the join (partial aggregation absorbs the
    hot agency account); a customer without bookings has count 0 and a NULL total.
    ``key`` may also be ``email``: requests are then resolved to customer ids first.
    """
    if key != "customer_id":
        by_key = customers.select(key, "customer_id")
        resolved = requests.select(key).filter(F.col(key).isNotNull()).distinct().join(by_key, key, "left")
        found = customer_loyalty(resolved.filter(F.col("customer_id").isNotNull()), customers, bookings,
                                 "customer_id", include_pii)
        return resolved.join(found, "customer_id", "left").select(
            key, "customer_id", F.coalesce("found", F.lit(False)).alias("found"),
            *[c for c in found.columns if c not in ("customer_id", "found")])
    wanted = requests.select(key).filter(F.col(key).isNotNull()).distinct()
    profile_cols = ["name", "loyalty_tier", "home_state", "signup_date"] + (["email"] if include_pii else [])
    profile = customers.select(key, F.lit(True).alias("_hit"), *profile_cols)
    history = bookings.filter(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias(key)).agg(
        F.count(F.lit(1)).alias("bookings_total"), F.sum("price_brl").cast("decimal(18,2)").alias("total_brl")
    )
    joined = wanted.join(profile, key, "left").join(history, key, "left")
    return joined.select(
        key, F.coalesce("_hit", F.lit(False)).alias("found"), *profile_cols,
        F.coalesce("bookings_total", F.lit(0)).cast("long").alias("bookings_total"), "total_brl",
    )
