"""Silver typing, quality rules, windows and time parts on handwritten rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerolake.functions.columns import time_parts
from aerolake.operators import dashboards, lookups, silver

FLIGHTS = ("flight_id long, flight_number string, origin string, destination string, tail_number string, "
           "scheduled_departure string, scheduled_arrival string, actual_departure string, actual_arrival string, "
           "distance_km int, status string, delay_minutes string, delay_reason string")


def test_silver_flights_rules_and_parsing(spark):
    rows = [
        (1, "F1", "A", "B", "T", "2026-05-03T10:30", None, None, None, 100, "COMPLETED", "14", "none"),
        (1, "F1", "A", "B", "T", "2026-05-03T10:30", None, None, None, 100, "COMPLETED", "14", "none"),
        (2, "F2", "A", "A", "T", "03/05/2026 10:30", None, None, None, 100, "CANCELLED", "15", "atc"),
        (3, "F3", "A", "B", "T", "2026-05-03T10:30", None, None, None, 100, "DIVERTED", "15", "atc"),
        (None, "F4", "A", "B", "T", "2026-05-03T10:30", None, None, None, 100, "COMPLETED", "15", "atc"),
        (5, "F5", "A", "B", "T", "2026-05-03T10:30", None, None, None, 100, None, "n/a", None),
        (6, "F6", "A", "B", "T", "2026-05-02T23:59", None, None, None, 100, "COMPLETED", None, None),
    ]
    df = spark.createDataFrame(rows, FLIGHTS)
    out = {r["flight_id"]: r for r in silver.silver_flights(df).collect()}
    assert sorted(out) == [1, 2, 6]
    assert out[1]["scheduled_departure"] == dt.datetime(2026, 5, 3, 10, 30) and out[1]["dep_dow"] == 1  # a Sunday
    assert out[1]["is_delayed_15"] == 0 and out[2]["is_delayed_15"] == 1 and out[6]["is_delayed_15"] == 0
    assert out[2]["scheduled_departure"] is None and out[2]["dep_hour"] is None and out[2]["is_cancelled"] == 1
    report = {r["rule"]: (r["passed"], r["failed"]) for r in silver.expectation_report(df.dropDuplicates(), silver.flight_rules()).collect()}
    assert report == {"flight_id_not_null": (5, 1), "status_valid": (4, 2), "origin_differs": (5, 1)}


def test_silver_customers_latest_wins_and_values_unchanged(spark):
    # Made-up customers and e-mail addresses for the test.
    rows = [
        (1, "ANA ", None, "SP", dt.date(2024, 1, 1), " gold", 30),
        (1, "Ana", "a@x", "SP", dt.date(2025, 1, 1), "None", None),
        (1, "Ana", "a@x", "SP", dt.date(2025, 1, 1), "None", None),
        (2, "Bia", None, None, dt.date(2024, 1, 1), None, 0),
        (2, "Bia", "b@x", None, dt.date(2024, 1, 1), None, 0),
    ]
    df = spark.createDataFrame(rows, "customer_id long, name string, email string, home_state string, signup_date date, loyalty_tier string, age int")
    out = {r["customer_id"]: tuple(r) for r in silver.silver_customers(df).collect()}
    assert out[1] == (1, "Ana", "a@x", "SP", dt.date(2025, 1, 1), "None", None)
    assert out[2][2] == "b@x"


def test_silver_typed_casts_text_and_renames(spark):
    df = spark.createDataFrame([("7", "4.5", "x"), ("n/a", None, "y")], "id string, hrs string, label string")
    out = silver.silver_typed(df, "id bigint, hours double, label string", renames={"hours": "hrs"}).collect()
    assert [tuple(r) for r in out] == [(7, 4.5, "x"), (None, None, "y")]


def test_trailing_window_bounds(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 1),), (dt.date(2026, 2, 28),), (dt.date(2026, 7, 1),)], "d date")
    kept = [r["d"] for r in dashboards.trailing_window(df, "d", "2026-06-01", months=3).collect()]
    assert kept == [dt.date(2026, 3, 1), dt.date(2026, 7, 1)]
    may31 = [r["d"] for r in dashboards.trailing_window(df, "d", "2026-05-31", months=3).collect()]
    assert dt.date(2026, 2, 28) in may31  # three months before 31 May clamps to 28 February


def test_time_parts_in_portuguese(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 3, 22, 15),)], "t timestamp_ntz")
    row = df.select(*[c.alias(n) for n, c in time_parts("t", "dep").items()]).first()
    assert (row["dep_hour"], row["dep_dow"], row["dep_month"], row["dep_weekday"]) == (22, 1, dt.date(2026, 5, 1), "domingo")


def test_loyalty_by_email_and_customers_without_bookings(spark):
    # Made-up customers and e-mail addresses for the test.
    customers = spark.createDataFrame([(1, "Ana", "a@x", "SP", dt.date(2024, 1, 1), "Gold", 30), (2, "Bia", "b@x", None, None, None, None)],
                                      "customer_id long, name string, email string, home_state string, signup_date date, loyalty_tier string, age int")
    bookings = spark.createDataFrame([(10, 1, 1, 100.5), (11, 1, 1, None)], "booking_id long, flight_id long, customer_id long, price_brl double") \
        .withColumn("price_brl", F.col("price_brl").cast("decimal(18,2)"))
    requests = spark.createDataFrame([("a@x",), ("b@x",), ("z@x",)], "email string")
    out = {r["email"]: r for r in lookups.customer_loyalty(requests, customers, bookings, key="email").collect()}
    assert out["a@x"]["bookings_total"] == 2 and float(out["a@x"]["total_brl"]) == 100.5
    assert out["b@x"]["found"] is True and out["b@x"]["bookings_total"] == 0 and out["b@x"]["total_brl"] is None
    assert out["z@x"]["found"] is False
