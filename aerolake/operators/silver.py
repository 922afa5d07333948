"""Silver layer: typed, checked and deduplicated copies of the raw sources.

Raw exports repeat rows and carry text where types belong. Silver keeps every distinct row,
parses what can be parsed (anything unparseable becomes NULL instead of failing the job) and
applies the flight quality rules: rows that break a *drop* rule are removed, rows that break a
*warn* rule are kept and only counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Flight times are exported as text in this exact layout; anything else is unreadable.
FLIGHT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
FLIGHT_TIME_COLUMNS = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")
VALID_STATUSES = ("COMPLETED", "CANCELLED")


@dataclass(frozen=True)
class Rule:
    """A named row predicate. ``drop`` rules filter rows out; ``warn`` rules only report."""

    name: str
    action: str
    predicate: Column


def flight_rules() -> list[Rule]:
    """The flight quality rules. A rule whose predicate is NULL fails."""
    return [
        Rule("flight_id_not_null", "drop", F.col("flight_id").isNotNull()),
        Rule("status_valid", "drop", F.col("status").isin(*VALID_STATUSES)),
        Rule("origin_differs", "warn", F.col("origin") != F.col("destination")),
    ]


def expect_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep rows that pass every drop rule (a NULL predicate drops the row, as ``filter`` does).

    The predicates stay plain column comparisons so that they reach the Parquet scan.
    """
    for rule in rules:
        if rule.action == "drop":
            df = df.filter(rule.predicate)
    return df


def expectation_counts(rules: list[Rule]) -> list[Column]:
    """Aggregate expressions counting passes per rule (usable in ``agg`` or ``observe``)."""
    return [F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(r.name) for r in rules] + [
        F.count(F.lit(1)).alias("_rows")
    ]


def expectation_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, action, passed and failed, in a single pass over ``df``."""
    counted = df.agg(*expectation_counts(rules))
    stack = ", ".join(f"'{r.name}', '{r.action}', `{r.name}`" for r in rules)
    return counted.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, action, passed)", "_rows").select(
        "rule", "action", F.col("passed").cast("long"), (F.col("_rows") - F.col("passed")).cast("long").alias("failed")
    )


def parse_flight_time(c: Column) -> Column:
    """A timestamp when the text is exactly yyyy-MM-ddTHH:mm, else NULL."""
    return F.when(c.rlike(FLIGHT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_digits(c: Column) -> Column:
    """An integer when the text is one or more digits only, else NULL."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def type_flights(distinct_flights: DataFrame) -> DataFrame:
    """Parse times and delay and add the departure parts and 0/1 flags."""
    parsed = distinct_flights.withColumns(
        {name: parse_flight_time(F.col(name)) for name in FLIGHT_TIME_COLUMNS}
        | {"delay_minutes": parse_digits(F.col("delay_minutes"))}
    )
    dep = F.col("scheduled_departure")
    return parsed.select(
        F.col("flight_id").cast("long"),
        "flight_number", "origin", "destination", "tail_number",
        *FLIGHT_TIME_COLUMNS,
        F.col("distance_km").cast("int"),
        "status", "delay_minutes", "delay_reason",
        F.to_date(dep).alias("flight_date"),
        F.hour(dep).cast("int").alias("dep_hour"),
        F.dayofweek(dep).cast("int").alias("dep_dow"),
        F.when(F.col("delay_minutes") >= 15, 1).otherwise(0).cast("int").alias("is_delayed_15"),
        F.when(F.col("status") == "CANCELLED", 1).otherwise(0).cast("int").alias("is_cancelled"),
    )


def silver_flights(flights: DataFrame) -> DataFrame:
    """Distinct raw flights that pass the drop rules, typed and flagged."""
    return type_flights(expect_drop(flights.dropDuplicates(), flight_rules()))


def silver_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id: the latest signup wins, then the greatest remaining columns.

    ``max`` over a struct compares field by field with NULL lowest, and is aggregated
    partially on each partition before the shuffle.
    """
    latest = F.max(F.struct("signup_date", "name", "email", "home_state", "loyalty_tier", "age")).alias("r")
    return customers.groupBy("customer_id").agg(latest).select(
        "customer_id", "r.name", "r.email", "r.home_state", "r.signup_date", "r.loyalty_tier", "r.age"
    )


def silver_bookings(bookings: DataFrame) -> DataFrame:
    """Distinct raw bookings with the price as DECIMAL(18,2), rounded half away from zero; NULL if too large."""
    return bookings.dropDuplicates().select(
        "booking_id", "flight_id", "customer_id", "booking_date", "cabin",
        F.col("price_brl").try_cast("decimal(18,2)").alias("price_brl"),
        "channel", "feedback_text",
    )


def silver_passthrough(df: DataFrame) -> DataFrame:
    """Every row and column promoted unchanged."""
    return df.select("*")


def silver_typed(df: DataFrame, schema: str | T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and cast text columns to a declared schema; unreadable values become NULL.

    ``renames`` maps target column names to source column names when they differ.
    """
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    renames = renames or {}
    return df.select(*[F.col(renames.get(f.name, f.name)).try_cast(f.dataType).alias(f.name) for f in struct.fields])


def silver_distinct(df: DataFrame) -> DataFrame:
    """Distinct rows with unchanged values and types (airports, aircraft, maintenance, tickets)."""
    return df.dropDuplicates()


# Reference SQL (DuckDB) for the silver queries, used by the tests as an independent oracle.
SILVER_FLIGHTS_SQL = r"""
SELECT CAST(flight_id AS BIGINT) AS flight_id, flight_number, origin, destination, tail_number,
       sd AS scheduled_departure, sa AS scheduled_arrival, ad AS actual_departure, aa AS actual_arrival,
       CAST(distance_km AS INTEGER) AS distance_km, status, dm AS delay_minutes, delay_reason,
       CAST(sd AS DATE) AS flight_date, CAST(hour(sd) AS INTEGER) AS dep_hour,
       CAST(dayofweek(sd) + 1 AS INTEGER) AS dep_dow,
       CASE WHEN dm >= 15 THEN 1 ELSE 0 END AS is_delayed_15,
       CASE WHEN status = 'CANCELLED' THEN 1 ELSE 0 END AS is_cancelled
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(scheduled_departure, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(scheduled_departure, 'T', ' ') AS TIMESTAMP) END AS sd,
    CASE WHEN regexp_full_match(scheduled_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(scheduled_arrival, 'T', ' ') AS TIMESTAMP) END AS sa,
    CASE WHEN regexp_full_match(actual_departure, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(actual_departure, 'T', ' ') AS TIMESTAMP) END AS ad,
    CASE WHEN regexp_full_match(actual_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(actual_arrival, 'T', ' ') AS TIMESTAMP) END AS aa,
    CASE WHEN regexp_full_match(delay_minutes, '[0-9]+') THEN TRY_CAST(delay_minutes AS INTEGER) END AS dm
  FROM (SELECT DISTINCT * FROM flights)
  WHERE flight_id IS NOT NULL AND status IN ('COMPLETED', 'CANCELLED')
) f
"""

SILVER_CUSTOMERS_SQL = r"""
SELECT customer_id, name, email, home_state, signup_date, loyalty_tier, age FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST,
      name DESC NULLS LAST, email DESC NULLS LAST, home_state DESC NULLS LAST,
      loyalty_tier DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM customers)
) WHERE rn = 1
"""

SILVER_BOOKINGS_SQL = r"""
SELECT booking_id, flight_id, customer_id, booking_date, cabin,
       CAST(price_brl AS DECIMAL(18,2)) AS price_brl, channel, feedback_text
FROM (SELECT DISTINCT * FROM bookings)
"""

EXPECTATION_REPORT_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM flights)
SELECT 'flight_id_not_null' AS rule, 'drop' AS action,
       CAST(count(*) FILTER (WHERE flight_id IS NOT NULL) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE flight_id IS NULL) AS BIGINT) AS failed FROM d
UNION ALL
SELECT 'status_valid', 'drop',
       CAST(count(*) FILTER (WHERE coalesce(status IN ('COMPLETED', 'CANCELLED'), false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT coalesce(status IN ('COMPLETED', 'CANCELLED'), false)) AS BIGINT) FROM d
UNION ALL
SELECT 'origin_differs', 'warn',
       CAST(count(*) FILTER (WHERE coalesce(origin <> destination, false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT coalesce(origin <> destination, false)) AS BIGINT) FROM d
"""
