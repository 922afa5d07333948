"""Values that look right at first glance must not pass: made-up model answers and raw fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolake.functions.model_json import number_field, with_parsed_object
from aerolake.operators import silver
from aerolake.plans.context import SILVER_ROOT_CONF, Lake
from aerolake.session import job_dir, lasting_dir, shared_dir

ANSWERS = {
    '{"a": 1}': 1.0,
    'Sure: ```{"a": "2.5"}```': 2.5,
    '{"a": {"b": 1}}': None,
    '{"a": 1} and {b}': None,
    '{"a": 1} {"a": 2}': None,
    '{"a": 1}, {"a": 2}': None,
    '{"a": 1}}': None,
    '{"a": "4d"}': None,
    '{"a": 1, "a": 3}': 3.0,
}


def test_only_whole_json_objects_count(spark):
    rows = with_parsed_object(spark.createDataFrame([(a,) for a in ANSWERS], "text string"), "text")
    found = {r["text"]: r["a"] for r in rows.select("text", number_field(F.col("_v"), "a").alias("a")).collect()}
    assert found == ANSWERS


def test_fields_end_where_their_text_ends(spark):
    row = spark.createDataFrame([("2026-01-02T03:04\n", "15\n", "2026-01-02T03:04", "15")], "a string, b string, c string, d string")
    found = row.select(silver.parse_flight_time(F.col("a")), silver.parse_digits(F.col("b")), silver.parse_flight_time(F.col("c")), silver.parse_digits(F.col("d"))).first()
    assert found[0] is None and found[1] is None and found[2] is not None and found[3] == 15


def test_a_huge_price_is_null(spark, data_dir):
    bookings = spark.read.parquet(f"{data_dir}/sf0.001/bookings.parquet").limit(1).withColumn("price_brl", F.lit(1e30))
    assert silver.silver_bookings(bookings).first()["price_brl"] is None


def test_stored_silver_tables_serve_their_own_sources_only(spark):
    spark.conf.set(SILVER_ROOT_CONF, job_dir(spark, "/data/a", "silver"))
    try:
        assert Lake(spark, "/data/a/").silver_root is not None
        assert Lake(spark, "/data/b").silver_root is None
    finally:
        spark.conf.unset(SILVER_ROOT_CONF)


def test_lasting_folder_lies_outside_the_session_folder(spark):
    assert not lasting_dir(spark, "/data/a").startswith(shared_dir(spark))
    assert lasting_dir(spark, "/data/a", "x") == lasting_dir(spark, "/data/a/", "x")
