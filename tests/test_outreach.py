"""Drafted replies to passengers of late flights, and blobs of landed files. All rows are made up."""

from __future__ import annotations

import os
from aerolake.plans import cx as jobs


def test_outreach_pairs_equal_the_silver_tables(spark, data_dir):
    from aerolake.plans.context import Lake

    root = os.path.join(data_dir, "odd")
    lake = Lake(spark, root)
    late = [r["flight_id"] for r in lake.silver_flights().where("status = 'COMPLETED' AND delay_minutes > 30").select("flight_id").collect()]
    booked = [(r["booking_id"], r["flight_id"]) for r in lake.silver_bookings().select("booking_id", "flight_id").collect()]
    want = sorted(b for b in booked for f in late if b[1] == f)
    assert sorted((r["booking_id"], r["flight_id"]) for r in jobs.delay_outreach(spark, root).select("booking_id", "flight_id").collect()) == want
