"""Suggested replies, triage order, masking, ranks and row numbering on handwritten rows."""

from __future__ import annotations

import datetime as dt

from aerolake.functions.columns import format_brl, mask_personal_data, ratio_half_up, route_label

TRIAGE = ("position int, booking_id long, flight_id long, customer_id long, booking_date date, categoria string, "
          "severidade int, feedback_text string, cliente string, loyalty_tier string, flight_number string, "
          "origin string, destination string, delay_minutes int, status string")
D = dt.date(2026, 5, 30)


def test_masking_emails_and_tax_ids(spark):
    # Made-up contact data for the test.
    text = "Meu e-mail é ana.souza+voo@exemplo.com.br. CPF 123.456.789-00, protocolo 1123.456.789-001."
    got = spark.createDataFrame([(text,), (None,)], "m string").select(mask_personal_data("m").alias("m")).collect()
    assert got[0]["m"] == "Meu e-mail é [email]. CPF [cpf], protocolo 1123.456.789-001."
    assert got[1]["m"] is None


def test_half_up_ratio_labels_and_money(spark):
    df = spark.createDataFrame([(1, 8, "A", "B", 1234.5), (1, 3, None, "B", None), (0, 0, "A", "B", -0.005)],
                               "a long, n long, o string, d string, v double")
    rows = df.select(ratio_half_up("a", "n", 1, 100).alias("p"), route_label("o", "d").alias("r"),
                     format_brl("v").alias("m")).collect()
    assert rows[0]["p"] == 12.5 and rows[1]["p"] == 33.3 and rows[2]["p"] is None
    assert rows[0]["r"] == "A → B" and rows[1]["r"] is None
    assert rows[0]["m"] == "R$ 1.234,50" and rows[1]["m"] is None
