"""Landing-area jobs: reference SQL where it can state the result, handwritten files elsewhere."""

from __future__ import annotations

import csv
import io
import os

import pytest

from aerolake.functions.landed_text import csv_records, html_elements
from aerolake.operators import documents
from aerolake.plans import files
from aerolake.plans import reference_sql as ref

from .oracle import compare, duck

CASES = {
    "landing_inventory": ref.LANDING_INVENTORY,
    "claim_ids": ref.CLAIM_IDS,
    "claims_by_severity": ref.CLAIMS_BY_SEVERITY,
    "extract_invoices": ref.EXTRACT_INVOICES,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_file_job_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    compare(getattr(files, name)(spark, root), duck(root), CASES[name])


def test_csv_records_handle_quotes_crlf_and_empty_fields():
    text = 'a,b,c\r\n1,"x, y","say ""hi"""\r\n2,,""\n\n3,"multi\nline",z'
    assert csv_records(text) == [
        ["a", "b", "c"], ["1", "x, y", 'say "hi"'], ["2", None, ""], ["3", "multi\nline", "z"],
    ]


def test_csv_records_agree_with_python_csv_on_quoted_content():
    rows = [["id", "text"], ["1", 'a "quoted", text'], ["2", "line\r\nbreak"], ["3", "ção"]]
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n").writerows(rows)
    assert csv_records(buf.getvalue()) == rows


def test_csv_scan_reads_every_record_of_landed_csv(spark):
    # Made-up landed files for the test.
    content = 'booking_id,cabin,feedback_text\r\n69,Economy,"Atraso, de novo"\r\n70,Business,"Disse ""nunca"""\r\n71,Economy+,\r\n'
    listing = spark.createDataFrame(
        [("land/csv/a.CSV", content.encode()), ("land/csv/b.txt", b"x,y\n1,2\n"), ("land/csv/empty.csv", b"")],
        "path string, content binary",
    )
    got = sorted(tuple(r) for r in documents.csv_scan(listing).collect())
    assert got == [
        ("land/csv/a.CSV", "69", "Economy", "Atraso, de novo"),
        ("land/csv/a.CSV", "70", "Business", 'Disse "nunca"'),
        ("land/csv/a.CSV", "71", "Economy+", None),
    ]


def test_html_elements_skip_script_and_keep_document_order():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body>"
            "<h2>Aviso  importante</h2><p>um\n dois</p><table><tr><th>a</th><td>1</td></tr><tr><td>b</td><td>2</td></tr></table>"
            "<figure><img src='x.png'><figcaption> Mapa  da rota </figcaption></figure><style>p{}</style></body></html>")
    title, elements = html_elements(page)
    assert title == "T"
    assert elements == [
        ("heading", "Aviso importante"), ("paragraph", "um dois"), ("table", "a\t1\nb\t2"), ("figure", "Mapa da rota"),
    ]


def test_html_elements_supply_omitted_end_tags_and_keep_nested_elements():
    page = ("<html><head><title>T</title><p>um<p>dois<table><tr><td>a<td><p>b</p><tr><th>c</table>"
            "<figure><p>foto</p><figcaption>legenda</figure><h2>fim</h3>fora<div><p>tres</div>fora")
    assert html_elements(page) == ("T", [
        ("paragraph", "um"), ("paragraph", "dois"), ("table", "a\tb\nc"), ("paragraph", "b"),
        ("figure", "legenda"), ("paragraph", "foto"), ("heading", "fim"), ("paragraph", "tres"),
    ])


def test_invoice_fields_are_null_unless_the_whole_line_is_readable(spark):
    # Made-up invoices for the test.
    good = "\ufeffHóspede: Ana Lima\t\r\nEntrada: 2026-05-01\r\nSaída: 2026-05-04\r\nTotal: R$ 7.570,91\r\n"
    bad = " Hóspede: Ana\nEntrada: 2026-05-021\nSaída: 2026-02-30\nTotal: R$ 7.570,919"
    listing = spark.createDataFrame(
        [("x/invoices/a.txt", good.encode()), ("x/invoices/b.txt", bad.encode()), ("x/invoices/c.txt", b"")], "path string, content binary",
    )
    rows = sorted(tuple(map(str, r)) for r in documents.extract_invoices(listing).collect())
    assert rows == [
        ("x/invoices/a.txt", "Ana Lima", "2026-05-01", "2026-05-04", "3", "7570.91"),
        ("x/invoices/b.txt", *["None"] * 5), ("x/invoices/c.txt", *["None"] * 5),
    ]


def test_csv_scan_ignores_a_byte_order_mark(spark):
    content = "\ufeffbooking_id,cabin,feedback_text\n5,Economy,ok\n".encode()
    listing = spark.createDataFrame([("a.csv", content)], "path string, content binary")
    assert [tuple(r) for r in documents.csv_scan(listing).collect()] == [("a.csv", "5", "Economy", "ok")]


def test_html_elements_job_numbers_positions_per_file(spark):
    listing = spark.createDataFrame(
        [("p/a.html", b"<p>x</p><h1>y</h1>"), ("p/b.html", b"<div>no elements</div>"), ("p/c.htm", b"<p>z</p>")],
        "path string, content binary",
    )
    got = sorted(tuple(r) for r in documents.html_elements(listing).collect())
    assert got == [("p/a.html", 1, "paragraph", "x"), ("p/a.html", 2, "heading", "y")]


def test_parse_documents_reports_unparseable_files(spark):
    listing = spark.createDataFrame(
        [("d/a.html", b"<title>A</title><p>x</p>"), ("d/c.pdf", b"%PDF-1.4 ..."), ("d/e.txt", b""), ("d/i.txt", "Total: 1\n\nfim".encode())],
        "path string, content binary",
    )
    summary = {r["path"]: r for r in documents.document_summary(documents.parse_documents(listing)).collect()}
    assert summary["d/a.html"]["elements"] == 1 and summary["d/a.html"]["title"] == "A"
    assert summary["d/c.pdf"]["parsed" if False else "error"].startswith("unsupported format: pdf")
    assert summary["d/e.txt"]["error"] == "empty file"
    assert summary["d/i.txt"]["elements"] == 2


def test_parse_documents_uses_a_supplied_extractor(spark):
    listing = spark.createDataFrame([("d/c.pdf", b"%PDF-1.4 ...")], "path string, content binary")
    parsed = documents.parse_documents(listing, {"pdf": lambda b: [{"type": "text", "content": f"{len(b)} bytes"}]})
    rows = documents.document_element_table(parsed).collect()
    assert [(r["kind"], r["text"]) for r in rows] == [("text", "12 bytes")]
