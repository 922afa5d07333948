"""Landed files: inventory, CSV records, HTML elements, parsed documents, invoices and claims.

The input is a file listing with content, the shape of Spark's ``binaryFile`` source
(``path, modificationTime, length, content``), so the same functions serve a folder read with
``sources.landing.binary_scan`` and a stored listing. Per-file parsing runs in Arrow-batched
``mapInPandas`` tasks; Spark spreads the files over executors.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.landed_text import csv_records, html_elements as parse_html_elements
from aerolake.functions.model_json import (
    array_json_field, boolean_field, integral_field, latest_replies, string_field, with_parsed_object,
)
from aerolake.functions.ordering import with_position

#: Minimum number of landed files of each kind before the pipeline may run.
REQUIRED_FILES = {"csv": 7, "pdf": 1, "jpg": 8}


def file_name(path="path") -> F.Column:
    """The part of the path after the last slash."""
    return F.substring_index(F.col(path), "/", -1)


def file_ext(path="path") -> F.Column:
    """Lower-cased text after the last dot of the file name, or '' without a dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def file_text(content="content") -> F.Column:
    """File bytes read as UTF-8 text."""
    return F.col(content).cast("string")


def landing_inventory(files: DataFrame, required: dict | None = None) -> DataFrame:
    """Files and bytes per extension, with the required minimum of each kind and whether it is met."""
    required = REQUIRED_FILES if required is None else required
    seen = files.select(file_ext().alias("ext"), F.lit(1).alias("n"), F.col("length").alias("bytes"))
    expected = files.sparkSession.createDataFrame([(e, 0, 0) for e in required], "ext string, n int, bytes long")
    minimum = F.coalesce(*[F.when(F.col("ext") == e, F.lit(m)) for e, m in required.items()], F.lit(0))
    return (
        seen.unionByName(expected)
        .groupBy("ext").agg(F.sum("n").cast("long").alias("files"), F.sum("bytes").cast("long").alias("total_bytes"))
        .withColumn("minimum", minimum.cast("int"))
        .withColumn("ok", F.col("files") >= F.col("minimum"))
    )


CSV_SCHEMA = "path string, booking_id string, cabin string, feedback_text string"
CSV_COLUMNS = ["booking_id", "cabin", "feedback_text"]


def _csv_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            records = csv_records(bytes(content).decode("utf-8-sig", errors="replace"))
            if not records:
                continue
            header = [h.strip() if h else h for h in records[0]]
            index = {name: i for i, name in enumerate(header)}
            for record in records[1:]:
                out.append([path] + [record[index[c]] if c in index and index[c] < len(record) else None for c in CSV_COLUMNS])
        yield pd.DataFrame(out, columns=["path", *CSV_COLUMNS])


def csv_scan(files: DataFrame) -> DataFrame:
    """Records of the landed ``.csv`` files (case ignored), every field as text."""
    csv_files = files.filter(F.lower(F.col("path")).endswith(".csv")).select("path", "content")
    return csv_files.mapInPandas(_csv_rows, CSV_SCHEMA)


ELEMENT_SCHEMA = "path string, position int, kind string, text string"


def _element_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            _, elements = parse_html_elements(bytes(content).decode("utf-8", errors="replace"))
            out.extend([path, i + 1, kind, text] for i, (kind, text) in enumerate(elements))
        yield pd.DataFrame(out, columns=["path", "position", "kind", "text"]).astype({"position": "int32"})


def html_elements(files: DataFrame) -> DataFrame:
    """One row per heading, paragraph, table and figure of each landed ``.html`` file, in order."""
    pages = files.filter(F.col("path").endswith(".html")).select("path", "content")
    return pages.mapInPandas(_element_rows, ELEMENT_SCHEMA)


Extractor = Callable[[bytes], list]

PARSED_SCHEMA = "path string, document string, error string"
_KINDS = {"html": "html", "htm": "html", "txt": "text", "csv": "csv", "pdf": "pdf",
          "jpg": "image", "jpeg": "image", "png": "image"}


def _document(path: str, content: bytes, extractors: dict) -> tuple[str | None, str | None]:
    name = path.rsplit("/", 1)[-1]
    ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    kind = _KINDS.get(ext, "unknown")
    meta = {"path": path, "file_name": name, "format": kind, "size_bytes": len(content)}
    if len(content) == 0:
        return None, "empty file"
    if kind in extractors:
        try:
            elements = list(extractors[kind](content))
        except Exception as exc:
            return None, f"extractor failed: {type(exc).__name__}: {exc}"
    elif kind == "html":
        title, found = parse_html_elements(content.decode("utf-8", errors="replace"))
        meta["title"] = title
        elements = [{"type": k, "content": t} for k, t in found]
    elif kind == "text":
        lines = content.decode("utf-8", errors="replace").splitlines()
        elements = [{"type": "text", "content": line.strip()} for line in lines if line.strip()]
    elif kind == "csv":
        rows = csv_records(content.decode("utf-8-sig", errors="replace"))
        elements = [{"type": "table", "content": "\n".join("\t".join(v or "" for v in r) for r in rows)}] if rows else []
    else:
        return None, f"unsupported format: {kind}" + (" (no extractor supplied)" if kind == "pdf" else "")
    doc = {"document": {"metadata": meta, "elements": [dict(e, id=i) for i, e in enumerate(elements)]}}
    return json.dumps(doc, ensure_ascii=False), None


def parse_documents(files: DataFrame, extractors: dict[str, Extractor] | None = None) -> DataFrame:
    """Parse each landed file into a document tree held in a VARIANT column ``parsed``.

    HTML, plain text and CSV are parsed here; other formats need an extractor for their kind
    (``{"pdf": fn}``, a picklable function from bytes to a list of element dicts). A file that
    cannot be parsed gives a row with NULL ``parsed`` and the reason in ``error``.
    """
    extractors = dict(extractors or {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(p, *_document(p, bytes(c), extractors)) for p, c in zip(batch["path"], batch["content"])]
            yield pd.DataFrame(out, columns=["path", "document", "error"])

    parsed = files.select("path", "content").mapInPandas(run, PARSED_SCHEMA)
    return parsed.select("path", F.try_parse_json("document").alias("parsed"), "error")


def document_summary(parsed: DataFrame) -> DataFrame:
    """Per parsed document: format, title, size and number of elements (NULL when unparsed)."""
    v = F.col("parsed")
    return parsed.select(
        "path",
        F.try_variant_get(v, "$.document.metadata.format", "string").alias("format"),
        F.try_variant_get(v, "$.document.metadata.title", "string").alias("title"),
        F.try_variant_get(v, "$.document.metadata.size_bytes", "long").alias("size_bytes"),
        F.size(F.try_variant_get(v, "$.document.elements", "array<variant>")).cast("int").alias("elements"),
        "error",
    ).withColumn("elements", F.when(F.col("error").isNull(), F.col("elements")))


def document_element_table(parsed: DataFrame) -> DataFrame:
    """One row per element of every parsed document: path, position, type and content."""
    elements = F.try_variant_get(F.col("parsed"), "$.document.elements", "array<variant>")
    return parsed.select("path", F.posexplode(elements).alias("pos", "e")).select(
        "path", (F.col("pos") + 1).cast("int").alias("position"),
        F.try_variant_get("e", "$.type", "string").alias("kind"),
        F.try_variant_get("e", "$.content", "string").alias("text"),
    )


def _line_value(text: F.Column, label: str, pattern: str = ".*") -> F.Column:
    """What follows ``label`` on the first line that starts with it, trimmed; NULL unless all of it is ``pattern``."""
    line = F.regexp_extract(text, rf"(?:\A\x{{FEFF}}?|[\r\n]){label}([^\r\n]*)", 1)
    value = F.regexp_replace(line, r"(?U)\A\s+|\s+\z", "")
    return F.when((value != "") & value.rlike(rf"\A(?:{pattern})\z"), value)


DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
#: An amount such as 1.234,56: dots between thousands, which may be left out, and two decimals.
AMOUNT_PATTERN = r"(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+),[0-9]{2}"


def extract_invoices(files: DataFrame) -> DataFrame:
    """Guest, stay dates, nights and total from text hotel invoices (``/invoices/*.txt``).

    A field is NULL when no line starts with its label or the rest of that line is not such a value.
    """
    invoices = files.filter(F.col("path").contains("/invoices/") & F.col("path").endswith(".txt"))
    text = file_text()
    check_in = _line_value(text, "Entrada:", DATE_PATTERN).try_cast("date")
    check_out = _line_value(text, "Saída:", DATE_PATTERN).try_cast("date")
    amount = _line_value(text, r"Total:[ \t]*R\$", AMOUNT_PATTERN)
    return invoices.select(
        "path",
        _line_value(text, "Hóspede:").alias("guest"),
        check_in.alias("check_in"), check_out.alias("check_out"),
        F.datediff(check_out, check_in).cast("int").alias("nights"),
        F.translate(amount, ",.", ".").try_cast("decimal(18,2)").alias("total_brl"),
    )


CLAIM_ID_PATTERN = r"claim_([^.]+)\.jpg\z"


def claim_ids(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Baggage claim photos (``/claims/``) with the claim slug taken from the file name ('' if none)."""
    claims = files.filter(F.col("path").contains("/claims/"))
    return claims.select("path", F.regexp_extract("path", CLAIM_ID_PATTERN, 1).alias("claim_id"), "length", *keep)


def claims_by_severity(claims: DataFrame, replies: DataFrame) -> DataFrame:
    """Each claim with the newest vision-model assessment, most severe first."""
    latest = latest_replies(replies, "claims", key="subject_path").withColumnRenamed("subject_path", "path")
    joined = with_parsed_object(claims.join(latest, "path", "left"), "raw_text")
    v = F.col("_v")
    rows = joined.select(
        "path", "claim_id",
        string_field(v, "tipo_dano").alias("tipo_dano"),
        integral_field(v, "severidade").alias("severidade"),
        string_field(v, "descricao_pt").alias("descricao"),
        boolean_field(v, "requer_reembolso").alias("reembolso"),
        array_json_field(v, "objetos_visiveis").alias("objetos"),
    )
    ranked = with_position(rows, [F.desc_nulls_last("severidade"), "claim_id", "path"], "rank")
    return ranked.select("rank", "path", "claim_id", "tipo_dano", "severidade", "descricao", "reembolso", "objetos")
