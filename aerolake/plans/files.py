"""Jobs over the landing area: inventory, CSV records, HTML notices, documents, invoices, claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import documents
from aerolake.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed files and bytes per extension against the required minimum of each kind."""
    return documents.landing_inventory(_files(spark, root).drop("content"))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Records of the landed CSV files, every field as text."""
    return documents.csv_scan(_files(spark, root))


def html_elements(spark: SparkSession, root: str) -> DataFrame:
    """Headings, paragraphs, tables and figures of the landed HTML notices, in order."""
    return documents.html_elements(_files(spark, root))


def parse_documents(spark: SparkSession, root: str) -> DataFrame:
    """Document trees of every non-image landed file; PDFs report that no extractor is installed."""
    files = _files(spark, root)
    return documents.parse_documents(files.filter(~files["path"].contains("/claims/")))


def document_summary(spark: SparkSession, root: str) -> DataFrame:
    """Format, title, size and element count of every parsed landed document."""
    return documents.document_summary(parse_documents(spark, root))


def extract_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Guest, stay dates, nights and total of the landed hotel invoices."""
    return documents.extract_invoices(_files(spark, root))


def claim_ids(spark: SparkSession, root: str) -> DataFrame:
    """Baggage claim photos with the claim id taken from the file name."""
    return documents.claim_ids(_files(spark, root).drop("content"))


def claims_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Claims with the newest vision-model assessment, most severe first."""
    claims = documents.claim_ids(_files(spark, root).drop("content"))
    return documents.claims_by_severity(claims, read_table(spark, root, "model_replies"))
