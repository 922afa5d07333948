"""Reading the raw source tables of the airline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The seven operational sources, in load order.
OPERATIONAL_SOURCES = (
    "airports",
    "aircraft",
    "maintenance",
    "customers",
    "flights",
    "bookings",
    "support_tickets",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, root: str, name: str, limit: int | None = None) -> DataFrame:
    """A stored table, optionally only an unordered preview of ``limit`` rows."""
    df = read_table(spark, root, name)
    return df.limit(limit) if limit is not None else df


class SourceTables:
    """Lazy access to the source tables of one folder; each read is a plain Parquet scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
