"""The shared inputs of the jobs: source tables and the silver and gold frames built on them."""

from __future__ import annotations

import datetime as dt

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import dashboards, enrichment, silver
from aerolake.session import job_dir, source_key
from aerolake.sources.tables import SourceTables

#: Reporting date of the dashboards and route reports.
AS_OF = dt.date(2026, 6, 1)


#: Session setting naming a folder written by ``layers.silver_build``; when set, jobs read the
#: typed silver tables from it instead of deriving them from the raw sources again. It only holds for
#: the source folder that the tables were built from.
SILVER_ROOT_CONF = "spark.aerolake.silverRoot"


class Lake:
    """Lazy silver and gold frames over one folder of source tables (plans are not cached)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = SourceTables(spark, root)
        stored = spark.conf.get(SILVER_ROOT_CONF, None)
        self.silver_root = stored if stored and source_key(root) in stored.split("/") else None

    def _prebuilt(self, name: str) -> DataFrame | None:
        if not self.silver_root:
            return None
        return self.spark.read.parquet(f"{self.silver_root.rstrip('/')}/{name}")

    def silver_flights(self) -> DataFrame:
        prebuilt = self._prebuilt("silver_flights")
        return prebuilt if prebuilt is not None else silver.silver_flights(self.raw.flights)

    def silver_bookings(self) -> DataFrame:
        prebuilt = self._prebuilt("silver_bookings")
        return prebuilt if prebuilt is not None else silver.silver_bookings(self.raw.bookings)

    def silver_customers(self) -> DataFrame:
        prebuilt = self._prebuilt("silver_customers")
        return prebuilt if prebuilt is not None else silver.silver_customers(self.raw.customers)

    def daily_route_kpis(self) -> DataFrame:
        return dashboards.daily_route_kpis(self.silver_flights())

    def feedback_classified(self) -> DataFrame:
        return enrichment.feedback_classified(self.silver_bookings(), self.raw.model_replies)

    def tickets_structured(self) -> DataFrame:
        return enrichment.tickets_structured(self.raw.support_tickets, self.raw.model_replies)

    def materialized(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once to a fresh folder of this job and read it back.

        Jobs that read the same derived table several times (the route report has six sections
        over silver flights) derive it once; the written table also cuts the lineage.
        """
        path = job_dir(self.spark, self.root, "work", f"{name}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)
