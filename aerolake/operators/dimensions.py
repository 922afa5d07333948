"""Joining small dimension tables (airports, aircraft) onto facts.

A dimension is broadcast only after its size has been checked; above the bound the join is
left to the planner (sort-merge with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (the scan stops after ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, source: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast for ``dim`` when it has at most ``max_rows`` rows.

    ``source`` is a cheaper frame whose row count bounds ``dim`` (the raw table before a
    deduplication, say); counting it avoids running ``dim``'s shuffle just for the check.
    """
    return F.broadcast(dim) if is_small(source if source is not None else dim, max_rows) else dim


def airport_regions(airports: DataFrame) -> DataFrame:
    """airport_code -> region, one row per code."""
    return airports.select("airport_code", "region").dropDuplicates(["airport_code"])


def with_regions(df: DataFrame, airports: DataFrame, origin="origin", destination="destination",
                 origin_name="origin_region", dest_name="dest_region") -> DataFrame:
    """Left-join the regions of the origin and destination airports."""
    regions = bounded(airport_regions(airports), source=airports)
    o = regions.select(F.col("airport_code").alias("_o_code"), F.col("region").alias(origin_name))
    d = regions.select(F.col("airport_code").alias("_d_code"), F.col("region").alias(dest_name))
    out = df.join(o, F.col(origin) == F.col("_o_code"), "left").drop("_o_code")
    if destination is not None:
        out = out.join(d, F.col(destination) == F.col("_d_code"), "left").drop("_d_code")
    return out
