"""Bronze ingestion and table materialization."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

#: Independent table writes submitted at the same time (each is its own Spark job).
CONCURRENT_WRITES = 4


def materialize(df: DataFrame, path: str, extra_metrics: list | None = None) -> dict:
    """Create or fully replace the table at ``path``; return its row count (and extra metrics).

    Counts are observed while the table is written, so no second pass is needed.
    """
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"), *(extra_metrics or []))
    observed.write.mode("overwrite").parquet(path)
    return observation.get


def materialize_all(tables: dict[str, tuple[DataFrame, str]], workers: int = CONCURRENT_WRITES) -> dict[str, dict]:
    """Write several independent tables concurrently; returns each table's observed metrics."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(materialize, df, path) for name, (df, path) in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string; NULL stays NULL and strings are untouched."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def bronze_ingest(sources: dict[str, DataFrame], target_root: str) -> list[tuple[str, int]]:
    """Write each source unchanged (every column as text) to ``<target_root>/bronze_<name>``."""
    tables = {name: (as_text(df), f"{target_root.rstrip('/')}/bronze_{name}") for name, df in sources.items()}
    metrics = materialize_all(tables)
    return [(name, int(metrics[name]["rows"])) for name in sources]
