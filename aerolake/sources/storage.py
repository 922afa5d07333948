"""Small helpers over the Hadoop file system: existence checks and numbered versions.

Parquet has no transactions, so mutable tables are kept as numbered version folders.
A writer always writes a new version and never overwrites the one it reads.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system, as Spark names the files it reads."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Committed version numbers under ``root``: folders ``v<number>`` holding the commit marker."""
    found = []
    for name in list_children(spark, root):
        match = _VERSION.match(name)
        if match and path_exists(spark, f"{root}/{name}/{marker}"):
            found.append(int(match.group(1)))
    return sorted(found)


def next_version(spark: SparkSession, root: str) -> int:
    """One more than any version folder present, committed or not.

    A write that died midway leaves a folder without its commit marker; it is never read and
    its number is never reused.
    """
    numbers = [int(m.group(1)) for m in (_VERSION.match(n) for n in list_children(spark, root)) if m]
    return max(numbers, default=0) + 1


def version_path(root: str, version: int) -> str:
    """Folder of one numbered version of a table."""
    return f"{root.rstrip('/')}/v{version:06d}"


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when it does not exist yet."""
    found = versions(spark, root)
    if not found:
        return None
    return spark.read.parquet(version_path(root, found[-1]))


def write_new_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table and return its number."""
    version = next_version(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(version_path(root, version))
    return version


def overwrite_table(df: DataFrame, path: str) -> None:
    """Create or fully replace a table at ``path``."""
    df.write.mode("overwrite").parquet(path)
