"""Session helpers: a sensible local session and the shared work folder of a job."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_settings(executors: int, cores_per_executor: int, input_tb: float) -> dict[str, str]:
    """Settings for a large cluster, sized from the data volume.

    Shuffle partitions start at about 256 MiB of input each (adaptive execution coalesces them
    after each stage), file splits are 256 MiB, joins that turn out skewed are split at run
    time, and broadcasts stay below 64 MiB so that a dimension that grows falls back to a
    shuffle join instead of exhausting executor memory.
    """
    slots = executors * cores_per_executor
    partitions = max(slots * 2, int(input_tb * 1024 * 4))
    return {
        **DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.task.maxFailures": "8",
        "spark.stage.maxConsecutiveAttempts": "8",
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("aerolake")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``. When that is unset (a laptop session),
    a folder under the session's warehouse location is used and registered as the
    checkpoint directory, so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            base = warehouse.rstrip("/") + "/_aerolake_checkpoints"
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there.

    What follows neither recomputes it nor loses it with an executor. Spark removes the files
    once the result is no longer referenced, if the session cleans checkpoints.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def source_key(source_root: str) -> str:
    """The name, in the paths of job outputs, of the folder of source tables that they came from."""
    return hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def lasting_dir(spark: SparkSession, source_root: str, *parts: str) -> str:
    """Like :func:`job_dir`, but the same in every session with this ``spark.checkpoint.dir``.

    Spark adds a folder of its own for each session; what later sessions need lies beside those.
    """
    root = shared_dir(spark).rstrip("/").rpartition("/")[0]
    return "/".join([root, "aerolake", source_key(source_root), *parts])


def job_dir(spark: SparkSession, source_root: str, *parts: str) -> str:
    """A stable output folder for one job over one set of source tables."""
    root = shared_dir(spark).rstrip("/")
    return "/".join([root, "aerolake", source_key(source_root), *parts])
