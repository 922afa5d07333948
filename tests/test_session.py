"""Session helpers: the shared folder comes from the session; cluster sizing follows the data."""

from __future__ import annotations

from aerolake.session import cluster_settings, job_dir, shared_dir


def test_shared_folder_is_the_session_checkpoint_dir(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir()
    a = job_dir(spark, "/data/tables/")
    b = job_dir(spark, "/data/tables", "x")
    assert b.startswith(a) and a.startswith(shared_dir(spark).rstrip("/"))
    assert job_dir(spark, "/other/tables") != a


def test_cluster_settings_scale_with_input():
    small = cluster_settings(10, 4, 0.01)
    large = cluster_settings(1000, 8, 100)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert large["spark.sql.autoBroadcastJoinThreshold"] == "64m"
