"""Versioned tables: a write that died midway is never read and its number is not reused."""

from __future__ import annotations

import os

from aerolake.sources import storage


def test_uncommitted_version_is_skipped(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    assert storage.read_latest(spark, root) is None
    assert storage.write_new_version(spark.range(3), root) == 1
    os.makedirs(os.path.join(root, "v000002"))  # a write that stopped before committing
    assert storage.versions(spark, root) == [1]
    assert storage.read_latest(spark, root).count() == 3
    assert storage.write_new_version(spark.range(5), root) == 3
    assert storage.versions(spark, root) == [1, 3]
    assert storage.read_latest(spark, root).count() == 5
