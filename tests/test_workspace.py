"""Run folders live under the session's checkpoint folder."""

from __future__ import annotations

from loglens.plans import workspace


def test_run_dirs_are_fresh_and_shared(spark):
    base = workspace.shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = workspace.run_dir(spark, "job"), workspace.run_dir(spark, "job")
    assert first != second
    assert first.startswith(base + "/loglens/job-") and second.startswith(base + "/loglens/job-")
