"""Tests for concurrent job submission."""

from threading import Barrier
from unittest.mock import Mock

import pytest

from feverline.concurrency import run_concurrently


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    start_barrier = Barrier(2, timeout=30)

    def job() -> str:
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "surveillance")
    try:
        assert run_concurrently(spark, job, job) == ["surveillance"] * 2
    finally:
        spark.sparkContext.setLocalProperty("team", None)


def test_exception_propagates_after_other_jobs_finish(spark):
    def failing_job() -> None:
        raise OSError("disk full")

    other_job = Mock()
    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, failing_job, other_job)
    other_job.assert_called_once()
