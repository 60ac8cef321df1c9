"""Spark session setup for the command-line interface."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Even small writes produce a file per partition (day or block of weeks), so keep them parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing up to this many directories on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The study generates more classes than the default codegen cache holds, and reuses most.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Cluster size and ``spark.checkpoint.dir`` are left to the caller.

    No result depends on ``SETTINGS``, so every job also runs in a session made elsewhere.
    """
    builder = SparkSession.builder.appName("feverline").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
