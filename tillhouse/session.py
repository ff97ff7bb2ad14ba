"""SparkSession setup with recommended performance settings. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even at the cost of an extra shuffle, and record exact sizes for
    # skewed blocks in shuffles of more than 2,000 partitions, where Spark would otherwise average them.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the default INT96, this encoding has min/max statistics, so timestamp filters can skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Landing, ingest and upserts write to one or two partitions at a time, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Keep sketches per country and month in a hash map instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Loads and micro-batches repeat the same plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` cluster, or in local mode if ``local_cores`` is set."""
    conf = dict(RECOMMENDED_SETTINGS)
    if local_cores is not None:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
        # Listing a year of date partitions on local disk is faster than scheduling a parallel listing job.
        conf["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "4096"
        # The number of per-date files dominates the cost of a small load, so spread even small data across all cores.
        conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "64k"
    return (
        SparkSession.builder.appName("tillhouse")
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )
