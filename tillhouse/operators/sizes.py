"""Size checks for choosing an execution strategy. They read plan statistics and config without triggering a job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` has a reliable size estimate within the session's broadcast threshold."""
    return _estimated_bytes(_get_optimized_plan(df)) <= _get_broadcast_threshold(
        df.sparkSession
    ) and not is_exploded(df)


def is_exploded(df: DataFrame) -> bool:
    """Check whether the plan of ``df`` has a generator, whose output Spark assumes has no more rows than its input."""
    plan_text = df._jdf.queryExecution().analyzed().treeString()
    return re.search(r"^[ :+-]*Generate ", plan_text, re.MULTILINE) is not None


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
