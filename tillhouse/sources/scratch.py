"""Intermediate results, materialized on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured unless running in local mode."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_checkpoint_folder()


@cache
def _local_checkpoint_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="tillhouse-")


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_checkpoint_folder(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and return a DataFrame that reads them back.

    This truncates the lineage, keeps generated values stable for downstream readers, and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    folder = make_scratch_folder(spark, "step")
    rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            files.remove_temporary_folder(df.sparkSession, folder)
