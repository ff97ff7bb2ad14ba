"""Reading and writing Parquet folders with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.datasets import create_local_df


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read all ``folders``, returning an empty DataFrame if none are given."""
    if not folders:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).options(**options).parquet(*folders)


def read_tree(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Recursively read the files under ``folder``, returning an empty DataFrame if it does not exist."""
    return read_folders(
        spark,
        [folder] if files.exists(spark, folder) else [],
        schema,
        recursiveFileLookup="true",
    )


def write_typed(
    df: DataFrame, folder: str, schema: StructType, partition_by: Sequence[str] = ()
) -> None:
    """Write the columns of ``schema``, cast to its types, to a new folder. A missing column raises an error."""
    df.select(schema.fieldNames()).to(schema.toNullable()).write.parquet(
        folder, partitionBy=list(partition_by)
    )
