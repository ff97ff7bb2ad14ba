"""Helpers for registering table directories in the Spark catalog, so SQL queries and views can read them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import files

# Spark's placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a simple or qualified identifier that is safe to use in SQL; raise otherwise."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name, re.ASCII):
        raise ValueError(f"not a valid catalog name: {name!r}")
    return name


def _quote_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _build_location_clause(spark: SparkSession, location: str) -> str:
    return f"LOCATION {_quote_sql_literal(files.qualify_path(spark, location))}"


def create_schema(spark: SparkSession, schema_name: str, location: str) -> None:
    """Create a schema at ``location`` if it does not exist. Raise ``ValueError`` if it exists at another location."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {validate_identifier(schema_name)} {_build_location_clause(spark, location)}"
    )
    actual_location = unquote(
        dict(spark.sql(f"DESCRIBE SCHEMA {schema_name}").collect())["Location"]
    )
    if files.qualify_path(spark, actual_location) != files.qualify_path(
        spark, location
    ):
        raise ValueError(
            f"schema {schema_name} already exists at {actual_location}, not at {location}"
        )


def create_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external Parquet table with the given schema at ``location`` if it does not exist."""
    files.make_folder(spark, location)
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {validate_identifier(table_name)} ({columns_ddl})"
        f" USING parquet {partition_clause} {_build_location_clause(spark, location)}"
    )


def get_table_properties(spark: SparkSession, table_name: str) -> dict[str, str]:
    """Return a table's properties from the catalog."""
    return dict(
        spark.sql(f"SHOW TBLPROPERTIES {validate_identifier(table_name)}").collect()
    )


def set_table_property(
    spark: SparkSession, table_name: str, key: str, value: str
) -> None:
    """Set a table property in the catalog."""
    spark.sql(
        f"ALTER TABLE {validate_identifier(table_name)} SET TBLPROPERTIES ({_quote_sql_literal(key)} = {_quote_sql_literal(value)})"
    )


def add_partitions(
    spark: SparkSession, table_name: str, partition_dirs: Sequence[str]
) -> None:
    """Register the given ``column=value`` directories as partitions, making their new files visible to readers."""
    partition_specs = [
        f"PARTITION ({validate_identifier(column)} = {'NULL' if value == NULL_PARTITION else _quote_sql_literal(unquote(value))})"
        for column, value in (
            partition_dir.split("=") for partition_dir in partition_dirs
        )
    ]
    if partition_specs:
        spark.sql(
            f"ALTER TABLE {validate_identifier(table_name)} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )


def set_table_location(
    spark: SparkSession, table_name: str, schema: StructType, location: str
) -> None:
    """Point a table at ``location``, creating the table if it does not exist."""
    if spark.catalog.tableExists(validate_identifier(table_name)):
        spark.sql(
            f"ALTER TABLE {table_name} SET {_build_location_clause(spark, location)}"
        )
    else:
        create_table(spark, table_name, schema, location)


def create_view(spark: SparkSession, view_name: str, query: str) -> None:
    """Create a persistent view, replacing any existing one so that changes to its query take effect."""
    spark.sql(f"CREATE OR REPLACE VIEW {validate_identifier(view_name)} AS {query}")
