"""Input tables, each stored as a Parquet file or folder named ``<table>.parquet`` in one data folder."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import (
    BIGINT,
    CUSTOMER,
    DELIVERED_TRANSACTION,
    GEO,
    MEASURES,
    PRODUCT,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)
from tillhouse.sources import files

TABLE_SCHEMAS = {
    "shop_customers": concat_schemas(
        columns(customer_id=BIGINT), CUSTOMER.attribute_schema
    ),
    "shop_products": concat_schemas(
        columns(product_id=BIGINT), PRODUCT.attribute_schema
    ),
    "shop_locations": concat_schemas(columns(location_id=BIGINT), GEO.attribute_schema),
    "shop_orders": concat_schemas(
        columns(
            order_id=BIGINT, product_id=BIGINT, location_id=BIGINT, customer_id=BIGINT
        ),
        MEASURES,
        columns(order_datetime=TIMESTAMP),
    ),
    "transaction_csv": columns(source_file=STRING, line_no=BIGINT, line_text=STRING),
    "transactions_raw": DELIVERED_TRANSACTION,
    "customer_extracts": CUSTOMER.extract_schema,
    "product_extracts": PRODUCT.extract_schema,
    "geo_extracts": GEO.extract_schema,
    "customer_feed": CUSTOMER.feed_schema,
    "product_feed": PRODUCT.feed_schema,
}
SHOP_TABLES = ("shop_orders", "shop_products", "shop_locations", "shop_customers")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the ``table_path``, raising if it is missing, since a stream would treat a missing table as empty."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame that has size statistics for the optimizer and needs no Python worker."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=schema.fieldNames()), schema
    )
