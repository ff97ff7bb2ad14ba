"""Storage paths and catalog names of the objects in a lakehouse."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import (
    CUSTOMER,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    ENTITIES,
    FACT_ORDER,
    GEO,
    LANDING_TIME,
    PRODUCT,
    PRODUCT_SALES,
)
from tillhouse.sources import files
from tillhouse.sources.scratch import make_scratch_folder
from tillhouse.streaming.ingest import TransactionIngest
from tillhouse.streaming.landing import CsvIngestor
from tillhouse.tables import KeyedTable, PartitionedTable, catalog
from tillhouse.tables.rewrites import RewriteManager

LAYERS = ("bronze", "silver", "gold")


class Lakehouse:
    """The folders, tables and views under one ``root``, registered in schemas named ``<name>_<layer>``.

    Instances are stateless: a new instance with the same root resumes from the stored state.
    As a context manager, a temporary lakehouse drops its catalog schemas on exit; its files remain readable.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "retail") -> None:
        self.spark = spark
        self._schema_folder: str | None = None
        self.root = files.qualify_path(spark, root)
        self.name = catalog.validate_identifier(name)

        self.raw_folder = f"{self.root}/raw"
        self.landing_folder = f"{self.root}/landing"
        self.csv_landing = CsvIngestor(
            spark,
            self.landing_folder,
            f"{self.root}/quarantine",
            f"{self.root}/checkpoints/landing",
        )
        self.transactions = TransactionIngest(
            spark,
            checkpoint=f"{self.root}/checkpoints/ingest",
            **self._place("bronze", "transactions_raw"),
        )
        self.extracts = {
            entity.name: self._keyed(
                "bronze", f"{entity.name}_raw", entity.keyed_schema, entity.key
            )
            for entity in ENTITIES
        }

        self.silver_customers = self._keyed(
            "silver", "dim_customer_raw", CUSTOMER.audited_schema, CUSTOMER.key
        )
        self.silver_products = self._keyed(
            "silver", "dim_products_raw", PRODUCT.audited_schema, PRODUCT.key
        )

        self.fact_order = PartitionedTable(
            spark,
            schema=FACT_ORDER,
            column="order_date",
            lineage=LANDING_TIME,
            **self._place("gold", "fact_order"),
        )
        self.dim_geo = self._keyed("gold", "dim_geo", GEO.audited_schema, GEO.key)
        self.dim_customers = self._keyed(
            "gold", "dim_customers", DIM_CUSTOMERS, "customer_id"
        )
        self.dim_products = self._keyed(
            "gold", "dim_products", DIM_PRODUCTS, "product_id"
        )
        self.product_sales = KeyedTable(
            spark, f"{self.root}/gold/product_sales", PRODUCT_SALES, ["product_id"]
        )

        self.rewrites = RewriteManager(spark, self.root)
        self.erased_folder = f"{self.root}/barred/customers"
        self.withdrawn_folder = f"{self.root}/barred/deliveries"

        self.demographic_view = f"{self.schema('gold')}.view_customer_demographic"
        self.monthly_view = f"{self.schema('gold')}.view_monthly_sales_summary"

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lakehouse:
        """Open the lakehouse at ``root``, or a temporary one, and create its schemas under a path-derived name."""
        folder = files.qualify_path(
            spark, root or make_scratch_folder(spark, "lakehouse")
        )
        lake = cls(
            spark, folder, f"lake_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
        )
        if not root:
            # Dropping a schema deletes its folder, so keep temporary schema locations separate from the table data.
            lake._schema_folder = f"{folder}/schemas"
        return lake.create_schemas()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in scratch space for the lifetime of the application."""
        return cls.at(spark, None)

    def __enter__(self) -> Lakehouse:
        return self

    def __exit__(self, *_: object) -> None:
        if self._schema_folder:
            for layer in LAYERS:
                self.spark.sql(f"DROP SCHEMA IF EXISTS {self.schema(layer)} CASCADE")

    def reopened(self) -> Lakehouse:
        """Return a new instance for the same lakehouse, relying only on stored state."""
        lake = Lakehouse(self.spark, self.root, self.name)
        lake._schema_folder = self._schema_folder
        return lake

    def schema(self, layer: str) -> str:
        """Return the catalog schema name for one of the ``LAYERS``."""
        return f"{self.name}_{layer}"

    @property
    def key_maps(self) -> dict[str, KeyedTable]:
        """The tables mapping every known member to its surrogate key, by entity name."""
        return {
            PRODUCT.name: self.silver_products,
            CUSTOMER.name: self.silver_customers,
            GEO.name: self.dim_geo,
        }

    @property
    def keyed_tables(self) -> list[KeyedTable]:
        """The versioned catalog tables with one row per key."""
        return [
            *self.extracts.values(),
            *self.key_maps.values(),
            self.dim_customers,
            self.dim_products,
        ]

    @property
    def tables(self) -> list[TransactionIngest | KeyedTable | PartitionedTable]:
        """All tables registered in the catalog."""
        return [self.transactions, *self.keyed_tables, self.fact_order]

    def create_schemas(self) -> Lakehouse:
        """Create each layer's schema at its own location if it does not exist."""
        for layer in LAYERS:
            catalog.create_schema(
                self.spark,
                self.schema(layer),
                f"{self._schema_folder or self.root}/{layer}",
            )
        return self

    def _place(self, layer: str, table_name: str) -> dict[str, str]:
        return {
            "name": f"{self.schema(layer)}.{table_name}",
            "folder": f"{self.root}/{layer}/{table_name}",
        }

    def _keyed(
        self, layer: str, table_name: str, schema: StructType, key: str
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, schema=schema, key=[key], **self._place(layer, table_name)
        )
