"""Tables loaded incrementally from deliveries. Loads are idempotent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    order_month,
    revenue_cents,
    sum_columns,
)
from tillhouse.operators.merge import filter_newer_rows, find_new_rows
from tillhouse.schemas import (
    BIGINT,
    CUSTOMER,
    DATE,
    DELIVERED_TRANSACTION,
    MEASURES,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)
from tillhouse.tables import AppendedTable, KeyedTable


class LatestOrdersTable:
    """The latest delivered version of each order, keyed by ``source_file`` and ``order_id``."""

    KEY = ("source_file", "order_id")
    # Sort order for deduplication. It covers every non-key column, so the result is independent of row order.
    PRECEDENCE = (
        "landed_at",
        "order_datetime",
        "total_amount",
        "total_quantity",
        "product_code",
    )
    ORDER = concat_schemas(
        columns(
            source_file=STRING,
            order_id=BIGINT,
            order_datetime=TIMESTAMP,
            product_code=STRING,
        ),
        MEASURES,
        columns(landed_at=TIMESTAMP),
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.orders = KeyedTable(spark, f"{folder}/orders", self.ORDER, self.KEY)
        self.quarantine = AppendedTable(
            spark, f"{folder}/quarantine", DELIVERED_TRANSACTION
        )

    def load(self, transactions: DataFrame) -> None:
        """Upsert new orders and newer versions, and quarantine rows with a null ``order_id``."""
        has_id = F.col("order_id").isNotNull()
        valid_df = transactions.filter(has_id)
        invalid_df = transactions.filter(~has_id)
        run_concurrently(
            transactions.sparkSession,
            [partial(self._upsert, valid_df), partial(self._set_aside, invalid_df)],
        )

    def _upsert(self, transactions: DataFrame) -> None:
        orders = transactions.select(self.ORDER.fieldNames())
        self.orders.upsert(
            filter_newer_rows(self.orders.read(), orders, self.KEY, self.PRECEDENCE)
        )

    def _set_aside(self, transactions: DataFrame) -> None:
        new_rows = find_new_rows(self.quarantine.read(), transactions)
        self.quarantine.append(new_rows, self.quarantine.next_load_id())


class MonthlyTotals:
    """Order count, distinct customers and revenue per country and month. Late-arriving orders update past months.

    Distinct counts are not additive, so the customers already counted in each group are also stored,
    partitioned by month. A load reads only the affected months and never rescans earlier transactions.
    """

    GROUP = columns(country=STRING, month=DATE)
    TOTALS = columns(
        order_count=BIGINT,
        customer_count=BIGINT,
        cents=BIGINT,
        last_landed_at=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.totals = KeyedTable(
            spark,
            f"{folder}/totals",
            concat_schemas(self.GROUP, self.TOTALS),
            self.GROUP.fieldNames(),
        )
        self.buyers = AppendedTable(
            spark,
            f"{folder}/buyers",
            concat_schemas(self.GROUP, CUSTOMER.attribute_schema),
            partition_by=["month"],
        )

    def load(self, transactions: DataFrame, load_id: int) -> None:
        """Add the transactions in load ``load_id`` to the totals, unless it has already been applied."""
        if load_id <= self.totals.version:
            return
        self._record_new_buyers(transactions, load_id)
        sales = transactions.groupBy("country", order_month()).agg(
            order_count(),
            F.lit(0).alias("customer_count"),
            revenue_cents(),
            F.max("landed_at").alias("last_landed_at"),
        )
        new_buyers = self.buyers.read([load_id]).select(
            *self.totals.key, F.lit(1).alias("customer_count")
        )
        agg_exprs = [
            *sum_columns("order_count", "customer_count", "cents"),
            F.max("last_landed_at").alias("last_landed_at"),
        ]
        increments = (
            sales.unionByName(new_buyers, allowMissingColumns=True)
            .groupBy(*self.totals.key)
            .agg(*agg_exprs)
        )
        self.totals.accumulate(increments, agg_exprs, load_id)

    def read(self) -> DataFrame:
        """Return the totals across all applied loads."""
        totals = self.totals.read()
        return totals.select(
            *self.totals.key,
            "order_count",
            "customer_count",
            cents_as_revenue(),
            "last_landed_at",
        )

    def _record_new_buyers(self, transactions: DataFrame, load_id: int) -> None:
        existing_buyers = self.buyers.read()
        if self.buyers.load_ids():
            months = [
                row.month
                for row in transactions.select(order_month()).distinct().collect()
            ]
            existing_buyers = existing_buyers.filter(
                F.col("month").isin(months) | F.col("month").isNull()
            )
        buyers = transactions.dropna(subset=CUSTOMER.attributes).select(
            "country", order_month(), *CUSTOMER.attributes
        )
        self.buyers.append(find_new_rows(existing_buyers, buyers), load_id)
