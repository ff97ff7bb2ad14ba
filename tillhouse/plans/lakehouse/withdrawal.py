"""Roll back incorrectly loaded deliveries without reloading the rest of the lakehouse.

The fact table's files store each order's landing time, so a filter identifies exactly the affected orders, even
if another delivery contains identical ones.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.plans.lakehouse import dimensions, fact
from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.plans.lakehouse.run import between_loads, next_load_number
from tillhouse.schemas import LANDED_TRANSACTION, LANDING_TIME
from tillhouse.sources.scratch import materialize, release_materialized
from tillhouse.streaming.ingest import with_landing_time
from tillhouse.tables.rewrites import MARKED


def withdraw_deliveries(lake: Lakehouse, start: datetime, end: datetime) -> int:
    """Delete the transactions that landed in ``[start, end)`` and return their count.

    Rows are deleted from the landing folder, bronze and the fact table in one transaction, and later loads skip
    rows with the same landing times. Affected products are repriced. All keys, remaining order IDs and files with
    no withdrawn rows are preserved. A range with no loaded rows is a no-op; rerun to complete an interrupted run.
    """
    if end < start:
        raise ValueError(f"the period ends at {end}, before its start at {start}")
    is_withdrawn = (F.col("landed_at") >= F.lit(start)) & (
        F.col("landed_at") < F.lit(end)
    )

    def flag_rows(df: DataFrame) -> DataFrame:
        return df.withColumn(MARKED, is_withdrawn)

    with between_loads(lake) as rewrite:
        withdrawn = lake.transactions.read().filter(is_withdrawn)
        if withdrawn_count := withdrawn.count():
            fact.seal_loads(lake.fact_order)
            label = lake.transactions.label_taken
            steps = [
                partial(
                    rewrite.delete_rows,
                    lake.landing_folder,
                    LANDED_TRANSACTION,
                    flag_rows,
                    with_landing_time,
                    label,
                ),
                partial(
                    rewrite.delete_rows,
                    lake.transactions.folder,
                    LANDING_TIME,
                    flag_rows,
                ),
                partial(
                    rewrite.delete_rows, lake.fact_order.folder, LANDING_TIME, flag_rows
                ),
                partial(
                    rewrite.add_rows,
                    withdrawn.select("landed_at").distinct(),
                    lake.withdrawn_folder,
                ),
                partial(_reprice_products, lake, is_withdrawn),
            ]
            run_concurrently(lake.spark, steps)
    return withdrawn_count


def _reprice_products(lake: Lakehouse, is_withdrawn: Column) -> None:
    """Recompute the prices of products in withdrawn orders from the remaining orders.

    Subtracting from the stored sums would not be idempotent, and could not distinguish a zero sum from a null one.
    """
    facts = lake.fact_order.scan_with_lineage()
    version = next_load_number(lake)
    affected_products = dimensions.product_sales(
        facts.filter(is_withdrawn), "product_key"
    ).select("product_id")
    remaining_sales = dimensions.product_sales(
        facts.filter(~is_withdrawn.eqNullSafe(True)), "product_key"
    )
    sales = materialize(affected_products.join(remaining_sales, "product_id", "left"))
    lake.product_sales.upsert(sales, version)
    repriced = (
        lake.dim_products.read()
        .join(sales, "product_id")
        .withColumn("product_cost", dimensions.average_price())
    )
    lake.dim_products.upsert(repriced, version)
    release_materialized(sales)
