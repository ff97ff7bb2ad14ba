"""Approximate analytics using sketches and sampling.

Each scan task builds fixed-size sketches. These are merged in two stages, so the scan keeps its parallelism
and no single task has to merge every sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.functions.logic import row_hash
from tillhouse.functions.orders import order_count, order_month, sum_columns
from tillhouse.operators.joins import join_on
from tillhouse.operators.ranking import top_k
from tillhouse.plans.reports.common import with_country
from tillhouse.schemas import BIGINT, CUSTOMER, TIMESTAMP, columns
from tillhouse.sources.scratch import materialize
from tillhouse.tables import KeyedTable

# HyperLogLog with 2^14 registers has a standard error of 0.8%, so a 5% error is about six standard errors.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error of about 0.03%, and is exact for up to this many values.
KLL_SIZE = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of buckets per group in the first stage of the sketch merge.
MERGE_FAN_IN = 256


def _merge_bucket() -> Column:
    """Return the first-stage merge bucket for the current input partition."""
    return (F.spark_partition_id() % MERGE_FAN_IN).alias("merger")


def _distinct_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, HLL_LOG_REGISTERS)


def estimate_monthly_reach(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute exact order counts and approximate distinct customers and products per country and month."""
    return (
        with_country(orders, locations, "order_datetime", "customer_id", "product_id")
        .groupBy("country", order_month(), _merge_bucket())
        .agg(
            order_count(),
            *[
                _distinct_sketch(f"{name}_id").alias(name)
                for name in ("customer", "product")
            ],
        )
        .groupBy("country", "month")
        .agg(
            *sum_columns("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customer")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("product")).alias("approx_products"),
        )
    )


class CustomerGrowthSketches:
    """Persisted HyperLogLog sketches, one per delivery, for estimating the growth of the customer dimension."""

    SUMMARY = columns(landed_at=TIMESTAMP, row_count=BIGINT, customers=BinaryType())

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.summaries = KeyedTable(spark, folder, self.SUMMARY, ["landed_at"])

    def load(self, transactions: DataFrame, load_id: int) -> None:
        """Summarise the deliveries in load ``load_id``, unless it has already been applied."""
        partial_sketches = transactions.groupBy("landed_at", _merge_bucket()).agg(
            F.count("*").alias("row_count"),
            _distinct_sketch(row_hash(CUSTOMER.attributes)).alias("customers"),
        )
        agg_exprs = [
            *sum_columns("row_count"),
            F.hll_union_agg("customers").alias("customers"),
        ]
        self.summaries.accumulate(
            partial_sketches.groupBy("landed_at").agg(*agg_exprs), agg_exprs, load_id
        )

    def read(self) -> DataFrame:
        """Return each delivery's row count, with per-delivery and cumulative estimates of distinct customers."""
        # The unpartitioned window is safe: it reads one summary row per delivery, not the transactions.
        cumulative_sketch = F.hll_union_agg("customers").over(
            Window.orderBy("landed_at")
        )
        return self.summaries.read().select(
            "landed_at",
            "row_count",
            F.hll_sketch_estimate("customers").alias("approx_customers"),
            F.hll_sketch_estimate(cumulative_sketch).alias("approx_customers_so_far"),
        )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per category. Each estimate is an observed value."""
    estimates = F.kll_sketch_get_quantile_float(
        "amounts", F.lit(list(QUANTILES.values()))
    )
    return (
        transactions.filter(F.col("total_amount").isNotNull())
        .groupBy("category", _merge_bucket())
        .agg(
            F.count("*").alias("amount_count"),
            F.kll_sketch_agg_float("total_amount", KLL_SIZE).alias("amounts"),
        )
        .groupBy("category")
        .agg(
            *sum_columns("amount_count"),
            F.kll_merge_agg_float("amounts", KLL_SIZE).alias("amounts"),
        )
        .select(
            "category",
            "amount_count",
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, inverse_support: int = 200
) -> DataFrame:
    """Return the values that make up at least ``1 / inverse_support`` of the non-null ``column`` rows, with counts.

    A frequent-items sketch yields a superset of at most ``2 * inverse_support`` candidates. A second pass counts
    only those, so the long tail of values is never shuffled.
    """
    values = df.select(column).dropna()
    max_tracked = 20 * inverse_support
    sketches = values.groupBy(_merge_bucket()).agg(
        F.expr(f"approx_top_k_accumulate(`{column}`, {max_tracked}) AS part")
    )
    estimates = (
        sketches.selectExpr(f"inline(approx_top_k_estimate(part, {max_tracked}))")
        .groupBy("item")
        .agg(*sum_columns("count"))
    )
    candidates = [
        row.item for row in estimates.orderBy(F.desc("count")).take(2 * inverse_support)
    ]
    counts = values.groupBy(
        F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
    ).count()
    counts = materialize(counts.withColumnRenamed("count", "approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return (
        counts.withColumn("total_rows", total)
        .filter(F.col("approx_rows") * inverse_support >= F.col("total_rows"))
        .dropna()
    )


def sample_per_country(
    orders: DataFrame, locations: DataFrame, size: int = 500, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of up to ``size`` orders per country, with inverse-probability weights.

    Orders with the lowest ID hashes are selected, so the sample is independent of partitioning and row order.
    """
    country_orders = with_country(
        orders, locations, "order_id", "order_datetime", "total_amount"
    )
    hashed = country_orders.withColumn("lot", F.xxhash64("order_id", F.lit(seed)))
    sampled = top_k(hashed, ["country"], ["lot", "order_id"], size, "sample_no")
    location_counts = orders.groupBy("location_id").count()
    country_counts = (
        location_counts.join(locations, "location_id")
        .groupBy("country")
        .agg(*sum_columns("count"))
    )
    weight = F.col("count") / F.least("count", F.lit(size))
    return join_on(sampled, country_counts, ["country"], null_safe=True).select(
        "country",
        "sample_no",
        "order_id",
        "order_datetime",
        "total_amount",
        weight.alias("weight"),
    )
