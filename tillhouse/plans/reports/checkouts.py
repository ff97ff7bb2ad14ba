"""Market basket analysis. A checkout is the set of distinct products that a customer orders at one timestamp."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.baskets import (
    neighbour_counts,
    find_frequent_pairs,
    build_sized_baskets,
)
from tillhouse.operators.graph import page_rank
from tillhouse.operators.joins import skew_join, skew_join_all
from tillhouse.operators.sizes import get_shuffle_partitions
from tillhouse.sources.scratch import materialize


def build_checkout_baskets(orders: DataFrame) -> DataFrame:
    """Build one basket per checkout using ``build_sized_baskets``."""
    valid_orders = orders.dropna(subset=["customer_id", "product_id"])
    return build_sized_baskets(
        valid_orders.select(
            "customer_id", "order_datetime", F.col("product_id").alias("item")
        )
    )


def product_pairs(orders: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two checkouts, with their lift."""
    baskets = build_checkout_baskets(orders)
    checkout_count = baskets.select("basket").distinct().count()
    item_counts = baskets.groupBy("item").count()
    pairs = materialize(
        find_frequent_pairs(baskets).toDF("product_a", "product_b", "together")
    )
    lookups = [
        (item_counts.toDF(f"product_{side}", f"checkouts_{side}"), [f"product_{side}"])
        for side in "ab"
    ]
    expected = F.col("checkouts_a").cast("double") * F.col("checkouts_b")
    return skew_join_all(pairs, lookups).withColumn(
        "lift", F.col("together") * float(checkout_count) / expected
    )


def product_centrality(
    orders: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank and neighbour count of every product that shares a checkout with another."""
    baskets = build_checkout_baskets(orders)
    count_neighbours = partial(neighbour_counts, baskets)
    compute_page_rank = partial(
        page_rank,
        baskets.filter(F.col("size") > 1),
        "item",
        "basket",
        iterations,
        damping,
    )
    neighbours, scores = run_concurrently(
        orders.sparkSession, [count_neighbours, compute_page_rank]
    )
    return neighbours.join(scores, "item").withColumnRenamed("item", "product_id")


def find_frequent_category_sets(
    orders: DataFrame, products: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Find category sets where at least ``min_percent`` of customers bought from every category in the set.

    Infrequent categories cannot be part of a frequent itemset, so they are pruned before collecting each
    customer's list. This keeps the lists from growing with the number of misspelt categories.
    """
    categories = products.select("product_id", "category").dropna()
    purchases = skew_join(
        orders.filter(F.col("customer_id").isNotNull()),
        categories,
        ["product_id"],
        salt_on=["customer_id"],
    )
    purchases = materialize(purchases.select("customer_id", "category").distinct())
    customer_count = max(purchases.select("customer_id").distinct().count(), 1)
    min_count = math.ceil(Fraction(min_percent * customer_count, 100))

    frequent_categories = (
        purchases.groupBy("category")
        .count()
        .filter(F.col("count") >= min_count)
        .select("category")
    )
    baskets = skew_join(
        purchases, frequent_categories, ["category"], "left_semi"
    ).groupBy("customer_id")
    baskets = materialize(
        baskets.agg(F.collect_list("category").alias("items")).select("items")
    )
    # minSupport is a fraction of the input baskets. Subtract 0.5 to avoid rounding errors at the threshold.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    return (
        FPGrowth(
            minSupport=min_support,
            numPartitions=get_shuffle_partitions(orders.sparkSession),
        )
        .fit(baskets)
        .freqItemsets.select(
            F.array_join(F.sort_array("items"), "|").alias("categories"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("customer_count"),
            (F.col("freq") / customer_count).alias("support"),
        )
    )
