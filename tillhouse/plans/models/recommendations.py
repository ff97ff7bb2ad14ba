"""Cluster-based product recommendations that avoid scoring every customer-product pair.

Customers are assigned to a few preference clusters, products are ranked once per cluster, and each customer gets
their cluster's top products that they have not purchased. Every step is linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import KeySkewProfile, skew_join
from tillhouse.operators.ranking import add_running_sums
from tillhouse.sources.scratch import materialize

NUM_PREFERENCE_CLUSTERS = 32
# Cluster ID for customers that label propagation does not reach.
UNASSIGNED_CLUSTER = 0
PROPAGATION_STEPS = 2
# Pseudo-count of zero-affinity buyers added to each product, so a single purchase does not dominate its scores.
SMOOTHING_BUYERS = 5
# Pseudo-count of average customers added to each cluster, so small clusters fall back to the overall best sellers.
PRIOR_MEMBERS = 20


def recommend(
    history: DataFrame, picks: int = 10, groups: int = NUM_PREFERENCE_CLUSTERS
) -> DataFrame:
    """Return ``(customer_id, pick_no, product_id)`` for each customer's top ``picks`` unpurchased products."""
    interactions = materialize(
        history.select("customer_id", "product_id").dropna().distinct()
    )
    popularity = materialize(
        interactions.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    customer_clusters = materialize(
        cluster_by_preference(interactions, popularity, groups)
    )
    purchases = materialize(skew_join(interactions, customer_clusters, ["customer_id"]))
    candidates = _select_best_sellers(purchases, popularity, picks)
    ranking = materialize(
        _rank_products(purchases, candidates, popularity, customer_clusters.count())
    )
    recommended_ranks = materialize(
        _first_unpurchased_ranks(
            skew_join(purchases, ranking, ["taste", "product_id"]), picks
        )
    )
    return skew_join(recommended_ranks, ranking, ["taste", "position"]).select(
        "customer_id", "pick_no", "product_id"
    )


def cluster_by_preference(
    interactions: DataFrame, popularity: DataFrame, groups: int
) -> DataFrame:
    """Cluster customers by label propagation on the purchase graph and return ``(customer_id, taste)``.

    Each of the ``groups`` best-selling products seeds one cluster. Affinity scores propagate from products to buyers
    and back. Each customer is assigned their highest-scoring cluster, or ``UNASSIGNED_CLUSTER`` if all scores are zero.
    """
    seeds = popularity.orderBy(F.desc("buyers"), "product_id").take(groups)
    if not seeds:
        return interactions.select(
            "customer_id", F.lit(UNASSIGNED_CLUSTER).cast("bigint").alias("taste")
        ).distinct()
    score_cols = [f"taste_{index}" for index in range(len(seeds))]
    product_skew = KeySkewProfile(interactions, ["product_id"])
    customer_skew = KeySkewProfile(interactions, ["customer_id"])

    def mean_scores(pseudo_count: int) -> list[Column]:
        """Build smoothed means that share one count, whereas ``avg`` would keep a count per column."""
        return [
            F.expr(f"sum({name}) / (count(*) + {pseudo_count}) AS {name}")
            for name in score_cols
        ]

    def propagate_to_customers(scores: DataFrame) -> DataFrame:
        return (
            skew_join(interactions, scores, ["product_id"], spread=product_skew)
            .groupBy("customer_id")
            .agg(*mean_scores(0))
        )

    def propagate_to_products(scores: DataFrame) -> DataFrame:
        scored_interactions = skew_join(
            interactions, scores, ["customer_id"], spread=customer_skew
        )
        return scored_interactions.groupBy("product_id").agg(
            *mean_scores(SMOOTHING_BUYERS)
        )

    seed_scores = [
        F.when(F.col("product_id") == seed.product_id, 1 / seed.buyers).otherwise(0.0)
        for seed in seeds
    ]
    product_scores = popularity.select(
        "product_id",
        *[score.alias(name) for score, name in zip(seed_scores, score_cols)],
    )
    for _ in range(PROPAGATION_STEPS):
        product_scores = materialize(
            propagate_to_products(propagate_to_customers(product_scores))
        )
    max_score = F.array_max(F.array(*score_cols))
    cluster_id = F.when(
        max_score > 0, F.array_position(F.array(*score_cols), max_score)
    ).otherwise(UNASSIGNED_CLUSTER)
    return propagate_to_customers(product_scores).select(
        "customer_id", cluster_id.alias("taste")
    )


def _select_best_sellers(
    purchases: DataFrame, popularity: DataFrame, picks: int
) -> DataFrame:
    """Return enough best sellers as ``(taste, product_id)`` to leave each cluster's top buyer ``picks`` unpurchased.

    Any other product with no purchases in the cluster ranks below all of these, so it could never be recommended.
    """
    max_purchases = (
        purchases.groupBy("taste", "customer_id")
        .count()
        .groupBy("taste")
        .max("count")
        .collect()
    )
    ranked = add_running_sums(
        popularity.withColumn("products", F.lit(1)),
        [F.desc("buyers"), "product_id"],
        ["products"],
    )
    cluster_ids = [
        F.when(F.col("products_before") < max_count + picks, cluster)
        for cluster, max_count in max_purchases
    ]
    return ranked.select(
        F.explode(F.array(*cluster_ids).cast("array<bigint>")).alias("taste"),
        "product_id",
    ).dropna()


def _rank_products(
    purchases: DataFrame,
    candidates: DataFrame,
    popularity: DataFrame,
    num_customers: int,
) -> DataFrame:
    """Return ``(taste, product_id, position)``, ranking each cluster's products from 1 by smoothed buyer count."""
    prior_count = F.col("buyers") * PRIOR_MEMBERS / max(num_customers, 1)
    scores = (
        purchases.select("taste", "product_id", "customer_id")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("taste", "product_id")
        .agg(F.count("customer_id").alias("members"), F.lit(1).alias("products"))
        .join(popularity, "product_id")
        .select(
            "taste",
            "product_id",
            "products",
            (F.col("members") + prior_count).alias("score"),
        )
    )
    ranked = add_running_sums(
        scores, [F.desc("score"), "product_id"], ["products"], ["taste"]
    )
    return ranked.select(
        "taste", "product_id", (F.col("products_before") + 1).alias("position")
    )


def _first_unpurchased_ranks(purchases: DataFrame, picks: int) -> DataFrame:
    """Return ``(customer_id, taste, pick_no, position)`` for each customer's first ``picks`` unpurchased ranks.

    The nth such rank is n plus the number of purchased products with fewer than n unpurchased products above them.
    """
    running_counts = add_running_sums(
        purchases.select("customer_id", "taste", "position", F.lit(1).alias("own")),
        ["position"],
        ["own"],
        ["customer_id"],
    )
    unpurchased_before = F.col("position") - 1 - F.col("own_before")
    positions = [
        F.struct(
            F.lit(pick_no).alias("pick_no"),
            (pick_no + F.count_if(unpurchased_before < pick_no)).alias("position"),
        )
        for pick_no in range(1, picks + 1)
    ]
    customer_positions = running_counts.groupBy("customer_id", "taste").agg(
        F.array(*positions).alias("positions")
    )
    return customer_positions.select("customer_id", "taste", F.inline("positions"))
