"""Predict product categories from names and brands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

# Votes are scaled to integers so that totals are deterministic regardless of summation order.
VOTE_SCALE = 1_000_000


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``category`` and a ``predicted_category`` inferred from all other products.

    The features are the name tokens and the brand. Each feature votes for a category, weighted by the share of its
    products in that category. A product's own label is first subtracted from every count, so this is an exact
    leave-one-out prediction and a mismatch suggests that the stored category may be wrong.
    """
    features = materialize(
        products.select(
            "product_id", "category", F.explode(_product_features()).alias("clue")
        )
    )
    labelled = features.filter(F.col("category").isNotNull())
    support = materialize(
        labelled.groupBy("clue", F.col("category").alias("candidate")).agg(
            F.count("*").alias("for")
        )
    )
    feature_totals = support.groupBy("clue").agg(F.sum("for").alias("of"))
    feature_stats = materialize(skew_join(support, feature_totals, ["clue"]))

    support_excluding_self = F.col("for") - F.col("category").eqNullSafe(
        F.col("candidate")
    ).cast("int")
    total_excluding_self = F.col("of") - F.col("category").isNotNull().cast("int")
    top_categories = (
        skew_join(
            features, feature_stats, ["clue"], condition=support_excluding_self > 0
        )
        .groupBy("product_id", "candidate")
        .agg(
            F.sum(
                F.floor(
                    VOTE_SCALE * support_excluding_self / (total_excluding_self + 1)
                )
            ).alias("votes")
        )
        .groupBy("product_id")
        .agg(F.max_by("candidate", F.struct("votes", "candidate")).alias("elected"))
    )
    predicted_category = F.coalesce("elected", _leave_one_out_mode_category(products))
    return products.join(top_categories, "product_id", "left").select(
        "product_id", "category", predicted_category.alias("predicted_category")
    )


def _product_features() -> Column:
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    brand = F.concat(F.lit("brand: "), F.nullif(F.lower(F.trim("brand")), F.lit("")))
    return F.array_compact(F.array_distinct(F.array_append(tokens, brand)))


def _leave_one_out_mode_category(products: DataFrame) -> Column:
    """Return the most frequent category excluding the current row. Ties go to the name that sorts last."""
    counts = products.dropna(subset=["category"]).groupBy("category").count()
    top_categories = counts.orderBy(F.desc("count"), F.desc("category")).take(2)
    if not top_categories:
        return F.lit(None).cast("string")
    adjusted_counts = [
        F.struct(
            (count - F.col("category").eqNullSafe(name).cast("bigint")).alias("others"),
            F.lit(name).alias("name"),
        )
        for name, count in top_categories
    ]
    most_frequent = F.array_max(F.array(*adjusted_counts))
    return F.when(most_frequent["others"] > 0, most_frequent["name"])
