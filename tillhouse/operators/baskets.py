"""Exact item co-occurrence counts that avoid enumerating every pair in very large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import row_hash
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import generate_unique_key
from tillhouse.sources.scratch import materialize

# In baskets with more items than this, neighbours are counted per equivalence class instead of per item.
LARGE_BASKET_THRESHOLD = 64


def build_sized_baskets(df: DataFrame) -> DataFrame:
    """Materialize distinct ``(basket, item, size)`` rows from an ``item`` column and the basket key columns.

    Basket ids are assigned in ascending order of size, so the largest basket in any set has the highest id.
    """
    basket_keys = [name for name in df.columns if name != "item"]
    items_df = materialize(df.distinct())
    sizes_df = items_df.groupBy(*basket_keys).agg(F.count("*").alias("size"))
    basket_ids_df = materialize(
        sizes_df.orderBy("size", *basket_keys).withColumn(
            "_number", generate_unique_key()
        )
    )
    return materialize(
        skew_join(items_df, basket_ids_df, basket_keys).select(
            F.col("_number").alias("basket"), "item", "size"
        )
    )


def find_frequent_pairs(baskets: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, together)`` for pairs sharing at least two baskets from ``build_sized_baskets``."""
    pair_counts_df = (
        generate_candidate_pairs(baskets)
        .distinct()
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("together"))
    )
    return pair_counts_df.filter(F.col("together") >= 2)


def generate_candidate_pairs(baskets: DataFrame) -> DataFrame:
    """Return ``(basket, item_a, item_b)`` for a superset of the pairs in multiple baskets, possibly with duplicates.

    Each item-basket edge is expanded from its lower-degree endpoint, as in Chiba and Nishizeki, "Arboricity and
    Subgraph Listing Algorithms" (1985). An item whose degree is at least the basket size is paired with every other
    item in the basket. A rarer item is joined to its other baskets and paired only with items that share one of them.
    If that would produce at least as many pairs as a full self-join of the basket, the self-join is used instead.
    """
    multi_item_df = baskets.filter(F.col("size") > 1)
    degrees_df = (
        multi_item_df.groupBy("item")
        .agg(F.count("*").alias("degree"))
        .filter(F.col("degree") > 1)
    )
    members_df = materialize(skew_join(multi_item_df, degrees_df, ["item"]))

    is_rare = F.col("degree") < F.col("size")
    rare_items_df = members_df.filter(is_rare).drop("degree")
    other_baskets_df = members_df.select(F.col("basket").alias("other"), "item")
    shared_items_df = materialize(
        skew_join(
            rare_items_df,
            other_baskets_df,
            ["item"],
            condition=F.col("basket") != F.col("other"),
        )
    )
    overlaps_df = materialize(
        shared_items_df.groupBy("basket", "size", "other")
        .count()
        .filter(F.col("count") > 1)
    )
    join_costs_df = overlaps_df.groupBy("basket", "size").agg(
        F.sum(F.pow("count", 2)).alias("meetings")
    )
    dense_baskets_df = join_costs_df.filter(
        F.col("meetings") >= F.pow("size", 2)
    ).select("basket", F.lit(True).alias("is_dense"))

    sparse_overlaps_df = overlaps_df.join(dense_baskets_df, "basket", "left_anti")
    overlap_items_df = materialize(
        shared_items_df.join(sparse_overlaps_df, ["basket", "other"], "left_semi")
    )
    frequent_or_dense_df = materialize(
        skew_join(members_df, dense_baskets_df, ["basket"], "left").filter(
            ~is_rare | F.col("is_dense")
        )
    )
    return _join_item_pairs(frequent_or_dense_df, members_df, ["basket"]).union(
        _join_item_pairs(overlap_items_df, overlap_items_df, ["basket", "other"])
    )


def _join_item_pairs(
    items_df: DataFrame, other_items_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    renamed_df = items_df.select(*join_keys, F.col("item").alias("host"))
    pairs_df = skew_join(
        other_items_df.select(*join_keys, "item"),
        renamed_df,
        join_keys,
        condition=F.col("item") != F.col("host"),
    )
    return pairs_df.select(
        "basket",
        F.least("item", "host").alias("item_a"),
        F.greatest("item", "host").alias("item_b"),
    )


def neighbour_counts(
    baskets: DataFrame, large: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return ``(item, neighbours)``, the number of distinct co-occurring items, omitting items that have none.

    ``baskets`` is the output of ``build_sized_baskets``. Items in exactly the same large baskets (size above
    ``large``) have the same neighbours there and form an equivalence class, stored as ``kind``. A few very large
    baskets yield few classes however they overlap, so classes are paired instead of items. Small baskets then add
    the neighbours not already counted through a large basket.
    """
    multi_item_df = baskets.filter(F.col("size") > 1)
    is_large = F.col("size") > large
    fingerprint = [
        F.bit_xor(F.when(is_large, row_hash(["basket"], seed))) for seed in (1, 2)
    ]
    item_classes_df = multi_item_df.groupBy("item").agg(
        F.when(F.bool_or(is_large), F.struct(*fingerprint)).alias("kind")
    )
    item_classes_df = materialize(item_classes_df.dropna())
    members_df = materialize(
        skew_join(multi_item_df, item_classes_df, ["item"], "left")
    )

    class_sizes_df = materialize(
        members_df.filter(is_large).groupBy("basket", "kind").count()
    )
    class_pairs_df = materialize(_self_join_on_basket(class_sizes_df))
    class_neighbours_df = class_pairs_df.groupBy("kind").agg(
        (F.sum("other_count") - 1).alias("count")
    )
    large_basket_counts_df = skew_join(
        item_classes_df, class_neighbours_df, ["kind"]
    ).select("item", "count")

    item_pairs_df = _self_join_on_basket(
        members_df.filter(~is_large).drop("size")
    ).filter(F.col("item") != F.col("other_item"))
    uncounted_pairs_df = skew_join(
        materialize(item_pairs_df), class_pairs_df, ["kind", "other_kind"], "left_anti"
    )
    small_basket_counts_df = uncounted_pairs_df.select("item", F.lit(1).alias("count"))
    return (
        large_basket_counts_df.union(small_basket_counts_df)
        .groupBy("item")
        .agg(F.sum("count").alias("neighbours"))
    )


def _self_join_on_basket(members_df: DataFrame) -> DataFrame:
    """Return the distinct row pairs that share a ``basket``, prefixing the right-side columns with ``other_``."""
    right_df = members_df.withColumnsRenamed(
        {name: f"other_{name}" for name in members_df.columns if name != "basket"}
    )
    return skew_join(members_df, right_df, ["basket"]).drop("basket").distinct()
