"""Test connected components, co-purchases and PageRank against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, run_duckdb, create_df, collect_rows
from tillhouse.jobs.reports import product_copurchase_rank
from tillhouse.operators.baskets import (
    generate_candidate_pairs,
    neighbour_counts,
    find_frequent_pairs,
    build_sized_baskets,
)
from tillhouse.operators.graph import connected_components

RNG = random.Random(5)
GRAPHS = {
    "sorted chain": list(pairwise(range(200))),
    "shuffled chain": list(pairwise(RNG.sample(range(200), 200))),
    "star around the greatest": [(999, leaf) for leaf in range(200)],
    "sparse with loops and repeats": [
        (RNG.randint(-80, 80), RNG.randint(-80, 80)) for _ in range(90)
    ]
    * 2
    + [(5, 5)],
}


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if min(component) < node
    ]


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_reference(spark, shape):
    edges = GRAPHS[shape]
    assert bag(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    ) == bag(reference_components(edges))


def test_frequent_pairs_and_neighbour_counts_match_reference(hostile_spark):
    rng = random.Random(8)
    basket_items = [
        sorted(rng.sample(range(60), rng.choice([1, 2, 2, 3, 3, 5, 25])))
        for _ in range(50)
    ]
    basket_items += [[100, 101], [100, 101], [102, 103], [104]]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    baskets = build_sized_baskets(
        create_df(hostile_spark, rows * 2, "basket bigint, item bigint")
    )

    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    assert bag(find_frequent_pairs(baskets)) == bag(
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    )
    expected_counts = bag(
        list(Counter(item for pair in pair_counts for item in pair).items())
    )
    assert bag(neighbour_counts(baskets)) == expected_counts
    assert bag(neighbour_counts(baskets, large=4)) == expected_counts


def test_large_basket_avoids_pair_explosion(spark):
    large_basket = spark.range(200_000).select(
        F.lit(0).cast("bigint").alias("basket"), F.col("id").alias("item")
    )
    baskets = build_sized_baskets(
        large_basket.union(
            create_df(spark, [(1, 5), (1, 6), (1, -1)], large_basket.schema)
        )
    )
    assert collect_rows(find_frequent_pairs(baskets)) == [(5, 6, 2)]
    items_per_count = neighbour_counts(baskets).groupBy("neighbours").count()
    assert bag(items_per_count) == bag([(2, 1), (199_999, 199_998), (200_000, 2)])


def test_large_baskets_with_low_overlap_avoid_pair_explosion(spark):
    # Each item appears in two of 300 baskets. Only the last item shares both baskets with an earlier item.
    basket_pairs = [
        (left, right)
        for left, right in combinations(range(300), 2)
        if (left + right) % 2
    ] + [(0, 1)]
    rows = [(basket, item) for item, pair in enumerate(basket_pairs) for basket in pair]
    baskets = build_sized_baskets(create_df(spark, rows, "basket bigint, item bigint"))
    assert len(rows) == 45_002 and generate_candidate_pairs(baskets).count() == 4
    assert collect_rows(find_frequent_pairs(baskets)) == [(0, 22_500, 2)]


def test_identical_baskets_generate_candidates_once_per_basket(spark):
    rows = [(basket, item) for basket in range(20) for item in range(30)]
    baskets = build_sized_baskets(create_df(spark, rows, "basket bigint, item bigint"))
    assert generate_candidate_pairs(baskets).count() == 20 * 30 * 29
    assert bag(find_frequent_pairs(baskets)) == bag(
        [(*pair, 20) for pair in combinations(range(30), 2)]
    )


def test_neighbour_counts_avoid_pair_explosion_for_large_overlapping_baskets(spark):
    items = spark.range(150_000).withColumnRenamed("id", "item")
    basket_expr = "explode(array(if(item < 100000, 1, NULL), if(item >= 50000, 2, NULL), if(item < 99999, 3, NULL)))"
    baskets = build_sized_baskets(
        items.selectExpr(f"{basket_expr} AS basket", "item").dropna()
    )
    items_per_count = neighbour_counts(baskets).groupBy("neighbours").count()
    assert bag(items_per_count) == bag([(99_999, 100_000), (149_999, 50_000)])


def test_copurchase_rank_matches_pagerank_on_explicit_edges(spark, data_dir):
    checkouts = run_duckdb(
        data_dir,
        "SELECT list(DISTINCT product_id) FROM shop_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL"
        " GROUP BY customer_id, order_datetime",
    )
    weights = defaultdict(Counter)
    for (items,) in collect_rows(checkouts):
        for src, dst in permutations(items, 2):
            weights[src][dst] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(20):
        contributions = {
            item: scores[item] / edges.total() for item, edges in weights.items()
        }
        scores = {
            item: 0.15 / len(weights)
            + 0.85 * sum(contributions[src] * weight for src, weight in edges.items())
            for item, edges in weights.items()
        }

    result = collect_rows(product_copurchase_rank(spark, data_dir))
    assert bag([row[:2] for row in result]) == bag(
        [(item, len(edges)) for item, edges in weights.items()]
    )
    assert {item: score for item, _, score in result} == pytest.approx(
        scores, rel=1e-11
    )
