"""Tests that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import numpy as np

from tests.helpers import bag, run_duckdb, collect_rows
from tillhouse.jobs import estimates
from tillhouse.plans.estimates import sample_per_country
from tillhouse.sources.datasets import read_tables

ORDERS_WITH_LOCATIONS = "shop_orders JOIN shop_locations USING (location_id)"


def assert_close_counts(estimated, exact):
    """Assert that rows match, allowing the last two columns to differ by 5% or 2, whichever is larger."""
    estimated, exact = (
        {row[:-2]: row[-2:] for row in collect_rows(result)}
        for result in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimated[key], counts)
        )


def test_monthly_customers_and_products(hostile_spark, data_dir):
    exact_sql = (
        "SELECT country, date_trunc('month', order_datetime)::DATE, count(*), count(DISTINCT customer_id),"
        f" count(DISTINCT product_id) FROM {ORDERS_WITH_LOCATIONS} GROUP BY ALL"
    )
    assert_close_counts(
        estimates.approx_monthly_customers(hostile_spark, data_dir),
        run_duckdb(data_dir, exact_sql),
    )


def test_cumulative_customers(hostile_spark, data_dir):
    exact_sql = """
        SELECT delivery, count(*) FILTER (landed_at = delivery), count(DISTINCT who) FILTER (landed_at = delivery),
            count(DISTINCT who)
        FROM (SELECT DISTINCT landed_at AS delivery FROM transactions_raw)
        JOIN (SELECT landed_at, (full_name, marital_status, gender, birthdate) AS who FROM transactions_raw)
            ON landed_at <= delivery
        GROUP BY delivery
    """
    assert_close_counts(
        estimates.approx_cumulative_customers(hostile_spark, data_dir),
        run_duckdb(data_dir, exact_sql),
    )


def test_amount_quantiles(spark, data_dir):
    sorted_amounts_sql = "SELECT category, list_sort(list(total_amount)) FROM transactions_raw WHERE total_amount NOT NULL GROUP BY 1"
    amounts = dict(collect_rows(run_duckdb(data_dir, sorted_amounts_sql)))
    result = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert bag([row[:2] for row in result]) == bag(
        [(category, len(values)) for category, values in amounts.items()]
    )
    for category, count, *quantiles in result:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts[category], estimate) + 1
            max_rank = bisect_right(amounts[category], estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_stratified_sample_size_weights_and_distribution(spark, large_dir):
    sample_df = estimates.stratified_order_sample(spark, large_dir)
    list_aggs = "list(order_id), list(epoch(order_datetime)), list(coalesce(total_amount, 'inf'))"
    all_orders = collect_rows(
        run_duckdb(
            large_dir,
            f"SELECT country, {list_aggs} FROM {ORDERS_WITH_LOCATIONS} GROUP BY 1",
        )
    )
    population = {row[0]: row[1:] for row in all_orders}
    sampled_strata = collect_rows(
        run_duckdb(
            large_dir,
            f"SELECT country, weight, list(sample_no), {list_aggs} FROM s GROUP BY 1, 2",
            s=sample_df,
        )
    )

    assert len(sampled_strata) == len(population)
    for country, weight, sample_numbers, order_ids, *measures in sampled_strata:
        all_ids, *all_measures = population[country]
        sample_size = min(len(all_ids), 500)
        assert (
            sorted(sample_numbers) == list(range(1, sample_size + 1))
            and weight == len(all_ids) / sample_size
        )
        assert len(set(order_ids) & set(all_ids)) == sample_size
        for sample_values, population_values in zip(measures, all_measures):
            cdfs = [
                np.searchsorted(np.sort(values), population_values, "right")
                / len(values)
                for values in (sample_values, population_values)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.12


def test_sample_is_independent_of_partitioning(hostile_spark, awkward_dir):
    orders, locations = read_tables(
        hostile_spark, awkward_dir, "shop_orders", "shop_locations"
    )
    sample = bag(sample_per_country(orders, locations, size=20))
    assert sample == bag(
        sample_per_country(orders.repartition(7, "total_amount"), locations, size=20)
    )
    assert sample != bag(sample_per_country(orders, locations, size=20, seed=1))
