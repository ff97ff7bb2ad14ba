"""Tests that models outperform baselines on held-out data, avoid data leakage and handle edge cases."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import at, bag, run_duckdb, create_df, collect_rows
from tillhouse.jobs import models
from tillhouse.jobs.defaults import NEW_YEAR
from tillhouse.plans.models.amounts import predict_amounts
from tillhouse.plans.models.categories import predict_categories
from tillhouse.plans.models.forecast import forecast_revenue
from tillhouse.plans.models.recommendations import recommend
from tillhouse.plans.models.repeat_purchase import predict_repeat_purchases
from tillhouse.plans.models.segments import segment_customers
from tillhouse.sources.datasets import TABLE_SCHEMAS, read_table, read_tables

PURCHASE_HISTORY_SQL = (
    "(SELECT DISTINCT customer_id, product_id FROM shop_orders"
    " WHERE order_datetime < '2025-01-01' AND customer_id IS NOT NULL AND product_id IS NOT NULL)"
)


def query_metrics(data_dir, sql, result):
    return collect_rows(run_duckdb(data_dir, sql, result=result))[0]


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    customers = models.customer_segments(spark, sample_dir).toPandas()
    features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    squared_errors = (
        features - features.groupby(customers.segment).transform("mean")
    ) ** 2
    assert set(customers.segment) == set(range(5))
    assert squared_errors.to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("customers", [1, 3])
def test_identical_customers_get_same_segment_and_probability(spark, customers):
    rows = [
        {"customer_id": n, "total_amount": -5.0, "order_datetime": at("2024-05-01")}
        for n in range(customers)
    ]
    orders = create_df(spark, rows, TABLE_SCHEMAS["shop_orders"])
    assert (
        collect_rows(segment_customers(orders).select("segment")) == [(0,)] * customers
    )
    ((probability,),) = collect_rows(
        predict_repeat_purchases(orders, NEW_YEAR).select("probability").distinct()
    )
    assert 0 < probability < 0.5


def test_repeat_purchase_model_meets_auc_and_brier_thresholds(spark, sample_dir):
    result = models.repeat_purchase_model(spark, sample_dir)
    outcomes = run_duckdb(
        sample_dir,
        "SELECT customer_id, count(*) FILTER (order_datetime < '2025-01-01') AS past,"
        " bool_or(order_datetime >= '2025-01-01' AND order_datetime < '2025-04-01')"
        " FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING past > 0",
    )
    assert bag(result.drop("probability")) == bag(outcomes)

    predictions = result.toPandas()
    ordered_again = predictions.ordered_again.to_numpy()
    probability = predictions.probability.to_numpy()
    assert (
        probability[ordered_again][:, None] > probability[~ordered_again]
    ).mean() >= 0.75
    assert ((probability - ordered_again) ** 2).mean() < ordered_again.var()


def test_repeat_purchase_probabilities_ignore_holdout_orders(spark, awkward_dir):
    orders = read_table(spark, awkward_dir, "shop_orders")
    with_holdout, without_holdout = (
        dict(
            collect_rows(
                predict_repeat_purchases(df, NEW_YEAR).select(
                    "customer_id", "probability"
                )
            )
        )
        for df in (orders, orders.where(F.col("order_datetime") < F.lit(NEW_YEAR)))
    )
    assert with_holdout == pytest.approx(without_holdout, abs=1e-9)
    assert all(0 <= probability <= 1 for probability in with_holdout.values())


def test_amount_model_halves_mae_of_average_price_baseline(spark, sample_dir):
    mae_sql = """
        SELECT avg(abs(predicted_amount - result.total_amount)), avg(abs(result.total_amount - total_quantity * (
            SELECT sum(total_amount) / sum(total_quantity) FROM shop_orders
            WHERE order_datetime < '2025-01-01' AND total_amount + total_quantity IS NOT NULL
        )))
        FROM result JOIN shop_orders USING (order_id)
    """
    model_mae, baseline_mae = query_metrics(
        sample_dir, mae_sql, models.order_amount_model(spark, sample_dir)
    )
    assert model_mae <= baseline_mae / 2


def test_amount_model_scores_all_holdout_orders_without_target_leakage(
    hostile_spark, awkward_dir
):
    orders, products = read_tables(
        hostile_spark, awkward_dir, "shop_orders", "shop_products"
    )
    masked = orders.withColumn(
        "total_amount",
        F.when(F.col("order_datetime") < F.lit(NEW_YEAR), F.col("total_amount")),
    )
    predictions, masked_predictions = (
        collect_rows(predict_amounts(df, products, NEW_YEAR).drop("total_amount"))
        for df in (orders, masked)
    )
    holdout_sql = "SELECT order_id FROM shop_orders WHERE order_datetime >= '2025-01-01' AND total_quantity IS NOT NULL"
    assert bag(predictions) == bag(masked_predictions)
    assert bag(
        [(order_id,) for order_id, amount in predictions if np.isfinite(amount)]
    ) == bag(run_duckdb(awkward_dir, holdout_sql))


def test_recommendations_outperform_best_seller_baseline(spark, large_dir):
    hits_sql = f"""
        WITH later AS (SELECT customer_id, product_id FROM shop_orders WHERE order_datetime >= '2025-01-01'),
        best_sellers AS (
            SELECT customer_id, product_id
            FROM (SELECT DISTINCT customer_id FROM {PURCHASE_HISTORY_SQL} SEMI JOIN later USING (customer_id))
            JOIN (SELECT product_id, count(*) AS buyers FROM {PURCHASE_HISTORY_SQL} GROUP BY 1) ON true
            ANTI JOIN {PURCHASE_HISTORY_SQL} USING (customer_id, product_id)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) <= 10
        )
        SELECT (SELECT count(*) FROM result SEMI JOIN later USING (customer_id, product_id)),
            (SELECT count(*) FROM best_sellers SEMI JOIN later USING (customer_id, product_id))
    """
    model_hits, baseline_hits = query_metrics(
        large_dir, hits_sql, models.product_recommendations(spark, large_dir)
    )
    assert model_hits > 1.25 * baseline_hits


def test_recommends_long_tail_products_to_heavy_buyer(spark):
    heavy_buyer_rows = [(1, product) for product in range(40)]
    other_rows = [(100 + product, product) for product in range(45)]
    recommendations = collect_rows(
        recommend(
            create_df(
                spark,
                heavy_buyer_rows + other_rows,
                "customer_id bigint, product_id bigint",
            )
        )
    )
    assert sorted(
        product for customer, _, product in recommendations if customer == 1
    ) == [40, 41, 42, 43, 44]
    assert len(recommendations) == 5 + 45 * 10


def test_recommendations_are_unpurchased_distinct_and_complete(
    hostile_spark, awkward_dir
):
    history = collect_rows(run_duckdb(awkward_dir, f"FROM {PURCHASE_HISTORY_SQL}"))
    recommendations = sorted(
        collect_rows(models.product_recommendations(hostile_spark, awkward_dir))
    )
    catalogue = {product for _, product in history}
    sizes = set()
    for customer in {customer for customer, _ in history}:
        unpurchased = catalogue - {
            product for buyer, product in history if buyer == customer
        }
        customer_recs = [
            (rank, product)
            for buyer, rank, product in recommendations
            if buyer == customer
        ]
        assert [rank for rank, _ in customer_recs] == list(
            range(1, min(10, len(unpurchased)) + 1)
        )
        assert len({product for _, product in customer_recs} & unpurchased) == len(
            customer_recs
        )
        sizes.add(len(customer_recs))
    assert min(sizes) < 10 == max(sizes)


def test_forecast_outperforms_previous_month_average(spark, large_dir):
    sse_sql = """
        SELECT sum((forecast - revenue) ^ 2), sum((coalesce(average, 0) - revenue) ^ 2)
        FROM result
        LEFT JOIN (
            SELECT country, sum(total_amount) / 28 AS average FROM shop_orders JOIN shop_locations USING (location_id)
            WHERE date_trunc('month', order_datetime) = '2025-02-01' GROUP BY 1
        ) USING (country)
    """
    model_sse, baseline_sse = query_metrics(
        large_dir, sse_sql, models.daily_revenue_forecast(spark, large_dir)
    )
    assert model_sse <= 0.85 * baseline_sse


def test_forecast_covers_full_horizon_without_data_leakage(hostile_spark, data_dir):
    orders, locations = read_tables(
        hostile_spark, data_dir, "shop_orders", "shop_locations"
    )
    result = forecast_revenue(orders, locations, date(2025, 3, 1))
    actuals_sql = """
        SELECT country, day,
            coalesce(sum(round(total_amount::DOUBLE * 100)) FILTER (order_datetime::DATE = day), 0) / 100
        FROM (SELECT *, DATE '2025-03-01' + unnest(range(28))::INT AS day FROM shop_orders)
        JOIN shop_locations USING (location_id)
        WHERE country IS NOT NULL
        GROUP BY ALL
        HAVING min(order_datetime) < '2025-03-01'
    """
    assert bag(result.drop("forecast")) == bag(run_duckdb(data_dir, actuals_sql))

    train_orders = orders.where(F.col("order_datetime") < F.lit(at("2025-03-01")))
    without_holdout = forecast_revenue(train_orders, locations, date(2025, 3, 1))
    assert bag(result.drop("revenue")) == bag(without_holdout.drop("revenue"))
    assert np.isfinite(result.toPandas().forecast).all()


def test_category_model_outperforms_majority_class_baseline(spark, sample_dir):
    accuracy_sql = (
        "SELECT avg((predicted_category = category)::INT), avg((category = (SELECT mode(category) FROM result))::INT),"
        " bool_and(coalesce(predicted_category IN (SELECT category FROM result), false)) FROM result"
    )
    model_accuracy, baseline_accuracy, all_labels_known = query_metrics(
        sample_dir, accuracy_sql, models.product_category_model(spark, sample_dir)
    )
    assert model_accuracy >= baseline_accuracy + 0.25 and all_labels_known


@pytest.mark.parametrize("product_id", [1, 3, 5])
def test_category_prediction_ignores_own_label(spark, product_id):
    names = {1: "red lamp", 2: "blue lamp", 3: "blue kite", 4: "green kite", 5: None}
    categories = {1: "Home", 2: "Home", 3: "Toys", 4: "Toys", 5: "Toys"}

    def predict_with_label(label):
        labels = categories | {product_id: label}
        rows = [
            {"product_id": key, "name": name, "category": labels[key]}
            for key, name in names.items()
        ]
        predicted = predict_categories(
            create_df(spark, rows, TABLE_SCHEMAS["shop_products"])
        )
        return {key: category for key, _, category in collect_rows(predicted)}[
            product_id
        ]

    (prediction,) = {
        predict_with_label(category)
        for category in ("Home", "Toys", "Unheard of", None)
    }
    assert prediction in ("Home", "Toys")


def test_predicts_narrow_plurality_among_many_categories(spark):
    # Each category has two lamps except c07, whose three are still only about 5% of all lamps.
    labels = [("lamp", f"c{number:02}") for number in range(30) for _ in range(2)] + [
        ("lamp", "c07")
    ]
    labels += [("kite", "c20")] * 10 + [("lamp", None)]
    rows = [
        {"product_id": product_id, "name": name, "category": label}
        for product_id, (name, label) in enumerate(labels)
    ]
    predicted = predict_categories(
        create_df(spark, rows, TABLE_SCHEMAS["shop_products"])
    ).where("category IS NULL")
    assert predicted.first().predicted_category == "c07"


def test_recommendations_rank_group_popularity_above_global_popularity(spark):
    mainstream = [
        (customer, product)
        for customer in range(60)
        for product in range(40)
        if product < 2 or customer < 30
    ]
    niche = [(customer, 100) for customer in range(100, 170)] + [
        (customer, 101) for customer in range(100, 120)
    ]
    history = create_df(
        spark,
        mainstream + niche + [(999, 999)],
        "customer_id bigint, product_id bigint",
    )
    top_recs = dict(
        collect_rows(
            recommend(history, picks=3, groups=2).where("pick_no = 1").drop("pick_no")
        )
    )
    assert {top_recs[customer] for customer in range(120, 170)} == {101}
    assert {top_recs[customer] for customer in range(30, 60)} == {2}
    assert top_recs[999] == 100, "a customer whom no taste reaches gets the best seller"
