"""Customer reports.

Each report first aggregates orders to one row per customer and period. The size of a customer's window
partition is then bounded by the number of periods and countries, regardless of their order count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    order_date,
    order_month,
    revenue_cents,
    sum_columns,
)
from tillhouse.functions.people import age_group, age_in_year
from tillhouse.operators.joins import skew_join
from tillhouse.operators.periods import fill_gaps
from tillhouse.operators.ranking import add_running_sums
from tillhouse.plans.reports.common import with_country
from tillhouse.sources.scratch import materialize

SCORE_LEVELS = 5


def new_and_returning(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Count new and returning customers per country and month. Customers are new in their first purchase month.

    An order without a known location is not reported, but can still count as a customer's first purchase.
    """
    countries = locations.select(
        "location_id", "country", F.lit(True).alias("is_placed")
    )
    customer_orders = orders.filter(F.col("customer_id").isNotNull())
    customer_months = (
        skew_join(
            customer_orders,
            countries,
            ["location_id"],
            "left",
            salt_on=["customer_id", "order_datetime"],
        )
        .select("customer_id", "is_placed", "country", order_month())
        .distinct()
        .withColumn(
            "is_new",
            F.col("month") == F.min("month").over(Window.partitionBy("customer_id")),
        )
    )
    return (
        customer_months.filter("is_placed")
        .groupBy("country", "month")
        .agg(
            F.count_if("is_new").alias("new_customers"),
            F.count_if(~F.col("is_new")).alias("returning_customers"),
        )
    )


def find_first_of_month_customers(orders: DataFrame) -> DataFrame:
    """Find customers whose first order was on the first day of a month, with their number of active months.

    The monthly view counts these customers as new in every month they are active.
    """
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(order_date()).alias("first_order_date"),
            F.count_distinct(order_month()).alias("active_months"),
        )
        .filter(F.dayofmonth("first_order_date") == 1)
    )


def cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    activity = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", order_month())
        .agg(revenue_cents())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return activity.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        cents_as_revenue(),
    )


def lifecycle(orders: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month.

    A month's active customers equal the previous month's, plus new and reactivated, minus lapsed. Every month
    from the first order to the last has a row, even if it has no orders.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    previous_active_month = F.lag("month").over(customer_window)
    next_month = F.add_months("month", 1)
    is_retained = previous_active_month == F.add_months("month", -1)
    active_stage = (
        F.when(previous_active_month.isNull(), "new")
        .when(is_retained, "retained")
        .otherwise("reactivated")
    )
    lapsed_stage = F.when(
        ~F.lead("month").over(customer_window).eqNullSafe(next_month), "lapsed"
    )
    stages = ("new", "retained", "reactivated", "lapsed")
    monthly_counts = (
        orders.filter(F.col("customer_id").isNotNull())
        .select("customer_id", order_month())
        .distinct()
        .withColumns(
            {
                "arrival": active_stage,
                "next_month": next_month,
                "departure": lapsed_stage,
            }
        )
        .selectExpr("stack(2, month, arrival, next_month, departure) AS (month, stage)")
        .groupBy("month")
        .agg(
            *[
                F.count_if(F.col("stage") == stage).alias(f"{stage}_customers")
                for stage in stages
            ]
        )
    )
    # Drop the final month: it follows the last order, so its customers cannot be counted as lapsed yet.
    is_observed = F.lead("month").over(Window.orderBy("month")).isNotNull()
    series = fill_gaps(monthly_counts, [], "month", "month").withColumn(
        "is_observed", is_observed
    )
    return series.filter("is_observed").drop("is_observed")


def active_customers(
    orders: DataFrame, locations: DataFrame, days: int = 30
) -> DataFrame:
    """Compute exact distinct customer counts per country, daily and over a rolling window of ``days``.

    A purchase keeps a customer active until their next purchase or for ``days``, whichever is shorter.
    These intervals never overlap, so a running sum of starts (+1) and ends (-1) gives the distinct count.
    """
    customer_days = (
        with_country(
            orders.filter(F.col("customer_id").isNotNull()),
            locations,
            "customer_id",
            "order_datetime",
        )
        .select("country", "customer_id", order_date())
        .distinct()
    )
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("country", "customer_id").orderBy("order_date")
    )
    daily_changes = (
        customer_days.withColumn(
            "spell_end", F.least(next_order_date, F.date_add("order_date", days))
        )
        .selectExpr(
            "country", "stack(2, order_date, 1, spell_end, -1) AS (order_date, change)"
        )
        .groupBy("country", "order_date")
        .agg(
            F.count_if(F.col("change") > 0).alias("customers_1d"),
            F.sum("change").alias("change"),
        )
    )
    country_window = Window.partitionBy("country")
    last_order_date = F.max(
        F.when(F.col("customers_1d") > 0, F.col("order_date"))
    ).over(country_window)
    return (
        fill_gaps(daily_changes, ["country"], "order_date", "day")
        .withColumns(
            {
                "active": F.sum("change").over(country_window.orderBy("order_date")),
                "last_date": last_order_date,
            }
        )
        .filter(F.col("order_date") <= F.col("last_date"))
        .select(
            "country",
            "order_date",
            "customers_1d",
            F.col("active").alias(f"customers_{days}d"),
        )
    )


def demographic_cube(
    orders: DataFrame, products: DataFrame, customers: DataFrame, year: int
) -> DataFrame:
    """Compute totals for every combination of category, age group and gender, with all subtotals.

    A customer has one age group and one gender, so distinct customer counts are additive across both. Only the
    category subtotal must be computed per customer, which expands the orders 2x instead of 8x for a full cube.
    """
    categories = products.select("product_id", "category")
    purchases = (
        skew_join(
            orders, categories, ["product_id"], salt_on=["customer_id", "total_amount"]
        )
        .groupingSets(
            [("customer_id", "category"), ("customer_id",)], "customer_id", "category"
        )
        .agg(
            (F.grouping("category") == 0).alias("by_category"),
            order_count(),
            revenue_cents(),
        )
    )
    demographics = customers.select(
        "customer_id", age_group(age_in_year(year)).alias("age_group"), "gender"
    )
    grouping_sets = [("age_group", "gender"), ("age_group",), ("gender",), ()]
    dimensions = ["category", "age_group", "gender"]
    cube = (
        purchases.join(demographics, "customer_id")
        .groupBy("by_category", *dimensions)
        .agg(F.count("*").alias("customer_count"), *sum_columns("order_count", "cents"))
        .groupingSets(
            [("by_category", "category", *cols) for cols in grouping_sets],
            "by_category",
            *dimensions,
        )
        .agg(
            (F.grouping("age_group") == 0).alias("by_age_group"),
            (F.grouping("gender") == 0).alias("by_gender"),
            *sum_columns("order_count", "customer_count", "cents"),
        )
    )
    flags = [f"by_{name}" for name in dimensions]
    return cube.select(
        *flags, *dimensions, "order_count", "customer_count", cents_as_revenue()
    )


def recency_frequency_spend(orders: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``cents`` per customer, as of the latest date in ``orders``."""
    totals = materialize(
        orders.groupBy("customer_id").agg(
            F.max(order_date()).alias("last_date"), order_count(), revenue_cents()
        )
    )
    as_of_date = F.lit(totals.agg(F.max("last_date")).first()[0]).cast("date")
    return totals.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.date_diff(as_of_date, "last_date").alias("recency_days"),
        "order_count",
        "cents",
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on each RFM metric, by the share of customers who rank strictly lower.

    Scores are monotonic in each metric, so the minimum value per score fully determines them. These thresholds
    (at most 15) are computed exactly from a histogram and then applied without a join.
    """
    customers = recency_frequency_spend(orders)
    metrics = {
        "recency_score": -F.col("recency_days").cast("bigint"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("cents"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    cumulative = add_running_sums(
        metric_values.groupBy("measure", "merit").count(),
        ["merit"],
        ["count"],
        ["measure"],
    )
    thresholds = (
        cumulative.groupBy(
            "measure",
            F.expr(f"1 + {SCORE_LEVELS} * count_before div count_total").alias("score"),
        )
        .agg(F.min("merit").alias("least_merit"))
        .collect()
    )

    def compute_score(metric: str) -> Column:
        candidates = [
            F.when(metrics[metric] >= row.least_merit, row.score)
            for row in thresholds
            if row.measure == metric
        ]
        return F.array_max(F.array(F.lit(1), *candidates)).alias(metric)

    return customers.select(
        "customer_id",
        "recency_days",
        "order_count",
        cents_as_revenue(),
        *map(compute_score, metrics),
    )
