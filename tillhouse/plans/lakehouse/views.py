"""The demographic and monthly reports, written in SQL so they can be stored as catalog views.

Each scans the fact table once and pre-aggregates by customer and country before any other customer-level step.
This reduces high-volume customers to a few rows and turns distinct counts into plain counts. Only the geography
join runs on raw fact rows. A stored view cannot know the hot keys in advance, so its join is written for Spark's
automatic skew handling; the DataFrame functions here detect the hot keys and salt them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_sql, percent_sql
from tillhouse.operators.joins import skew_join
from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.tables import catalog

# Base subquery for both reports: all fact rows, with the country where the geography key matches.
LOCATED_ORDERS_SQL = """(
    SELECT sale.*, country, place.geo_key IS NOT NULL AS is_placed
    FROM {fact} AS sale LEFT JOIN {places} AS place ON sale.geo_key = place.geo_key
)"""

# Orders with no matching customer are left out of the output but count towards their country's revenue,
# so a country's shares may not sum to 100.
DEMOGRAPHIC_REPORT_SQL = f"""
WITH buyers AS (
    SELECT country, customer_key, count(*) AS orders, sum({cents_sql()}) AS cents
    FROM {{orders}}
    WHERE country IS NOT NULL
    GROUP BY country, customer_key
),
segments AS (
    SELECT country, age_group, gender, customer_id IS NOT NULL AS is_known,
        count(*) AS customer_count, sum(orders) AS order_count, sum(cents) AS segment_cents,
        sum(sum(cents)) OVER (PARTITION BY country) AS country_cents
    FROM buyers LEFT JOIN {{customers}} ON customer_key = customer_id
    GROUP BY country, age_group, gender, customer_id IS NOT NULL
)
SELECT country, age_group, gender, customer_count, order_count, segment_cents / 100 AS total_revenue,
    {percent_sql("segment_cents", "country_cents")} AS revenue_pct_share
FROM segments
WHERE is_known
ORDER BY country, revenue_pct_share DESC
"""

# By this report's established definition, a customer is "new" if their first order was on the first day of a
# month, and is counted in every month they order. For first-time buyers, see ``reports.customers.new_and_returning``.
# Growth is relative to the country's previous row, which may be more than one month earlier.
MONTHLY_REPORT_SQL = f"""
WITH buyers AS (
    SELECT is_placed, country, trunc(order_date, 'month') AS month, customer_key,
        count(*) AS orders, sum({cents_sql()}) AS cents, min(order_date) AS first_in_month
    FROM {{orders}}
    GROUP BY ALL
),
debuts AS (
    SELECT *, min(first_in_month) OVER (PARTITION BY customer_key) AS debut FROM buyers
),
months AS (
    SELECT country, month, sum(orders) AS order_count, sum(cents) AS month_cents,
        count(customer_key) FILTER (WHERE day(debut) = 1 AND country IS NOT NULL AND month IS NOT NULL)
            AS new_customers,
        lag(sum(cents)) OVER (PARTITION BY country ORDER BY month) AS previous_cents
    FROM debuts
    WHERE is_placed
    GROUP BY country, month
)
SELECT country, month, order_count, new_customers, month_cents / 100 AS total_revenue,
    {percent_sql("month_cents - previous_cents", "previous_cents")} AS revenue_mom_growth
FROM months
ORDER BY country, month
"""


def demographic_report(
    fact: DataFrame, locations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate customers, orders, revenue and share of country revenue by country, age group and gender."""
    return fact.sparkSession.sql(
        DEMOGRAPHIC_REPORT_SQL,
        orders=_join_order_countries(fact, locations),
        customers=customers,
    )


def monthly_report(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate orders, new customers, revenue and revenue growth by country and month."""
    return fact.sparkSession.sql(
        MONTHLY_REPORT_SQL, orders=_join_order_countries(fact, locations)
    )


def build_view_query(
    template: str, fact_table: str, geo_table: str, customer_table: str
) -> str:
    """Render a report's SQL template with the given table names."""
    return template.format(
        orders=LOCATED_ORDERS_SQL.format(fact=fact_table, places=geo_table),
        customers=customer_table,
    )


def create_views(lake: Lakehouse) -> None:
    """Register both reports as views over the gold tables."""
    gold_tables = (lake.fact_order.name, lake.dim_geo.name, lake.dim_customers.name)
    catalog.create_view(
        lake.spark,
        lake.demographic_view,
        build_view_query(DEMOGRAPHIC_REPORT_SQL, *gold_tables),
    )
    catalog.create_view(
        lake.spark,
        lake.monthly_view,
        build_view_query(MONTHLY_REPORT_SQL, *gold_tables),
    )


def _join_order_countries(fact: DataFrame, locations: DataFrame) -> DataFrame:
    orders = fact.select("geo_key", "customer_key", "order_date", "total_amount")
    countries = locations.select("geo_key", "country", F.lit(True).alias("is_placed"))
    return skew_join(
        orders, countries, ["geo_key"], "left", salt_on=["customer_key", "total_amount"]
    )
