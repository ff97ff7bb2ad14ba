"""Tests for reports against hand-computed results, and for pushdown through salted joins. Customers are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import at, get_executed_plan, create_df, settings, collect_rows
from tillhouse.jobs import all_jobs, reports
from tillhouse.operators import joins
from tillhouse.plans.quality.dimensions import find_rekeyed_orders
from tillhouse.plans.reports import customers, products
from tillhouse.plans.reports.common import with_country
from tillhouse.schemas import CUSTOMER
from tillhouse.sources.datasets import TABLE_SCHEMAS, read_tables

# The order columns each job needs, identified by a unique substring of the column name.
REQUIRED_COLUMNS = {
    "country_sales_totals": "location customer amount",
    "calendar_month_growth": "location datetime amount",
    "daily_revenue_trend": "location datetime amount",
    "daily_revenue_forecast": "location datetime amount",
    "geo_sales_rollup": "location customer amount",
    "rolling_active_customers": "location customer datetime",
    "new_customers_first_purchase": "location customer datetime",
    "approx_monthly_customers": "location customer product datetime",
    "top_products_by_country": "location product datetime amount",
    "demographic_category_cube": "product customer amount",
    "orphan_orders": "order_id product location customer amount",
    "stratified_order_sample": "order_id location datetime amount",
    "frequent_category_sets": "product customer",
    "order_amount_model": "order_id product quantity amount datetime",
}


@pytest.fixture
def verbose_spark(hostile_spark, monkeypatch):
    """Yield a session that prints untruncated scan metadata and detects hot keys even in small tables."""
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    with settings(hostile_spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield hostile_spark


def orders(spark, *rows):
    """Create an orders DataFrame from ``(month, customer, product, quantity, amount)`` tuples."""
    records = [
        (n, row[2], 1, row[1], *row[3:], at(f"2024-0{row[0]}-15"))
        for n, row in enumerate(rows)
    ]
    return create_df(spark, records, TABLE_SCHEMAS["shop_orders"])


def month(number):
    return date(2024, number, 1)


def test_lifecycle_counts_lapsed_customers_in_month_without_orders(spark):
    orders_df = orders(spark, (4, 1, 1, 1, 1.0), (4, 2, 1, 1, 1.0), (7, 1, 1, 1, 1.0))
    assert sorted(collect_rows(customers.lifecycle(orders_df))) == [
        (month(4), 2, 0, 0, 0),
        (month(5), 0, 0, 0, 2),
        (month(6), 0, 0, 0, 0),
        (month(7), 0, 0, 1, 0),
    ]


def test_revenue_bridge_handles_gap_in_category_sales(spark):
    products_df = create_df(
        spark, [(1, "Toys"), (2, "Home")], "product_id bigint, category string"
    )
    orders_df = orders(
        spark,
        (4, 1, 1, 1, 10.0),
        (6, 1, 1, 1, 12.0),
        (7, 1, 1, 2, 30.0),
        (6, 1, 2, 1, 5.0),
    )
    assert sorted(collect_rows(products.revenue_bridge(orders_df, products_df))) == [
        ("Home", month(6), 0.0, 5.0, 0.0, 0.0, 0.0, 5.0),
        ("Home", month(7), 5.0, 0.0, -5.0, 0.0, 0.0, 0.0),
        ("Toys", month(5), 10.0, 0.0, -10.0, 0.0, 0.0, 0.0),
        ("Toys", month(6), 0.0, 12.0, 0.0, 0.0, 0.0, 12.0),
        ("Toys", month(7), 12.0, 0.0, 0.0, 12.0, 6.0, 30.0),
    ]


def test_revenue_bridge_reconciles_first_and_last_month(spark, sample_dir):
    bridge = reports.category_revenue_bridge(spark, sample_dir).toPandas()
    for _, group in bridge.groupby("category", dropna=False):
        net_change = (
            group[["new_products", "lost_products", "volume_effect", "price_effect"]]
            .to_numpy()
            .sum()
        )
        opening_revenue = group.previous_revenue[
            group.month == bridge.month.min()
        ].sum()
        assert net_change == pytest.approx(
            group.revenue[group.month == bridge.month.max()].sum() - opening_revenue,
            abs=1e-6,
        )


def test_find_rekeyed_orders_reports_changed_missing_and_ambiguous_keys(spark):
    birthdates = {
        name: date(1980 + n, 1, 1)
        for n, name in enumerate(["Ada", "Bo", "Cy", "Di", "Ed", "Flo"])
    }
    before = ["Ada", "Bo", "Cy", "Di"]
    after = ["Ed", "Flo", "Cy", "Ada", "Di", "Di"]
    extract_rows = [
        (key, name, status, "Other", birthdates[name], at(day))
        for names, status, day in (
            (before, "Single", "2024-01-01"),
            (after, "Married", "2024-03-01"),
        )
        for key, name in enumerate(names, start=1)
    ]
    order_rows = [(key, key, at("2024-02-01")) for key in range(1, 5)] + [
        (5, 1, at("2024-04-01"))
    ]
    orders_df = create_df(
        spark,
        order_rows,
        "order_id bigint, customer_key bigint, order_datetime timestamp",
    )
    rekeyed_df = find_rekeyed_orders(
        orders_df,
        create_df(spark, extract_rows, CUSTOMER.extract_schema),
        CUSTOMER,
        ["full_name", "birthdate"],
    )
    actual = sorted(
        collect_rows(rekeyed_df.select("order_id", "current_key", "status"))
    )
    assert actual == [
        (1, 4, "moved"),
        (2, None, "no_key"),
        (4, 5, "several_keys"),
    ], "Cy has only married"


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_order_columns_are_pruned_with_broadcast_disabled(
    verbose_spark, awkward_dir, monkeypatch, name
):
    dfs, original_write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: dfs.append(self._df) or original_write(self, path),
    )
    dfs.append(all_jobs()[name](verbose_spark, awkward_dir))
    plans = "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    scans = re.findall(r"FileScan parquet \[([^]]*)\].*shop_orders", plans)
    scanned_columns = {
        column.split("#")[0] for scan in scans for column in scan.split(",")
    }
    required = REQUIRED_COLUMNS[name].split()
    assert scanned_columns == {
        column
        for column in TABLE_SCHEMAS["shop_orders"].names
        if any(part in column for part in required)
    }
    is_preaggregated = required == ["location", "datetime", "amount"]
    assert ("_salt" in plans) != is_preaggregated


def test_date_range_sales_prunes_unused_columns(verbose_spark, awkward_dir):
    plan = get_executed_plan(
        reports.date_range_sales(verbose_spark, awkward_dir, first_day=date(2024, 1, 1))
    )
    (scan,) = re.findall(r"ReadSchema: struct<(.*total_amount.*)>", plan)
    assert (
        "_salt" in plan
        and scan == "customer_key:bigint,geo_key:bigint,total_amount:float"
    )


def test_filter_is_pushed_down_through_salted_join(verbose_spark, awkward_dir):
    tables = read_tables(verbose_spark, awkward_dir, "shop_orders", "shop_locations")
    joined_df = with_country(*tables, "order_id", "order_datetime")
    plan = get_executed_plan(
        joined_df.where(F.col("order_datetime") >= F.lit(at("2025-01-01")))
    )
    assert "_salt" in plan and re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(order_datetime", plan
    )
