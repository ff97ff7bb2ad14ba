"""Control totals computed from the data stored in a lakehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_null
from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    revenue,
    revenue_cents,
    sum_columns,
)
from tillhouse.operators.joins import join_on
from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.schemas import CUSTOMER, TRANSACTION
from tillhouse.sources.parquet import read_tree
from tillhouse.tables import PartitionedTable
from tillhouse.tables.appended import LOAD_ID

# Reconciliation steps that count orders excluded from downstream steps for a known reason.
EXCLUDED_STEPS = ("orphaned", "quarantined", "without_place", "without_customer")


def row_counts(lake: Lakehouse) -> DataFrame:
    """Return the row count of every table and view."""
    names = [
        *(table.name for table in lake.tables),
        lake.demographic_view,
        lake.monthly_view,
    ]
    counts = [
        lake.spark.table(name).select(
            F.lit(name.split(".")[-1]).alias("object_name"),
            F.count("*").alias("row_count"),
        )
        for name in names
    ]
    return reduce(DataFrame.union, counts)


def layer_totals(lake: Lakehouse) -> DataFrame:
    """Return the order count and revenue at each step from the landing folder to the views.

    The first three steps must match. View totals may be lower: both views exclude orders without a location, and
    the demographic view also excludes orders without a customer.
    """
    return _union_numbered_steps(_totals_by_layer(lake)).select(
        "step_no", "step", "order_count", cents_as_revenue()
    )


def reconcile_orders(
    lake: Lakehouse, orders: DataFrame, orphaned: DataFrame, exported: DataFrame
) -> DataFrame:
    """Reconcile the source ``orders`` against the rows ``exported`` to files and against every layer.

    Each step is measured independently and counts either retained or excluded orders (see ``EXCLUDED_STEPS``).
    Retained totals should equal the source minus all earlier exclusions. ``unexplained_orders`` and
    ``unexplained_revenue`` are expected minus actual, and are 0 throughout if nothing was lost or duplicated.
    """
    parsed_id = (
        F.regexp_extract("line_text", r'\A"?(-?[0-9]+)"?,', 1)
        .try_cast("bigint")
        .alias("order_id")
    )
    quarantined = exported.join(
        lake.csv_landing.quarantined.read().select(parsed_id), "order_id", "left_semi"
    )
    layers = _totals_by_layer(lake)
    facts = lake.fact_order.read()
    steps = {
        "source": _order_totals(orders),
        "orphaned": _order_totals(orphaned),
        "exported": _order_totals(exported),
        "quarantined": _order_totals(quarantined),
        **{name: layers[name] for name in ("landing", "bronze", "fact")},
        "without_place": _order_totals(facts.filter("geo_key IS NULL")),
        "monthly_view": layers["monthly_view"],
        "without_customer": _order_totals(
            facts.filter("geo_key IS NOT NULL AND customer_key IS NULL")
        ),
        "demographic_view": layers["demographic_view"],
    }
    window = Window.orderBy("step_no")
    is_excluded = F.col("step").isin(*EXCLUDED_STEPS)

    def compute_discrepancy(measure: Column) -> Column:
        expected = F.first(measure).over(window) - F.sum(
            F.when(is_excluded, measure).otherwise(0)
        ).over(window)
        return F.when(is_excluded, 0).otherwise(expected - measure)

    return _union_numbered_steps(steps).select(
        "step_no",
        "step",
        "order_count",
        cents_as_revenue(),
        compute_discrepancy(F.col("order_count")).alias("unexplained_orders"),
        from_cents(compute_discrepancy(F.col("cents"))).alias("unexplained_revenue"),
    )


def _order_totals(orders: DataFrame) -> DataFrame:
    return orders.agg(order_count(), revenue_cents())


def _totals_by_layer(lake: Lakehouse) -> dict[str, DataFrame]:
    view_aggs = [
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
        sum_cents("total_revenue").alias("cents"),
    ]
    return {
        "landing": _order_totals(
            read_tree(lake.spark, lake.landing_folder, TRANSACTION)
        ),
        "bronze": _order_totals(lake.transactions.read()),
        "fact": _order_totals(lake.fact_order.read()),
        "monthly_view": lake.spark.table(lake.monthly_view).agg(*view_aggs),
        "demographic_view": lake.spark.table(lake.demographic_view).agg(*view_aggs),
    }


def _union_numbered_steps(steps: Mapping[str, DataFrame]) -> DataFrame:
    step_dfs = [
        totals.select(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            "order_count",
            "cents",
        )
        for step_no, (step, totals) in enumerate(steps.items(), start=1)
    ]
    return reduce(DataFrame.union, step_dfs)


def partition_sizes(fact_table: PartitionedTable) -> DataFrame:
    """Return load, file, byte and order counts per date partition. Late-arriving orders show up as many small files."""
    file_metadata = fact_table.scan().select(
        "order_date", "_metadata.file_name", "_metadata.file_size"
    )
    # Each load is a single write, and Spark includes the write's UUID in every output file name.
    write_id = F.regexp_extract("file_name", r"part-\d+-([0-9a-f-]{36})", 1)
    return (
        file_metadata.groupBy(*file_metadata.columns)
        .agg(order_count())
        .groupBy("order_date")
        .agg(
            F.count_distinct(write_id).alias("load_count"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("bytes"),
            *sum_columns("order_count"),
        )
    )


def delivery_totals(lake: Lakehouse) -> DataFrame:
    """Return bronze orders and revenue by landing time and load, newest first, to identify a delivery to withdraw."""
    totals = (
        lake.transactions.read()
        .groupBy("landed_at", LOAD_ID)
        .agg(order_count(), revenue())
    )
    return totals.orderBy(F.desc("landed_at"), LOAD_ID)


def date_totals(fact_table: PartitionedTable) -> DataFrame:
    """Return deliveries, orders and revenue per date. Loads without a landing time do not count as deliveries."""
    delivery_count = F.count_distinct("landed_at").alias("deliveries")
    return (
        fact_table.scan_with_lineage()
        .groupBy("order_date")
        .agg(delivery_count, order_count(), revenue())
    )


def count_customer_records(lake: Lakehouse) -> DataFrame:
    """Count all ``rows`` and those referencing a customer (``traces``) in each dataset with customer data."""
    all_rows = F.lit(True)
    datasets = {
        "transactions_raw": (lake.transactions.read(), ~all_null(CUSTOMER.attributes)),
        "customer_raw": (lake.extracts[CUSTOMER.name].read(), all_rows),
        "dim_customer_raw": (lake.silver_customers.read(), all_rows),
        "customer_changes": (lake.silver_customers.feed(), all_rows),
        "dim_customers": (lake.dim_customers.read(), all_rows),
        "fact_order": (lake.fact_order.read(), F.col(CUSTOMER.key).isNotNull()),
    }
    counts = [
        df.select(
            F.lit(name).alias("object_name"),
            F.count("*").alias("rows"),
            F.count_if(has_customer).alias("traces"),
        )
        for name, (df, has_customer) in datasets.items()
    ]
    return reduce(DataFrame.union, counts)


def compare_customer_record_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the number of records erased per dataset between two ``count_customer_records`` snapshots."""
    joined = before.alias("old").join(after.alias("new"), "object_name")
    return joined.selectExpr(
        "object_name",
        "old.rows AS rows_before",
        "old.traces - new.traces AS rows_erased",
        "new.rows AS rows_after",
    )


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare orders and revenue for each monthly view row in ``before`` with ``after``. Missing values become 0."""

    def select_totals(report: DataFrame, suffix: str) -> DataFrame:
        return report.selectExpr(
            "country",
            "month",
            f"order_count orders_{suffix}",
            f"total_revenue revenue_{suffix}",
        )

    joined = join_on(
        select_totals(before, "before"),
        select_totals(after, "after"),
        ["country", "month"],
        "left",
        null_safe=True,
    )
    return joined.select(
        "country",
        "month",
        "orders_before",
        "orders_after",
        "revenue_before",
        "revenue_after",
    ).fillna(0)


def ingest_totals(transactions: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Return the rows and amount each ingest run added to bronze (0 if idle), and the cumulative row count."""
    load_id = F.col(LOAD_ID)
    per_load = transactions.groupBy(load_id).agg(
        F.count("*").alias("rows"), revenue_cents()
    )

    def sum_if(measure: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(measure))), F.lit(0))

    per_run = [
        F.struct(
            F.lit(run_id).alias("run_no"),
            sum_if("rows", load_id == run_id).alias("rows_added"),
            from_cents(sum_if("cents", load_id == run_id)).alias("amount_added"),
            sum_if("rows", load_id <= run_id).alias("rows_total"),
        )
        for run_id in run_ids
    ]
    return per_load.agg(F.array(*per_run).alias("runs")).select(F.inline("runs"))
