"""Test interrupted, repeated and resumed lakehouse loads. All transactions are synthetic."""

import re
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    at,
    bag,
    run_duckdb,
    get_executed_plan,
    create_df,
    settings,
    collect_rows,
)
from tillhouse.jobs import equivalent_sql, lakehouse, reports, star
from tillhouse.plans.incremental import MonthlyTotals, LatestOrdersTable
from tillhouse.plans.lakehouse import (
    STAGES,
    Lakehouse,
    bronze,
    control,
    fact,
    run_lakehouse,
    silver,
    views,
)
from tillhouse.plans.lakehouse.run import refresh_ages
from tillhouse.schemas import CUSTOMER, ENTITIES, FACT_ORDER, TRANSACTION
from tillhouse.sources import csv
from tillhouse.sources.datasets import TABLE_SCHEMAS, read_table
from tillhouse.sources.replay import deliver_parquet

LOCATION = ("1 Elm Street", "Alby", "North", "Avia")


def deliver_orders(lake, *orders):
    rows = [
        (
            1,
            at(day),
            code,
            "Lamp",
            "Acme",
            "Toys",
            1,
            amount,
            *LOCATION,
            name,
            "Single",
            "Other",
            date(1990, 5, 5),
        )
        for day, code, name, amount in orders
    ]
    deliver_parquet(create_df(lake.spark, rows, TRANSACTION), lake.landing_folder)


def reopen_without_catalog(lake):
    """Reopen the same storage under a new name to simulate a new application without a metastore."""
    return Lakehouse(lake.spark, lake.root, f"{lake.name}_again")


def test_load_resumes_after_interruption_at_each_stage(spark):
    lake = Lakehouse.temporary(spark)
    deliver_orders(
        lake,
        ("2024-04-01", "abc-1", "Ada Lind", 10.0),
        ("2024-04-02", "abc-2", "Bo Ek", 30.0),
    )
    assert run_lakehouse(lake, at("2024-05-01")) == [1]
    initial_facts = bag(lake.fact_order.read())
    initial_keys = dict(
        collect_rows(lake.silver_customers.read().select("full_name", "customer_key"))
    )

    deliver_orders(
        lake,
        ("2024-05-02", "abc-1", "Ada Lind", 20.0),
        ("2024-05-03", "abc-3", "Cy Berg", 40.0),
    )
    for stage in STAGES[:-1]:
        lake = reopen_without_catalog(lake)
        assert run_lakehouse(lake, at("2024-06-01"), stop_after=stage) == []
    deliver_orders(lake, ("2024-04-30", "abc-3", "Cy Berg", 60.0))
    lake = reopen_without_catalog(lake)
    assert run_lakehouse(lake, at("2024-06-02")) == [2, 3]
    assert run_lakehouse(lake, at("2024-06-03")) == []

    facts = lake.fact_order.read()
    assert facts.count() == facts.select("order_id").distinct().count() == 5
    assert initial_facts <= bag(facts)
    keys = dict(
        collect_rows(lake.silver_customers.read().select("full_name", "customer_key"))
    )
    assert keys == initial_keys | {"Cy Berg": 3}
    assert sorted(
        collect_rows(
            lake.silver_customers.feed().select(
                "commit_version", "full_name", "change_type"
            )
        )
    ) == [
        (1, "Ada Lind", "insert"),
        (1, "Bo Ek", "insert"),
        (2, "Ada Lind", "update_postimage"),
        (2, "Ada Lind", "update_preimage"),
        (2, "Cy Berg", "insert"),
        (3, "Cy Berg", "update_postimage"),
        (3, "Cy Berg", "update_preimage"),
    ]
    prices = spark.table(lake.dim_products.name).select("product_code", "product_cost")
    assert dict(collect_rows(prices)) == {"ABC-1": 15.0, "ABC-2": 30.0, "ABC-3": 50.0}
    assert collect_rows(spark.table(lake.monthly_view)) == [
        ("Avia", date(2024, 4, 1), 3, 1, 100.0, None),
        ("Avia", date(2024, 5, 1), 2, 1, 60.0, -40.0),
    ]


def test_retrying_failed_ingestion_does_not_duplicate_orders(spark, tmp_path):
    lake = Lakehouse.at(spark, str(tmp_path))
    deliver_orders(lake, ("2024-04-01", "abc-1", "Ada Lind", 10.0))
    deliver_orders(lake, ("2024-04-02", "abc-2", "Bo Ek", 30.0))
    landing_file = next(tmp_path.glob("landing/*/*.parquet"))
    content = landing_file.read_bytes()

    landing_file.write_bytes(bytes(len(content)))
    with pytest.raises(StreamingQueryException):
        run_lakehouse(lake, at("2024-05-01"))
    landing_file.write_bytes(content)
    run_lakehouse(lake, at("2024-05-01"))
    assert set(
        collect_rows(control.layer_totals(lake).select("order_count", "revenue"))
    ) == {(2, 40.0)}


def test_corrections_between_loads_do_not_cause_skipped_loads(spark):
    lake = Lakehouse.temporary(spark)
    deliver_orders(
        lake,
        ("2024-04-01", "abc-1", "Ada Lind", 10.0),
        ("2024-04-02", "abc-1", "Bo Ek", 10.0),
    )
    run_lakehouse(lake, at("2024-05-01"))

    renamed_df = (
        lake.extracts[CUSTOMER.name]
        .read()
        .filter("full_name = 'Bo Ek'")
        .replace("Bo Ek", "Bo Eklund")
    )
    silver.upsert_extract(lake.silver_customers, renamed_df, at("2025-01-01"))
    refresh_ages(lake, 2025)
    deliver_orders(lake, ("2025-01-02", "abc-1", "Cy Berg", 10.0))
    run_lakehouse(lake, at("2025-02-01"), stop_after="extracts")
    with pytest.raises(RuntimeError, match="finished first"):
        refresh_ages(lake, 2026)
    run_lakehouse(lake, at("2025-02-01"))

    customers = spark.table(lake.dim_customers.name).select("last_name", "age")
    assert sorted(collect_rows(customers)) == [
        ("Berg", 35),
        ("Eklund", 35),
        ("Lind", 35),
    ]


def test_key_resolution_shuffles_only_fingerprints(hostile_spark, awkward_dir):
    transactions = read_table(hostile_spark, awkward_dir, "transactions_raw").select(
        TRANSACTION.fieldNames()
    )
    key_maps = {
        entity.name: bronze.extract_entity(transactions, entity) for entity in ENTITIES
    }
    joins = re.findall(
        r"SortMergeJoin.*", get_executed_plan(fact.resolve_keys(transactions, key_maps))
    )
    assert len(joins) == len(ENTITIES)
    assert not any(entity.label in join for join in joins for entity in ENTITIES)

    ambiguous_key_maps = key_maps | {
        CUSTOMER.name: key_maps[CUSTOMER.name].union(key_maps[CUSTOMER.name])
    }
    with pytest.raises(Exception, match=fact.AMBIGUOUS_KEY_MAP_ERROR):
        fact.resolve_keys(transactions, ambiguous_key_maps).collect()


def test_large_load_splits_skewed_partition_into_multiple_files(spark):
    orders = spark.range(40_000, numPartitions=8).selectExpr(
        "timestamp_seconds(if(id % 3 = 0, 0, id * 100)) AS order_datetime",
        *[f"id AS {name}_id" for name in ("product", "customer", "location")],
        "1 AS total_quantity",
        "float(id) AS total_amount",
    )
    table = Lakehouse.temporary(spark).fact_order
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        fact.append_orders(table, fact.orders_to_facts(orders), load_id=1)
    largest_partition = (
        control.partition_sizes(table).orderBy(F.desc("order_count")).first()
    )
    assert (
        largest_partition.order_date == date(1970, 1, 1)
        and largest_partition.file_count > 1
    )
    assert table.read().select("order_id").distinct().count() == 40_000


def test_date_partition_has_one_file_per_contributing_delivery(spark, awkward_dir):
    sizes = reports.fact_partition_sizes(spark, awkward_dir)
    select_list = "order_datetime::DATE, count(DISTINCT landed_at) AS loads, loads AS files, count(*)"
    expected = run_duckdb(
        awkward_dir, f"SELECT {select_list} FROM transactions_raw GROUP BY 1"
    )
    assert max(expected["loads"].to_pylist()) > 1
    assert bag(sizes.filter("bytes > 0").drop("bytes")) == bag(expected)


def test_hot_keys_are_salted_without_sampling_transactions(
    hostile_spark, awkward_dir, monkeypatch
):
    transactions = read_table(hostile_spark, awkward_dir, "transactions_raw")
    monkeypatch.setattr(type(transactions), "sample", None)
    plan = get_executed_plan(
        fact.resolve_keys(transactions, bronze.build_temporary_extracts(transactions))
    )
    assert (
        "_salt" in plan
        and len(re.findall(r"FileScan parquet \[[^]]*total_amount", plan)) == 1
    )
    assert "_salt" in get_executed_plan(
        star.load_fact_order(hostile_spark, awkward_dir)
    )


def test_reconciliation_shows_where_orders_are_lost(spark, tmp_path, monkeypatch):
    order = {
        "product_id": 1,
        "location_id": 1,
        "customer_id": 1,
        "order_datetime": at("2024-04-01"),
    }
    overrides = [{}, {"product_id": 2}, {"product_id": 3}, {"customer_id": 2}, {}]
    source_tables = {
        "shop_orders": [
            order | fields | {"order_id": n, "total_amount": 2.0**n}
            for n, fields in enumerate(overrides)
        ],
        "shop_products": [
            (1, "abc-1", "Lamp", "Acme", "Toys"),
            (2, "abc-2", "Two\nlines", "Acme", "Toys"),
        ],
        "shop_locations": [(1, *LOCATION)],
        "shop_customers": [
            (key, "Ada Lind", "Single", "Other", date(1990, 5, 5)) for key in (1, 2)
        ],
    }
    for name, rows in source_tables.items():
        df = create_df(spark, rows, TABLE_SCHEMAS[name])
        if name == "shop_customers":
            df = df.withColumn(
                "birthdate",
                F.expr("if(customer_id = 2, make_date(19900, 5, 5), birthdate)"),
            )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    write_csv = csv.write_csv
    monkeypatch.setattr(
        csv,
        "write_csv",
        lambda df, folder: write_csv(df.filter("order_id < 4"), folder),
    )

    assert sorted(
        collect_rows(lakehouse.lakehouse_reconciliation(spark, str(tmp_path)))
    )[:7] == [
        (1, "source", 5, 31.0, 0, 0.0),
        (2, "orphaned", 1, 4.0, 0, 0.0),
        (3, "exported", 3, 11.0, 1, 16.0),
        (4, "quarantined", 1, 8.0, 0, 0.0),
        (5, "landing", 2, 3.0, 1, 16.0),
        (6, "bronze", 2, 3.0, 1, 16.0),
        (7, "fact", 2, 3.0, 1, 16.0),
    ]


def test_order_ids_are_never_reused(spark):
    table = Lakehouse.temporary(spark).fact_order
    facts = create_df(
        spark,
        [{"order_date": date(2024, 4, day)} for day in (1, 1, 2)] + [{}],
        FACT_ORDER,
    )
    for load_id, batch_df in ((1, facts), (2, facts.limit(0)), (4, facts), (4, facts)):
        fact.append_orders(table, batch_df, load_id)
    assert (
        table.read().select("order_id").distinct().count() == table.read().count() == 8
    )
    with pytest.raises(ValueError):
        fact.append_orders(table, facts, 3)


def test_incremental_loads_are_idempotent(spark, awkward_dir, tmp_path):
    latest_orders = LatestOrdersTable(spark, f"{tmp_path}/book")
    totals = MonthlyTotals(spark, f"{tmp_path}/totals")
    batches = read_table(spark, awkward_dir, "transactions_raw").randomSplit(
        [1.0, 1.0, 1.0], seed=1
    )
    for load_id in (1, 2, 2, 3, 1):
        latest_orders.load(batches[load_id - 1])
        totals.load(batches[load_id - 1], load_id)

    expected_orders = run_duckdb(awkward_dir, equivalent_sql("replace_resent_orders"))
    assert_same_table(
        latest_orders.orders.read().select(expected_orders.column_names),
        expected_orders,
    )
    expected_quarantine = run_duckdb(
        awkward_dir, "SELECT DISTINCT * FROM transactions_raw WHERE order_id IS NULL"
    )
    assert_same_table(
        latest_orders.quarantine.read().drop("load_id"), expected_quarantine
    )
    assert_same_table(
        totals.read(),
        run_duckdb(awkward_dir, equivalent_sql("maintain_monthly_totals")),
    )


def test_reports_publish_sorted_views_and_scan_orders_once(spark, sample_dir):
    for job, view, sort_order in (
        (
            reports.customer_demographic_report,
            "view_customer_demographic",
            F.desc("revenue_pct_share"),
        ),
        (reports.monthly_sales_summary, "view_monthly_sales_summary", F.col("month")),
    ):
        assert (
            len(
                re.findall(
                    r"FileScan parquet \[[^]]*total_amount",
                    get_executed_plan(job(spark, sample_dir)),
                )
            )
            == 1
        )
        view_df = spark.table(view)
        sort_columns = [
            name
            for name in ("country", "month", "revenue_pct_share")
            if name in view_df.columns
        ]
        actual_rows = [
            tuple(row[name] for name in sort_columns) for row in view_df.collect()
        ]
        assert actual_rows == collect_rows(
            view_df.orderBy("country", sort_order).select(sort_columns)
        )


def test_date_range_filter_prunes_partitions(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            reports.date_range_sales(spark, awkward_dir, last_day=date(2024, 11, 16))
        )
    assert re.search(
        r"PartitionFilters: \[[^]]*order_date#\d+ >= 2024-11-15[^]]*order_date#\d+ <= 2024-11-16",
        plan,
    )


def test_views_and_reports_split_skewed_geo_key(hostile_spark):
    ids = hostile_spark.range(60_000, numPartitions=8)
    facts = ids.selectExpr(
        "if(id % 3 > 0, 1, id) AS geo_key",
        "id AS customer_key",
        "DATE '2024-04-01' AS order_date",
        "float(id) AS total_amount",
    )
    locations = ids.selectExpr("id AS geo_key", "string(id % 40) AS country")
    customers = ids.selectExpr(
        "id AS customer_id", "'Teens' AS age_group", "'Other' AS gender"
    )
    low_aqe_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    tables = {"hot_fact": facts, "hot_places": locations, "hot_customers": customers}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    with settings(hostile_spark, low_aqe_thresholds):
        for report_sql in (views.MONTHLY_REPORT_SQL, views.DEMOGRAPHIC_REPORT_SQL):
            assert "skew=true" in get_executed_plan(
                hostile_spark.sql(views.build_view_query(report_sql, *tables))
            )
    assert "_salt" in get_executed_plan(views.monthly_report(facts, locations))
    assert "_salt" in get_executed_plan(
        views.demographic_report(facts, locations, customers)
    )
