"""Tests that rerun jobs resume from their persisted tables. The transactions are synthetic."""

import os
import time

import pytest

from tests.helpers import (
    assert_same_table,
    at,
    bag,
    run_duckdb,
    create_df,
    collect_rows,
)
from tillhouse.jobs import equivalent_sql, ingestion, reports, star, streams
from tillhouse.plans.lakehouse.silver import LateExtractError
from tillhouse.schemas import CUSTOMER, DELIVERED_TRANSACTION, PRODUCT
from tillhouse.sources.datasets import TABLE_SCHEMAS, read_table, table_path
from tillhouse.sources.replay import split_at


def add_rows(df, data_dir, table):
    df.write.parquet(table_path(str(data_dir), table), mode="append")
    return str(data_dir)


def add_sales(spark, data_dir, *codes):
    defaults = {
        "name": "Lamp",
        "brand": "Acme",
        "category": "Toys",
        "order_datetime": at("2024-04-01"),
    }
    df = create_df(
        spark,
        [defaults | {"product_code": code} for code in codes],
        DELIVERED_TRANSACTION,
    )
    return add_rows(df, data_dir, "transactions_raw")


def test_extract_overwrites_previous_output(spark, tmp_path):
    for folder, codes in (("first", "aab"), ("second", "bc")):
        products = star.extract_products(
            spark, add_sales(spark, tmp_path / folder, *codes), root=f"{tmp_path}/lake"
        )
    assert sorted(collect_rows(products.select("product_code"))) == [("b",), ("c",)]


def test_incremental_fact_load_preserves_existing_facts_and_keys(spark, tmp_path):
    first_load = bag(
        star.load_fact_order(
            spark, add_sales(spark, tmp_path / "first", *"bbc"), root=f"{tmp_path}/lake"
        )
    )
    all_facts = star.load_fact_order(
        spark,
        add_sales(spark, tmp_path / "second", *"ac"),
        root=f"{tmp_path}/lake",
        load_id=2,
    )
    assert first_load <= bag(all_facts)
    assert all_facts.select("order_id").distinct().count() == all_facts.count() == 5
    counts_by_key = (
        all_facts.groupBy("product_key", "product_code").count().drop("product_key")
    )
    assert sorted(collect_rows(counts_by_key)) == [("a", 1), ("b", 2), ("c", 2)]


def test_fact_load_is_idempotent_and_new_input_requires_new_load_id(spark, tmp_path):
    data_dir = add_sales(spark, tmp_path, *"bbc")
    root = f"{tmp_path}/lake"
    first_load = bag(star.load_fact_order(spark, data_dir, root=root))
    assert bag(star.load_fact_order(spark, data_dir, root=root)) == first_load
    with pytest.raises(ValueError, match="next free load is 2"):
        star.load_fact_order(spark, add_sales(spark, tmp_path, "d"), root=root)
    assert [path.name for path in tmp_path.glob("lake/gold/fact_order/[!_]*")] == [
        "order_date=2024-04-01"
    ]
    sizes = reports.fact_partition_sizes(spark, data_dir, root=root)
    assert collect_rows(sizes.select("load_count", "order_count")) == [(1, 3)]


def add_extracts(spark, data_dir, entity, *rows):
    """Append ``(key, label, month)`` rows to the entity's extracts table."""
    columns = entity.key, entity.label, "extracted_at"
    records = [
        dict(zip(columns, (key, label, at(f"2024-0{month}-01"))))
        for key, label, month in rows
    ]
    return add_rows(
        create_df(spark, records, entity.extract_schema),
        data_dir,
        f"{entity.name}_extracts",
    )


def test_unchanged_extract_keeps_its_version_on_resume(spark, tmp_path):
    for rows in ([(1, "a", 1), (1, "a", 2)], [(1, "a", 2), (1, "b", 3)]):
        data_dir = add_extracts(spark, tmp_path, PRODUCT, *rows)
        feed = star.emit_product_real_changes(spark, data_dir, root=f"{tmp_path}/lake")
    assert sorted(collect_rows(feed.select("commit_version", "product_code"))) == [
        (1, "a"),
        (3, "a"),
        (3, "b"),
    ]


@pytest.mark.parametrize("month", [1, 2, 3])
def test_merge_rejects_late_arriving_rows(spark, tmp_path, month):
    root = f"{tmp_path}/lake"
    star.merge_silver_products(
        spark,
        add_extracts(spark, tmp_path, PRODUCT, (1, "a", 1), (1, "a", 3)),
        root=root,
    )
    data_dir = add_extracts(spark, tmp_path, PRODUCT, (2, "b", month), (3, "c", 4))
    with pytest.raises(LateExtractError, match=f"2024-0{month}-01"):
        star.merge_silver_products(spark, data_dir, root=root)
    assert not list(tmp_path.glob("lake/silver/*/version=3"))


@pytest.mark.parametrize(
    "entity, merge, refresh",
    [
        (CUSTOMER, star.merge_silver_customers, star.refresh_dim_customers),
        (PRODUCT, star.merge_silver_products, star.refresh_dim_products),
    ],
)
def test_refresh_skips_change_feed_before_watermark(
    spark, tmp_path, entity, merge, refresh
):
    root = f"{tmp_path}/lake"
    data_dir = add_rows(
        create_df(spark, [], TABLE_SCHEMAS["shop_orders"]), tmp_path, "shop_orders"
    )
    merge(
        spark,
        add_extracts(spark, tmp_path, entity, (1, "A", 1), (2, "B", 2)),
        root=root,
    )
    refresh(spark, data_dir, root=root)
    merge(
        spark,
        add_extracts(spark, tmp_path, entity, (2, "C", 3), (3, "D", 3)),
        root=root,
    )
    (first_commit,) = tmp_path.glob("lake/silver/*/version=1/part=feed/*.parquet")
    first_commit.write_text("corrupted for the test")
    assert sorted(
        row[:2] for row in collect_rows(refresh(spark, data_dir, root=root))
    ) == [(1, "A"), (2, "C"), (3, "D")]


def test_merge_skips_already_applied_extracts(spark, awkward_dir, tmp_path):
    for extracts in split_at(
        read_table(spark, awkward_dir, "customer_extracts"),
        "extracted_at",
        at("2025-01-01"),
    ):
        data_dir = add_rows(extracts, tmp_path, "customer_extracts")
        feed = star.emit_customer_change_feed(spark, data_dir, root=f"{tmp_path}/lake")
    assert_same_table(
        feed, run_duckdb(awkward_dir, equivalent_sql("emit_customer_change_feed"))
    )


def test_streaming_job_processes_only_new_files(spark, awkward_dir, tmp_path):
    for orders in read_table(spark, awkward_dir, "shop_orders").randomSplit(
        [1.0, 1.0], seed=2
    ):
        data_dir = add_rows(orders, tmp_path, "shop_orders")
        totals = streams.stream_customer_totals(
            spark, data_dir, state_dir=f"{tmp_path}/state"
        )
    assert_same_table(
        totals, run_duckdb(awkward_dir, equivalent_sql("stream_customer_totals"))
    )


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    ingestion.ingest_transactions_stream(
        spark, add_sales(spark, tmp_path, "new"), root=f"{tmp_path}/lake"
    )
    processed_files = set(tmp_path.glob("transactions_raw.parquet/*"))
    add_sales(spark, tmp_path, "old")
    one_year_ago = time.time() - 365 * 86_400
    for path in set(tmp_path.glob("transactions_raw.parquet/*")) - processed_files:
        os.utime(path, (one_year_ago, one_year_ago))

    ingested = ingestion.ingest_transactions_stream(
        spark, str(tmp_path), root=f"{tmp_path}/lake"
    )
    assert sorted(collect_rows(ingested.select("product_code"))) == [("new",), ("old",)]


def test_streaming_job_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_customer_totals(spark, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
