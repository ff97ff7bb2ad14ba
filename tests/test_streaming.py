"""Streaming results are independent of arrival order and unaffected by a crash between write and commit."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    at,
    bag,
    crash_after,
    run_duckdb,
    create_df,
    collect_rows,
)
from tillhouse.jobs import equivalent_sql
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.schemas import DELIVERED_TRANSACTION, PRODUCT, TRANSACTION
from tillhouse.sources.datasets import TABLE_SCHEMAS, read_table
from tillhouse.sources.replay import deliver_parquet, iter_batches_by_time
from tillhouse.streaming import totals
from tillhouse.streaming.lateness import divert_late_orders
from tillhouse.streaming.repeats import keep_first_copies
from tillhouse.streaming.replica import replicate
from tillhouse.streaming.runner import read_parquet_stream
from tillhouse.streaming.sessions import shopping_sessions
from tillhouse.tables import AppendedTable, KeyedTable


class StreamCase(NamedTuple):
    table: str
    update: Callable
    last_write: tuple


STREAM_CASES = {
    "stream_drop_repeats": StreamCase(
        "transactions_raw", keep_first_copies, (AppendedTable, "append")
    ),
    "stream_daily_country_revenue": StreamCase(
        "transactions_raw", totals.daily_country_revenue, (KeyedTable, "upsert")
    ),
    "stream_sliding_category_sales": StreamCase(
        "shop_orders", totals.sliding_category_sales, (KeyedTable, "upsert")
    ),
    "stream_customer_totals": StreamCase(
        "shop_orders", totals.customer_profiles, (KeyedTable, "upsert")
    ),
    "stream_shopping_sessions": StreamCase(
        "shop_orders", shopping_sessions, (KeyedTable, "upsert")
    ),
    "stream_product_replica": StreamCase(
        "product_feed", partial(replicate, key=PRODUCT.key), (KeyedTable, "upsert")
    ),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that optionally writes a batch to the inbox, then streams all available data."""

    def deliver_and_run(run_stream, schema, batch_df=None):
        if batch_df is not None:
            deliver_parquet(batch_df, f"{tmp_path}/inbox")
        return run_stream(
            read_parquet_stream(spark, f"{tmp_path}/inbox", schema), f"{tmp_path}/state"
        )

    return deliver_and_run


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, awkward_dir, deliver, monkeypatch, name
):
    table_name, run_stream, last_write = STREAM_CASES[name]
    if run_stream is totals.sliding_category_sales:
        run_stream = partial(
            run_stream, products=read_table(spark, awkward_dir, "shop_products")
        )
    source_df = read_table(spark, awkward_dir, table_name)
    first_batch, second_batch, third_batch = source_df.randomSplit(
        [1.0, 1.0, 1.0], seed=4
    )

    deliver(run_stream, source_df.schema, first_batch)
    crash_after(
        monkeypatch,
        *last_write,
        lambda: deliver(run_stream, source_df.schema, second_batch),
    )
    deliver(run_stream, source_df.schema, third_batch)

    expected = run_duckdb(awkward_dir, equivalent_sql(name))
    assert_same_table(
        deliver(run_stream, source_df.schema).select(expected.column_names), expected
    )


def test_diverts_late_orders_exactly_once_when_every_batch_crashes(
    spark, awkward_dir, deliver, monkeypatch, tmp_path
):
    source_df = read_table(spark, awkward_dir, "transactions_raw")
    for landed_at, batch_df in iter_batches_by_time(source_df, "landed_at"):
        run = partial(
            deliver,
            divert_late_orders,
            source_df.schema,
            batch_df.withColumn("landed_at", F.lit(landed_at)),
        )
        crash_after(monkeypatch, KeyedTable, "accumulate", run)
        result = deliver(divert_late_orders, source_df.schema)

    assert_same_table(
        result, run_duckdb(awkward_dir, equivalent_sql("stream_divert_late_orders"))
    )
    assert (
        spark.read.parquet(f"{tmp_path}/state/late").count()
        == result.agg(F.sum("late_rows")).first()[0]
        > 0
    )


def test_order_at_allowed_lateness_boundary_is_on_time(spark, deliver):
    def process_batch(landed_at, *order_times):
        rows = [
            {
                "landed_at": at(landed_at),
                "order_datetime": at(time),
                "total_amount": 1.0,
            }
            for time in order_times
        ]
        return deliver(
            divert_late_orders,
            DELIVERED_TRANSACTION,
            create_df(spark, rows, DELIVERED_TRANSACTION),
        )

    process_batch("2024-03-01", "2024-02-15T12:00:00")
    result = process_batch(
        "2024-04-01", "2024-01-01T12:00:00", "2024-01-01T11:59:59.999999", "2024-03-31"
    )
    assert [row[1:] for row in sorted(collect_rows(result))] == [
        (1, 1, 1.0),
        (1, 0, 1.0),
        (1, 0, 1.0),
    ]


def test_late_order_merges_two_sessions(spark, deliver):
    schema = TABLE_SCHEMAS["shop_orders"]

    def sessionize_orders(*times):
        rows = [
            {
                "customer_id": 1,
                "order_datetime": at(f"2024-05-01T{time}"),
                "total_amount": 1.5,
            }
            for time in times
        ]
        sessions = collect_rows(
            deliver(shopping_sessions, schema, create_df(spark, rows, schema))
        )
        return sorted(
            (f"{start:%H:%M}", f"{end:%H:%M}", count, revenue)
            for _, start, end, count, revenue in sessions
        )

    assert sessionize_orders("10:00", "11:00") == [
        ("10:00", "10:00", 1, 1.5),
        ("11:00", "11:00", 1, 1.5),
    ]
    assert sessionize_orders("10:30") == [("10:00", "11:00", 3, 4.5)]
    assert sessionize_orders("09:45", "11:00", "11:31") == [
        ("09:45", "11:00", 5, 7.5),
        ("11:31", "11:31", 1, 1.5),
    ]


def test_stale_update_does_not_restore_deleted_key(spark, deliver):
    def apply_change(change_type, version):
        change = {PRODUCT.key: 1, "change_type": change_type, "commit_version": version}
        feed = create_df(spark, [change], PRODUCT.feed_schema)
        return collect_rows(
            deliver(partial(replicate, key=PRODUCT.key), feed.schema, feed).select(
                "commit_version"
            )
        )

    assert apply_change("delete", 3) == []
    assert apply_change("update_postimage", 2) == []
    assert apply_change("insert", 4) == [(4,)]


def test_backlog_is_split_into_micro_batches(spark, tmp_path):
    schema = TABLE_SCHEMAS["shop_orders"]
    for order_id in range(3):
        order = {
            "order_id": order_id,
            "customer_id": 1,
            "order_datetime": at("2024-05-01"),
        }
        deliver_parquet(create_df(spark, [order], schema), f"{tmp_path}/inbox")
    stream = read_parquet_stream(
        spark, f"{tmp_path}/inbox", schema, max_bytes_per_batch=1
    )
    assert collect_rows(
        totals.customer_profiles(stream, f"{tmp_path}/state").select("order_count")
    ) == [(3,)]
    assert len(list(tmp_path.glob("state/totals/version=*"))) == 3


def test_each_ingest_run_is_readable_by_load_id(spark):
    lake = Lakehouse.temporary(spark)
    ingest = lake.transactions.create()
    for order_ids in ([1, 2], [2]):
        deliver_parquet(
            create_df(
                spark, [{"order_id": order_id} for order_id in order_ids], TRANSACTION
            ),
            lake.landing_folder,
        )
        load_id = ingest.run(lake.landing_folder)
        assert bag(ingest.read_load(load_id).select("order_id")) == bag(
            [(order_id,) for order_id in order_ids]
        )
    assert ingest.read_load(ingest.run(lake.landing_folder)).isEmpty()
    assert ingest.load_ids() == [1, 2]
    with pytest.raises(ValueError):
        ingest.run(lake.landing_folder, load_id=2)
