"""Test compaction, erasure and withdrawal, including crash recovery and subsequent loads. All data is synthetic."""

import math
import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    at,
    bag,
    run_duckdb,
    create_df,
    settings,
    task_metrics,
    collect_rows,
)
from tillhouse.cli import main
from tillhouse.jobs import maintenance, star
from tillhouse.plans.lakehouse import Lakehouse, control, fact, run_lakehouse
from tillhouse.plans.lakehouse.compaction import compact_fact, plan_compaction
from tillhouse.plans.lakehouse.erasure import erase_inactive_customers
from tillhouse.plans.lakehouse.withdrawal import withdraw_deliveries
from tillhouse.schemas import CUSTOMER, DELIVERED_TRANSACTION, FACT_ORDER, TRANSACTION
from tillhouse.sources import files
from tillhouse.sources.parquet import read_tree
from tillhouse.sources.replay import deliver_parquet
from tillhouse.tables import rewrites
from tillhouse.tables.catalog import NULL_PARTITION

CLOCK, CUTOFF = at("2025-04-01"), at("2024-10-01")
DECEMBER = at("2024-12-01"), at("2025-01-01")
DEFAULT_ORDER_VALUES = (
    1,
    None,
    "abc-1",
    "Lamp",
    "Acme",
    "Toys",
    1,
    10.0,
    "1 Elm Street",
    "Alby",
    "North",
    "Avia",
)
DEFAULT_ORDER_VALUES += ("Ada Lind", "Single", "Other", date(1990, 5, 5), "orders.csv")


def make_order(day, name="Ada Lind", **overrides):
    fields = {"order_datetime": day and at(day), "full_name": name}
    return (
        dict(zip(DELIVERED_TRANSACTION.fieldNames(), DEFAULT_ORDER_VALUES))
        | fields
        | overrides
    )


def deliver_orders(lake, landed_at, *orders):
    df = create_df(
        lake.spark,
        [row | {"landed_at": at(landed_at)} for row in orders],
        DELIVERED_TRANSACTION,
    )
    deliver_parquet(df.coalesce(1), lake.landing_folder)


def load(lake, landed_at, *orders):
    deliver_orders(lake, landed_at, *orders)
    return run_lakehouse(lake, CLOCK)


def snapshot_parquet_files(folder):
    """Recursively read all Parquet files, including hidden ones, into a mapping of path to bytes."""
    return {
        path: path.read_bytes()
        for path in Path(folder.removeprefix("file:")).rglob("*.parquet")
    }


def find_files_containing(folder, text):
    return [
        path
        for path in snapshot_parquet_files(folder)
        if text in str(pq.ParquetFile(path).read().to_pylist())
    ]


def make_padded_orders(day, names):
    """Build one order per name, padded with 4,000 random characters in a column that does not affect job logic."""
    rng = random.Random(day)
    return [
        make_order(day, name, source_file=rng.randbytes(2000).hex()) for name in names
    ]


def land_in_one_file(lake, orders):
    """Write orders with ``landed_at`` already set to a single landing file and return its size in bytes."""
    deliver_parquet(
        create_df(lake.spark, orders, DELIVERED_TRANSACTION).coalesce(1),
        lake.landing_folder,
    )
    (content,) = snapshot_parquet_files(lake.landing_folder).values()
    return len(content)


def land_in_row_groups(lake, name, orders):
    """Write orders with ``landed_at`` already set to one landing file, with small row groups for parallel reads."""
    path = Path(lake.landing_folder.removeprefix("file:"), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_df(lake.spark, orders, DELIVERED_TRANSACTION).toArrow(),
        path,
        row_group_size=200,
    )


def crash_during_swap(monkeypatch, operation):
    """Call ``operation`` and simulate a crash after swapping only every second file."""
    swap_in = files.swap_in

    def swap_partially_then_fail(spark, source, target, swaps, keep_in):
        swap_in(spark, source, target, dict(sorted(swaps.items())[::2]), keep_in)
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(files, "swap_in", swap_partially_then_fail)
        operation()


@given(st.lists(st.integers(1, 300), min_size=1).map(sorted), st.integers(1, 200))
def test_compaction_plan_merges_smallest_files_to_meet_file_limit(sizes, target_bytes):
    merge_count, output_count = plan_compaction(sizes, target_bytes)
    max_files = math.ceil(sum(sizes) / target_bytes)
    assert 1 <= len(sizes) - merge_count + output_count <= max_files
    assert (merge_count == 0) == (len(sizes) <= max_files)
    assert all(size < target_bytes for size in sizes[:merge_count])


def test_compaction_preserves_orders_in_one_file_per_partition(
    hostile_spark, awkward_dir
):
    result = maintenance.compact_fact_order(hostile_spark, awkward_dir)
    revenue = "coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100"
    select_list = f"order_datetime::DATE, count(DISTINCT landed_at) AS deliveries, count(*), {revenue}, deliveries, 1"
    expected = run_duckdb(
        awkward_dir, f"SELECT {select_list} FROM transactions_raw GROUP BY 1"
    )
    assert bag(result.filter("bytes_before > 0").drop("bytes_before")) == bag(expected)


def test_interrupted_compaction_resumes_and_skips_full_size_files(spark, monkeypatch):
    lake = Lakehouse.temporary(spark)
    table = lake.fact_order.create()
    busy_date = date(2024, 4, 1)
    quiet_date = date(2024, 4, 2)
    loads = [[busy_date] * 4000 + [quiet_date], *[[busy_date, None]] * 6]
    for load_id, days in enumerate(loads, start=1):
        rows = [
            {"order_date": day, "order_id": load_id * 10_000 + index}
            for index, day in enumerate(days)
        ]
        table.append(create_df(spark, rows, FACT_ORDER).coalesce(1), load_id)
    facts = bag(table.read())
    before = snapshot_parquet_files(table.folder)
    target_bytes = 4 * min(map(len, before.values()))
    skipped = {
        path: data
        for path, data in before.items()
        if len(data) >= target_bytes or str(quiet_date) in str(path)
    }

    crash_during_swap(monkeypatch, lambda: compact_fact(lake, target_bytes))
    file_counts = dict(
        collect_rows(
            compact_fact(lake.reopened(), target_bytes).select(
                "order_date", "files_after"
            )
        )
    )
    for day in (busy_date, None):
        sizes = [
            len(data)
            for path, data in before.items()
            if f"={day or NULL_PARTITION}" in str(path)
        ]
        assert (
            1 <= file_counts[day] <= math.ceil(sum(sizes) / target_bytes) < len(sizes)
        )
    assert bag(table.read()) == facts
    after = snapshot_parquet_files(lake.root)
    assert (
        len(skipped) == 2
        and skipped.items() <= after.items()
        and len(after) == sum(file_counts.values())
    )

    fact.append_orders(
        table,
        create_df(spark, [{"order_date": quiet_date}], FACT_ORDER),
        len(loads) + 1,
    )
    (new_row,) = bag(table.read()) - facts
    assert new_row[0] > max(row[0] for row in facts)


def test_erased_customer_is_removed_from_all_files_and_not_reloaded(spark, monkeypatch):
    lake = Lakehouse.temporary(spark)
    null_customer = dict.fromkeys(CUSTOMER.attributes)
    deliver_orders(
        lake,
        "2024-05-01",
        make_order("2024-04-01"),
        make_order(None, "Bo Gone"),
        make_order("2024-04-02", **null_customer),
    )
    load(
        lake,
        "2024-10-01",
        make_order(None),
        make_order("2024-04-03", "Di Waits"),
        make_order("2024-04-04", "Ed Gone", gender=None),
    )
    load(
        lake,
        "2024-11-01",
        make_order("2024-04-05", "Bo Gone"),
        make_order("2024-09-30T23:59:59", "Cy Gone"),
    )
    deliver_orders(lake, "2024-12-01", make_order("2024-11-30", "Di Waits"))
    initial_keys = dict(
        collect_rows(lake.silver_customers.read().select("full_name", "customer_key"))
    )
    initial_facts = bag(lake.fact_order.read().drop("customer_key"))

    crash_during_swap(monkeypatch, lambda: erase_inactive_customers(lake, CUTOFF))
    assert len(run_lakehouse(lake.reopened(), CLOCK)) == 1
    assert find_files_containing(lake.root, "Gone") == []
    assert initial_facts < bag(lake.fact_order.read().drop("customer_key"))
    assert bag(lake.fact_order.read().select("customer_key")) == {
        (None,): 5,
        (initial_keys["Ada Lind"],): 2,
        (initial_keys["Di Waits"],): 2,
    }
    assert len(find_files_containing(lake.landing_folder, "orders.csv")) == 4

    snapshot = snapshot_parquet_files(lake.root)
    assert erase_inactive_customers(lake, CUTOFF) == 0
    assert snapshot_parquet_files(lake.root) == snapshot

    load(
        lake,
        "2025-01-01",
        make_order("2024-04-06", "Bo Gone"),
        make_order("2024-12-31", "Flo New"),
    )
    current_keys = dict(
        collect_rows(lake.silver_customers.read().select("full_name", "customer_key"))
    )
    assert current_keys.pop("Flo New") > max(initial_keys.values())
    assert current_keys == {
        name: initial_keys[name] for name in ("Ada Lind", "Di Waits", None)
    }
    assert find_files_containing(lake.root, "Gone") == find_files_containing(
        lake.landing_folder, "Gone"
    )
    erase_inactive_customers(lake, CUTOFF)
    assert find_files_containing(lake.root, "Gone") == []


def test_erasure_does_not_shuffle_full_transaction_rows(spark):
    lake = Lakehouse.temporary(spark)
    names = ["Ada Lind", "Bo Gone"] * 500
    orders = [*make_padded_orders("2024-04-01", names), make_order("2024-11-01")]
    file_size = land_in_one_file(
        lake, [row | {"landed_at": at("2024-11-02")} for row in orders]
    )
    run_lakehouse(lake, CLOCK)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), task_metrics(
        spark
    ) as tasks:
        assert erase_inactive_customers(lake, CUTOFF) == 1
    assert (
        0
        < sum(task.shuffleWriteMetrics().bytesWritten() for task in tasks)
        < file_size / 10
    )
    assert bag(lake.transactions.read().select("full_name")) == {
        ("Ada Lind",): 501,
        (None,): 500,
    }
    assert find_files_containing(lake.root, "Gone") == []


def test_withdrawal_removes_only_targeted_orders_and_blocks_reingestion(
    spark, monkeypatch
):
    lake = Lakehouse.temporary(spark)
    duplicate_order = make_order("2024-11-05")
    bad_orders = [
        duplicate_order,
        make_order("2024-11-06", total_amount=70.0),
        make_order("2024-10-07", "Bo Ek", product_code="abc-2"),
    ]
    load(
        lake,
        "2024-11-30",
        duplicate_order,
        make_order("2024-09-01", product_code="abc-2", total_amount=None),
    )
    load(lake, "2025-01-01", duplicate_order)

    def snapshot_state():
        costs = spark.table(lake.dim_products.name).select(
            "product_code", "product_cost"
        )
        views = map(spark.table, (lake.monthly_view, lake.demographic_view))
        return [
            *map(
                bag, (lake.fact_order.read(), costs, *views, control.layer_totals(lake))
            )
        ]

    baseline = snapshot_state()
    baseline_files = snapshot_parquet_files(lake.fact_order.folder)
    load(lake, "2024-12-01", *bad_orders)
    max_order_id = fact.get_max_order_id(lake.fact_order)
    customers = bag(lake.silver_customers.read())

    crash_during_swap(monkeypatch, lambda: withdraw_deliveries(lake, *DECEMBER))
    withdraw_deliveries(lake.reopened(), *DECEMBER)
    assert snapshot_state() == baseline and baseline[1] == bag(
        [("ABC-1", 10.0), ("ABC-2", None)]
    )
    assert snapshot_parquet_files(lake.fact_order.folder) == baseline_files
    assert bag(lake.silver_customers.read()) == customers

    snapshot = snapshot_parquet_files(lake.root)
    assert (
        withdraw_deliveries(lake, *DECEMBER)
        == withdraw_deliveries(lake, at("2025-02-01"), at("2025-03-01"))
        == 0
    )
    assert snapshot_parquet_files(lake.root) == snapshot

    deliver_orders(lake, "2024-12-01", *bad_orders)
    load(lake, "2025-02-01", make_order("2025-01-05", total_amount=40.0))
    facts, costs, *_ = snapshot_state()
    (new_row,) = facts - baseline[0]
    assert new_row[0] > max_order_id and costs == bag(
        [("ABC-1", 20.0), ("ABC-2", None)]
    )


def test_withdrawal_does_not_shuffle_whole_file_to_one_task(spark):
    lake = Lakehouse.temporary(spark)
    landing_times = [at("2024-11-30"), at("2024-12-01")] * 500
    orders = make_padded_orders("2024-11-05", ["Ada Lind"] * len(landing_times))
    file_size = land_in_one_file(
        lake, [row | {"landed_at": time} for row, time in zip(orders, landing_times)]
    )
    run_lakehouse(lake, CLOCK)

    with task_metrics(spark) as tasks:
        assert withdraw_deliveries(lake, *DECEMBER) == 500
    assert (
        0
        < max(task.shuffleReadMetrics().localBytesRead() for task in tasks)
        < file_size / 10
    )
    landing_df = read_tree(spark, lake.landing_folder, DELIVERED_TRANSACTION)
    assert bag(landing_df.select("source_file")) == bag(
        [(row["source_file"],) for row in orders[::2]]
    )
    assert bag(lake.transactions.read().select("landed_at")) == {
        (landing_times[0],): 500
    }


def test_split_landing_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    lake = Lakehouse(spark, f"{tmp_path}/my lake", "pieces")
    landing_times = [at("2024-10-01"), at("2024-11-01"), at("2024-12-01")]
    orders = [
        make_order("2024-09-05", order_id=index, landed_at=landing_times[index % 3])
        for index in range(6000)
    ]
    land_in_row_groups(lake, "loaded [1] 100%.parquet", orders[:3000])
    run_lakehouse(lake, CLOCK)
    # The stream discovers the second file but fails before writing its rows.
    land_in_row_groups(lake, "waiting.parquet", orders[3000:])
    with pytest.raises(StreamingQueryException, match="no_such_column"):
        lake.transactions.run(
            lake.landing_folder, screen=lambda df: df.select("no_such_column")
        )

    monkeypatch.setattr(rewrites, "PIECE_BYTES", 8 << 10)
    crash_during_swap(monkeypatch, lambda: withdraw_deliveries(lake, *DECEMBER))
    monkeypatch.setattr(rewrites, "PIECE_BYTES", 1 << 10)
    assert withdraw_deliveries(lake, landing_times[1], landing_times[2]) == 1000
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in snapshot_parquet_files(lake.landing_folder)
        )
        < 500
    )

    for target in (lake, Lakehouse.temporary(spark)):
        target.transactions.create().run(lake.landing_folder)
        assert bag(target.transactions.scan().select("order_id")) == bag(
            [(row["order_id"],) for row in orders[::3]]
        )


def test_erasure_splits_large_files_without_duplicating_orders_or_ids(
    spark, monkeypatch
):
    lake = Lakehouse.temporary(spark)
    orders = [make_order("2024-04-01", "Bo Gone"), make_order("2024-11-01")]
    land_in_row_groups(
        lake,
        "orders.parquet",
        [row | {"landed_at": at("2024-11-02")} for row in orders * 2000],
    )
    run_lakehouse(lake, CLOCK)
    max_order_id = fact.get_max_order_id(lake.fact_order)

    monkeypatch.setattr(rewrites, "PIECE_BYTES", 4 << 10)
    assert erase_inactive_customers(lake, CUTOFF) == 1
    assert (
        len(snapshot_parquet_files(lake.landing_folder)) > 1
        and find_files_containing(lake.root, "Gone") == []
    )
    assert run_lakehouse(lake, CLOCK) == []
    assert bag(lake.transactions.read().select("full_name")) == {
        ("Ada Lind",): 2000,
        (None,): 2000,
    }
    assert (
        lake.fact_order.read().count() == 4000
        and fact.get_max_order_id(lake.fact_order) == max_order_id
    )


def test_persistent_lakehouse_backs_up_replaced_files_and_prints_locations(
    spark, tmp_path, capsys
):
    lake = Lakehouse(spark, f"{tmp_path}/my lake", "lasting")
    landing_dir = tmp_path / "my lake" / "landing"
    landing_dir.mkdir(parents=True)
    deliveries = {
        "2024-05-01": [make_order(None, "Bo Gone")],
        "2024-11-01": [make_order(None)],
        "2024-12-02": [make_order(None)] * 2,
    }
    for landed_at, orders in deliveries.items():
        path = landing_dir / f"orders [{landed_at}] 100%.parquet"
        pq.write_table(create_df(spark, orders, TRANSACTION).toArrow(), path)
        os.utime(path, (at(landed_at).timestamp(),) * 2)
        run_lakehouse(lake, CLOCK)
    original_contents = set(snapshot_parquet_files(lake.root).values())

    for command, *options in (
        ["compact"],
        ["erase", "2024-10-01"],
        ["withdraw", "2024-12-01", "2025-01-01"],
    ):
        main([command, lake.root, *options, "--name", lake.name])
    stdout = capsys.readouterr().out
    backups = lake.rewrites.kept_folders()
    assert all(
        line in stdout
        for line in (
            "compacted dates: 1",
            "erased customers: 1",
            "withdrawn orders: 2",
            *backups,
        )
    )
    assert original_contents <= set(snapshot_parquet_files(lake.root).values())
    assert (
        set(find_files_containing(lake.root, "Gone"))
        == set(find_files_containing(backups[1], "Gone"))
        != set()
    )
    assert run_lakehouse(lake, CLOCK) == []
    assert collect_rows(control.delivery_totals(lake)) == [
        (at("2024-11-01"), 2, 1, 10.0),
        (at("2024-05-01"), 1, 1, 10.0),
    ]


def test_rewrites_are_rejected_during_incomplete_load(spark):
    lake = Lakehouse.temporary(spark)
    deliver_orders(lake, "2024-12-01", make_order("2024-04-01"))
    run_lakehouse(lake, CLOCK, stop_after="extracts")
    for job, args in (
        (compact_fact, ()),
        (erase_inactive_customers, (CUTOFF,)),
        (withdraw_deliveries, DECEMBER),
    ):
        with pytest.raises(RuntimeError, match="finished first"):
            job(lake, *args)


def test_subsequent_catch_up_reads_only_latest_commit(spark, awkward_dir, tmp_path):
    initial_log = bag(
        star.catch_up_gold_dimensions(spark, awkward_dir, root=str(tmp_path))
    )
    # Deliberately corrupt the first commits so that any run that reads them fails.
    for path in tmp_path.glob("silver/*/version=1/part=feed/*.parquet"):
        path.write_bytes(b"unreadable")
    log = star.catch_up_gold_dimensions(spark, awkward_dir, root=str(tmp_path))
    assert bag(log.filter("run_no < 4")) == initial_log
    rerun_log = log.filter("run_no >= 4").select(
        "dimension", "commits_read", "inserted"
    )
    assert bag(rerun_log) == bag([("customer", 1, 0), ("product", 1, 0)])
