"""Test surrogate key assignment and the jobs whose exact key values are unspecified."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import bag, run_duckdb, get_executed_plan, create_df, collect_rows
from tillhouse.jobs import star
from tillhouse.operators.keys import (
    assign_surrogate_keys,
    assign_new_member_keys,
    add_sequential_keys,
)
from tillhouse.schemas import CUSTOMER, ENTITIES, GEO, PRODUCT


def test_sequential_keys_are_stable_and_consecutive_across_partitions(spark):
    df = spark.range(5_000, numPartitions=13).filter(
        "id % 7 > 0 AND id NOT BETWEEN 1000 AND 2500"
    )
    keyed_df = add_sequential_keys(df, "key", after=100)
    assert sorted(key for key, _ in collect_rows(keyed_df)) == list(
        range(101, 101 + df.count())
    )
    assert bag(keyed_df) == bag(keyed_df.repartition(3))
    assert "SinglePartition" not in get_executed_plan(keyed_df)


def test_existing_members_keep_their_keys(spark):
    key_map = create_df(
        spark,
        [(4, "a", None), (9, "b", "x"), (2, "gone", "x")],
        "key bigint, p string, q string",
    )
    source_df = create_df(
        spark,
        [("a", None), ("a", None), (None, "a"), ("a", ""), ("b", "x")],
        "p string, q string",
    )

    members = collect_rows(assign_surrogate_keys(source_df, "key", key_map))
    keys, counts = ({row[:2]: row[index] for row in members} for index in (3, 2))
    assert (keys.pop(("a", None)), keys.pop(("b", "x")), keys.pop(("gone", "x"))) == (
        4,
        9,
        2,
    )
    assert set(keys) == {(None, "a"), ("a", "")} and set(keys.values()) == {10, 11}
    assert counts == {
        ("a", None): 2,
        (None, "a"): 1,
        ("a", ""): 1,
        ("b", "x"): 1,
        ("gone", "x"): 0,
    }

    extended_key_map = key_map.union(assign_new_member_keys(source_df, "key", key_map))
    assert extended_key_map.count() == 5
    assert assign_new_member_keys(source_df, "key", extended_key_map).isEmpty()


@pytest.mark.parametrize(
    ("job", "entity"),
    [
        (star.extract_customers, CUSTOMER),
        (star.extract_products, PRODUCT),
        (star.extract_geo, GEO),
    ],
)
def test_extracts_deduplicate_members(
    hostile_spark, data_dir, job, entity, monkeypatch
):
    writes, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: writes.append(write(*args, **kwargs)),
    )
    rows = collect_rows(job(hostile_spark, data_dir))
    members = run_duckdb(
        data_dir,
        f"SELECT DISTINCT {', '.join(entity.attributes)} FROM transactions_raw",
    )
    assert bag([row[1:] for row in rows]) == bag(members)
    assert len({row[0] for row in rows if row[0] > 0}) == len(rows)
    assert len(writes) == 1


def test_key_map_extension_is_append_only(hostile_spark, data_dir):
    rows = collect_rows(star.extend_customer_keys(hostile_spark, data_dir))
    existing_rows = [row for row in rows if row[1] is not None]
    new_rows = [row for row in rows if row[1] is None]
    attributes = ", ".join(CUSTOMER.attributes)
    new_customers_sql = f"SELECT {attributes} FROM transactions_raw EXCEPT SELECT {attributes} FROM shop_customers"

    assert bag(existing_rows) == bag(
        run_duckdb(
            data_dir, "SELECT customer_id AS customer_key, * FROM shop_customers"
        )
    )
    assert bag([row[2:] for row in new_rows]) == bag(
        run_duckdb(data_dir, new_customers_sql)
    )
    first_new_key = max(row[0] for row in existing_rows) + 1
    assert sorted(row[0] for row in new_rows) == list(
        range(first_new_key, first_new_key + len(new_rows))
    )


def assert_keys_match_attributes(data_dir, facts, null_safe):
    """Assert that grouping facts by surrogate key matches grouping transactions by entity attributes."""
    for entity in ENTITIES:
        label = entity.attributes[0]
        attributes = ", ".join(entity.attributes)
        predicate = (
            "true"
            if null_safe
            else " AND ".join(f"{name} IS NOT NULL" for name in entity.attributes)
        )
        expected = run_duckdb(
            data_dir,
            f"SELECT {label}, count(*), sum(total_quantity)::BIGINT FROM transactions_raw"
            f" WHERE {predicate} GROUP BY {attributes}",
        )
        groups = facts.dropna(subset=[entity.key]).groupBy(entity.key)
        assert bag(
            groups.agg(F.min(label), F.count("*"), F.sum("total_quantity")).drop(
                entity.key
            )
        ) == bag(expected)


def test_fact_table_contains_every_transaction_with_new_id(hostile_spark, data_dir):
    facts = star.load_fact_order(hostile_spark, data_dir)
    label_exprs = ", ".join(
        f"CASE WHEN {' AND '.join(f'{name} IS NOT NULL' for name in entity.attributes)} THEN {entity.attributes[0]} END"
        for entity in ENTITIES
    )
    source_columns = (
        "order_datetime, order_datetime::DATE, total_quantity, total_amount"
    )
    expected_sql = f"SELECT {source_columns}, {label_exprs} FROM transactions_raw"
    assert bag(facts.drop("order_id", *[entity.key for entity in ENTITIES])) == bag(
        run_duckdb(data_dir, expected_sql)
    )

    ids = [order_id for (order_id,) in collect_rows(facts.select("order_id"))]
    assert len(set(ids)) == len(ids) and min(ids) > 0
    assert_keys_match_attributes(data_dir, facts, null_safe=False)


def test_null_safe_fact_load_resolves_every_key(hostile_spark, data_dir):
    facts = star.fact_order_null_safe(hostile_spark, data_dir)
    expected_sql = (
        "SELECT source_file, order_id, order_datetime::DATE, total_quantity, total_amount, product_code, full_name,"
        " address FROM transactions_raw"
    )
    assert bag(facts.drop(*[entity.key for entity in ENTITIES])) == bag(
        run_duckdb(data_dir, expected_sql)
    )
    assert_keys_match_attributes(data_dir, facts, null_safe=True)
