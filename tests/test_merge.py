"""Tests for upserts, using a Python dict merge as the reference implementation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import bag, get_executed_plan, create_df, collect_rows
from tillhouse.operators import merge

SCHEMA = "key bigint, value string, origin string"
TABLES = st.dictionaries(
    st.none() | st.integers(0, 5), st.sampled_from([None, "", "a", "A"])
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(stored=TABLES, incoming=TABLES)
def test_upsert_matches_dict_merge_and_is_idempotent(spark, stored, incoming):
    target = create_df(
        spark, [(key, value, "stored") for key, value in stored.items()], SCHEMA
    )
    source = create_df(
        spark, [(key, value, "incoming") for key, value in incoming.items()] * 2, SCHEMA
    )
    expected = [
        (key, value, "stored" if key in stored else "incoming")
        for key, value in (stored | incoming).items()
    ]

    assert bag(merge.upsert(target, source, ["key"], insert_only=["origin"])) == bag(
        expected
    )
    assert bag(
        merge.upsert(
            create_df(spark, expected, SCHEMA), source, ["key"], insert_only=["origin"]
        )
    ) == bag(expected)


def test_upsert_preserves_columns_missing_from_source(spark):
    target = create_df(spark, [(1, "old", "stored")], SCHEMA)
    source = create_df(spark, [(1, "new"), (2, "new")], "key bigint, value string")
    assert bag(merge.upsert(target, source, ["key"])) == bag(
        [(1, "new", "stored"), (2, "new", None)]
    )


def test_upsert_rejects_conflicting_source_rows(spark):
    source = create_df(spark, [(1, "a", None), (1, None, None), (2, "a", None)], SCHEMA)
    with pytest.raises(
        SparkRuntimeException, match=f'{merge.AMBIGUOUS_SOURCE_ERROR} {{"key":1}}'
    ):
        merge.upsert(create_df(spark, [], SCHEMA), source, ["key"]).count()


def test_filter_newer_rows_drops_stale_versions(spark):
    schema = "key int, version int"
    target = create_df(spark, [(1, 5), (2, 5), (3, 5), (4, None), (6, 1)], schema)
    source = create_df(
        spark, [(1, 4), (2, 5), (3, 6), (3, 7), (4, 0), (5, None)], schema
    )
    assert sorted(
        collect_rows(merge.filter_newer_rows(target, source, ["key"], ["version"]))
    ) == [(3, 7), (4, 0), (5, None)]


def test_small_upsert_prunes_target_during_scan(spark):
    target = spark.range(5_000_000).select(
        F.col("id").alias("key"), F.lit("old").alias("value")
    )
    source = create_df(spark, [(17, "new")], "key bigint, value string")
    pruned = merge.prune_target(target, source, ["key"])
    assert collect_rows(pruned) == [(17, "old")]
    assert "hashpartitioning" not in get_executed_plan(pruned)


def test_small_upsert_preserves_unmatched_rows_in_large_target(spark):
    target = spark.range(2_000_000).select(
        F.col("id").alias("key"), F.lit("old").alias("value")
    )
    source = create_df(
        spark, [(17, "new"), (17, "new"), (None, "new")], "key bigint, value string"
    )
    merged = merge.upsert(target, source, ["key"]).groupBy("value").count()
    assert sorted(collect_rows(merged)) == [("new", 2), ("old", 1_999_999)]
    assert "LeftAnti" in get_executed_plan(merged)


def test_unless_equal_skips_unchanged_rows(spark):
    target = create_df(
        spark, [(1, None, "stored"), (2, None, "stored"), (3, "a", "stored")], SCHEMA
    )
    source = create_df(
        spark,
        [(1, None, "incoming"), (2, "", "incoming"), (4, None, "incoming")],
        SCHEMA,
    )
    matched = merge.match_upsert_rows(target, source, ["key"], unless_equal=["value"])
    assert bag(
        matched.select("before.key", "after.key").toDF("before", "after")
    ) == bag([(1, None), (2, 2), (3, None), (None, 4)])


def test_upsert_shuffles_and_sorts_target_once(hostile_spark):
    target = hostile_spark.range(1000).select(
        F.col("id").alias("key"), F.lit("old").alias("value")
    )
    plan = get_executed_plan(
        merge.upsert(
            target,
            create_df(hostile_spark, [(17, "new")], "key bigint, value string"),
            ["key"],
        )
    )
    plan_prefix = plan[: plan.index("Range (0, 1000")]
    assert (
        plan_prefix.count("Exchange"),
        plan_prefix.count(" Sort "),
        plan_prefix.count("Aggregate"),
    ) == (1, 1, 0)
