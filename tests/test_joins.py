"""Test that skew joins return the same rows as plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, get_executed_plan, settings
from tillhouse.operators.joins import join_on, skew_join


def make_skewed_df(spark, copies=False):
    """Return a DataFrame in which a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 900)
    row_id = F.lit(0) if copies else F.col("id")
    return spark.range(30_000, numPartitions=32).select(
        key.alias("key"), row_id.alias("row")
    )


def table(spark):
    key = F.when(F.col("id") > 0, F.col("id"))
    return spark.range(800).select(key.alias("key"), (F.col("id") * 2).alias("value"))


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(hostile_spark, how, null_safe):
    skewed_df = make_skewed_df(hostile_spark)
    lookup_df = table(hostile_spark)
    salted_df = skew_join(skewed_df, lookup_df, ["key"], how, null_safe=null_safe)
    assert "_salt" in get_executed_plan(salted_df)
    assert bag(salted_df) == bag(
        join_on(skewed_df, lookup_df, ["key"], how, null_safe=null_safe)
    )


@pytest.mark.parametrize("copies", [False, True])
def test_hot_key_is_distributed_across_tasks(hostile_spark, copies):
    with settings(hostile_spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = skew_join(
            make_skewed_df(hostile_spark, copies), table(hostile_spark), ["key"], "left"
        )
        rows_per_task = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 30_000
    assert max(rows_per_task) < 4_000


def test_small_table_is_broadcast_without_salting(spark):
    plan = get_executed_plan(skew_join(make_skewed_df(spark), table(spark), ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("exploded_side", ["rows", "table"])
def test_exploded_side_is_not_broadcast(spark, exploded_side):
    exploded_df = spark.range(3).select(
        F.explode(F.sequence(F.col("id"), F.lit(20_000))).alias("key")
    )
    large_df = spark.range(20_000).withColumnRenamed("id", "key")
    sides = {"rows": large_df, "table": large_df} | {exploded_side: exploded_df}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "BroadcastHashJoin" in get_executed_plan(join_on(**sides, on=["key"]))
        assert "BroadcastHashJoin" not in get_executed_plan(
            skew_join(**sides, on=["key"])
        )


def test_rejects_key_types_that_hash_differently(hostile_spark):
    int_key_df = table(hostile_spark).withColumn("key", F.col("key").cast("int"))
    with pytest.raises(TypeError):
        skew_join(make_skewed_df(hostile_spark), int_key_df, ["key"])


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        skew_join(make_skewed_df(spark), table(spark), ["key"], "full")
