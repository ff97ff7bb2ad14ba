"""Tests that generated keys and salted joins stay correct after task failures and shuffle file loss."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    bag,
    run_duckdb,
    losing_shuffle_files,
    collect_rows,
)
from tillhouse.jobs import equivalent_sql, lakehouse
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import add_sequential_keys
from tillhouse.operators.ranking import add_running_sums
from tillhouse.tables import AppendedTable


def inject_task_failures(df):
    """Wrap ``df`` so that each task's first attempt fails after emitting partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, 1)
                raise RuntimeError("simulated loss of a task")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_incremental_run_recovers_from_shuffle_file_loss(hostile_spark, awkward_dir):
    with losing_shuffle_files(hostile_spark):
        report = lakehouse.lakehouse_incremental_run(hostile_spark, awkward_dir)
    assert_same_table(
        report, run_duckdb(awkward_dir, equivalent_sql("lakehouse_incremental_run"))
    )


def test_task_retries_keep_keys_sequential_and_write_rows_once(spark, tmp_path):
    keyed_df = add_sequential_keys(
        inject_task_failures(spark.range(1_000, numPartitions=3)), "key"
    )
    table = AppendedTable(spark, str(tmp_path), keyed_df.schema)
    table.append(inject_task_failures(keyed_df), load_id=1)
    keys, ids, _ = zip(*collect_rows(table.read()))
    assert sorted(keys) == list(range(1, 1_001))
    assert sorted(ids) == list(range(1_000))


def test_salted_join_does_not_drop_or_duplicate_rows_on_retry(hostile_spark):
    skewed_df = hostile_spark.range(6_000, numPartitions=3).withColumn(
        "key", F.least("id", F.lit(100))
    )
    lookup_df = hostile_spark.range(101).selectExpr("id AS key", "-id AS value")
    joined_df = inject_task_failures(
        skew_join(inject_task_failures(skewed_df), lookup_df, ["key"])
    )
    assert bag(joined_df) == bag(
        [(row_id, min(row_id, 100), -min(row_id, 100)) for row_id in range(6_000)]
    )


def test_running_sums_are_correct_on_retry(hostile_spark):
    df = inject_task_failures(
        hostile_spark.range(500, numPartitions=3).withColumn("one", F.lit(1))
    )
    assert bag(inject_task_failures(add_running_sums(df, ["id"], ["one"]))) == bag(
        [(row_id, 1, row_id, 500) for row_id in range(500)]
    )
