"""Test helpers for comparing results, inspecting query plans and injecting failures."""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tillhouse.sources.datasets import TABLE_SCHEMAS, create_local_df


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_tuples = [
        tuple(map(row.get, schema.fieldNames())) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_df(spark, row_tuples, schema)


def collect_rows(result):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[_cast_to_utc(column).to_pylist() for column in table.columns]))


def bag(result):
    """Return the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(result if isinstance(result, list) else collect_rows(result))


def run_duckdb(data_dir, sql, **dataframes):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and the given Spark DataFrames."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def assert_same_table(result, expected):
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    unexpected = bag(actual) - bag(expected)
    missing = bag(expected) - bag(actual)
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def get_executed_plan(result):
    """Execute ``result`` and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def task_metrics(spark):
    """Yield a list that is populated on exit with the metrics of every Spark task run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = []
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 1000)
        metrics += [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]


@contextmanager
def losing_shuffle_files(spark, times=15):
    """Simulate executor loss by unregistering all shuffle output once per second."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    executor_id = spark._jsc.sc().env().executorId()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        for _ in range(times):
            if stop_event.wait(1):
                return
            map_output_tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def crash_after(monkeypatch, target, method_name, run_stream):
    """Call ``run_stream`` and inject a crash right after a write, before the stream can commit its progress."""
    original_write = getattr(target, method_name)

    def write_and_crash(*args):
        original_write(*args)
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(target, method_name, write_and_crash)
        run_stream()


def _cast_to_utc(column):
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _get_column_types(table):
    return [(name, str(_cast_to_utc(table[name]).type)) for name in table.column_names]
