"""Tests for running pipeline steps concurrently."""

import threading

import pytest

from tillhouse.concurrency import run_concurrently


def test_steps_run_concurrently_and_preserve_result_order_and_job_group(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def run_step(result):
        start_barrier.wait()
        return result, spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, [lambda: run_step(1), lambda: run_step(2)]) == [
            (1, "nightly"),
            (2, "nightly"),
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_exception_propagates_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
