"""Array expressions that scale near-linearly with text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def positions(count: Column) -> Column:
    """Return an array of the indices in ``[0, count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array, doubling the stride at each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            positions(F.ceil(F.log2(F.size(values))).cast("int")), values, scan_step
        )

    return let(numbers.cast("array<int>"), scan)
