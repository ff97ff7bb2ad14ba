"""Tests for running sums, medians, top-k and gap filling against plain Python reference results."""

import random
from datetime import date
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, get_executed_plan, create_df
from tillhouse.operators.periods import fill_gaps
from tillhouse.operators.ranking import lower_median, add_running_sums, top_k

SCHEMA = "team string, id bigint, value bigint"
RNG = random.Random(3)
ROWS = [
    (RNG.choice(["hot"] * 6 + ["a", "b", "", None]), row_id, RNG.randint(-50, 400))
    for row_id in range(600)
]
ROWS += [("one", 600, 5), ("two", 601, 9), ("two", 602, 1)]


@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_running_sums_accumulate_across_range_partitions(hostile_spark, group_by):
    expected = []
    for team, row_id, value in ROWS:
        group_rows = [row for row in ROWS if not group_by or row[0] == team]
        preceding_sum = sum(
            other
            for _, other_id, other in group_rows
            if (-other, other_id) < (-value, row_id)
        )
        expected.append(
            (team, row_id, value, preceding_sum, sum(row[2] for row in group_rows))
        )
    result = add_running_sums(
        create_df(hostile_spark, ROWS, SCHEMA),
        [F.desc("value"), "id"],
        ["value"],
        group_by,
    )
    assert bag(result) == bag(expected)
    assert "SinglePartition" not in get_executed_plan(result)


def test_medians_are_exact(hostile_spark):
    expected = {
        team: median_low(row[2] for row in ROWS if row[0] == team)
        for team, _, _ in ROWS
    }
    df = create_df(
        hostile_spark, [*ROWS, ("two", 603, None), ("none", 604, None)], SCHEMA
    )
    assert bag(lower_median(df, ["team"], "value")) == bag(list(expected.items()))


def test_top_k_limits_groups_before_every_shuffle(hostile_spark):
    expected = [
        (*row, rank)
        for team in {row[0] for row in ROWS}
        for rank, row in enumerate(
            sorted((r for r in ROWS if r[0] == team), key=lambda r: (-r[2], r[1]))[:4],
            1,
        )
    ]
    df = create_df(hostile_spark, ROWS, SCHEMA).repartition(7, "id")
    result = top_k(df, ["team"], [F.desc("value"), "id"], 4, "place")
    assert bag(result) == bag(expected)
    assert get_executed_plan(result).count("row_number(), 4, Partial") == 2


def test_gaps_are_filled_within_each_group(spark):
    totals = create_df(
        spark,
        [
            (None, date(2024, 11, 1), 5),
            (None, date(2025, 2, 1), 7),
            ("a", date(2024, 1, 1), 1),
        ],
        "team string, month date, value int",
    )
    assert bag(fill_gaps(totals, ["team"], "month", "month")) - bag(totals) == bag(
        [(None, date(2024, 12, 1), 0), (None, date(2025, 1, 1), 0)]
    )
