"""Edge case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, create_df, collect_rows
from tillhouse.functions import addresses, dates, logic, money, people


def evaluate(spark, cases, schema, *expressions):
    """Evaluate the expressions on each test case and return a mapping from input to result."""
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = collect_rows(create_df(spark, inputs, schema).select(*expressions))
    return {case: row if len(row) > 1 else row[0] for case, row in zip(cases, results)}


def test_amounts_round_to_nearest_cent(spark):
    cases = {
        20.1: 2010,
        19.99: 1999,
        -33.33: -3333,
        0.125: 13,
        -0.125: -13,
        0.0: 0,
        None: None,
    }
    assert evaluate(spark, cases, "total_amount float", money.cents()) == cases


@pytest.mark.parametrize("amount", [1e30, -1e17, float("nan")])
def test_cents_raises_on_overflow_or_nan(spark, amount):
    with pytest.raises(Exception, match=money.AMOUNT_OVERFLOW_MESSAGE):
        evaluate(spark, [amount], "total_amount float", money.cents())


def test_sum_cents_avoids_floating_point_error(spark):
    amounts_df = create_df(
        spark, [(20.1,), (20.2,), (None,)] * 1000, "total_amount float"
    )
    assert collect_rows(amounts_df.agg(money.from_cents(money.sum_cents()))) == [
        (40_300.0,)
    ]


def test_percentages_round_half_away_from_zero(spark):
    cases = {
        (201, 20_000): 1.01,
        (-201, 20_000): -1.01,
        (1, 3): 33.33,
        (2**62, 2**62): 100.0,
        (1, 0): None,
    }
    assert (
        evaluate(
            spark, cases, "part bigint, whole bigint", money.percent("part", "whole")
        )
        == cases
    )


def test_unit_prices_round_half_away_from_zero(spark):
    cases = {
        (5, 2): 3,
        (-5, 2): -3,
        (5, -2): -3,
        (100, 3): 33,
        (5, 0): None,
        (None, 2): None,
    }
    assert (
        evaluate(
            spark,
            cases,
            "cents bigint, units bigint",
            money.cents_per_unit("cents", "units"),
        )
        == cases
    )


def test_dates_and_formatted_timestamps_use_utc_regardless_of_session_timezone(
    hostile_spark,
):
    cases = {
        at("2024-04-05T03:07:09.9"): (date(2024, 4, 5), "2024-04-05 3:7:9"),
        at("2025-01-01T00:00:00"): (date(2025, 1, 1), "2025-01-01 0:0:0"),
        at("1969-12-31T23:59:59.999999"): (date(1969, 12, 31), "1969-12-31 23:59:59"),
        None: (None, None),
    }
    assert (
        evaluate(
            hostile_spark,
            cases,
            "t timestamp",
            dates.utc_date("t"),
            dates.format_unpadded("t"),
        )
        == cases
    )


def test_parses_only_valid_timestamps_in_source_format(hostile_spark):
    cases = {
        "2024-04-05 3:7:9": at("2024-04-05T03:07:09"),
        "2024-03-10 02:30:00": at("2024-03-10T02:30:00"),
        "2023-02-29 1:1:1": None,
        "2024-04-05 24:0:0": None,
        "2024-04-05 3:7:60": None,
        "2024-04-05T03:07:09": None,
        "2024-04-05 3:7:9\n": None,
        "2024-04-05": None,
    }
    assert (
        evaluate(
            hostile_spark, cases, "text string", dates.parse_timestamp(F.col("text"))
        )
        == cases
    )


def test_age_groups_start_at_18_35_and_50(spark):
    cases = {
        -1: "Teens",
        17: "Teens",
        18: "Young Adults",
        34: "Young Adults",
        35: "Middle-Aged Adults",
        49: "Middle-Aged Adults",
        50: "Senior Adults",
        None: "Senior Adults",
    }
    assert evaluate(spark, cases, "age int", people.age_group(F.col("age"))) == cases


def test_names_are_split_on_each_space(spark):
    cases = {
        "A B": ("A", "B"),
        "Dr. A B": ("Dr.", "A"),
        "A": ("A", None),
        "A  B": ("A", ""),
        " A": ("", "A"),
        "A\N{NO-BREAK SPACE}B": ("A\N{NO-BREAK SPACE}B", None),
        "": ("", None),
        None: (None, None),
    }
    assert (
        evaluate(
            spark,
            cases,
            "name string",
            people.get_name_part("name", 0),
            people.get_name_part("name", 1),
        )
        == cases
    )


def test_address_normalization_preserves_house_and_unit_numbers(spark):
    # The addresses are made up for the test.
    cases = {
        " 12  ÉLM St., Apt. 3, 10000": ("12 elm street apartment 3 10000", ["12", "3"]),
        '"Oak House", 12a Elm Rd, 10000, ring 2 times': ("12a elm road 10000", ["12a"]),
        "Flat B, 12Elm Lane": ("flat b 12 elm lane", ["b", "12"]),
        "12 Elm Street, Suite 1200": ("12 elm street suite 1200", ["12", "1200"]),
        "Elm Street, 1200": ("elm street 1200", ["1200"]),
        " , ": (None, None),
    }
    normalized_address = addresses.plain_address(F.col("address"))
    assert (
        evaluate(
            spark,
            cases,
            "address string",
            normalized_address,
            addresses.extract_house_and_unit_numbers(normalized_address),
        )
        == cases
    )


def test_row_hash_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    hashes = collect_rows(
        create_df(spark, rows * 2, "p string, q string").select(
            logic.row_hash(["p", "q"])
        )
    )
    assert len(set(hashes)) == len(rows)
