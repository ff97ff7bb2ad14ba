"""Tests for fuzzy name and address matching. All names and addresses are synthetic."""

import random
from itertools import combinations, product

import pytest

from tests.helpers import bag, run_duckdb, create_df, collect_rows
from tillhouse.jobs.matching import match_address_variants, similar_customer_names
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.plans.matching.places import merge_address_variants
from tillhouse.schemas import GEO


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_pairs(groups):
    return [
        (group, left, right, distance)
        for group, texts in groups
        for left, right in combinations(sorted(set(texts)), 2)
        if abs(len(left) - len(right)) <= 2
        and (distance := edit_distance(left, right)) <= 2
    ]


def add_typos(rng, text):
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "é", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_find_similar_pairs_matches_brute_force(spark):
    rng = random.Random(2)
    originals = [
        "".join(rng.choices("abcdefgh ", k=length))
        for length in [*range(1, 30), 120]
        for _ in range(3)
    ]
    groups = {
        f"few {number}": [add_typos(rng, text) for _ in range(8)]
        for number, text in enumerate(originals)
    }
    groups["short"] = [
        "".join(letters)
        for length in range(5)
        for letters in product("a李😀", repeat=length)
    ]
    groups["crowded"] = [add_typos(rng, f"lind {number:03}") for number in range(250)]

    rows = [(group, text) for group, texts in groups.items() for text in texts]
    df = create_df(spark, rows, "team string, word string")
    assert bag(find_similar_pairs(df, "word", ["team"])) == bag(
        brute_force_pairs(groups.items())
    )


def test_similar_customer_names(hostile_spark, data_dir):
    names = run_duckdb(
        data_dir,
        "SELECT birthdate, list(DISTINCT regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g'))"
        " FROM transactions_raw WHERE birthdate IS NOT NULL AND trim(full_name, ' ') <> '' GROUP BY birthdate",
    )
    expected = brute_force_pairs(collect_rows(names))
    assert expected
    assert bag(similar_customer_names(hostile_spark, data_dir)) == bag(expected)


BASE_ADDRESS = ("125 Elm Street, Apartment 3, 10000", "Alby", "North", "Avia")
# Each case lists the (address variant, order count) pairs for one location, canonical address first.
ADDRESS_CASES = {
    "with every kind of variant": [
        (BASE_ADDRESS, 40),
        (("125 ELM St., Apt. 3,  10000 ", "alby", "North", "Ävia"), 30),
        (
            (
                '"Oak House", 125 Elm Street, Apartment 3, 10000, then past the mill',
                *BASE_ADDRESS[1:],
            ),
            1,
        ),
        (("125 Elm Stret, Apartment 3, 10000", *BASE_ADDRESS[1:]), 1),
        (("125 Eml Street, Apartment 3, 10000", *BASE_ADDRESS[1:]), 1),
        (("125Elm Street Apartment 3, 100000", *BASE_ADDRESS[1:]), 1),
        (("1y5 Elm Street, Apartment 3, 10000", *BASE_ADDRESS[1:]), 1),
        ((BASE_ADDRESS[0], "Albyy", "North", "Avia"), 2),
        ((BASE_ADDRESS[0], "New Alby", "North", "Avia"), 25),
        ((BASE_ADDRESS[0], "Alby", "South", "Bolia"), 25),
        ((BASE_ADDRESS[0], None, "North", "Avia"), 50),
        ((BASE_ADDRESS[0], None, "", None), 1),
    ],
    "one of two countries": [(("7 Oak Road, 20000", "Alby", "North", "Avia"), 5)],
    "other of two countries": [(("7 Oak Road, 20000", "Cove", "North", "Celia"), 5)],
    "next house": [(("126 Elm Street, Apartment 3, 10000", *BASE_ADDRESS[1:]), 1)],
    "shorter number": [(("12 Elm Street, Apartment 3, 10000", *BASE_ADDRESS[1:]), 1)],
    "next apartment": [(("125 Elm Street, Apartment 4, 10000", *BASE_ADDRESS[1:]), 1)],
    "similar street in regular use": [
        (("125 Elk Street, Apartment 3, 10000", *BASE_ADDRESS[1:]), 20)
    ],
    "one of two towns": [(("1 Ash Road", "Alby", "North", "Avia"), 5)],
    "other of two towns": [(("1 Ash Road", "Borg", "North", "Avia"), 5)],
    "either town": [(("1 Ash Road", None, "North", "Avia"), 1)],
    "never complete": [
        (("9 Fir Lane", "Alby", None, "Avia"), 1),
        (("9 Fir Ln", "Alby", None, None), 4),
    ],
    "numbered road": [(("9 County Road 1200", "Alby", "North", "Avia"), 30)],
    "same road number elsewhere": [
        (("9 County Road 1200", "Borg", "South", "Avia"), 30)
    ],
    "same road number next door": [
        (("9 County Road 1200", "Cove", "North", "Avia"), 30)
    ],
    "room": [(("5 Elm Street, Room 1204", "Alby", "North", "Avia"), 30)],
    "same room elsewhere": [(("5 Elm Street, Room 1204", "Borg", "South", "Avia"), 30)],
    "next room": [(("5 Elm Street, Room 1205", "Alby", "North", "Avia"), 1)],
    "same postcode elsewhere": [
        (("7 Maple Street, 10000", "Borg", "South", "Avia"), 30)
    ],
    "short of a postcode or twice mistyped": [
        (("7 Maple Street, 10000", *BASE_ADDRESS[1:]), 30),
        (("7 Maple Street", *BASE_ADDRESS[1:]), 4),
        (("7 Maple St", None, *BASE_ADDRESS[2:]), 1),
        (("7 Mapel Stret, 10000", *BASE_ADDRESS[1:]), 1),
        (("7 Naple Street, 10000", "Albi", *BASE_ADDRESS[2:]), 1),
    ],
    "three slips away": [(("7 Myrtle Street, 10000", *BASE_ADDRESS[1:]), 1)],
    "one of two postcodes": [(("3 Yew Lane, 30000", *BASE_ADDRESS[1:]), 9)],
    "other of two postcodes": [(("3 Yew Lane, 41111", *BASE_ADDRESS[1:]), 9)],
    "either postcode": [(("3 Yew Lane", *BASE_ADDRESS[1:]), 1)],
    "no address": [((None, *BASE_ADDRESS[1:]), 3)],
}


@pytest.fixture(scope="module")
def merged_places(spark):
    rows = [
        variant
        for variants in ADDRESS_CASES.values()
        for variant, order_count in variants
        for _ in range(order_count)
    ]
    return {
        row[:4]: row[4:]
        for row in collect_rows(
            merge_address_variants(create_df(spark, rows, GEO.attribute_schema))
        )
    }


@pytest.mark.parametrize("place", ADDRESS_CASES)
def test_merges_only_variants_of_same_address(merged_places, place):
    variants = ADDRESS_CASES[place]
    canonical = variants[0][0]
    place_key = merged_places[canonical][1]
    assert {
        variant: result
        for variant, result in merged_places.items()
        if result[1] == place_key
    } == {
        variant: (order_count, place_key, *canonical, len(variants))
        for variant, order_count in variants
    }


def test_match_address_variants_on_sample_data(spark, sample_dir):
    """Use ``shop_locations`` as held-out ground truth, since the matcher never reads that table."""
    merged = match_address_variants(spark, sample_dir)
    attributes = ", ".join(GEO.attributes)
    variant_counts = run_duckdb(
        sample_dir, f"SELECT {attributes}, count(*) FROM transactions_raw GROUP BY ALL"
    )
    assert bag(merged.select(*GEO.attributes, "order_count")) == bag(variant_counts)

    # An address missing from shop_locations is a variant of a known one if their numbers match or their edit
    # distance is at most 2. Addresses with no such match are distinct locations with nothing to merge into.
    metrics_sql = f"""
        WITH rows AS (
            SELECT *, regexp_extract_all(address, '[0-9]+') AS numbers
            FROM merged LEFT JOIN shop_locations USING ({attributes})
            WHERE address <> ''
        ),
        known AS (FROM rows WHERE location_id IS NOT NULL),
        strays AS (
            SELECT bool_or(stray.place_key = known.place_key) AS is_home
            FROM rows AS stray
            JOIN known ON stray.numbers = known.numbers OR levenshtein(stray.address, known.address) <= 2
            WHERE stray.location_id IS NULL
            GROUP BY stray.address, stray.city, stray.state, stray.country
        )
        SELECT (SELECT max(doors) FROM (SELECT count(DISTINCT numbers) AS doors FROM known GROUP BY place_key)),
            count(*), avg(is_home::INT)
        FROM strays
    """
    ((max_addresses_per_place, variant_count, match_rate),) = collect_rows(
        run_duckdb(sample_dir, metrics_sql, merged=merged)
    )
    assert max_addresses_per_place == 1
    assert variant_count > 100
    assert match_rate > 0.9


def test_distinct_shop_locations_are_not_merged(spark, large_dir):
    """Two held-out locations are distinct if their numbers, their streets or both city and state differ."""
    attributes = ", ".join(GEO.attributes)
    metrics_sql = f"""
        WITH known AS (
            SELECT place_key, location_id, regexp_extract_all(address, '[0-9]+') AS numbers,
                regexp_extract(lower(strip_accents(address)), '[0-9] +([a-z]+)', 1) AS street,
                trim(lower(strip_accents(city))) AS city, trim(lower(strip_accents(state))) AS state
            FROM merged JOIN shop_locations USING ({attributes})
        )
        SELECT count(DISTINCT one.location_id), count(*) FILTER (
            one.numbers <> other.numbers OR one.street <> other.street
            OR (one.city <> other.city AND one.state <> other.state)
        )
        FROM known AS one JOIN known AS other USING (place_key)
    """
    ((location_count, false_matches),) = collect_rows(
        run_duckdb(
            large_dir, metrics_sql, merged=match_address_variants(spark, large_dir)
        )
    )
    assert location_count > 5000 and false_matches == 0
