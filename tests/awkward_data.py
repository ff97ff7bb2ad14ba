"""Small input tables that cover the edge cases of the source data. All values are synthetic.

Values are sampled from small pools to produce many ties, duplicates, nulls and hot keys. Timestamps fall on and
around the boundaries that matter to the jobs: midnights, month ends, cutoffs and a daylight saving transition.
"""

from __future__ import annotations

import random
import unicodedata
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.helpers import at
from tillhouse.sources.csv import HEADER
from tillhouse.sources.datasets import TABLE_SCHEMAS

NFD_NAME = unicodedata.normalize("NFD", "Zoë Lind")
NAMES = [
    "Ada Lind",
    "ada  lind",
    " Ada Lund",
    "Ada Berg",
    "Dr. Bo Ek",
    "Zoë Lind",
    NFD_NAME,
    "李明",
    " ",
    "",
    None,
]
BIRTHDATES = [
    date(2007, 12, 31),
    date(2008, 1, 1),
    date(1990, 6, 1),
    date(1975, 1, 1),
    date(1900, 1, 1),
    None,
]
CUSTOMER_POOLS = (
    NAMES,
    ["Single", "Married", "married", None],
    ["Male", "Female", "", None],
    BIRTHDATES,
)
PRODUCT_POOLS = (
    [
        "aBc-01234",
        "ABC-01234",
        "abc-01234 ",
        "äbc-00001",
        "xyz-99999\n",
        "straße-1",
        "",
        None,
    ],
    ["Lamp", 'Lamp 12", red', "back\\slash", 'both \\" and\\', "two\nlines", "", None],
    ["Acme", "acme", " Acme ", "Ek, Berg & Co", "", None],
    ["Toys", "toys", "Books", "Garden", "Öl", "😀", "", None],
)
GEO_POOLS = (
    ["1 Elm Street, 10000", "1 Elm St., 10000", '"Oak House", 2 Ash Road', "", None],
    ["Alby", "Alby", "Borg", None],
    ["North", "North", "South", None],
    ["Avia", "Avia", "avia", "Bølia", "", None],
)
QUANTITIES = [1, 1, 2, 3, 10, 11, 0, -1, -2, None]
AMOUNTS = [
    20.0,
    19.99,
    520.0,
    520.01,
    0.01,
    0.05,
    33.33,
    100.1,
    99.9,
    4999.95,
    0.0,
    -0.0,
    -20.0,
    -33.33,
    None,
]
ORDER_TIMESTAMPS = [
    "2024-09-01T00:00:00",
    "2024-10-15T00:00:00",
    "2024-11-03T08:30:00",
    "2024-11-15T00:00:00",
    "2024-11-17T00:00:00",
    "2024-12-01T04:17:28",
    "2025-01-01T00:00:00",
    "2025-03-01T00:00:00",
]
TIME_OFFSETS = [
    timedelta(microseconds=micros)
    for micros in (0, 0, 0, -1, 1, 1_800_000_000, 1_800_000_001, 3_600_000_000)
]
DELIVERY_TIMESTAMPS = [
    "2024-10-01T00:00:00",
    "2024-12-31T23:59:59",
    "2025-01-01T00:00:00",
    "2025-02-01T03:00:00",
]
FILE_NAMES = ["a.csv", "A.csv", "b c=1%.csv", "_c.csv", ""]
CHANGE_TYPES = ["insert", "update_preimage", "update_postimage", "delete"]

# Deliberately malformed CSV values and unusual but valid ones, keyed by column index.
EDGE_CASE_FIELDS = {
    0: [
        "+1",
        " 1",
        "1.0",
        "9223372036854775807",
        "9223372036854775808",
        "-0",
        "007",
        '"5"',
        '""',
        "٣",
    ],
    1: [
        "2024-02-30 1:2:3",
        "2024-02-29 0:0:0",
        "2024-04-05 24:0:0",
        "2024-04-05 3:7:60",
        "2024-4-5 3:7:9",
    ],
    3: ['a"b', '"a"b', '"a\\b"', '"a""b"', '"open', "a,b", '"a\\\\"', "a\\", "  "],
    6: ["two", "2147483648", "-2147483648", "1e1", "1 "],
    7: ["n/a", "1.", ".5", "1e2", "NaN", "-1.50", "12", "9" * 50],
    15: [
        "01/02/1990",
        "1990-02-30",
        "1990-2-3",
        "0000-01-01",
        "1990-02-03 ",
        "1990-02-03T00:00",
    ],
}


def tables(seed):
    """Generate rows for each input table, keyed by table name."""
    rng = random.Random(seed)

    def sample_row(pools):
        return tuple(rng.choice(pool) for pool in pools)

    def sample_skewed(pool):
        return pool[0] if rng.random() < 1 / 3 else rng.choice(pool)

    def sample_timestamp():
        return at(rng.choice(ORDER_TIMESTAMPS)) + rng.choice(TIME_OFFSETS)

    def sample_id(max_known_id):
        return sample_skewed([*range(1, max_known_id + 3), None])

    def generate_entities(pools, count):
        non_null_pools = [
            [value for value in pool if value is not None] for pool in pools
        ]
        return [sample_row(pools if i % 2 else non_null_pools) for i in range(count)]

    def generate_extracts(entities):
        rows = [
            (key, *rng.choice(entities[key : key + 2]), at(timestamp))
            for timestamp in DELIVERY_TIMESTAMPS[:3]
            for key in range(len(entities) - 1)
            if rng.random() < 0.7
        ]
        return rows + rng.choices(rows, k=10) + rows[:1] * 20

    def generate_change_feed(entities):
        rows = [
            (
                key,
                *rng.choice(entities[key : key + 2]),
                at(ORDER_TIMESTAMPS[0]),
                at(rng.choice(ORDER_TIMESTAMPS[1:3])),
                change_type,
                version,
            )
            + (sample_timestamp(),)
            for key in range(len(entities) - 1)
            for version in range(1, 6)
            for change_type in CHANGE_TYPES
            if rng.random() < 0.3
        ]
        return rows + rng.choices(rows, k=20) + rows[:1] * 50

    customers = generate_entities(CUSTOMER_POOLS, 60)
    products = generate_entities(PRODUCT_POOLS, 30)
    locations = generate_entities(GEO_POOLS, 16)
    orders = [
        (
            order_id,
            sample_id(30),
            sample_id(16),
            sample_id(150),
            *sample_row((QUANTITIES, AMOUNTS)),
            sample_timestamp(),
        )
        for order_id in range(-3, 2500)
    ]
    transactions = [
        (
            sample_id(200),
            sample_skewed(
                [sample_timestamp(), sample_timestamp(), sample_timestamp(), None]
            ),
            *sample_skewed(products),
            *sample_row((QUANTITIES, AMOUNTS)),
        )
        + (
            *sample_skewed(locations),
            *sample_skewed(customers),
            sample_skewed(FILE_NAMES),
            at(rng.choice(DELIVERY_TIMESTAMPS)),
        )
        for _ in range(1500)
    ]
    redelivered = [
        (*row[:-1], at(DELIVERY_TIMESTAMPS[-1]))
        for row in rng.sample(transactions, 100)
    ]
    return {
        "shop_customers": [
            (customer_id, *row) for customer_id, row in enumerate(customers, 1)
        ],
        "shop_products": [
            (product_id, *row) for product_id, row in enumerate(products, 1)
        ],
        "shop_locations": [
            (location_id, *row) for location_id, row in enumerate(locations, 1)
        ],
        "shop_orders": orders,
        "transactions_raw": transactions + redelivered + transactions[:1] * 800,
        "transaction_csv": _csv_lines(rng, [row[:16] for row in transactions[:300]]),
        "customer_extracts": generate_extracts(customers),
        "product_extracts": generate_extracts(products),
        "geo_extracts": generate_extracts(locations),
        "customer_feed": generate_change_feed(customers),
        "product_feed": generate_change_feed(products),
    }


def write(folder, rows_by_table):
    """Write each input table to ``folder`` as Parquet (empty if no rows are given) and return the folder path."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.fieldNames(), row)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _csv_field(value):
    if value is None:
        return ""
    if hasattr(value, "hour"):
        return f"{value.date()} {value.hour}:{value.minute}:{value.second}"
    text = str(value).replace("\n", " ")
    return (
        '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        if set(text) & set(',"')
        else text
    )


def _csv_lines(rng, transactions):
    records = [list(map(_csv_field, row)) for row in transactions]
    edge_case_records = [
        [*record[:position], field, *record[position + 1 :]]
        for position, fields in EDGE_CASE_FIELDS.items()
        for field, record in zip(fields, rng.sample(records, len(fields)))
    ]
    lines = [",".join(record) for record in records + edge_case_records]
    lines += [
        HEADER,
        HEADER,
        HEADER.upper(),
        "",
        " ",
        "," * 15,
        "," * 16,
        lines[0],
        lines[1][:40],
        lines[2] + ',"',
    ]
    rng.shuffle(lines)
    return [
        (rng.choice(FILE_NAMES), line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]
