"""Tests that records are repaired only when unambiguous. The data is synthetic and deliberately corrupted."""

import re
from collections import defaultdict

from tests.helpers import bag, run_duckdb, create_df, collect_rows
from tillhouse.jobs import ingestion, quality
from tillhouse.plans.quality.repairs import repair_rejected_lines
from tillhouse.schemas import DELIVERED_TRANSACTION, ENTITIES
from tillhouse.sources import csv


def make_csv_line(
    address='"1 Elm St, 2"', country="Avia", name="Ada Lind", birthdate="1990-02-03"
):
    sale = '1,2024-04-05 3:7:9,aBc-01234,Lamp,"Ek, Berg",Toys,2,40.5'
    return f"{sale},{address},Alby,North,{country},{name},Single,Other,{birthdate}"


def test_repairs_line_only_when_valid_lines_confirm_one_candidate(hostile_spark):
    valid = [
        make_csv_line(),
        make_csv_line(address="9 Ash Road", country='"Avia, Republic of"'),
        make_csv_line(name="Bo Ek", birthdate="1980-03-04"),
        make_csv_line(name="Bo Ek", birthdate="1980-04-03"),
        make_csv_line(name="Cy Berg", birthdate="1970-05-05"),
    ]
    repairable = [
        (make_csv_line(address="1 Elm St, 2"), "quoted_address", valid[0]),
        (make_csv_line(birthdate="03/02/1990"), "day_first_birthdate", valid[0]),
        (make_csv_line(birthdate="02/03/1990"), "month_first_birthdate", valid[0]),
        (
            make_csv_line(name="Cy Berg", birthdate="05/05/1970"),
            "day_first_birthdate",
            valid[4],
        ),
    ]
    unrepairable = [
        make_csv_line(address="9 Ash Road", country="Avia, Republic of"),
        make_csv_line(name="Bo Ek", birthdate="03/04/1980"),
        make_csv_line(name="Nobody Known", birthdate="23/02/1990"),
        make_csv_line()[:50],
    ]
    lines = valid + [line for line, _, _ in repairable] + unrepairable
    lines_df = create_df(
        hostile_spark, list(enumerate(lines)), "line_no bigint, line_text string"
    )
    assert bag(repair_rejected_lines(lines_df).drop("line_no")) == bag(repairable)


def test_repaired_sample_lines_were_rejected_and_now_parse(spark, sample_dir):
    repaired = quality.repair_csv_rejects(spark, sample_dir)
    rejected = set(
        collect_rows(ingestion.csv_rejects(spark, sample_dir).drop("reason"))
    )
    rows = collect_rows(repaired)
    assert {row[3] for row in rows} >= {"quoted_address", "day_first_birthdate"}
    assert {row[:3] for row in rows} <= rejected
    assert all(
        sorted(re.findall(r"\w+", row[2])) == sorted(re.findall(r"\w+", row[4]))
        for row in rows
    )
    assert csv.get_rejected_lines(
        csv.parse_lines(repaired.selectExpr("mended_text AS line_text"))
    ).isEmpty()


def test_fill_missing_attributes_matches_brute_force(hostile_spark, data_dir):
    rows = [
        dict(zip(DELIVERED_TRANSACTION.fieldNames(), row), filled_count=0)
        for row in collect_rows(run_duckdb(data_dir, "FROM transactions_raw"))
    ]
    for entity in ENTITIES:
        members = [tuple(row[name] for name in entity.attributes) for row in rows]
        complete_by_label = defaultdict(set)
        for member in members:
            if None not in member:
                complete_by_label[member[0]].add(member)
        for row, member in zip(rows, members):
            matches = [
                candidate
                for candidate in complete_by_label[member[0]]
                if all(a in (None, b) for a, b in zip(member, candidate))
            ]
            if member.count(None) == 1 and len(matches) == 1:
                row.update(
                    zip(entity.attributes, matches[0]),
                    filled_count=row["filled_count"] + 1,
                )

    assert any(row["filled_count"] for row in rows)
    assert bag(quality.fill_missing_attributes(hostile_spark, data_dir)) == bag(
        [tuple(row.values()) for row in rows]
    )
