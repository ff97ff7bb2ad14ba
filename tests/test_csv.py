"""Tests for CSV export and ingestion. The records are synthetic, and some are deliberately malformed."""

import re
from datetime import date
from itertools import product

from tests.helpers import (
    at,
    bag,
    crash_after,
    get_executed_plan,
    create_df,
    collect_rows,
)
from tillhouse.jobs.ingestion import (
    csv_rejects,
    export_transactions_csv,
    land_csv_as_parquet,
)
from tillhouse.schemas import TRANSACTION
from tillhouse.sources import csv
from tillhouse.sources.datasets import TABLE_SCHEMAS
from tillhouse.streaming.landing import CsvIngestor
from tillhouse.tables import AppendedTable

VALID_LINE = '1,2024-04-05 3:7:9,aBc-01234,Lamp,,Toys,2,40.5,"1 Elm St, 2",Alby,North,Avia,Ada Lind,Single,Other,1990-02-03'


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_named_transactions(spark, texts):
    common_fields = {
        "order_datetime": at("2024-04-05T03:07:09"),
        "birthdate": date(1900, 1, 1),
    }
    amounts = [19.99, -0.01, 12_345_678.0, None]
    rows = [
        common_fields
        | {
            "order_id": order_id,
            "name": text,
            "gender": text,
            "total_amount": amounts[order_id % 4],
        }
        for order_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, TRANSACTION)


def make_csv_landing(spark, base_dir):
    return CsvIngestor(
        spark, f"{base_dir}/landing", f"{base_dir}/quarantine", f"{base_dir}/checkpoint"
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    formatted_df = csv.format_csv_columns(
        make_named_transactions(spark, generate_all_strings('a,"\\ \n\r#é', 4))
    )
    csv.write_csv(formatted_df, f"{tmp_path}/out")
    assert bag(csv.read_csv(spark, f"{tmp_path}/out", formatted_df.schema)) == bag(
        formatted_df
    )


def test_export_and_ingestion_preserve_single_line_text(hostile_spark, tmp_path):
    transactions_df = make_named_transactions(
        hostile_spark, [*generate_all_strings('a,"\\ \t😀', 4), '\\",' * 50_000]
    )
    csv.write_csv(csv.format_csv_columns(transactions_df), f"{tmp_path}/raw")
    ingestor = make_csv_landing(hostile_spark, tmp_path)
    ingestor.run(f"{tmp_path}/raw")
    assert collect_rows(ingestor.quarantined.read().select("reason").distinct()) == []
    assert bag(ingestor.landed.read().drop("load_id")) == bag(transactions_df)


def test_export_overwrites_previous_output_and_supports_single_file(
    hostile_spark, sample_dir, tmp_path
):
    first_export_rows = bag(
        export_transactions_csv(hostile_spark, sample_dir, output_dir=str(tmp_path))
    )
    second_export_df = export_transactions_csv(
        hostile_spark, sample_dir, output_dir=str(tmp_path), single_file=True
    )
    (csv_file,) = (tmp_path / "2024-04-01_transactions.csv").glob("*.csv")
    assert bag(second_export_df) == first_export_rows
    assert csv_file.read_text(encoding="utf-8").startswith(csv.HEADER + "\n")


def test_ingests_each_file_once_and_quarantines_invalid_lines_with_file_name(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    ingestor = make_csv_landing(spark, tmp_path)
    bad_quantity_line = VALID_LINE.replace(",2,", ",two,")

    (raw_dir / "april.csv").write_bytes(
        "\r\n".join([csv.HEADER, VALID_LINE, "", bad_quantity_line]).encode("utf-8-sig")
    )
    ingestor.run(str(raw_dir))
    ingestor.run(str(raw_dir))
    (raw_dir / "may.csv").write_text(
        "\n".join([VALID_LINE, csv.HEADER, VALID_LINE[:30]])
    )
    ingestor.run(str(raw_dir))

    assert (
        collect_rows(ingestor.landed.read().select("address", "brand"))
        == [("1 Elm St, 2", None)] * 2
    )
    quarantined_rows = {
        (path.rsplit("/", 1)[1], *rest)
        for path, *rest in collect_rows(ingestor.quarantined.read())
    }
    assert quarantined_rows == {
        ("april.csv", "total_quantity", bad_quantity_line, 1),
        ("may.csv", "shape", VALID_LINE[:30], 2),
    }


def test_ingestion_recovers_from_partial_failure_on_next_run(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "april.csv").write_text(f"{VALID_LINE}\nbroken")
    ingestor = make_csv_landing(spark, tmp_path)
    crash_after(
        monkeypatch, AppendedTable, "append", lambda: ingestor.run(str(raw_dir))
    )
    assert list((tmp_path / "landing").iterdir()) == []

    (raw_dir / "may.csv").write_text("broken too")
    ingestor.run(str(raw_dir))
    assert ingestor.landed.read().count() == 1
    assert sorted(collect_rows(ingestor.quarantined.read().select("line_text"))) == [
        ("broken",),
        ("broken too",),
    ]


def test_each_line_is_split_only_once(spark, sample_dir):
    assert (
        get_executed_plan(csv_rejects(spark, sample_dir)).count("regexp_extract_all")
        == 1
    )


def parse_field(field):
    """Return whether a CSV field has valid quoting, and its parsed value."""
    if re.fullmatch(r'"([^"\\]|\\["\\])*"', field):
        return True, re.sub(r"\\(.)", r"\1", field[1:-1]) or None
    return not set(field) & set(',"'), field


def test_short_field_parsing_matches_reference(spark):
    fields = generate_all_strings('a,"\\ ', 6) + generate_all_strings(
        '"\\\t\r\n\0#\ufeff', 4
    )
    lines_df = create_df(
        spark,
        [(field, VALID_LINE.replace("Lamp", field)) for field in fields],
        "field string, line_text string",
    )
    parsed_fields = ((field, *parse_field(field)) for field in fields)
    expected = [
        (field, value, None) if is_valid else (field, None, "shape")
        for field, is_valid, value in parsed_fields
    ]
    assert bag(csv.parse_lines(lines_df).select("field", "name", "reason")) == bag(
        expected
    )


def test_lines_are_not_silently_truncated(spark):
    lines_df = create_df(
        spark,
        [(VALID_LINE + "\uffffrest",), (VALID_LINE.replace("Lamp", '"a\uffffb"'),)],
        "line_text string",
    )
    assert bag(csv.parse_lines(lines_df).select("name", "reason")) == bag(
        [("Lamp", "birthdate"), ("a\uffffb", None)]
    )


def test_every_line_is_ingested_unchanged_or_rejected(spark, tmp_path):
    expected_names = {
        '"a\rb"': "a\rb",
        "a\rb": "a\rb",
        f"a{chr(0xFFFF)}b": f"a{chr(0xFFFF)}b",
    }
    expected_rejects = {
        VALID_LINE + "\r": "birthdate",
        VALID_LINE.replace("40.5", "9" * 50): "total_amount",
    }
    lines = [
        *(VALID_LINE.replace("Lamp", field) for field in expected_names),
        *expected_rejects,
    ]
    lines_df = create_df(
        spark,
        [("may.csv", *line) for line in enumerate(lines)],
        TABLE_SCHEMAS["transaction_csv"],
    )
    lines_df.write.parquet(f"{tmp_path}/transaction_csv.parquet")
    assert bag(land_csv_as_parquet(spark, str(tmp_path)).select("name")) == bag(
        [(name,) for name in expected_names.values()]
    )
    assert (
        dict(
            collect_rows(
                csv_rejects(spark, str(tmp_path)).select("line_text", "reason")
            )
        )
        == expected_rejects
    )


def test_ingesting_exported_csv_preserves_line_breaks(spark, tmp_path):
    transactions_df = make_named_transactions(
        spark, generate_all_strings('a,"\\ \n\r', 4)
    )
    csv.write_csv(csv.format_csv_columns(transactions_df), f"{tmp_path}/raw")
    ingestor = make_csv_landing(spark, tmp_path)
    ingestor.run(f"{tmp_path}/raw", exported=True)
    assert bag(ingestor.landed.read().drop("load_id")) == bag(transactions_df)
