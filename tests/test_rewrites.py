"""Tests for file rewrites that delete rows or blank columns by row position."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, settings, task_metrics
from tillhouse.schemas import BIGINT, columns
from tillhouse.tables import rewrites

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "8k"}


def write_files(table_dir, values_by_file):
    table_dir.mkdir()
    for name, values in values_by_file.items():
        pq.write_table(
            pa.table({"n": values, "text": list(map(str, values))}),
            table_dir / name,
            row_group_size=700,
        )


def mark(rows):
    return rows.withColumn(
        rewrites.MARKED, (F.col("n") >= 1000) & (F.col("n") % 3 == 0)
    )


@pytest.mark.parametrize("blocks_per_job", [2, rewrites.BLOCKS_PER_JOB])
def test_deletes_only_marked_rows_across_row_groups(
    spark, tmp_path, monkeypatch, blocks_per_job
):
    monkeypatch.setattr(rewrites, "BLOCKS_PER_JOB", blocks_per_job)
    table_dir = tmp_path / "table"
    stored = {
        "a.parquet": [*range(5000)],
        "b.parquet": [1002],
        "c.parquet": [3],
        "d.parquet": [None, 1002, 1001] * 2,
    }
    write_files(table_dir, stored)
    with settings(spark, SMALL_SPLITS), rewrites.RewriteManager(
        spark, str(tmp_path)
    ).begin() as rewrite:
        rewrite.delete_rows(str(table_dir), columns(n=BIGINT), mark)
        assert SMALL_SPLITS.items() <= spark.conf.getAll.items()
    remaining = {
        name: [n for n in values if n is None or n < 1000 or n % 3]
        for name, values in stored.items()
    }
    expected = {
        name: {"n": values, "text": list(map(str, values))}
        for name, values in remaining.items()
        if values
    }
    assert {
        path.name: pq.read_table(path).to_pydict()
        for path in table_dir.glob("*.parquet")
    } == expected


@pytest.mark.parametrize("length", [10_000, 40_000])
def test_records_read_per_task_are_bounded_regardless_of_file_size(
    spark, tmp_path, monkeypatch, length
):
    monkeypatch.setattr(rewrites, "PIECE_BYTES", 16 << 10)
    table_dir = tmp_path / "table"
    write_files(table_dir, {"a.parquet": [*range(length)]})
    with settings(spark, SMALL_SPLITS), task_metrics(spark) as tasks:
        with rewrites.RewriteManager(spark, str(tmp_path)).begin() as rewrite:
            rewrite.delete_rows(str(table_dir), columns(n=BIGINT), mark)
    assert 0 < max(task.inputMetrics().recordsRead() for task in tasks) <= 2100
    assert bag(pq.read_table(table_dir)) == bag(
        [(n, str(n)) for n in range(length) if n < 1000 or n % 3]
    )


def test_multipart_output_does_not_replace_original_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rewrites, "_whole_file_session", lambda session, _: session)
    table_dir = tmp_path / "table"
    write_files(table_dir, {"a.parquet": [*range(5000)]})
    original_bytes = (table_dir / "a.parquet").read_bytes()
    with settings(spark, SMALL_SPLITS), pytest.raises(
        RuntimeError, match="several parts"
    ):
        with rewrites.RewriteManager(spark, str(tmp_path)).begin() as rewrite:
            rewrite.blank_columns(str(table_dir), columns(n=BIGINT), mark, ["text"])
    assert (table_dir / "a.parquet").read_bytes() == original_bytes
