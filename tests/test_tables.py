"""Tests for persisted tables: exactly-once writes, atomic commits and catalog registration."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, bag, create_df, collect_rows
from tillhouse.operators.changes import (
    get_high_watermark,
    get_latest_upserts,
    get_upserts_since,
)
from tillhouse.operators.merge import AMBIGUOUS_SOURCE_ERROR
from tillhouse.plans.lakehouse import Lakehouse, silver
from tillhouse.schemas import BIGINT, PRODUCT, STRING, columns
from tillhouse.sources import files, scratch
from tillhouse.tables import AppendedTable, KeyedTable, PartitionedTable, catalog
from tillhouse.tables.keyed import SNAPSHOT_INTERVAL

SCHEMA = columns(key=STRING, value=BIGINT)


def test_folder_is_published_atomically(spark, tmp_path):
    with pytest.raises(RuntimeError), files.publishing(
        spark, f"{tmp_path}/out"
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        assert not (tmp_path / "out").exists()
        raise RuntimeError("stopped")
    assert list(tmp_path.iterdir()) == []


def test_publishing_does_not_overwrite_existing_folder(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/out")
    with pytest.raises(FileExistsError), files.publishing(
        spark, f"{tmp_path}/out"
    ) as staging_path:
        spark.range(5).write.parquet(staging_path)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_folder = files.qualify_path(spark, scratch.get_checkpoint_folder(spark))
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        files.qualify_path(spark, path).startswith(checkpoint_folder)
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_folder_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_small_upserts_are_periodically_compacted_into_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected_by_version = [{}]
    for version in range(1, SNAPSHOT_INTERVAL + 3):
        updates = {f"k{version % 4}": version, None: -version}
        table.upsert(create_df(spark, list(updates.items()), SCHEMA))
        expected_by_version.append(expected_by_version[-1] | updates)

    for version in (
        0,
        1,
        2,
        SNAPSHOT_INTERVAL,
        SNAPSHOT_INTERVAL + 1,
        SNAPSHOT_INTERVAL + 2,
    ):
        assert bag(table.read(version)) == bag(
            list(expected_by_version[version].items())
        )
    snapshot_versions = {path.parent.name for path in tmp_path.glob("*/part=snapshot")}
    assert snapshot_versions == {"version=1", f"version={SNAPSHOT_INTERVAL + 1}"}
    assert table.superseded_snapshots() == [f"{tmp_path}/version=1/part=snapshot"]


def test_accumulate_skips_duplicate_and_stale_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for version in (1, 1, 3, 3, 2):
        table.accumulate(
            create_df(spark, [("a", 10)], SCHEMA),
            [F.sum("value").alias("value")],
            version,
        )
    assert (table.versions(), collect_rows(table.read())) == ([1, 3], [("a", 20)])


def test_catalog_name_resolves_to_latest_version(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/it's here", SCHEMA, ["key"], f"t_{uuid.uuid4().hex}"
    ).create()
    assert (
        spark.table(table.name).schema == SCHEMA and spark.table(table.name).isEmpty()
    )
    table.upsert(create_df(spark, [("a", 1), ("b", 1)], SCHEMA))
    table.upsert(create_df(spark, [("b", 2)], SCHEMA))
    assert bag(spark.table(table.name)) == bag([("a", 1), ("b", 2)])
    table.replace(create_df(spark, [("c", 3)], SCHEMA))
    assert collect_rows(spark.table(table.name)) == [("c", 3)]


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path), SCHEMA, ["value"])
    for load_id, value in ((1, 5), (1, 6), (2, None)):
        table.append(create_df(spark, [("a", value)], SCHEMA), load_id)
    assert bag(table.read()) == bag([("a", 5, 1), ("a", None, 2)])
    assert collect_rows(table.read([2])) == [("a", None, 2)]


def create_partitioned_table(spark, folder):
    return PartitionedTable(
        spark, str(folder), SCHEMA, "value", f"t_{uuid.uuid4().hex}"
    ).create()


def test_loads_share_partitions_and_register_only_those_written(
    spark, tmp_path, monkeypatch
):
    table = create_partitioned_table(spark, tmp_path / "it's here")
    (tmp_path / "it's here" / "value=99").mkdir()
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", None)
    loads = (
        (1, [("a", 5), ("a", 6)]),
        (1, [("again", 5)]),
        (2, [("b", 5), ("b", None)]),
        (3, [("c", 5)]),
    )
    for load_id, rows in loads:
        table.append(create_df(spark, rows, SCHEMA), load_id)
        assert table.read().count() == [2, 4, 5][load_id - 1]

    assert spark.table(table.name).schema == SCHEMA
    assert bag(spark.table(table.name)) == bag(
        [("a", 5), ("a", 6), ("b", 5), ("b", None), ("c", 5)]
    )
    assert bag(table.read_load(2)) == bag([("b", 5), ("b", None)])
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 3


def test_create_registers_partitions_from_other_writers(spark, tmp_path):
    reader = create_partitioned_table(spark, tmp_path)
    writer = create_partitioned_table(spark, tmp_path)
    for load_id in (1, 2):
        writer.append(create_df(spark, [("a", load_id)], SCHEMA), load_id)
        assert reader.create().read().count() == load_id


def test_append_recovers_from_partial_file_move_without_duplicates(
    spark, tmp_path, monkeypatch
):
    df = create_df(spark, [("a", 1), ("a", 2), ("a", 3)], SCHEMA)
    original_move_into = files.move_into
    create_partitioned_table(spark, tmp_path).append(df.filter("value < 3"), 1)

    def move_one_partition_then_crash(session, source, target, files_by_partition):
        original_move_into(
            session, source, target, {"value=1": files_by_partition["value=1"]}
        )
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(files, "move_into", move_one_partition_then_crash)
        create_partitioned_table(spark, tmp_path).append(df, 2)
    table = create_partitioned_table(spark, tmp_path)
    assert table.load_ids() == [1]
    table.append(df, 2)
    assert sorted(value for _, value in collect_rows(table.read())) == [1, 1, 2, 2, 3]


def test_cleanup_deletes_only_materialized_results(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    materialized_df = scratch.materialize(spark.range(3))
    scratch.release_materialized(external_df, materialized_df)
    files.remove_temporary_folder(spark, f"{tmp_path}/own")
    assert external_df.count() == 3 and not any(
        files.exists(spark, path) for path in materialized_df.inputFiles()
    )


def test_rejects_duplicate_lakehouse_name_and_invalid_identifier(spark, tmp_path):
    existing_name = Lakehouse.temporary(spark).name
    with pytest.raises(ValueError, match="already exists"):
        Lakehouse(spark, str(tmp_path), existing_name).create_schemas()
    with pytest.raises(ValueError):
        catalog.validate_identifier("a b")


def products(spark, *keys_and_names):
    return create_df(
        spark,
        [{"product_key": key, "name": name} for key, name in keys_and_names],
        PRODUCT.keyed_schema,
    )


def test_change_feed_rebuilds_table_and_supports_incremental_reads(spark):
    table = Lakehouse.temporary(spark).silver_products.create()
    assert get_high_watermark(table.read()) is None
    silver.upsert_extract(table, products(spark, (1, "a"), (2, "b")), at("2024-01-01"))
    silver.upsert_extract(table, products(spark, (2, None), (3, "c")), at("2024-02-01"))
    expected = bag(table.read())
    silver.upsert_extract(table, products(spark, (2, None), (3, "c")), at("2024-02-01"))

    assert bag(table.read()) == expected == bag(spark.table(table.name))
    assert (
        bag(
            get_latest_upserts(table.feed(), PRODUCT.key).select(
                table.schema.fieldNames()
            )
        )
        == expected
    )
    recent_upserts = get_upserts_since(table.feed(), get_high_watermark(table.read()))
    assert bag(recent_upserts.select(PRODUCT.key, "commit_version")) == bag(
        [(2, 2), (3, 2), (2, 3), (3, 3)]
    )


def test_rejected_upsert_leaves_table_and_change_feed_unchanged(spark):
    table = Lakehouse.temporary(spark).silver_products.create()
    silver.upsert_extract(table, products(spark, (1, "a")), at("2024-01-01"))
    with pytest.raises(Exception, match=AMBIGUOUS_SOURCE_ERROR):
        silver.upsert_extract(
            table, products(spark, (2, "b"), (1, "x"), (1, "y")), at("2024-02-01")
        )
    assert (table.version, table.read().count(), table.feed().count()) == (1, 1, 1)
