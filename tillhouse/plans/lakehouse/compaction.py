"""Compact the small files that repeated loads and late-arriving orders leave in the fact table's date partitions.

Compaction is planned from the file listing alone. Only the files to be merged are read, in one job for all partitions.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on
from tillhouse.plans.lakehouse import fact
from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.plans.lakehouse.run import between_loads
from tillhouse.schemas import BIGINT, FACT_ORDER, INT, columns
from tillhouse.sources.datasets import create_local_df
from tillhouse.sources.scratch import materialize
from tillhouse.tables import PartitionedTable
from tillhouse.tables.rewrites import FILE, RewriteTransaction, read_with_all_columns

TARGET_BYTES = 128 << 20
MERGE_PLAN = columns(day=INT, first_file=BIGINT, new_files=BIGINT)


def compact_fact(lake: Lakehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact each date partition to at most ``ceil(partition size / target_bytes)`` files.

    Rows are unchanged, and partitions within the limit are skipped. Returns ``(order_date, files_before,
    bytes_before, files_after)`` for every partition, including the null-date partition.
    """
    if target_bytes < 1:
        raise ValueError(f"a file must hold at least one byte, not {target_bytes}")
    table = lake.fact_order
    with between_loads(lake) as rewrite:
        listing = materialize(list_data_files(table))
        _compact_date_partitions(rewrite, table, listing, target_bytes)
    before = listing.groupBy("order_date").agg(
        F.count("*").alias("files_before"), F.sum("bytes").alias("bytes_before")
    )
    after = (
        list_data_files(table)
        .groupBy("order_date")
        .agg(F.count("*").alias("files_after"))
    )
    return materialize(join_on(before, after, ["order_date"], null_safe=True))


def list_data_files(table: PartitionedTable) -> DataFrame:
    """Return ``(order_date, bytes, uri)`` for every file in the fact table, without opening the files."""
    listing = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.folder)
    )
    uri = F.col("_metadata.file_path")
    partition_date = F.regexp_extract(uri, "=([^/=]*)/[^/]*$", 1).try_cast("date")
    return listing.select(
        partition_date.alias("order_date"),
        F.col("length").alias("bytes"),
        uri.alias("uri"),
    )


def plan_compaction(file_sizes: Sequence[int], target_bytes: int) -> tuple[int, int]:
    """Return the input and output file counts needed to meet the file limit. ``file_sizes`` must be ascending."""
    max_files = math.ceil(sum(file_sizes) / target_bytes)
    merged_bytes = 0
    for num_inputs, size in enumerate(file_sizes):
        num_outputs = math.ceil(merged_bytes / target_bytes)
        if len(file_sizes) - num_inputs + num_outputs <= max_files:
            return num_inputs, num_outputs
        merged_bytes += size
    return len(file_sizes), max_files


def _compact_date_partitions(
    rewrite: RewriteTransaction,
    table: PartitionedTable,
    listing: DataFrame,
    target_bytes: int,
) -> None:
    partitions = listing.groupBy(F.unix_date("order_date").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("bytes", "uri"))).alias("files"),
        F.sum("bytes").alias("bytes"),
    )
    to_compact = partitions.filter(
        F.size("files") > F.ceil(F.col("bytes") / target_bytes)
    ).select("day", "files")
    plan = []
    input_paths = []
    output_paths = {}
    write_id = uuid.uuid4()
    for day, files in to_compact.collect():
        num_inputs, num_outputs = plan_compaction(
            [file.bytes for file in files], target_bytes
        )
        folder, file_ids = posixpath.dirname(files[0].uri), range(
            len(output_paths), len(output_paths) + num_outputs
        )
        plan.append((day, file_ids.start, num_outputs))
        input_paths += [file.uri for file in files[:num_inputs]]
        output_paths |= {
            str(file_id): f"{folder}/part-{file_id:05}-{write_id}.parquet"
            for file_id in file_ids
        }
    if not plan:
        return
    fact.seal_loads(table)
    df = read_with_all_columns(
        table.spark, input_paths, FACT_ORDER, basePath=table.folder
    ).withColumn("day", F.unix_date("order_date"))
    planned_df = join_on(
        df,
        create_local_df(table.spark, plan, MERGE_PLAN),
        ["day"],
        "left",
        null_safe=True,
    )
    # Order ids are unique, so hashing spreads even the largest partition evenly and is deterministic across retries.
    bucketed_df = planned_df.withColumn(
        FILE, F.col("first_file") + F.pmod(F.xxhash64("order_id"), "new_files")
    )
    rewrite.replace_files(
        input_paths,
        bucketed_df.drop("order_date", *MERGE_PLAN.fieldNames()),
        output_paths,
    )
