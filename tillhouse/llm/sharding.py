"""Partition a corpus into size-bounded shards using extendible hashing.

Each row has a 64-bit address, the hash of its ID and text. A bucket contains the addresses prefixed by its
``bits``. The corpus starts as a single bucket with an empty prefix, and only buckets over the byte limit are
split in two on the next bit. A shard therefore keeps its name and documents as the corpus grows, until it is
itself split. Addresses do not group rows by source or duplicate text, so neither can cause shard skew.

Splits are planned from aggregated byte counts, several levels per job. Documents are shuffled only for the write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import materialize_and_clean_shuffle, sanitized_text
from tillhouse.operators.keys import generate_unique_key
from tillhouse.sources import files

SHARD_BYTES = 64 << 20
ADDRESS_BITS = 64
LEVELS_PER_JOB = 8
# Broadcast threshold for the bucket directory, in entries of about 70 bytes. Larger directories use a shuffle join.
BROADCAST_ENTRIES = 1 << 22
# Maximum number of shard prefix bits used to partition the write, with one task per prefix value.
WRITER_BITS = 16


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign each row to a shard and return ``(shard, depth, shard_bytes, n_bytes, document)``.

    ``document`` is a struct of all input columns. A row's size is the UTF-8 byte length of its text, or 0 if null.
    ``shard`` is ``s`` followed by the bucket's ``depth`` prefix bits. No shard exceeds ``max_bytes``, except that
    an oversized document gets its own shard. Duplicate rows share an address; if they alone exceed the limit,
    all rows are rehashed on a generated unique key.
    """
    return _assign_shards_with_depth(docs, max_bytes)[0]


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write the output of ``assign_shards`` to ``<folder>/shard=<name>``, one Parquet file per shard.

    The folder must not exist and is published atomically. Return a DataFrame that reads the written files.
    """
    spark, (sharded, base_depth) = docs.sparkSession, _assign_shards_with_depth(
        docs, max_bytes
    )
    partition_bits = min(base_depth, WRITER_BITS)
    partition_id = _first_slot(F.substr("shard", F.lit(2)), partition_bits).cast("int")
    with files.publishing(spark, folder) as staging_path:
        sharded.repartitionById(1 << partition_bits, partition_id).write.partitionBy(
            "shard"
        ).parquet(staging_path)
    return spark.read.schema(sharded.schema).parquet(folder).select(sharded.columns)


def split_oversized_buckets(
    address_sizes: DataFrame, max_bytes: int, initial_depth: int
) -> DataFrame:
    """Repeatedly split oversized buckets and return ``(bits, bytes)`` for each leaf bucket.

    ``address_sizes`` contains the ``bytes`` and ``rows`` totals per ``address``. A bucket is a leaf if its parent
    needs splitting but it does not. Beyond ``initial_depth``, only addresses in oversized buckets are reprocessed.
    """
    is_oversized = _must_split(F.col("bytes"), F.col("rows"), max_bytes)
    size_aggs = F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    depth = F.length("bits")
    sibling_window = Window.partitionBy(depth, F.left("bits", depth - 1))
    is_parent_split = _must_split(
        F.sum("bytes").over(sibling_window),
        F.sum("rows").over(sibling_window),
        max_bytes,
    )
    leaf_dfs, min_depth, max_depth = [], 0, initial_depth
    while True:
        prefix_sizes = address_sizes.groupBy(
            _address_prefix(max_depth).alias("cell")
        ).agg(*size_aggs)
        ancestors = F.array(
            *[
                F.substring("cell", 1, level)
                for level in range(min_depth, max_depth + 1)
            ]
        )
        prefix_tree = (
            prefix_sizes.withColumn("bits", F.explode(ancestors))
            .groupBy("bits")
            .agg(*size_aggs)
        )
        buckets = materialize_and_clean_shuffle(
            prefix_tree.withColumn("is_made", (depth == 0) | is_parent_split).filter(
                "is_made"
            )
        )
        leaf_dfs.append(
            buckets.filter(~is_oversized | (depth == ADDRESS_BITS)).select(
                "bits", "bytes"
            )
        )
        pending_buckets = buckets.filter(is_oversized & (depth == max_depth)).select(
            "bits"
        )
        if max_depth == ADDRESS_BITS or pending_buckets.isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        address_sizes = materialize_and_clean_shuffle(
            address_sizes.join(
                pending_buckets,
                _address_prefix(max_depth) == F.col("bits"),
                "left_semi",
            )
        )
        min_depth, max_depth = max_depth + 1, min(
            max_depth + LEVELS_PER_JOB, ADDRESS_BITS
        )


def _assign_shards_with_depth(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return the ``assign_shards`` result and the depth at which an average bucket fits within ``max_bytes``."""
    if max_bytes < 1:
        raise ValueError(f"a shard must hold at least one byte, not {max_bytes}")
    hashed_docs = docs.select(
        F.xxhash64(F.col("doc_id").cast("long"), sanitized_text()).alias("address"),
        F.octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        F.struct("*").alias("document"),
    )
    address_sizes = _aggregate_address_sizes(hashed_docs)
    if not address_sizes.filter(
        _must_split(F.col("bytes"), F.col("rows"), max_bytes)
    ).isEmpty():
        hashed_docs = materialize_and_clean_shuffle(
            hashed_docs.withColumn("address", F.xxhash64(generate_unique_key()))
        )
        address_sizes = _aggregate_address_sizes(hashed_docs)

    total_bytes = address_sizes.agg(F.sum("bytes")).first()[0] or 0
    slot_bits = max(1, (total_bytes // max_bytes).bit_length())
    directory = materialize_and_clean_shuffle(
        _build_bucket_directory(
            split_oversized_buckets(address_sizes, max_bytes, slot_bits + 1), slot_bits
        )
    )
    if directory.count() <= BROADCAST_ENTRIES:
        directory = F.broadcast(directory)
    docs_with_slot = hashed_docs.withColumn(
        "slot", F.shiftrightunsigned("address", ADDRESS_BITS - slot_bits)
    )
    bucketed_docs = docs_with_slot.join(directory, "slot").filter(
        _address_prefix(ADDRESS_BITS).startswith(F.col("bits"))
    )
    shard_columns = {
        "shard": F.concat(F.lit("s"), "bits"),
        "depth": F.length("bits"),
        "shard_bytes": F.col("bytes"),
    }
    return (
        bucketed_docs.withColumns(shard_columns).select(
            *shard_columns, "n_bytes", "document"
        ),
        slot_bits,
    )


def _must_split(size: Column, rows: Column, max_bytes: int) -> Column:
    return (size > max_bytes) & (rows > 1)


def _address_prefix(count: int) -> Column:
    return F.substring(F.lpad(F.bin("address"), ADDRESS_BITS, "0"), 1, count)


def _aggregate_address_sizes(hashed_docs: DataFrame) -> DataFrame:
    return materialize_and_clean_shuffle(
        hashed_docs.groupBy("address").agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows")
        )
    )


def _build_bucket_directory(buckets: DataFrame, slot_bits: int) -> DataFrame:
    """Explode each bucket into one row per directory ``slot`` (the first ``slot_bits`` address bits) it covers.

    Buckets deeper than ``slot_bits`` share a slot, so a few very large documents do not double the directory size.
    """
    start_slot = _first_slot(F.col("bits"), slot_bits)
    n_slots = F.pow(2, F.greatest(slot_bits - F.length("bits"), F.lit(0))).cast("long")
    return buckets.withColumn(
        "slot", F.explode(F.sequence(start_slot, start_slot + n_slots - 1))
    )


def _first_slot(bits: Column, slot_bits: int) -> Column:
    return F.conv(F.rpad(bits, slot_bits, "0"), 2, 10).cast("long")
