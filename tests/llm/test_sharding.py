"""Tests for extendible hashing against a recursive reference implementation, and for shard file output."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, read_input_rows
from tillhouse.llm import jobs, sharding


def split(rows, max_bytes, prefix=""):
    """Recursively shard ``(doc_id, hash bits, bytes)`` rows and return ``(doc_id, shard, shard_bytes)`` for each."""
    total_bytes = sum(row[2] for row in rows)
    if total_bytes <= max_bytes or len(rows) == 1:
        return [(row[0], f"s{prefix}", total_bytes) for row in rows]
    buckets = {
        child_prefix: [row for row in rows if row[1].startswith(child_prefix)]
        for child_prefix in (prefix + "0", prefix + "1")
    }
    return [
        assignment
        for child_prefix, bucket in buckets.items()
        for assignment in split(bucket, max_bytes, child_prefix)
    ]


def make_skewed_rows(num_rows):
    rng = random.Random(5)
    return [
        (doc_id, "é" * int(rng.paretovariate(1.1) * 20)) for doc_id in range(num_rows)
    ]


@pytest.mark.parametrize(
    "limit, broadcast_entries", [(1500, 0), (20_000, 1000), (10**9, 1000)]
)
def test_only_oversized_buckets_are_split(
    hostile_spark, monkeypatch, limit, broadcast_entries
):
    monkeypatch.setattr(sharding, "BROADCAST_ENTRIES", broadcast_entries)
    monkeypatch.setattr(sharding, "LEVELS_PER_JOB", 3)
    docs = documents(hostile_spark, make_edge_case_rows() + make_skewed_rows(2000))
    text = F.coalesce("text", F.lit(""))
    hashed_rows = collect_rows(
        docs.select("doc_id", F.xxhash64("doc_id", text), F.octet_length(text))
    )
    expected = split(
        [
            (doc_id, f"{doc_hash % 2**64:064b}", size)
            for doc_id, doc_hash, size in hashed_rows
        ],
        limit,
    )
    assert bag(
        sharding.assign_shards(docs, limit).select(
            "document.doc_id", "shard", "shard_bytes"
        )
    ) == bag(expected)


def test_duplicate_rows_over_size_limit_are_spread_across_shards(spark):
    assignments = collect_rows(
        sharding.assign_shards(documents(spark, [(1, "x" * 100)] * 300), 1000)
    )
    rows_per_shard = Counter(row[0] for row in assignments)
    assert rows_per_shard.total() == 300 and max(rows_per_shard.values()) <= 10


def test_adding_documents_only_splits_existing_shards(spark):
    assignment_dfs = (
        sharding.assign_shards(documents(spark, make_skewed_rows(num_rows)), 9000)
        for num_rows in (1000, 1300)
    )
    before, after = (
        dict(collect_rows(df.select("document.doc_id", "shard")))
        for df in assignment_dfs
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 300 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 1000


def test_write_shards_preserves_rows_and_never_overwrites(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows() + make_skewed_rows(500))
    output_dir = tmp_path / "shards"
    written_df = sharding.write_shards(docs, str(output_dir), 30_000)
    assert bag(written_df.select("document.*")) == bag(docs)
    assert (
        len(list(output_dir.glob("shard=*/*.parquet")))
        == written_df.select("shard").distinct().count()
        > 4
    )
    with pytest.raises(FileExistsError):
        sharding.write_shards(docs, str(output_dir))


def test_job_assigns_every_document_within_shard_size_limit(spark, sample_dir):
    assignments = collect_rows(
        jobs.document_shards(spark, sample_dir, max_bytes=200_000)
    )
    bytes_per_shard = Counter()
    for _, shard, _, size, _ in assignments:
        bytes_per_shard[shard] += size
    expected_sizes = [
        (doc_id, len(text.encode())) for doc_id, text in read_input_rows(sample_dir)
    ]
    assert bag([(row[0], row[3]) for row in assignments]) == bag(expected_sizes)
    assert all(row[4] == bytes_per_shard[row[1]] <= 200_000 for row in assignments)
