"""Token counting with a content-addressed cache, so each text is encoded only once per tokenizer.

The cache is a Parquet table ``(content, n_tokens)`` partitioned by tokenizer version. Each run joins its text
digests to that partition, encodes one document per missing digest, and appends the new counts.
With a warm cache, only digests are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import Worker, map_batch_slices
from tillhouse.llm.corpus import (
    sha256_prefix,
    fetch_texts,
    materialize_and_clean_shuffle,
    texts,
)
from tillhouse.llm.pieces import ArrowCache, split_into_pieces
from tillhouse.llm.tokenizer_files import TokenizerFile
from tillhouse.operators.joins import skew_join
from tillhouse.sources import files

CACHE_SCHEMA = "content binary, n_tokens long"
CONTENT_DIGEST_BYTES = 32


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, cached)`` for every row; ``cached`` marks counts from an earlier run.

    Counts match the tokenizer's library with no added special tokens, truncation or padding. Normalisation does
    not affect counts: nulls become empty strings with zero tokens, and bytes are converted to valid UTF-8.
    Duplicate texts and rows are encoded once. Cache appends are atomic, and it is safe for two runs to append
    the same digest.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    partition_path = f"{cache_dir}/tokenizer={tokenizer_file.version()}"
    files.make_folder(spark, partition_path)
    digests_df = materialize_and_clean_shuffle(
        texts(docs).select(
            "doc_id",
            "doc_key",
            F.octet_length("text").cast("long").alias("n_bytes"),
            sha256_prefix(F.col("text"), CONTENT_DIGEST_BYTES).alias("content"),
        )
    )
    distinct_digests_df = digests_df.groupBy("content").agg(
        F.min("doc_key").alias("doc_key")
    )
    cache_df = (
        _read_cache(spark, partition_path)
        .groupBy("content")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    lookup_df = materialize_and_clean_shuffle(
        distinct_digests_df.join(cache_df, "content", "left")
    )
    counts_df = lookup_df.filter(F.col("n_tokens").isNotNull()).select(
        "content", "n_tokens", F.lit(True).alias("cached")
    )

    cache_misses_df = lookup_df.filter(F.col("n_tokens").isNull()).select(
        "doc_key", "content"
    )
    if not cache_misses_df.isEmpty():
        uncached_texts_df = fetch_texts(docs, cache_misses_df, digests_df).select(
            "content", "text"
        )
        batch_path = f"{partition_path}/batch={uuid.uuid4().hex}"
        worker_factory = partial(_start_counter, tokenizer_file)
        with files.publishing(spark, batch_path) as staging_path:
            map_batch_slices(
                uncached_texts_df, worker_factory, ["content"], "n_tokens long"
            ).write.parquet(staging_path)
        counts_df = counts_df.union(
            _read_cache(spark, batch_path).withColumn("cached", F.lit(False))
        )
    return skew_join(digests_df.drop("doc_key"), counts_df, ["content"]).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _start_counter(file: TokenizerFile) -> Worker:
    """Create a token counter that memoizes counts per piece if the tokenizer allows it, or encodes whole texts."""
    tokenizer = file.load()
    encode_options = (
        {"add_special_tokens": False} if file.library == "tokenizers" else {}
    )

    def encode_and_count(strings: Sequence[str]) -> list[int]:
        return [len(tokenizer.encode(string, **encode_options)) for string in strings]

    piece_cache = ArrowCache(encode_and_count, pa.int64())

    def sum_piece_counts(full_texts: Sequence[str]) -> np.ndarray:
        piece_counts = piece_cache(split_into_pieces(full_texts))
        return np.diff(
            np.append(0, piece_counts.values.to_numpy().cumsum())[piece_counts.offsets]
        )

    count_fn = sum_piece_counts if file.is_piecewise() else encode_and_count
    return lambda batch: [count_fn(batch["text"].to_pylist())]


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(CACHE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )
