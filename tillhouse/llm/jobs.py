"""Corpus processing jobs. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Jobs output digests in place of the full texts or token ids that their operators return. Jobs expressible in
plain SQL have a DuckDB reference query in ``sql/<job>.sql``, which the tests compare their output against.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    decontamination,
    exact_dedup,
    licenses,
    near_dedup,
    personal_data,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
)
from tillhouse.sources.datasets import table_path
from tillhouse.sources.scratch import make_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents (doc_id, text)``, ``labels (doc_id, toxic)`` or ``benchmark (item_id, text)``."""
    return spark.read.parquet(table_path(data_dir, name))


def equivalent_sql(job_name: str) -> str:
    """Load a job's DuckDB reference query, which runs against ``documents``."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return whether a row is in the holdout fold used for model evaluation. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs``, excluding labels in the holdout fold."""
    return toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and mark one to keep per cluster."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir)).drop("doc_key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate PII spans in each document, using both rule-based and context-based detection."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return personal_data.find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.RULES
        ],
        F.sha2(format_spans(filter_spans(*personal_data.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(personal_data.DISCOVERED_KIND))
        .cast("long")
        .alias("n_discovered"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, allowing a few word substitutions."""
    return decontamination.flag_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    max_bytes: int = sharding.SHARD_BYTES,
) -> DataFrame:
    """Write the documents to shards of at most ``max_bytes`` of text, and return their shard assignments."""
    folder = folder or f"{make_scratch_folder(spark, 'shards')}/documents"
    sharded_docs = sharding.write_shards(read_table(spark, data_dir), folder, max_bytes)
    return sharded_docs.select(
        "document.doc_id", "shard", "depth", "n_bytes", "shard_bytes"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = COUNTING_TOKENIZER,
    cache_dir: str | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count bytes and tokens per document. With a persistent ``cache_dir``, later runs encode only new texts."""
    cache_dir = cache_dir or make_scratch_folder(spark, "token-counts")
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir), tokenizer, cache_dir
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "cached",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation and mark one to keep per group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir)).drop(
        "doc_key"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str = ENCODING_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded text."""
    return bpe.encode(read_table(spark, data_dir), tokenizer, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and include its nearest labelled examples as evidence."""
    docs = read_table(spark, data_dir)
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.to_json("evidence").alias("evidence"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document based on the license phrases and notices it contains."""
    return licenses.scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and return a digest of each remaining text."""
    return substring_dedup.remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


JOBS = (
    near_duplicate_classes,
    personal_data_spans,
    benchmark_contamination,
    document_shards,
    document_token_counts,
    exact_duplicate_groups,
    bpe_round_trip,
    toxicity_scores,
    license_labels,
    repeated_passage_removal,
)
