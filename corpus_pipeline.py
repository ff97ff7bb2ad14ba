"""Corpus pipeline: toxicity filtering, exact and near deduplication, benchmark decontamination and tokenization.

Each stage takes a Spark session, the output of the previous stage and the input table directory. The first four
stages filter rows without changing the schema. Edge cases are handled as described in ``tillhouse.llm``: null and
empty texts are duplicates of each other, so one of them reaches the output, with no tokens, and duplicate rows
appear once. Long texts are not truncated, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from tillhouse.llm.corpus import materialize_and_clean_shuffle
from tillhouse.llm.jobs import ENCODING_TOKENIZER, read_table, train_toxicity_model
from tillhouse.sources.scratch import release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts contain no toxic terms and are kept. Duplicate rows are all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id in each group.

    Null text is treated as empty, null ids sort last, and duplicate rows are kept once.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate class.

    Null, empty and blank texts form one class, null ids sort last, and only one row is kept when ids tie.
    """
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, decoded_sha256)`` with packed token ids and a digest of the decoded text.

    Each input row produces one output row. Null and empty texts have no tokens.
    """
    encoded = bpe.encode(docs, ENCODING_TOKENIZER, with_decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
