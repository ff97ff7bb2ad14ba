"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Chunk boundaries depend only on local content, so a passage is split the same way wherever it appears. Each
distinct chunk gets a hash id that is checked for collisions against the chunk contents. A text's recipe is
the ordered list of its chunk ids, and two texts are equal if and only if their recipes are equal.

Only distinct chunks are shuffled, and only once. Later aggregations and joins shuffle recipes, which are
about 1% of the size of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    sha256_prefix,
    select_survivors,
    deduplicate_by_keys,
    materialize_and_clean_shuffle,
    texts,
)
from tillhouse.llm.expressions import let, find_all_matches, positions
from tillhouse.operators.keys import generate_unique_key

# Matches runs of ASCII whitespace, except a single space, which needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# Chunk boundaries fall between clauses. A clause ends at the next punctuation mark or after 256 characters.
CLAUSE_PATTERN = r"(?s)[^.,;:!?]{0,255}."
MEAN_CLAUSES = 32
MAX_CLAUSES = 256
SHA256_BYTES = 32


def normalize_space(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    return F.regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")


def split_into_chunks(text: Column) -> Column:
    """Split ``text`` after each clause whose hash is 0 modulo ``MEAN_CLAUSES``, or after ``MAX_CLAUSES`` clauses."""

    def chunk_clauses(clauses: Column) -> Column:
        def is_chunk_start(i: Column) -> Column:
            return (i == 0) | (
                F.pmod(F.xxhash64(F.get(clauses, i - 1)), MEAN_CLAUSES) == 0
            )

        def chunk_range(start: Column, end: Column) -> Column:
            return F.transform(
                F.sequence(start, end - 1, F.lit(MAX_CLAUSES)),
                lambda i: F.concat_ws(
                    "", F.slice(clauses, i + 1, F.least(end - i, F.lit(MAX_CLAUSES)))
                ),
            )

        def build_chunks(starts: Column) -> Column:
            num_clauses = F.size(clauses)
            return F.transform(
                starts,
                lambda start, i: chunk_range(
                    start, F.coalesce(F.get(starts, i + 1), num_clauses)
                ),
            )

        return F.flatten(
            let(F.filter(positions(F.size(clauses)), is_chunk_start), build_chunks)
        )

    return let(find_all_matches(text, CLAUSE_PATTERN), chunk_clauses)


def find_collision_free_id_size(normalized: DataFrame, id_bytes: int) -> int:
    """Return a chunk id size, at least ``id_bytes``, that has no hash collisions in the corpus."""
    distinct_chunks = normalized.select(
        F.explode(split_into_chunks(F.col("text"))).alias("chunk")
    ).distinct()
    while True:
        counts_by_id = distinct_chunks.groupBy(
            sha256_prefix(F.col("chunk"), id_bytes).alias("chunk_id")
        ).count()
        if materialize_and_clean_shuffle(
            counts_by_id.filter(F.col("count") > 1)
        ).isEmpty():
            return id_bytes
        if id_bytes >= SHA256_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256")
        id_bytes = min(2 * id_bytes, SHA256_BYTES)


def find_exact_duplicates(docs: DataFrame, id_bytes: int = 12) -> DataFrame:
    """Group the rows whose texts are equal after ``normalize_space``.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256, doc_key)`` for every row. Exactly one row per
    group is marked ``kept``, even among identical rows: one with the smallest ``doc_id``, nulls last. Null
    and empty texts form one group, and whitespace-only texts form another.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    normalized = texts(docs).withColumn("text", normalize_space(F.col("text")))
    id_size = find_collision_free_id_size(normalized, id_bytes)
    recipes = normalized.select(
        "doc_id",
        "doc_key",
        generate_unique_key().alias("row"),
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(
            split_into_chunks(F.col("text")),
            lambda chunk: sha256_prefix(chunk, id_size),
        ).alias("recipe"),
    )
    groups = select_survivors(materialize_and_clean_shuffle(recipes), "recipe")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "doc_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows marked ``kept`` by ``find_exact_duplicates``, preserving all columns."""
    return deduplicate_by_keys(
        docs,
        materialize_and_clean_shuffle(
            find_exact_duplicates(docs).filter("kept").select("doc_key")
        ),
    )
