"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

Texts whose signatures match in a band share a bucket. Two texts in a bucket are connected by an edge if their
exact similarity meets the threshold, and each connected component is a cluster. Exact duplicates are collapsed
into a single node up front.

Buckets are neither capped nor expanded into all pairs. Each member is first compared with a single pivot, which
resolves two-member buckets and near-duplicate groups of any size. Texts in buckets that still span several
clusters, typically large groups that only share a passage, are then resolved exactly:

* A text's *slack* relative to another is the ratio of its unshared weight to its shared weight. The similarity
  of two texts is at most 1 / (1 + the sum of their slacks).
* With shingles sorted by ascending frequency, the overlap of two texts cannot exceed the length of either suffix
  starting at their first shared shingle. Texts are therefore re-bucketed by their prefix shingles, along with
  the suffix length at each one.
* Each pass compares a set of pivots with the members they could still match. A pair is pruned only if it is
  already in the same cluster or is provably below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_batch_slices, slice_batches
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.corpus import (
    sha256_prefix,
    select_survivors,
    fetch_texts,
    deduplicate_by_keys,
    materialize_and_clean_shuffle,
    texts,
)
from tillhouse.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    shingle_bag,
    compute_signatures,
)
from tillhouse.operators.joins import KeySkewProfile, skew_join
from tillhouse.operators.keys import generate_unique_key

FLOAT_TOLERANCE = 1e-9
# Initial comparison budget per bucket (excluding comparisons with its centre), and its growth factor per pass.
FIRST_ALLOWANCE = 256.0
BUDGET_GROWTH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. With the defaults, LSH misses 1 in 17,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6

    @property
    def most_slack(self) -> float:
        """Maximum combined slack of two texts that meet the similarity threshold."""
        return 1 / self.threshold - 1 + FLOAT_TOLERANCE


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id, class_size, kept, doc_key)`` for each row.

    ``class_id`` is the smallest ``doc_id`` in the cluster (nulls last), and exactly one row with that ID is marked
    ``kept``. Words are split on ASCII whitespace and lowercased. Texts shorter than one shingle match only if
    their words are identical, so null, empty and blank texts form a single cluster.

    Texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    signatures = materialize_and_clean_shuffle(
        _signed(docs, similarity).withColumn("row", generate_unique_key())
    )
    nodes = materialize_and_clean_shuffle(_assign_node_ids(signatures))
    non_pivots = materialize_and_clean_shuffle(
        _get_non_pivot_members(nodes.select("node", F.explode("bands").alias("bucket")))
    )
    pivot_pairs = materialize_and_clean_shuffle(
        non_pivots.select("pivot", "node").distinct()
    )
    candidate_nodes = nodes.join(
        pivot_pairs.select(F.explode(F.array("pivot", "node")).alias("node")),
        "node",
        "left_semi",
    )
    # Use a sort-merge join: these keys grow with the corpus and must not be broadcast.
    candidate_keys = candidate_nodes.select("node", "doc_key").hint("merge")
    candidates = materialize_and_clean_shuffle(
        fetch_texts(docs, candidate_keys, signatures).select("node", "text")
    )

    roots = find_connected_components(_verified(pivot_pairs, candidates, similarity))
    unresolved = _find_unresolved_nodes(non_pivots.filter(F.col("size") > 2), roots)
    weights = materialize_and_clean_shuffle(
        _compute_shingle_weights(candidates.join(unresolved, "node"), similarity)
    )
    roots = _resolve_buckets(
        materialize_and_clean_shuffle(_build_prefix_index(weights, similarity)),
        roots,
        candidates,
        similarity,
    )

    text_clusters = _with_roots(nodes, roots).select("text_key", "root")
    rows = skew_join(signatures, text_clusters, ["text_key"], salt_on=["row"]).drop(
        "text_key", "bands"
    )
    clusters = select_survivors(materialize_and_clean_shuffle(rows), "root")
    return clusters.select(
        "doc_id",
        F.col("keep_id").alias("class_id"),
        F.col("group_size").alias("class_size"),
        "kept",
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    return deduplicate_by_keys(
        docs,
        materialize_and_clean_shuffle(
            find_near_duplicates(docs, similarity).filter("kept").select("doc_key")
        ),
    )


def _signed(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_bands(batch: pa.RecordBatch) -> list:
        bags = [
            shingle_bag(text, similarity.shingle_words)
            for text in batch["text"].to_pylist()
        ]
        return [
            list(
                compute_band_keys(
                    compute_signatures(
                        bags, similarity.bands * similarity.band_registers
                    ),
                    similarity.bands,
                )
            )
        ]

    keyed_texts = texts(docs).withColumn("text_key", sha256_prefix(F.col("text")))
    return map_batch_slices(
        keyed_texts,
        lambda: compute_bands,
        ["doc_id", "doc_key", "text_key"],
        "bands array<long>",
    )


def _assign_node_ids(signatures: DataFrame) -> DataFrame:
    """Deduplicate by text and assign each distinct text a ``node`` ID."""
    representative = F.min_by(
        F.struct(F.col("row").alias("node"), "doc_key", "bands"), "row"
    )
    return (
        signatures.groupBy("text_key")
        .agg(representative.alias("holder"))
        .select("text_key", "holder.*")
    )


def _get_non_pivot_members(members: DataFrame) -> DataFrame:
    """Return non-pivot members with their bucket's ``pivot`` (its smallest node ID) and ``size``."""
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return skew_join(members, buckets.filter(F.col("size") > 1), ["bucket"]).filter(
        F.col("node") != F.col("pivot")
    )


def _verified(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized ``(pivot, node)`` pairs to those whose exact similarity meets the threshold."""

    def filter_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_bag = lru_cache(8)(
            partial(shingle_bag, shingle_words=similarity.shingle_words)
        )
        for batch in slice_batches(batches):
            bags = (
                map(get_bag, batch[col_name].to_pylist())
                for col_name in ("pivot_text", "text")
            )
            scores = np.fromiter(map(probability_jaccard, *bags), float)
            yield batch.select(["pivot", "node"]).filter(
                scores >= similarity.threshold - FLOAT_TOLERANCE
            )

    pivots = candidates.toDF("pivot", "pivot_text")
    pivot_skew = KeySkewProfile(pairs, ["pivot"])
    text_pairs = skew_join(
        pairs.join(candidates, "node"),
        pivots,
        ["pivot"],
        spread=pivot_skew,
        salt_on=["node"],
    )
    return materialize_and_clean_shuffle(
        text_pairs.mapInArrow(filter_similar_pairs, "pivot long, node long")
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_unresolved_nodes(non_pivots: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for non-pivots that share a bucket with a non-pivot from another cluster."""
    members = _with_roots(non_pivots.select("bucket", "node"), roots)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = skew_join(
        members,
        mixed_buckets,
        ["bucket"],
        "left_semi",
        spread=KeySkewProfile(non_pivots, ["bucket"]),
    )
    return unresolved.select("node", "root").distinct()


def _compute_shingle_weights(
    rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Explode texts into ``(node, root, total, shingle, weight)``, where ``total`` is the sum of a text's weights."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = [
                shingle_bag(text, similarity.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(bags)), [len(hashes) for hashes, _ in bags]
            )
            yield (
                batch.select(["node", "root"])
                .append_column("total", [counts.sum() for _, counts in bags])
                .take(row_indices)
                .append_column(
                    "shingle",
                    np.concatenate([hashes for hashes, _ in bags]).view(np.int64),
                )
                .append_column("weight", np.concatenate([counts for _, counts in bags]))
            )

    return rows.mapInArrow(
        explode_shingles, "node long, root long, total long, shingle long, weight long"
    )


def _build_prefix_index(weights: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(bucket, node, root, total, left, repeats)`` wherever a text's suffix is large enough for a match.

    ``left`` counts the distinct shingles in the suffix starting at the bucket, and ``repeats`` counts their
    additional occurrences. Shingles unique to one cluster sort first and need no bucket. Shingles that occur in
    exactly the same texts, such as those of a quoted passage, share a bucket.
    """
    shingle_stats = weights.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("bucket"),
        (F.min("root") != F.max("root")).alias("is_shared"),
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    return (
        skew_join(
            weights, shingle_stats.filter("is_shared"), ["shingle"], salt_on=["node"]
        )
        .groupBy("node", "root", "total", "holders", "bucket")
        .agg(F.count("*").alias("left"), F.sum(F.col("weight") - 1).alias("repeats"))
        .withColumns(
            {name: F.sum(name).over(suffix_window) for name in ("left", "repeats")}
        )
        .filter(_slack() <= similarity.most_slack)
        .drop("holders")
    )


def _slack(max_overlap: Column | None = None, col_prefix: str = "") -> Column:
    """Return a lower bound on the slack of a member that shares at most ``max_overlap`` shingles.

    Use ``col_prefix``, such as ``"pivot."``, to read the member's fields from a struct.
    """
    max_overlap = F.col(f"{col_prefix}left") if max_overlap is None else max_overlap
    return (
        F.col(f"{col_prefix}total") / (max_overlap + F.col(f"{col_prefix}repeats")) - 1
    )


def _resolve_buckets(
    members: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Update ``roots`` with every match between ``members`` of the same bucket, dropping pivots after each pass."""
    budget = FIRST_ALLOWANCE
    bucket_skew = KeySkewProfile(members, ["bucket"])
    while not (
        members := materialize_and_clean_shuffle(
            _with_pivots(members, bucket_skew, budget, similarity)
        )
    ).isEmpty():
        pairs = materialize_and_clean_shuffle(
            _generate_pivot_pairs(members, bucket_skew, similarity)
        )
        if (
            not pairs.isEmpty()
            and not (edges := _verified(pairs, candidates, similarity)).isEmpty()
        ):
            roots = find_connected_components(roots.union(edges))
        members = _with_roots(
            members.filter(~F.col("is_pivot")).drop("is_pivot", "root"), roots
        )
        budget *= BUDGET_GROWTH
    return roots


def _with_pivots(
    members: DataFrame,
    bucket_skew: KeySkewProfile,
    budget: float,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Flag pivots in each multi-cluster bucket and prune members that cannot match any other.

    The centre, the member with the lowest slack, is the most likely match for all others. Additional pivots are
    sampled from outside the bucket's largest cluster, because the bucket is resolved once only that cluster remains.
    """
    best_case_aggs = F.min("total").alias("total"), F.max("repeats").alias("repeats")
    cluster_stats = members.groupBy("bucket", "root").agg(
        F.count("*").alias("size"),
        F.min(F.struct(_slack().alias("slack"), "node")).alias("centre"),
        *best_case_aggs,
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.min("centre").alias("centre"),
        F.struct(*best_case_aggs).alias("ideal"),
        F.max(F.struct("size", "root"))["root"].alias("largest"),
        ((F.sum("size") - F.max("size")) * F.sum("size").cast("double")).alias(
            "comparisons"
        ),
    )
    hash_fraction = F.pmod(F.xxhash64("node"), 1 << 30) / (1 << 30)
    is_sampled = (F.col("root") != F.col("largest")) & (
        hash_fraction * F.col("comparisons") < budget
    )
    return (
        skew_join(
            members,
            bucket_stats.filter(F.col("comparisons") > 0),
            ["bucket"],
            spread=bucket_skew,
            salt_on=["node"],
        )
        .filter(
            _slack() + F.greatest("centre.slack", _slack(F.col("left"), "ideal."))
            <= similarity.most_slack
        )
        .select(
            *members.columns,
            ((F.col("node") == F.col("centre.node")) | is_sampled).alias("is_pivot"),
        )
    )


def _generate_pivot_pairs(
    members: DataFrame, bucket_skew: KeySkewProfile, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct cross-cluster ``(pivot, node)`` pairs within the slack bound.

    Two pivots in the same bucket are paired only once.
    """
    pivots = members.filter("is_pivot").select("bucket", F.struct("*").alias("pivot"))
    max_overlap = F.least("left", "pivot.left")
    is_candidate = (
        (F.col("root") != F.col("pivot.root"))
        & (_slack(max_overlap) + _slack(max_overlap, "pivot.") <= similarity.most_slack)
        & (~F.col("is_pivot") | (F.col("pivot.node") < F.col("node")))
    )
    pairs = skew_join(
        members,
        pivots,
        ["bucket"],
        condition=is_candidate,
        spread=bucket_skew,
        salt_on=["node"],
    )
    return pairs.select(F.col("pivot.node").alias("pivot"), "node").distinct()
