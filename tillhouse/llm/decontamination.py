"""Benchmark contamination detection with spaced seeds, using only built-in DataFrame functions.

A document overlaps a benchmark item if they share a window of consecutive words, allowing a few substitutions.
A mask such as ``11101`` hashes only the words at its ``1`` positions, so substitutions at the other positions
do not change the hash. The masks are validated to be lossless: wherever the substitutions occur in a window,
at least one placement of one mask avoids them all. Joining both sides on the hashes therefore finds every
overlap, and comparing the words around each candidate match removes false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    drop_by_keys,
    materialize_and_clean_shuffle,
    texts,
    sanitized_text,
)
from tillhouse.llm.expressions import let, find_all_matches, positions
from tillhouse.operators.joins import skew_join

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Memory overhead per word in a seed's context, excluding the word's own bytes.
WORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SpacedSeeds:
    """Masks guaranteed to match any ``window`` consecutive words with at most ``substitutions`` mismatches.

    The benchmark's seeds are broadcast if their estimated size is at most ``broadcast_bytes``; otherwise both
    sides are shuffled, with hot seeds salted.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("10011111", "1101010011")
    broadcast_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss a window whose words {mismatch_positions} are substituted"
                )

    @property
    def shortest_item(self) -> int:
        """The minimum matchable item length in words, equal to the length of the shortest mask."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset of a seed, in words, from the start of a window that contains it."""
        return self.window - self.shortest_item


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return ``(doc_id, doc_key, item_id, first_word, last_word, substitutions)`` per overlapping document and item.

    ``benchmark`` must have ``item_id`` and ``text``. Words are lowercased runs of letters and digits, indexed from
    0, and ``substitutions`` is the minimum over matching windows. An item shorter than a window must match exactly
    and in full. Null items and items shorter than every mask are not evidence of leakage and never match.
    Duplicate rows on either side count once, and a null ``item_id`` is treated as a regular id.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    seeds = seeds or SpacedSeeds()
    items = benchmark.select("item_id", sanitized_text().alias("text"))
    item_seeds = materialize_and_clean_shuffle(
        _explode_seeds(items, seeds)
        .select("seed", "item_id", "width", F.col("around").alias("item_around"))
        .distinct()
    )
    doc_seeds = _explode_seeds(texts(docs), seeds).select(
        "seed", "doc_id", "doc_key", "at", "around"
    )
    if _estimate_memory_bytes(item_seeds) <= seeds.broadcast_bytes:
        candidates = doc_seeds.join(F.broadcast(item_seeds), "seed")
    else:
        candidates = skew_join(doc_seeds, item_seeds, ["seed"])
    windows = candidates.select(
        "doc_id", "doc_key", "item_id", "width", F.inline(_verified_windows(seeds))
    )
    return windows.groupBy("doc_id", "doc_key", "item_id").agg(
        F.min("start").cast("long").alias("first_word"),
        F.max(F.col("start") + F.col("width") - 1).cast("long").alias("last_word"),
        F.min("substitutions").alias("substitutions"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, first_word, last_word)`` per row; clean rows have null positions."""
    overlaps_by_doc = find_benchmark_overlaps(docs, benchmark, seeds).groupBy("doc_key")
    overlap_stats = overlaps_by_doc.agg(
        F.count("*").alias("n_items"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )
    return (
        texts(docs)
        .join(materialize_and_clean_shuffle(overlap_stats), "doc_key", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "first_word",
            "last_word",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_overlaps``, preserving all columns."""
    return drop_by_keys(
        docs,
        materialize_and_clean_shuffle(
            find_benchmark_overlaps(docs, benchmark, seeds).select("doc_key").distinct()
        ),
    )


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _explode_seeds(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Emit one row per mask and word position ``at``, with the ``seed`` hash and its context words in ``around``.

    The word array is left-padded with nulls so that ``around`` always starts ``reach`` words before its seed.
    """
    words = F.col("words")
    position = F.col("at")
    word_count = F.size("words") - seeds.reach
    padding = F.array_repeat(F.lit(None).cast("string"), seeds.reach)
    tokenized = df.withColumn(
        "words", F.concat(padding, find_all_matches(F.lower("text"), WORD_PATTERN))
    ).drop("text")
    hashes = [
        F.when(
            position + len(mask) <= word_count,
            F.xxhash64(
                F.lit(mask_index),
                *[
                    F.get(words, position + (seeds.reach + offset))
                    for offset in _get_mask_offsets(mask)
                ],
            ),
        )
        for mask_index, mask in enumerate(seeds.masks)
    ]
    return (
        tokenized.withColumn(
            "at", F.explode(positions(word_count - seeds.shortest_item + 1))
        )
        .withColumn("seed", F.explode(F.array(*hashes)))
        .filter(F.col("seed").isNotNull())
        .withColumn("around", F.slice(words, position + 1, seeds.reach + seeds.window))
        .withColumn("width", F.least(word_count, F.lit(seeds.window)))
    )


def _verified_windows(seeds: SpacedSeeds) -> Column:
    """Return ``(start, substitutions)`` for each matching window around a candidate.

    A window matches if it is in bounds for both texts and within the substitution limit.
    """
    width = F.col("width")
    max_substitutions = F.when(width == seeds.window, seeds.substitutions).otherwise(0)

    def score_windows(mismatches: Column) -> Column:
        def score_window(shift: Column) -> Column:
            # The sum is null if the window is out of bounds for either text.
            substitutions = F.aggregate(
                positions(width),
                F.lit(0),
                lambda acc, i: acc + F.get(mismatches, shift + i),
            )
            return F.struct(
                (F.col("at") - seeds.reach + shift).alias("start"),
                substitutions.alias("substitutions"),
            )

        return F.transform(positions(F.lit(seeds.reach + 1)), score_window)

    mismatches = F.zip_with(
        "around",
        "item_around",
        lambda doc_word, item_word: (doc_word != item_word).cast("int"),
    )
    return F.filter(
        let(mismatches, score_windows),
        lambda window: window["substitutions"] <= max_substitutions,
    )


def _estimate_memory_bytes(item_seeds: DataFrame) -> int:
    row_bytes = (
        F.octet_length(F.concat_ws("", "item_around"))
        + F.size("item_around") * WORD_OVERHEAD_BYTES
    )
    return item_seeds.agg(F.sum(row_bytes)).first()[0] or 0
