"""Cross-document substring deduplication with a count-min sketch prefilter.

1. Build a sketch of the sliding word windows in each partition, then merge the sketches. Each window is keyed by
   its *anchor* (minimizer), the minimum hash of its half-window n-grams. Identical windows have the same anchor, so
   counts are never underestimated. Adjacent windows usually share an anchor, so one entry covers about a dozen.
2. Compute 128-bit fingerprints only for windows estimated to occur in multiple documents, and group by fingerprint.
3. Rewrite each text, removing the words in windows that also occur in a document with a smaller ``doc_id``.

The first two steps pre-aggregate within each batch and shuffle one representative per key, so even a passage
shared by a third of the corpus causes no task skew. Nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    map_batch_slices,
    to_numpy_views,
    slice_batches,
    get_text_bytes,
)
from tillhouse.llm.corpus import materialize_and_clean_shuffle, texts
from tillhouse.llm.count_min import filter_duplicate_candidates
from tillhouse.llm.hashing import reduce_sliding_windows, hash_words_128, hash_words_64
from tillhouse.sources.scratch import release_materialized

WINDOW_WORDS = 50
MAX_RANK = (1 << 63) - 1


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS, counters_per_entry: float = 4
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_words, n_removed, text)`` for every row.

    Texts are split on ASCII whitespace and the remaining words are joined with single spaces. A word is removed if
    it is in a run of ``window_size`` words that also occurs in an input document with a smaller ``doc_id``. Repeats
    within a text or between rows with the same id are therefore kept; null ids sort last. No words are removed from
    null, empty or short texts. ``counters_per_entry`` sizes the sketch and affects performance only.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    if window_size < 1:
        raise ValueError(f"a window must have at least one word, not {window_size}")
    texts_df = texts(docs)
    sketches_df = materialize_and_clean_shuffle(
        _build_sparse_sketches(texts_df, window_size)
    )
    repeated_anchors_df = filter_duplicate_candidates(
        sketches_df.filter(F.col("count") > 0), counters_per_entry
    )
    by_document = repeated_anchors_df.union(
        sketches_df.filter(F.col("count") == 0)
    ).groupBy("doc_key")
    candidates_df = materialize_and_clean_shuffle(
        by_document.agg(F.collect_set("key").alias("anchors"))
    )
    release_materialized(sketches_df)
    windows_df = materialize_and_clean_shuffle(
        _find_candidate_windows(texts_df.join(candidates_df, "doc_key"), window_size)
    )
    release_materialized(candidates_df)

    min_rank = F.min("rank").over(Window.partitionBy("high", "low"))
    flagged_df = windows_df.filter(~F.col("lost")).withColumn(
        "lost", F.col("rank") > min_rank
    )
    duplicates_df = materialize_and_clean_shuffle(
        flagged_df.union(windows_df)
        .filter("lost")
        .groupBy("doc_key")
        .agg(F.collect_set("start").alias("lost"))
    )
    release_materialized(windows_df)

    def rewrite_batch(portion: pa.RecordBatch) -> Iterable:
        texts_with_starts = zip(
            get_text_bytes(portion), to_numpy_views(portion["lost"])
        )
        return zip(
            *[
                _remove_duplicate_windows(text.split(), duplicate_starts, window_size)
                for text, duplicate_starts in texts_with_starts
            ]
        )

    joined_df = texts_df.join(duplicates_df, "doc_key", "left").drop("doc_key")
    return map_batch_slices(
        joined_df,
        lambda: rewrite_batch,
        ["doc_id"],
        "n_words long, n_removed long, text string",
    )


def compute_window_anchors(words: Sequence[bytes], window_size: int) -> np.ndarray:
    """Return the anchor (minimizer hash) of each sliding window."""
    ngram_size = (window_size + 1) // 2
    return reduce_sliding_windows(
        reduce_sliding_windows(hash_words_64(words), ngram_size),
        window_size - ngram_size + 1,
        np.minimum,
    ).view(np.int64)


def compute_window_fingerprints(words: Sequence[bytes], window_size: int) -> np.ndarray:
    """Return the 128-bit fingerprint of each sliding window as two int64 columns."""
    return reduce_sliding_windows(hash_words_128(words), window_size).view(np.int64)


def _build_sparse_sketches(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Return ``(doc_key, key, count)`` for the distinct anchors of each text.

    The first row with an anchor in a batch carries the count for the whole batch. Later rows carry 0, which marks
    them as repeats without a lookup in the merged sketch.
    """

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            anchors = [
                np.unique(compute_window_anchors(text.split(), window_size))
                for text in get_text_bytes(batch)
            ]
            keys = np.concatenate(anchors)
            _, first_indices, doc_counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            counts = np.zeros(len(keys), np.int32)
            counts[first_indices] = doc_counts
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"].take(_parent_indices(anchors)),
                    "key": keys,
                    "count": counts,
                }
            )

    return texts_df.select("doc_key", "text").mapInArrow(
        sketch_partition, "doc_key binary, key long, count int"
    )


def _find_candidate_windows(candidates_df: DataFrame, window_size: int) -> DataFrame:
    """Return each text's distinct windows with repeated ``anchors``, with fingerprints in ``high`` and ``low``.

    A window that also occurs under a smaller id in the same batch is flagged as ``lost``. It skips the global
    grouping, so its fingerprint is left null.
    """

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_batch, slice_batches(batches)):
            starts, fingerprints = [], []
            for text, anchors in zip(
                get_text_bytes(batch), to_numpy_views(batch["anchors"])
            ):
                words = text.split()
                starts.append(
                    np.flatnonzero(
                        np.isin(compute_window_anchors(words, window_size), anchors)
                    )
                )
                fingerprints.append(
                    compute_window_fingerprints(words, window_size)[starts[-1]]
                )
            doc_indices = _parent_indices(starts)
            starts = np.concatenate(starts)
            fingerprints = np.concatenate(fingerprints)
            ranks = batch["rank"].to_numpy()[doc_indices]
            order = np.lexsort((ranks, fingerprints[:, 1], fingerprints[:, 0]))
            is_group_start = _differs_from_previous(
                fingerprints[order, 0]
            ) | _differs_from_previous(fingerprints[order, 1])
            is_duplicate = (
                ranks[order]
                > ranks[order[is_group_start]][np.cumsum(is_group_start) - 1]
            )
            is_first_in_doc = is_group_start | _differs_from_previous(
                doc_indices[order]
            )
            text_order = np.argsort(order[is_first_in_doc])
            selected_indices = order[is_first_in_doc][text_order]
            is_duplicate = is_duplicate[is_first_in_doc][text_order]
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"].take(doc_indices[selected_indices]),
                    "rank": ranks[selected_indices],
                    "start": starts[selected_indices].astype(np.int32),
                    "high": pa.array(
                        fingerprints[selected_indices, 0], mask=is_duplicate
                    ),
                    "low": pa.array(
                        fingerprints[selected_indices, 1], mask=is_duplicate
                    ),
                    "lost": is_duplicate,
                }
            )

    ranked_df = candidates_df.select(
        "doc_key",
        F.coalesce("doc_id", F.lit(MAX_RANK)).alias("rank"),
        "text",
        "anchors",
    )
    return ranked_df.mapInArrow(
        fingerprint_partition,
        "doc_key binary, rank long, start int, high long, low long, lost boolean",
    )


def _remove_duplicate_windows(
    words: Sequence[bytes], duplicate_starts: np.ndarray, window_size: int
) -> tuple[int, int, bytes]:
    """Remove every occurrence of the windows at ``duplicate_starts`` and return ``(n_words, n_removed, text)``."""
    if not len(duplicate_starts):
        return len(words), 0, b" ".join(words)
    high, low = compute_window_fingerprints(words, window_size).T
    is_duplicate = np.isin(high, high[duplicate_starts]) & np.isin(
        low, low[duplicate_starts]
    )
    prefix_sums = np.cumsum(np.pad(is_duplicate, (window_size, window_size - 1)))
    retained_indices = np.flatnonzero(
        prefix_sums[window_size:] == prefix_sums[:-window_size]
    )
    return (
        len(words),
        len(words) - len(retained_indices),
        b" ".join(map(words.__getitem__, retained_indices.tolist())),
    )


def _deduplicate_batch(portion: pa.RecordBatch) -> pa.RecordBatch:
    return portion.take(
        np.unique(portion["doc_key"].dictionary_encode().indices, return_index=True)[1]
    )


def _parent_indices(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.repeat(np.arange(len(arrays)), [len(values) for values in arrays])


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))
