"""A sharded count-min sketch that scales with the corpus because no single task holds all of it.

All counters for a key belong to one shard. Each input partition updates only a small fraction of the counters,
so its local sketch is sparse: one entry per key, representing that key's counter in every row. The entries are
shuffled to their shards, where they are merged into dense counters and their counts are estimated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.hashing import GOLDEN_GAMMA, mix64
from tillhouse.operators.sizes import get_shuffle_partitions

SKETCH_DEPTH = 3
# Bounds per-task memory: the counters plus the entries buffered until the merge completes.
ENTRIES_PER_SHARD = 2_000_000


class CountMinSketch:
    """A sketch with ``SKETCH_DEPTH`` rows of ``width`` counters. Never underestimates, except by saturating at 255."""

    def __init__(self, width: int) -> None:
        self._width = width
        self._counters = np.zeros(SKETCH_DEPTH * width, np.uint8)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in a sparse sketch, given as signed 64-bit keys and their counts."""
        cells, inverse_indices = np.unique(
            self._cells(keys).ravel(), return_inverse=True
        )
        increments = np.bincount(inverse_indices, np.repeat(counts, SKETCH_DEPTH))
        self._counters[cells] = np.minimum(self._counters[cells] + increments, 255)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the minimum of its counters."""
        return self._counters[self._cells(keys)].min(axis=1)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        rows = np.arange(SKETCH_DEPTH, dtype=np.uint64)
        return (
            mix64(keys.view(np.uint64)[:, None] + rows * GOLDEN_GAMMA) % self._width
            + rows * self._width
        )


def filter_duplicate_candidates(
    entries: DataFrame, counters_per_entry: float
) -> DataFrame:
    """Filter materialized sparse sketch ``entries``, ``(key, count, ...)``, to keys with an estimated total >= 2.

    With 4 counters per entry in each row, the false positive rate for unique keys is about 1%.
    """
    num_entries = entries.count()
    num_shards = max(
        get_shuffle_partitions(entries.sparkSession),
        math.ceil(num_entries / ENTRIES_PER_SHARD),
    )
    width = max(1, math.ceil(counters_per_entry * num_entries / num_shards))

    def filter_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = CountMinSketch(width)
        pending_batches = []
        for batch in batches:
            sketch.merge(batch["key"].to_numpy(), batch["count"].to_numpy())
            # Estimates never decrease, so at most one entry per key is buffered, even for hot keys.
            is_candidate = sketch.estimate(batch["key"].to_numpy()) > 1
            pending_batches.append(batch.filter(~is_candidate))
            yield batch.filter(is_candidate)
        for batch in pending_batches:
            yield batch.filter(sketch.estimate(batch["key"].to_numpy()) > 1)

    return entries.repartition(num_shards, "key").mapInArrow(
        filter_shard, entries.schema
    )
