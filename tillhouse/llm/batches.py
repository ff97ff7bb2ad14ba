"""Helpers for applying Python functions to text in size-bounded Arrow batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_SLICE_BYTES = 2 << 20

Worker = Callable[[pa.RecordBatch], Sequence]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of at most ``MAX_SLICE_BYTES`` of ``column`` data, plus one extra row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // MAX_SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
            # Release buffers freed while processing the slice; Python cannot reuse memory held by Arrow's pool.
            pa.default_memory_pool().release_unused()


def map_batch_slices(
    df: DataFrame,
    worker_factory: Callable[[], Worker],
    keep_cols: Sequence[str],
    added_ddl: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply a worker to each batch slice and return ``keep_cols`` plus the columns defined by ``added_ddl``.

    Each task creates its own worker, which returns one sequence of values per added column.
    """
    added_fields = StructType.fromDDL(added_ddl).fields
    added_types = [to_arrow_type(field.dataType) for field in added_fields]
    schema = StructType([df.schema[name] for name in keep_cols] + added_fields)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker = None
        for batch in slice_batches(batches, sized_by):
            worker = worker or worker_factory()
            added_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(worker(batch), added_types, strict=True)
            ]
            yield pa.record_batch(
                [batch[name] for name in keep_cols] + added_arrays, names=schema.names
            )

    return df.mapInArrow(process_partition, schema)


def get_text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    """Return the batch's ``text`` column as a list of byte strings."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def to_numpy_views(column: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each list in ``column``. Null lists become empty arrays."""
    values = column.values.to_numpy()
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]
