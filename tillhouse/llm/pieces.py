"""Text splitting and memoization, so a task can reuse results for repeated pieces of text."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.tokenizer_files import WHITE_SPACE

# A piece includes its leading whitespace and ends where the next whitespace run starts.
PIECE_PATTERN = re.compile(f"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++|[{WHITE_SPACE}]++")
# The cache is cleared once it exceeds this size.
MEMO_BYTES = 32 << 20


class ArrowCache:
    """Cache mapping strings to values of type ``kind``. ``compute`` receives only distinct, uncached strings.

    Keys and values are stored in Arrow arrays, which use a quarter of the memory of a Python dict.
    """

    def __init__(
        self, compute: Callable[[list[str]], Sequence], kind: pa.DataType
    ) -> None:
        self._compute, self._kind = compute, kind
        self._forget()

    def __call__(self, string_lists: pa.ListArray) -> pa.ListArray:
        """Replace each string in ``string_lists`` with its value, computing any cache misses."""
        if self._keys.nbytes + self._values.nbytes > MEMO_BYTES:
            self._forget()
        encoded = string_lists.values.dictionary_encode()
        dictionary_indices = pc.index_in(self._keys, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices.drop_null()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        )
        missing_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )

        new_values = pa.array(
            self._compute(missing_keys.to_numpy(zero_copy_only=False).tolist()),
            self._kind,
        )
        self._keys, self._values = pa.concat_arrays(
            [self._keys, missing_keys]
        ), pa.concat_arrays([self._values, new_values])
        return pa.ListArray.from_arrays(
            string_lists.offsets, self._values.take(cache_indices[encoded.indices])
        )

    def _forget(self) -> None:
        self._keys, self._values = pa.array([], pa.string()), pa.array([], self._kind)


def split_into_pieces(texts: Sequence[str]) -> pa.ListArray:
    """Split each text into pieces at the start of each whitespace run."""
    pieces = [pa.array(PIECE_PATTERN.findall(text), pa.string()) for text in texts]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, pieces)]), pa.concat_arrays(pieces)
    )
