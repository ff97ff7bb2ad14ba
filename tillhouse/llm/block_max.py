"""Exact nearest-neighbour search over sparse, non-negative vectors using a block-max inverted index.

Indexed vectors are partitioned into blocks. Each term's postings are stored per block, along with the block's
maximum weight. These maxima give an upper bound on the score of any vector in a block, so blocks are scored in
descending order of that bound until no remaining block can reach the current top k. See Ding and Suel,
"Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Unique term IDs and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]

BLOCK_SIZE = 64
INITIAL_BLOCKS = 4
FLOAT_TOLERANCE = 1e-12


class BlockMaxIndex:
    """Block-max inverted index over ``vectors``, whose term IDs must be less than ``n_terms``."""

    def __init__(self, vectors: Sequence[SparseVector], n_terms: int) -> None:
        # Cluster vectors by their highest-weighted term to keep the upper bounds of other blocks low.
        non_empty = (
            (idx, terms, weights)
            for idx, (terms, weights) in enumerate(vectors)
            if len(terms)
        )
        sort_keys = {
            idx: (terms[weights.argmax()], -weights.max())
            for idx, terms, weights in non_empty
        }
        sorted_ids = np.array(sorted(sort_keys, key=sort_keys.get), np.int32)
        positions = np.repeat(
            np.arange(len(sorted_ids)), [len(vectors[idx][0]) for idx in sorted_ids]
        )
        terms = np.concatenate(
            [np.empty(0, int), *(vectors[idx][0] for idx in sorted_ids)]
        )
        weights = np.concatenate(
            [np.empty(0), *(vectors[idx][1] for idx in sorted_ids)]
        )

        self._n_blocks = len(sorted_ids) // BLOCK_SIZE + 1
        list_keys = terms * self._n_blocks + positions // BLOCK_SIZE
        order = np.argsort(list_keys, kind="stable")
        self._holders = sorted_ids[positions[order]]
        self._weights = weights[order]
        list_keys, list_offsets = np.unique(list_keys[order], return_index=True)
        # Each posting list covers one (term, block) pair.
        self._list_blocks = list_keys % self._n_blocks
        self._list_maxima = np.maximum.reduceat(self._weights, list_offsets)
        self._list_starts = np.append(list_offsets, len(order))
        self._term_starts = np.searchsorted(
            list_keys, np.arange(n_terms + 1) * self._n_blocks
        )

    def nearest(self, query: SparseVector, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``count`` vectors by dot product with ``query``.

        Only positive scores are returned. Ties are broken by lowest index.
        """
        top_ids, scores = np.empty(0, int), np.empty(0)
        if not len(query[0]):
            return top_ids, scores
        list_ids, query_weights = _expand(self._term_starts, *query)
        blocks = self._list_blocks[list_ids]
        upper_bounds = np.bincount(
            blocks, query_weights * self._list_maxima[list_ids], self._n_blocks
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = INITIAL_BLOCKS
        while len(pending_blocks):
            in_batch = np.zeros(self._n_blocks, bool)
            in_batch[pending_blocks[:batch_size]] = True
            postings, factors = _expand(
                self._list_starts,
                list_ids[in_batch[blocks]],
                query_weights[in_batch[blocks]],
            )
            candidate_ids, inverse_indices = np.unique(
                self._holders[postings], return_inverse=True
            )
            top_ids = np.concatenate((top_ids, candidate_ids))
            scores = np.concatenate(
                (
                    scores,
                    np.bincount(inverse_indices, factors * self._weights[postings]),
                )
            )
            top_k = np.lexsort((top_ids, -scores))[:count]
            top_ids, scores = top_ids[top_k], scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
            if len(top_ids) == count:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + FLOAT_TOLERANCE >= scores[-1]
                ]
        return top_ids, scores


def _expand(
    starts: np.ndarray, chosen: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ``chosen`` ranges of the offset array ``starts`` into indices, repeating each range's value."""
    lengths = starts[chosen + 1] - starts[chosen]
    shifts = starts[chosen] - (lengths.cumsum() - lengths)
    return np.arange(lengths.sum()) + shifts.repeat(lengths), values.repeat(lengths)
