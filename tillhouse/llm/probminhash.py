"""Probability Jaccard similarity and ProbMinHash signatures for weighted shingles.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018). It reduces to standard Jaccard similarity when no shingle repeats. The signatures follow
Ertl, "ProbMinHash" (2019): the probability that two signatures collide in a register equals the similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np

from tillhouse.llm.hashing import (
    GOLDEN_GAMMA,
    chain,
    mix64,
    reduce_sliding_windows,
    hash_words_64,
)

# A text's distinct shingle hashes and their occurrence counts.
Bag = tuple[np.ndarray, np.ndarray]

# Number of an arrival's 64 random bits used to select its register. The rest determine the inter-arrival time.
REGISTER_BITS = 20
MAX_ARRIVALS_PER_STEP = 32


def shingle_bag(text: str, shingle_words: int) -> Bag:
    """Return the hashes and counts of the text's lowercase shingles, each ``shingle_words`` words long.

    A shorter text, including an empty one, is treated as a single shingle.
    """
    words = text.lower().encode().split()
    if len(words) < shingle_words:
        return hash_words_64([b" ".join(words)]), np.ones(1, np.int64)
    return np.unique(
        reduce_sliding_windows(hash_words_64(words), shingle_words), return_counts=True
    )


def compute_signatures(bags: Sequence[Bag], n_registers: int) -> np.ndarray:
    """Compute each bag's ProbMinHash signature: the earliest-arriving shingle in each register.

    Each shingle generates arrivals at random registers as a Poisson process, seeded by its hash, with its count as
    the rate. It is dropped once its arrival time can no longer improve any register of its bag, so most shingles
    in a long text generate only one arrival.
    """
    shingles = np.concatenate([hashes for hashes, _ in bags])
    rates = np.concatenate([counts for _, counts in bags])
    bag_indices = np.repeat(np.arange(len(bags)), [len(hashes) for hashes, _ in bags])
    last_times = np.zeros(len(shingles))
    min_times = np.full(len(bags) * n_registers, np.inf)
    signatures = np.zeros(len(bags) * n_registers, np.uint64)
    n_arrivals = 0
    while len(shingles):
        step = min(1 + n_arrivals // 4, MAX_ARRIVALS_PER_STEP)
        bits = mix64(
            np.arange(n_arrivals + 1, n_arrivals + step + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
            + shingles
        )
        uniform = ((bits >> REGISTER_BITS).view(np.int64) + 0.5) * 2.0 ** (
            REGISTER_BITS - 64
        )
        times = np.log(uniform) / -rates
        for arrival in times:
            arrival += last_times
            last_times = arrival
        slots = (
            (bits.view(np.int64) & ((1 << REGISTER_BITS) - 1)) * n_registers
            >> REGISTER_BITS
        ) + bag_indices * n_registers
        slots, times = slots.ravel(), times.ravel()
        np.minimum.at(min_times, slots, times)
        min_indices = np.flatnonzero(times == min_times[slots])
        signatures[slots[min_indices]] = shingles[min_indices % len(shingles)]

        active = np.flatnonzero(
            last_times < min_times.reshape(-1, n_registers).max(axis=1)[bag_indices]
        )
        shingles = shingles[active]
        rates = rates[active]
        bag_indices = bag_indices[active]
        last_times = last_times[active]
        n_arrivals += step
    return signatures.reshape(-1, n_registers)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band to a signed 64-bit key."""
    registers = signatures.reshape(len(signatures), n_bands, -1).transpose(2, 0, 1)
    return reduce(chain, registers, np.arange(1, n_bands + 1, dtype=np.uint64)).view(
        np.int64
    )


def probability_jaccard(first: Bag, second: Bag) -> float:
    """Compute the exact probability Jaccard similarity of two bags.

    For counts x and y, this is the sum over shared shingles i of 1 / sum_j max(x[j] / x[i], y[j] / y[i]).
    With shingles sorted by descending x / y, the maximum is the first term up to i and the second term after it,
    so two cumulative sums give every denominator.
    """
    _, first_indices, second_indices = np.intersect1d(
        first[0], second[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(second[1][second_indices] / first[1][first_indices])
    x = first[1][first_indices[order]]
    y = second[1][second_indices[order]]
    x_prefix_sums = first[1].sum() - x.sum() + np.cumsum(x)
    y_suffix_sums = second[1].sum() - np.cumsum(y)
    return float((1 / (x_prefix_sums / x + y_suffix_sums / y)).sum())
