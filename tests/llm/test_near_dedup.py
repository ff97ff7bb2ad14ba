"""Test ProbMinHash and near-duplicate classes against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import bag, create_df, collect_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_words,
    rank,
    read_input_rows,
    join_words,
)
from tillhouse.llm import components, jobs, near_dedup
from tillhouse.llm.hashing import GOLDEN_GAMMA, mix64
from tillhouse.llm.probminhash import (
    REGISTER_BITS,
    probability_jaccard,
    shingle_bag,
    compute_signatures,
)

WEIGHTS = st.dictionaries(st.integers(0, 12), st.integers(1, 9), min_size=1).map(
    Counter
)


def count_shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_probability_jaccard(x, y):
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_pair_counts.items()
        )
        for (xi, yi), count_i in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_classes(rows):
    shingle_counts = [count_shingles(text) for _, text in rows]
    shingle_hashes = [set(map(hash, counts)) for counts in shingle_counts]
    classes = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        is_candidate = classes[left] is not classes[right] and not shingle_hashes[
            left
        ].isdisjoint(shingle_hashes[right])
        if (
            is_candidate
            and reference_probability_jaccard(
                shingle_counts[left], shingle_counts[right]
            )
            >= 0.8 - 1e-9
        ):
            merged = classes[left] | classes[right]
            for member in merged:
                classes[member] = merged
    return [
        (row[0], min((rows[i][0] for i in members), key=rank), len(members))
        for row, members in zip(rows, classes)
    ]


def assert_matches_brute_force(result, rows):
    actual = collect_rows(result.select("doc_id", "class_id", "class_size", "kept"))
    assert bag([row[:3] for row in actual]) == bag(brute_force_classes(rows))
    representatives = [row for row in actual if row[3]]
    assert sum(row[2] for row in representatives) == len(rows) and all(
        row[0] == row[1] for row in representatives
    )


def as_bag(counts):
    return mix64(np.array(list(counts), np.uint64)), np.array(list(counts.values()))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs verified in each pass."""
    pair_counts = []
    original_verify = near_dedup._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    return pair_counts


@given(WEIGHTS, WEIGHTS)
def test_probability_jaccard_matches_reference_and_respects_slack_bound(x, y):
    similarity = probability_jaccard(as_bag(x), as_bag(y))
    assert similarity == pytest.approx(reference_probability_jaccard(x, y))
    if shared_keys := x.keys() & y.keys():
        slacks = [
            weights.total() / sum(weights[key] for key in shared_keys) - 1
            for weights in (x, y)
        ]
        assert similarity <= 1 / (1 + sum(slacks)) + 1e-12


def test_signatures_estimate_weighted_rather_than_unweighted_jaccard():
    x = Counter({key: 1 + 9 * (key < 20) for key in range(100)})
    y = Counter(range(100))
    signature_x, signature_y = compute_signatures([as_bag(x), as_bag(y)], 8192)
    assert reference_probability_jaccard(x, y) < 0.6
    assert (signature_x == signature_y).mean() == pytest.approx(
        reference_probability_jaccard(x, y), abs=0.025
    )


@pytest.mark.parametrize("length", [0, 6, 40, 900])
def test_early_stopping_does_not_change_signatures(length):
    hashes, counts = shingle_bag(join_words(generate_words(length, length) * 2), 5)
    bits = mix64(np.arange(1, 500, dtype=np.uint64)[:, None] * GOLDEN_GAMMA + hashes)
    arrival_times = np.cumsum(
        -np.log(((bits >> REGISTER_BITS) + 0.5) / 2 ** (64 - REGISTER_BITS)) / counts,
        axis=0,
    )
    registers = bits % (1 << REGISTER_BITS) * 16 >> REGISTER_BITS
    expected = [
        hashes[
            np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
        ]
        for register in range(16)
    ]
    assert (
        compute_signatures([shingle_bag("another text", 5), (hashes, counts)], 16)[
            1
        ].tolist()
        == expected
    )


def test_job_matches_brute_force(spark, sample_dir):
    assert_matches_brute_force(
        jobs.near_duplicate_classes(spark, sample_dir), read_input_rows(sample_dir)
    )


def test_handles_edge_case_rows_transitive_matches_and_threshold_boundary(
    hostile_spark,
):
    chain_words = generate_words("chain", 400)
    boundary_words = generate_words("edge", 104)
    rows = make_edge_case_rows() + [
        (50 - i, join_words(chain_words[12 * i : 12 * i + 150])) for i in range(20)
    ]
    rows += [
        (60, join_words(boundary_words)),
        (61, join_words(boundary_words[:84]).upper()),
        (62, join_words(boundary_words[21:])),
    ]
    assert {(61, 60, 2), (62, 62, 1), (50, 31, 20)} <= set(brute_force_classes(rows))
    assert_matches_brute_force(
        near_dedup.find_near_duplicates(documents(hostile_spark, rows)), rows
    )


def test_later_passes_find_edges_missed_by_bucket_leaders(spark, monkeypatch, compared):
    rng = random.Random(1)
    base_words = generate_words("base", 200)
    variants = [
        replace_words(base_words, rng.sample(range(5, 200, 8), rng.randint(4, 7)))
        for _ in range(150)
    ]
    rows = [(i, join_words(words)) for i, words in enumerate(variants)]
    original_sign = near_dedup._signed
    single_bucket = F.lit([0]).cast("array<long>")
    monkeypatch.setattr(
        near_dedup,
        "_signed",
        lambda *args: original_sign(*args).withColumn("bands", single_bucket),
    )
    monkeypatch.setattr(near_dedup, "FIRST_ALLOWANCE", 64.0)
    assert 10 < len({row[1] for row in brute_force_classes(rows)}) < 140
    assert_matches_brute_force(
        near_dedup.find_near_duplicates(documents(spark, rows)), rows
    )
    assert len(compared) > 2


def test_large_groups_need_few_comparisons_per_document(hostile_spark, compared):
    base_words = generate_words("base", 200)
    passage = generate_words("passage", 150)
    near_duplicate_rows = [
        (i, join_words(replace_words(base_words, [i % 200], f"copy{i}")))
        for i in range(1500)
    ]
    shared_passage_rows = [
        (i, join_words(passage, generate_words(i, 30))) for i in range(1500, 3000)
    ]
    classes = near_dedup.find_near_duplicates(
        documents(hostile_spark, near_duplicate_rows + shared_passage_rows)
    )
    class_sizes = dict(collect_rows(classes.select("class_id", "class_size")))
    assert class_sizes == {0: 1500} | {doc_id: 1 for doc_id, _ in shared_passage_rows}
    assert sum(compared) < 15 * 3000 and sum(compared[1:]) < 100


def test_prunes_comparisons_between_large_group_and_variants_just_below_threshold(
    spark, compared
):
    rng = random.Random(2)
    base_words = generate_words("base", 150)
    variants = [
        replace_words(
            base_words, rng.sample(range(5, 145, 5), 1 if i % 3 else 4), f"v{i}"
        )
        for i in range(900)
    ]
    classes = near_dedup.find_near_duplicates(
        documents(spark, [(i, join_words(words)) for i, words in enumerate(variants)])
    )
    assert bag(classes.filter("kept").select("class_size")) == bag(
        [(600,)] + [(1,)] * 300
    )
    assert sum(compared[1:]) < 1000


def test_texts_with_repeated_shingles_match_brute_force(spark):
    rng = random.Random(3)
    lines = [generate_words(i, 12) for i in range(4)]
    rows = [
        (i, join_words(*rng.choices(lines, [6, 3, 1, 1], k=rng.randint(1, 12))))
        for i in range(150)
    ]
    assert 10 < len({row[1] for row in brute_force_classes(rows)}) < 100
    assert_matches_brute_force(
        near_dedup.find_near_duplicates(documents(spark, rows)), rows
    )


def test_connected_components_are_merged_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCK_LINKS", 40)
    rng = random.Random(4)
    edges = [
        edge
        for start in (0, 1000)
        for edge in pairwise(rng.sample(range(start, start + 100), 100))
    ]
    actual = components.find_connected_components(
        create_df(spark, rng.sample(edges, len(edges)), "a long, b long")
    )
    assert bag(actual) == bag(
        [(start + i, start) for start in (0, 1000) for i in range(1, 100)]
    )
