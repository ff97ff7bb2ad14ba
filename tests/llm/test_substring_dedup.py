"""Tests for substring deduplication against a brute-force reference, and for its count-min sketch prefilter."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_table, bag, collect_rows
from tests.llm.corpora import (
    run_reference_sql,
    documents,
    make_edge_case_rows,
    generate_words,
    rank,
    sha256,
    read_input_rows,
    join_words,
)
from tillhouse.llm import count_min, jobs
from tillhouse.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows, window=50):
    tokenized_docs = [
        (doc_id, (text or "").encode().split())
        for doc_id, text in sorted(rows, key=lambda row: rank(row[0]))
    ]
    first_doc_by_window, result = {}, []
    for doc_id, words in tokenized_docs:
        duplicate_positions = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    b" ".join(words[start : start + window]), doc_id
                )
                != doc_id
            ):
                duplicate_positions.update(range(start, start + window))
        deduped_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        result.append(
            (doc_id, len(words), len(duplicate_positions), deduped_text.decode())
        )
    return result


def test_job_matches_brute_force_and_reference_sql(spark, sample_dir):
    expected = [
        (*row[:3], sha256(row[3]))
        for row in brute_force_dedup(read_input_rows(sample_dir))
    ]
    result_df = jobs.repeated_passage_removal(spark, sample_dir)
    assert bag(result_df) == bag(expected)
    assert_same_table(
        result_df,
        run_reference_sql(
            jobs.repeated_passage_removal, jobs.read_table(spark, sample_dir)
        ),
    )


def test_removes_only_passages_of_at_least_50_words(spark):
    passage = generate_words("passage", 50)
    rows = [
        (1, join_words(passage, passage)),
        (2, join_words(["a"], passage, ["b"], passage)),
    ]
    rows += [(3, join_words(passage[1:], ["c"]))]
    assert sorted(collect_rows(remove_repeated_passages(documents(spark, rows)))) == [
        (1, 100, 0, rows[0][1]),
        (2, 102, 100, "a b"),
        (3, 50, 0, rows[2][1]),
    ]


def test_handles_edge_case_rows_and_skewed_passage(hostile_spark):
    passage = generate_words("passage", 70)
    rows = make_edge_case_rows() + [
        (
            doc_id,
            join_words(
                generate_words(doc_id, 30),
                passage * (doc_id % 3 == 0),
                generate_words(-doc_id, 30),
            ),
        )
        for doc_id in range(900)
    ]
    rows += [(7000, "echo " * 5000), (7001, "echo\n" * 60 + "end")]
    assert bag(remove_repeated_passages(documents(hostile_spark, rows))) == bag(
        brute_force_dedup(rows)
    )


@pytest.mark.parametrize(
    "window, counters_per_entry", [(1, 4), (2, 4), (7, 4), (8, 0.001)]
)
def test_matches_brute_force_across_window_and_sketch_sizes(
    spark, window, counters_per_entry
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(150), join_words(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(200)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, counters_per_entry
    )
    assert bag(result_df) == bag(brute_force_dedup(rows, window))


def test_merged_sketches_never_underestimate():
    keys = np.random.default_rng(0).integers(-500, 500, 3000)
    sketch = count_min.CountMinSketch(width=400)
    for batch in np.split(keys, 6):
        sketch.merge(*np.unique(batch, return_counts=True))
    distinct_keys, counts = np.unique(keys, return_counts=True)
    assert (sketch.estimate(distinct_keys) >= counts).all()
    sketch.merge(distinct_keys[:1], np.array([256 - counts[0]]))
    assert sketch.estimate(distinct_keys[:1]) == 255


def test_sharded_sketch_finds_all_duplicates_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(count_min, "ENTRIES_PER_SHARD", 4000)
    entries_df = spark.range(51_000).select(
        (F.col("id") % 50_000).alias("key"), F.lit(1).alias("count")
    )
    candidate_keys = [
        key
        for key, _ in collect_rows(count_min.filter_duplicate_candidates(entries_df, 4))
    ]
    assert (
        sum(key < 1000 for key in candidate_keys) == 2000 and len(candidate_keys) < 3000
    )
