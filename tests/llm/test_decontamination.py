"""Test spaced-seed decontamination against a brute-force comparison of all window pairs."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.helpers import bag, create_df, collect_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_words,
    read_input_rows,
    join_words,
)
from tillhouse.llm import jobs
from tillhouse.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contamination,
    drop_contaminated,
)

UNCONTAMINATED = (False, 0, None, None)


def benchmark(spark, items):
    return create_df(spark, items, "item_id long, text string")


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(rows, items):
    overlaps = []
    for doc_id, doc_words in ((doc_id, words(text)) for doc_id, text in rows):
        for item_id, item_words in ((item_id, words(text)) for item_id, text in items):
            windows = [
                (doc_start, mismatches)
                for doc_start in range(len(doc_words) - 12)
                for item_start in range(len(item_words) - 12)
                if (
                    mismatches := sum(
                        doc_words[doc_start + i] != item_words[item_start + i]
                        for i in range(13)
                    )
                )
                <= 2
            ]
            if windows:
                overlaps.append(
                    (
                        doc_id,
                        item_id,
                        windows[0][0],
                        windows[-1][0] + 12,
                        min(count for _, count in windows),
                    )
                )
    return overlaps


def test_detects_up_to_two_substitutions_at_any_position_but_not_three(spark):
    item = generate_words("item", 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    variants = [replace_words(item, positions) for positions in substitutions]
    rows = [
        (i, join_words(generate_words(i, i % 3), variant, generate_words(-i, i % 2)))
        for i, variant in enumerate(variants)
    ]
    overlaps = find_benchmark_overlaps(
        documents(spark, rows), benchmark(spark, [(1, join_words(item))])
    ).drop("doc_key")
    expected = [
        (i, 1, i % 3, i % 3 + 12, len(positions))
        for i, positions in enumerate(substitutions)
        if len(positions) < 3
    ]
    assert bag(overlaps) == bag(expected)


@pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(broadcast_bytes=0)],
    ids=["broadcast", "shuffled"],
)
def test_two_word_vocabulary_matches_brute_force(hostile_spark, seeds):
    rng = random.Random(3)
    rows, items = (
        [(i, join_words(rng.choices("ab", k=rng.randint(13, 25)))) for i in range(n)]
        for n in (60, 6)
    )
    overlaps = find_benchmark_overlaps(
        documents(hostile_spark, rows), benchmark(hostile_spark, items), seeds
    ).drop("doc_key")
    assert 30 < len(brute_force_overlaps(rows, items)) < 330
    assert bag(overlaps) == bag(brute_force_overlaps(rows, items))


def test_short_items_require_full_match_and_too_short_items_are_ignored(spark):
    short_item = generate_words("short", 8)
    too_short_item = generate_words("tiny", 7)
    texts = [
        "So: " + ", ".join(short_item).upper(),
        join_words(replace_words(short_item, [1])),
        join_words(too_short_item),
        join_words(short_item),
    ]
    items = benchmark(
        spark, [(1, join_words(short_item)), (2, join_words(too_short_item))]
    )
    actual = sorted(
        collect_rows(
            flag_contamination(documents(spark, list(enumerate(texts))), items)
        )
    )
    assert actual == [
        (0, True, 1, 1, 8),
        (1, *UNCONTAMINATED),
        (2, *UNCONTAMINATED),
        (3, True, 1, 0, 7),
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leaked_passage = join_words(generate_words("shared", 80)[10:40])
    items = benchmark(
        spark,
        [
            (1, leaked_passage),
            (1, leaked_passage),
            (None, leaked_passage),
            (2, None),
            (3, ""),
        ],
    )
    docs = documents(spark, make_edge_case_rows())
    expected = [
        (
            (doc_id, True, 2, 10, 39)
            if leaked_passage in (text or "")
            else (doc_id, *UNCONTAMINATED)
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert bag(flag_contamination(docs, items)) == bag(expected)
    assert bag(drop_contaminated(docs, items)) == bag(
        [row for row in collect_rows(docs) if leaked_passage not in (row[1] or "")]
    )
    assert bag(drop_contaminated(docs, benchmark(spark, []))) == bag(docs)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("11111",))


def test_job_flags_documents_containing_benchmark_passages(spark, sample_dir):
    inverted_index = defaultdict(list)
    for item_id, text in read_input_rows(sample_dir, "benchmark", ("item_id", "text")):
        for position, word in enumerate(words(text)):
            inverted_index[word].append((item_id, position))
    expected = []
    for doc_id, text in read_input_rows(sample_dir):
        diagonals = defaultdict(list)
        for position, word in enumerate(words(text)):
            for item_id, item_position in inverted_index.get(word, ()):
                diagonals[item_id, position - item_position].append(position)
        eleven_match_spans = (
            last - first
            for positions in diagonals.values()
            for first, last in zip(positions, positions[10:])
        )
        expected.append((doc_id, any(span < 13 for span in eleven_match_spans)))
    assert 0 < sum(flag for _, flag in expected) < 100
    assert bag(
        jobs.benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated")
    ) == bag(expected)
