"""Test license scanning against a brute-force comparison of every block with every template."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_input_rows,
    join_words,
)
from tillhouse.llm import jobs, licenses
from tillhouse.llm.license_notices import PHRASES, TEMPLATES


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(text, templates=TEMPLATES, threshold=0.9):
    block_word_sets = [
        set(words(block))
        for block in re.split(licenses.BLOCK_END_PATTERN, text or "", flags=re.ASCII)
    ]
    template_word_sets = [set(words(template)) for template, _ in templates]
    return [
        (
            block_index,
            template_index,
            templates[template_index][1],
            len(block_words & template_words) / len(template_words),
        )
        for block_index, block_words in enumerate(block_word_sets)
        for template_index, template_words in enumerate(template_word_sets)
        if template_words
        and len(block_words & template_words) / len(template_words) >= threshold
    ]


def places(text):
    doc_words = words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES]
    return [
        (start, label)
        for start in range(len(doc_words))
        for phrase, label in phrases
        if doc_words[start : start + len(phrase)] == phrase
    ]


def report(doc_id, text):
    starts = [start for start, _ in places(text)]
    phrase_labels = {label for _, label in places(text)}
    matches = brute_force_matches(text)
    labels = [
        ",".join(sorted(label_set))
        for label_set in (
            phrase_labels,
            phrase_labels | {match[2] for match in matches},
        )
    ]
    score = max((match[3] for match in matches), default=0.0)
    return (
        doc_id,
        len(words(text)),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = [report(*row) for row in read_input_rows(sample_dir)]
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0", "reserved"} <= {
        row[6] for row in expected
    }
    assert bag(jobs.license_labels(spark, sample_dir)) == bag(expected)


def test_edge_case_rows_match_brute_force(hostile_spark, tmp_path):
    notices = [
        "CC_BY cc-cc by.ALL\nRIGHTS. reserved",
        "All rİghts reserved, écc by, cc\xa0by",
    ]
    notices += ["Released under\nthe MIT License"]
    rows = [
        *make_edge_case_rows(),
        *enumerate(notices),
        (2, notices[2]),
        (None, notices[2]),
        (2, "cc"),
    ]
    documents(hostile_spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert report(0, notices[0])[:7] == (
        0,
        8,
        3,
        0,
        5,
        "cc-by,reserved",
        "cc-by,reserved",
    )
    assert bag(jobs.license_labels(hostile_spark, str(tmp_path))) == bag(
        [report(*row) for row in rows]
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def generate_sentence(min_words):
        return join_words(
            rng.choices("abcdefghijklmnop", range(1, 17), k=rng.randint(min_words, 14))
        )

    templates = [(generate_sentence(4), f"label{i}") for i in range(12)] + [
        ("...", "no words")
    ]
    rows = [(i, ". ".join(generate_sentence(0) for _ in range(4))) for i in range(150)]
    actual = licenses.find_template_matches(
        documents(spark, rows), templates, threshold
    ).drop("doc_key", "block_text")
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in brute_force_matches(text, templates, threshold)
    ]
    assert expected and bag(actual) == bag(expected)


def test_tokenizes_without_slow_regex_character_ranges(spark):
    assert "-" not in licenses.WORD_PATTERN
    # Synthetic text with every ASCII character and some non-ASCII characters.
    text = "x".join([*map(chr, range(0xC0)), "é", "\u2003", "語", "\U0001f600"])
    assert collect_rows(
        documents(spark, [(1, text)]).select(licenses.words(F.col("text")))
    ) == [(words(text),)]


def test_sorts_words_by_corpus_frequency(spark):
    docs = documents(spark, [(1, "the mit the"), (2, "The license, a license")])
    assert licenses.sort_by_corpus_frequency(
        docs, {"the", "mit", "license", "gnu"}
    ) == ["gnu", "mit", "license", "the"]


def test_empty_phrases_and_templates_produce_no_matches(spark):
    assert collect_rows(
        licenses.scan_licenses(documents(spark, [(1, "cc by")]), (), ())
    ) == [(1, 2, [], [], 0.0)]
