"""License detection using an exact set-similarity join between text blocks and notice templates.

A block is a sentence, regardless of line wrapping. It matches a template if it contains at least ``threshold``
of the template's distinct words. Both sides sort their words by ascending corpus frequency, and three filters
then prune candidate pairs with no false negatives:

* prefix: the rarest shared word must be in the prefix of both lists, so only prefix words are used as join keys;
* length: the block must contain at least as many vocabulary words as the template's minimum overlap;
* position: at least that many words must remain from the join key onward.

The templates are passed in memory, so their index is broadcast and no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import materialize_and_clean_shuffle, texts
from tillhouse.llm.expressions import find_all_matches, positions
from tillhouse.llm.license_notices import PHRASES, TEMPLATES
from tillhouse.sources.datasets import create_local_df

# Enumerate the characters so Java's regex engine uses one table lookup; ranges cost several calls per character.
SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if chr(code) not in ascii_lowercase + digits
)
# Matches runs of ASCII letters, digits and any non-ASCII characters. Expects lowercase text.
WORD_PATTERN = f"[^{SEPARATORS}]+"
BLOCK_END_PATTERN = r"[.!?]\s|\n[\x20\t\r]*+\n"
THRESHOLD = 0.9
INDEX_SCHEMA = "word string, template int, label string, template_words array<string>, required int"

LabelledTexts = Sequence[tuple[str, str]]


def words(text: Column) -> Column:
    """Tokenize a text column into an array of lowercase words."""
    return find_all_matches(F.lower(text), WORD_PATTERN)


def sort_by_corpus_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Return ``vocabulary`` sorted by ascending word frequency across ``docs``."""
    occurrences = texts(docs).select(F.explode(words(F.col("text"))).alias("word"))
    counts = dict(
        occurrences.filter(F.col("word").isin(sorted(vocabulary)))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def find_template_matches(
    docs: DataFrame, templates: LabelledTexts = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, doc_key, block, block_text, template, label, containment)`` for each match in each row.

    ``templates`` contains ``(text, label)`` pairs. Template and block indices are zero-based. A template with
    no words never matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    word_sets = [set(_tokenize(text)) for text, _ in templates]
    sorted_vocab = sort_by_corpus_frequency(docs, set().union(*word_sets))
    index_rows = []
    for template_id, (word_set, (_, label)) in enumerate(zip(word_sets, templates)):
        sorted_words = [word for word in sorted_vocab if word in word_set]
        min_overlap = math.ceil(Fraction(str(threshold)) * len(sorted_words))
        index_rows += [
            (word, template_id, label, sorted_words, min_overlap)
            for word in sorted_words[: len(sorted_words) - min_overlap + 1]
        ]
    prefix_index = create_local_df(
        docs.sparkSession, index_rows, StructType.fromDDL(INDEX_SCHEMA)
    )

    global_min_overlap = min((row[-1] for row in index_rows), default=1)
    blocks = _split_into_blocks(
        docs, sorted_vocab, prefix_words=sorted({row[0] for row in index_rows})
    )
    prefix = F.slice(
        "known", 1, F.greatest(F.size("known") - global_min_overlap + 1, F.lit(0))
    )
    length_filter = F.size("known") >= F.col("required")
    position_filter = F.size("known") - F.col("position") >= F.col("required")
    candidates = (
        blocks.select("*", F.posexplode(prefix).alias("position", "word"))
        .join(F.broadcast(prefix_index), "word")
        .filter(length_filter & position_filter)
    )
    shared_words = F.array_intersect("template_words", "known")
    # Deduplicate pairs that share several prefix words by keeping only the row for the rarest word.
    verified = candidates.filter(
        (F.size(shared_words) >= F.col("required"))
        & (F.get(shared_words, 0) == F.col("word"))
    )
    containment = (F.size(shared_words) / F.size("template_words")).alias("containment")
    return verified.select(
        "doc_id", "doc_key", "block", "block_text", "template", "label", containment
    )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Detect license notices and return ``(doc_id, n_words, places, labels, score)`` for each row.

    ``places`` contains a ``(word, label)`` struct for each phrase occurrence, where ``word`` is the zero-based
    word offset. ``labels`` contains the sorted, distinct labels from ``places`` and ``find_template_matches``.
    ``score`` is the highest containment of any template match, or 0 if there is none. Null or empty text
    yields no words, phrase occurrences or labels.

    Texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    matches_by_doc = find_template_matches(docs, templates, threshold).groupBy(
        "doc_key"
    )
    match_summary = materialize_and_clean_shuffle(
        matches_by_doc.agg(
            F.collect_set("label").alias("matched"), F.max("containment").alias("score")
        )
    )
    tokenized = texts(docs).withColumn("words", words(F.col("text")))
    phrase_matches = tokenized.select(
        "doc_id",
        "doc_key",
        F.size("words").cast("long").alias("n_words"),
        _find_phrase_occurrences(phrases).alias("places"),
    )
    labels = F.array_union("places.label", F.coalesce("matched", _word_array([])))
    return phrase_matches.join(match_summary, "doc_key", "left").select(
        "doc_id",
        "n_words",
        "places",
        F.sort_array(labels).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _word_array(values: Sequence[str]) -> Column:
    return find_all_matches(F.lit(" ".join(values)), WORD_PATTERN)


def _split_into_blocks(
    docs: DataFrame, sorted_vocab: Sequence[str], prefix_words: Sequence[str]
) -> DataFrame:
    """Split texts into blocks, skipping texts that contain no prefix word.

    The ``known`` column lists each block's vocabulary words in ``sorted_vocab`` order.
    """
    candidate_docs = texts(docs).filter(
        F.arrays_overlap(words(F.col("text")), _word_array(prefix_words))
    )
    blocks = candidate_docs.select(
        "doc_id",
        "doc_key",
        F.posexplode(F.split("text", BLOCK_END_PATTERN)).alias("block", "block_text"),
    )
    return blocks.withColumn(
        "known",
        F.array_intersect(_word_array(sorted_vocab), words(F.col("block_text"))),
    )


def _find_phrase_occurrences(phrases: LabelledTexts) -> Column:
    """Return a ``(word, label)`` struct for each phrase occurrence in the ``words`` column, sorted by offset."""
    empty_array = F.array().cast("array<struct<word: long, label: string>>")

    def match_phrase(phrase_words: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                [
                    F.get("words", start + offset) == word
                    for offset, word in enumerate(phrase_words)
                ],
            )

        starts = F.filter(positions(F.size("words")), matches_at)
        matches = F.transform(
            starts,
            lambda start: F.struct(
                start.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )
        return F.when(
            reduce(and_, [F.array_contains("words", word) for word in phrase_words]),
            matches,
        ).otherwise(empty_array)

    matches_per_phrase = [
        match_phrase(phrase_words, label)
        for text, label in phrases
        if (phrase_words := _tokenize(text))
    ]
    return F.sort_array(F.concat(empty_array, *matches_per_phrase))
