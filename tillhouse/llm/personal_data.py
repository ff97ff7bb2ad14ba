"""PII detection using rules and pattern bootstrapping, implemented with built-in DataFrame functions only.

Rules detect email addresses, IP addresses, card numbers and phone numbers, which serve as seeds. The context
words around a seed, or around any candidate identifier, form lexical patterns such as ``reach me at {}``.
Patterns and the values they match form a bipartite graph, which is scored iteratively:

* a pattern's confidence is the mean score of its distinct values, smoothed to penalize low support;
* a value matched by a high-confidence pattern receives that confidence times a decay factor, and propagates
  its score to its other patterns in the next iteration.

Texts are scanned once. Only mentions and the graph are shuffled, and skewed values and patterns are salted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import materialize_and_clean_shuffle, texts
from tillhouse.llm.expressions import let, find_all_matches, positions, running_sums
from tillhouse.operators.joins import KeySkewProfile, skew_join

# The regexes are possessive and match only from the start of a run, so long runs take linear time and no extra stack.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
# Matches tokens of six or more characters that contain a digit or an at sign.
CANDIDATE_PATTERN = r"(?<![\p{L}\w@.+/-])(?=[\w.+/-]*?[0-9@])[\w@+][\w@.+/-]{4,}\w"
DISCOVERED_KIND = "identifier"
CONTEXT_CHARACTERS = 48
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern scoring settings. ``prior`` is a pseudocount of zero-score values added to every pattern."""

    turns: int = 3
    min_confidence: float = 0.7
    prior: float = 2.0
    decay: float = 0.95


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_card_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(13, 19)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(find_all_matches(F.reverse(value), "[0-9]"), luhn_term)
    return _has_card_length(value) & (
        F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _always_valid(_: Column) -> Column:
    return F.lit(True)


RULES = {
    "email": (EMAIL_PATTERN, _always_valid),
    "ip": (IP_PATTERN, _is_ip),
    "card": (CARD_PATTERN, _is_card),
    "phone": (PHONE_PATTERN, _is_phone),
}


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Detect PII and return ``(doc_id, spans)`` for each row.

    Each span is ``(kind, start, end)``, with offsets in code points and ``end`` exclusive. Spans from ``RULES``
    come first, grouped by kind and ordered by start. They are the leftmost non-overlapping matches of each kind
    that pass validation. Bootstrapped spans follow with kind ``identifier`` and never overlap a rule-based span.
    ``known`` can supply additional seeds, such as account numbers, in a ``value`` column. Null or empty text
    yields no spans. Duplicate texts and rows add no evidence for a pattern.

    Texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    doc_mentions = materialize_and_clean_shuffle(
        texts(docs).select(
            "doc_id", "doc_key", _extract_all_mentions(F.col("text")).alias("mentions")
        )
    )
    mentions = doc_mentions.select("doc_key", F.inline("mentions"))
    scores = score_values(
        build_pattern_graph(mentions), _build_seed_scores(mentions, known), bootstrap
    )
    candidates = mentions.filter(F.col("kind") == DISCOVERED_KIND).select(
        "doc_key", "value", "kind", "start", "end"
    )
    discovered = (
        skew_join(candidates, scores.filter(F.col("score") > 0), ["value"], "left_semi")
        .groupBy("doc_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias(
                "discovered"
            )
        )
    )
    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"] != DISCOVERED_KIND),
        lambda mention: mention.dropFields("value", "before", "after"),
    )
    spans = F.concat("by_rule", F.coalesce("discovered", F.array().cast(SPANS_SCHEMA)))
    doc_rule_spans = doc_mentions.select(
        "doc_id", "doc_key", rule_spans.alias("by_rule")
    )
    return doc_rule_spans.join(
        materialize_and_clean_shuffle(discovered), "doc_key", "left"
    ).select("doc_id", spans.alias("spans"))


def build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Return the distinct ``(pattern, value)`` edges of the bipartite graph.

    A pattern consists of one or two words before a mention, one word on each side, or two words after.
    """
    before, after = (
        F.regexp_replace(F.regexp_replace(F.lower(side), r"\s+", " "), "[0-9]+", "0")
        for side in ("before", "after")
    )
    one_before = F.regexp_substr(before, F.lit(r"\p{L}++\P{L}*+\z"))
    two_before = F.regexp_substr(before, F.lit(r"\p{L}++\P{L}++\p{L}++\P{L}*+\z"))
    one_after = F.regexp_substr(after, F.lit(r"^\P{L}*+\p{L}++"))
    two_after = F.regexp_substr(after, F.lit(r"^\P{L}*+\p{L}++\P{L}++\p{L}++"))
    placeholder = F.lit("{}")
    patterns = F.array(
        F.concat(one_before, placeholder),
        F.concat(two_before, placeholder),
        F.concat(one_before, placeholder, one_after),
        F.concat(placeholder, two_after),
    )
    return (
        mentions.select(F.explode(patterns).alias("pattern"), "value")
        .dropna()
        .distinct()
    )


def score_values(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Propagate scores from ``seeds`` and return ``(value, score)`` for the seeds and every value reached.

    Seed scores stay fixed.
    """
    graph = materialize_and_clean_shuffle(graph)
    value_skew = KeySkewProfile(graph, ["value"])
    pattern_skew = KeySkewProfile(graph, ["pattern"])
    scores = seed_scores = materialize_and_clean_shuffle(
        seeds.withColumn("is_seed", F.lit(True))
    )
    previous_count = scores.count()
    for _ in range(bootstrap.turns):
        confident_patterns = (
            skew_join(graph, scores, ["value"], "left", spread=value_skew)
            .groupBy("pattern")
            .agg(
                (
                    F.sum(F.col("score").cast("decimal(8, 7)"))
                    / (F.count("*") + bootstrap.prior)
                ).alias("confidence")
            )
            .filter(F.col("confidence") >= bootstrap.min_confidence)
        )
        propagated_scores = skew_join(
            graph, confident_patterns, ["pattern"], spread=pattern_skew
        ).select(
            "value",
            (F.col("confidence") * bootstrap.decay).alias("score"),
            F.lit(False).alias("is_seed"),
        )
        updated_score = F.coalesce(
            F.max(F.when(F.col("is_seed"), F.col("score"))), F.max("score")
        )
        scores = materialize_and_clean_shuffle(
            propagated_scores.unionByName(seed_scores)
            .groupBy("value")
            .agg(updated_score.alias("score"))
        )
        current_count = scores.count()
        if current_count == previous_count:
            break
        previous_count = current_count
    return scores.select("value", "score")


def _build_seed_scores(mentions: DataFrame, known: DataFrame | None) -> DataFrame:
    """Score rule matches and ``known`` values as 1, and IP- or card-like values that fail validation as 0."""
    value = F.col("value")
    is_rule_match = F.col("kind") != DISCOVERED_KIND
    is_invalid_ip = value.rlike(f"^{IP_PATTERN}$") & ~_is_ip(value)
    is_invalid_card = (
        value.rlike(f"^{CARD_PATTERN}$") & _has_card_length(value) & ~_is_card(value)
    )
    seeds = mentions.filter(is_rule_match | is_invalid_ip | is_invalid_card).select(
        value, is_rule_match.cast("double").alias("score")
    )
    if known is not None:
        seeds = seeds.union(
            known.filter(value.isNotNull()).select(value.cast("string"), F.lit(1.0))
        )
    return seeds.groupBy("value").agg(F.max("score").alias("score"))


def _extract_all_mentions(text: Column) -> Column:
    """Return all rule-based mentions, followed by the candidate identifiers that do not overlap them."""
    rule_mentions = F.concat(
        *[_extract_mentions(text, kind, *rule) for kind, rule in RULES.items()]
    )
    candidates = _extract_mentions(
        text, DISCOVERED_KIND, CANDIDATE_PATTERN, _always_valid
    )
    all_mentions = let(
        rule_mentions,
        lambda spans: F.concat(
            spans,
            let(candidates, lambda tokens: _filter_non_overlapping(tokens, spans)),
        ),
    )
    return F.when(text.rlike("[0-9@]"), all_mentions).otherwise(F.array())


def _extract_mentions(
    text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return a ``(kind, start, end, value, before, after)`` struct for each valid match.

    Spark does not expose match offsets, so end offsets are computed as a running sum of gap and match lengths.
    """

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_mention(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(running_sums(segment_lengths), build_mention)

    parts = F.struct(
        find_all_matches(text, pattern).alias("values"),
        F.split(text, pattern).alias("gaps"),
    )
    return F.filter(
        let(parts, locate_matches), lambda mention: is_valid(mention["value"])
    )


def _filter_non_overlapping(candidates: Column, spans: Column) -> Column:
    """Return the candidates that do not overlap any span. ``candidates`` must be sorted by offset.

    A candidate has no overlap if every span that starts before its end also ends at or before its start.
    """
    start_counts = _count_up_to(
        spans["start"], F.transform(candidates["end"], lambda end: end - 1)
    )
    end_counts = _count_up_to(spans["end"], candidates["start"])
    is_disjoint = F.zip_with(
        start_counts, end_counts, lambda n_started, n_ended: n_started == n_ended
    )
    return let(is_disjoint, lambda mask: F.filter(candidates, lambda _, i: mask[i]))


def _count_up_to(points: Column, limits: Column) -> Column:
    """Count the ``points`` at or below each limit by sorting both arrays together. ``limits`` must be ascending."""

    def count_preceding_points(merged: Column) -> Column:
        limit_positions = F.filter(
            positions(F.size(merged)), lambda i: merged[i] % 2 == 1
        )
        return F.transform(
            limit_positions,
            lambda position, n_preceding_limits: position - n_preceding_limits,
        )

    even_points = F.transform(points, lambda point: point.cast("long") * 2)
    odd_limits = F.transform(limits, lambda limit: limit.cast("long") * 2 + 1)
    return let(F.sort_array(F.concat(even_points, odd_limits)), count_preceding_points)
