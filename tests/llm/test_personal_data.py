"""Test PII detection rules against reference regexes, and pattern bootstrapping on synthetic contexts.

All addresses, numbers and identifiers in this module are synthetic.
"""

import random
import re

from tests.helpers import bag, create_df, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    sha256,
    read_input_rows,
)
from tillhouse.llm import jobs
from tillhouse.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapConfig,
    find_personal_data,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans(result):
    return [
        (doc_id, tuple(tuple(span.values()) for span in doc_spans))
        for doc_id, doc_spans in collect_rows(result)
    ]


def discovered(spark, texts, **options):
    span_rows = spans(
        find_personal_data(documents(spark, list(enumerate(texts))), **options)
    )
    return {
        texts[doc_id][start:end]
        for doc_id, doc_spans in span_rows
        for kind, start, end in doc_spans
        if kind == DISCOVERED_KIND
    }


def test_job_matches_reference_rules(spark, sample_dir):
    result = {
        row[0]: row[1:]
        for row in collect_rows(jobs.personal_data_spans(spark, sample_dir))
    }
    for doc_id, text in read_input_rows(sample_dir):
        expected_spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert result[doc_id][:5] == (
            *[
                sum(span[0] == kind for span in expected_spans)
                for kind in REFERENCE_RULES
            ],
            sha256(serialized_spans),
        )
        assert result[doc_id][5].startswith(serialized_spans)


def test_random_and_edge_case_texts_match_reference_rules(hostile_spark):
    fragments = "a@b.c @ . - + 0 255 256 1.2.3.4 0007. 4111111111111111 4111-1111 +1 (555) 555-0100 😀 é _ %".split()
    fragments += [" ", "\n"]
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 30)))) for i in range(1500)
    ]
    span_rows = spans(find_personal_data(documents(hostile_spark, rows)))
    rule_span_rows = [
        (doc_id, tuple(span for span in doc_spans if span[0] != DISCOVERED_KIND))
        for doc_id, doc_spans in span_rows
    ]
    assert bag(rule_span_rows) == bag(
        [(doc_id, tuple(find_reference_spans(text))) for doc_id, text in rows]
    )
    assert {span[0] for _, doc_spans in rule_span_rows for span in doc_spans} == set(
        REFERENCE_RULES
    )


def test_handles_long_runs_and_many_matches_without_overflow_or_slowdown(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "1 " * 100_000,
        "😀 a@b.org " * 20_000,
    ]
    spans_by_doc_id = dict(
        spans(find_personal_data(documents(spark, list(enumerate(texts)))))
    )
    assert [spans_by_doc_id[doc_id] for doc_id in range(4)] == [
        (),
        (),
        (("email", 0, 200_003),),
        (),
    ]
    assert spans_by_doc_id[4] == tuple(
        ("email", 10 * i + 2, 10 * i + 9) for i in range(20_000)
    )


def test_bootstrapping_iteratively_discovers_identifiers_from_seeds(hostile_spark):
    filler = iter(generate_words("filler", 400))
    emails = [f"user{i}@example.org" for i in range(30)]
    handles = [f"handle_{i:03}" for i in range(9)]
    texts = [
        f"{next(filler)} reach me at {value} {next(filler)}"
        for value in emails + handles
    ]
    texts += [
        f"{next(filler)} my login: {value} {next(filler)}"
        for value in [*handles, "zq-77-beta"]
    ]
    part_numbers = [f"AB-{i}000" for i in range(9)]
    texts += [
        f"{next(filler)} see part {value} {next(filler)}"
        for value in [emails[0], *part_numbers]
    ]
    assert discovered(
        hostile_spark, texts, bootstrap=BootstrapConfig(turns=1, min_confidence=0.5)
    ) == set(handles)
    assert discovered(
        hostile_spark, texts, bootstrap=BootstrapConfig(min_confidence=0.5)
    ) == {*handles, "zq-77-beta"}


def test_known_values_seed_bootstrapping_and_invalid_values_are_excluded(spark):
    accounts = [f"ACC-{i:05}" for i in range(20)]
    texts = [
        f"account number {value} is due"
        for value in [*accounts, "ACC-99999", "4111111111111112", "999.1.1.1"]
    ]
    known_values = create_df(
        spark, [(value,) for value in [*accounts, None]], "value string"
    )
    assert discovered(spark, texts) == set()
    assert discovered(spark, texts, known=known_values) == {*accounts, "ACC-99999"}


def test_duplicate_documents_do_not_increase_pattern_support(spark):
    assert (
        discovered(
            spark,
            ["write to ann@example.org today"] * 200 + ["write to room-101b today"],
        )
        == set()
    )


def test_known_value_is_flagged_unless_it_overlaps_a_rule_match(spark):
    texts = ["call +1 (555) 555-0100 or 555-0100, 555-0100"]
    known_values = create_df(spark, [("555-0100",)], "value string")
    ((_, doc_spans),) = spans(
        find_personal_data(documents(spark, list(enumerate(texts))), known_values)
    )
    assert doc_spans == (
        ("phone", 5, 22),
        (DISCOVERED_KIND, 26, 34),
        (DISCOVERED_KIND, 36, 44),
    )
