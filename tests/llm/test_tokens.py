"""Tests for token counting, encoding and decoding against the reference tokenizer libraries."""

import json
import os
import random
import re
import struct
import sys
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, normalizers

from tests.helpers import bag, create_df, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, sha256, read_input_rows
from tillhouse.llm import bpe, jobs, pieces, token_counts
from tillhouse.llm.bpe_trie import TrieEncoder, trie_branches
from tillhouse.llm.tokenizer_files import WHITE_SPACE, TokenizerFile

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "<|endoftext|>",
    "the",
    "aa",
    "12",
    "!",
]
EDGE_CASE_FRAGMENTS += ["Σ", "É", "\N{COMBINING RING ABOVE}"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name):
    return (
        SentencePieceProcessor(model_file=path(name))
        if name == PIECES
        else Tokenizer.from_file(path(name))
    )


@cache
def coders(name):
    return bpe.TextEncoder(TokenizerFile.read(name)), bpe.TextDecoder(
        TokenizerFile.read(name)
    )


def reference_encode(name, text):
    if name == PIECES:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def reference_round_trip(name, text):
    ids = reference_encode(name, text)
    return (
        len(ids),
        struct.pack(f"<{len(ids)}I", *ids),
        library(name).decode(ids, skip_special_tokens=False),
    )


def test_whitespace_characters_match_reference():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    assert normalizers.Replace(Regex(r"\S+"), "").normalize_str(all_chars) == "".join(
        re.findall(f"[{WHITE_SPACE}]", all_chars)
    )


@settings(max_examples=400, deadline=None)
@given(st.sampled_from([BYTES, WORDS]), TEXTS)
def test_round_trip_matches_reference_for_arbitrary_text(name, text):
    encoder, decoder = coders(name)
    assert (*encoder([text]), *decoder(encoder([text]))) == reference_round_trip(
        name, text
    )[1:]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ]
    reference_model = models.BPE(vocabulary, merges)
    encoded = dict(
        TrieEncoder({"type": "BPE", "vocab": vocabulary, "merges": merges}).encode(
            words
        )
    )
    assert encoded == {
        word: [token.id for token in reference_model.tokenize(word)] for word in words
    }


def test_trie_branches_share_common_prefixes():
    assert list(trie_branches(["tea", "to", "team", "ten"])) == [
        (0, "tea"),
        (3, "team"),
        (2, "ten"),
        (1, "to"),
    ]


def test_arrow_cache_computes_each_string_once():
    cache_misses = []
    arrow_cache = pieces.ArrowCache(
        lambda strings: cache_misses.extend(strings) or list(map(len, strings)),
        pa.int64(),
    )
    assert arrow_cache(pieces.split_into_pieces(["a bb bb", "", "a"])).to_pylist() == [
        [1, 3, 3],
        [],
        [1],
    ]
    assert arrow_cache(pieces.split_into_pieces(["ccc bb\n"])).to_pylist() == [
        [3, 3, 1]
    ]
    assert cache_misses == ["a", " bb", "ccc", "\n"]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_BYTES", 40)
    for text in ["one two<|endoftext|>", "one two three", "<|endoftext|> two"]:
        assert coders(BYTES)[0]([text]) == [reference_round_trip(BYTES, text)[1]]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_latin1_tokenization_matches_reference(name):
    text = " ".join(
        f"{context}{chr(code_point)}{context} {chr(code_point)}"
        for code_point in range(256)
        for context in ("a", "7", "!", "'S")
    )
    assert coders(name)[0]([text]) == [reference_round_trip(name, text)[1]]


def test_encoding_job_matches_reference(spark, sample_dir):
    round_trips = [
        (doc_id, *reference_round_trip(WORDS, text))
        for doc_id, text in read_input_rows(sample_dir)
    ]
    expected = [
        (doc_id, n_tokens, sha256(ids), sha256(text))
        for doc_id, n_tokens, ids, text in round_trips
    ]
    assert bag(jobs.bpe_round_trip(spark, sample_dir)) == bag(expected)


def test_edge_case_encoding_matches_reference(spark):
    rows = [*make_edge_case_rows(), (1, "hahaha" * 20_000)]
    encoded_df = bpe.encode(documents(spark, rows), WORDS, with_decoded=True)
    assert bag(encoded_df) == bag(
        [(doc_id, *reference_round_trip(WORDS, text)) for doc_id, text in rows]
    )


def test_byte_level_round_trip_is_lossless(spark):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, make_edge_case_rows()), path(BYTES)), path(BYTES)
    )
    assert bag(decoded_df) == bag(
        [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    )


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    encoded_df = create_df(
        spark,
        [(1, None), (2, struct.pack("<2I", 10**6, reference_encode(WORDS, "a")[0]))],
        "doc_id long, ids binary",
    )
    assert sorted(collect_rows(bpe.decode(encoded_df, WORDS))) == [
        (1, ""),
        (2, "a</w>"),
    ]


def test_unsupported_tokenizer_counts_full_text_and_raises_on_encode(spark, tmp_path):
    config = json.loads(TokenizerFile.read(BYTES).content)
    tokenizer_path = tmp_path / "other.json"
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_path.write_text(json.dumps(config))
    docs = documents(spark, [(1, "lines\nof\nwords")])
    text = "lines\nof\nwords"
    counts_df = token_counts.count_tokens(
        docs, str(tokenizer_path), f"{tmp_path}/cache"
    )
    assert counts_df.first().n_tokens == len(
        Tokenizer.from_file(str(tokenizer_path)).encode(text)
    )
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(docs, str(tokenizer_path))


def test_token_count_job_matches_reference(spark, sample_dir):
    counts = [
        (doc_id, len(text.encode()), len(reference_encode(BYTES, text)))
        for doc_id, text in read_input_rows(sample_dir)
    ]
    assert bag(jobs.document_token_counts(spark, sample_dir)) == bag(
        [(*row, row[2] > 1024, False) for row in counts]
    )


def test_shared_cache_isolates_counts_by_tokenizer(hostile_spark, tmp_path):
    for name in (BYTES, WORDS, PIECES):
        counts_df = token_counts.count_tokens(
            documents(hostile_spark, make_edge_case_rows()), name, str(tmp_path)
        )
        expected = [
            (
                doc_id,
                len((text or "").encode()),
                len(reference_encode(name, text)),
                False,
            )
            for doc_id, text in make_edge_case_rows()
        ]
        assert bag(counts_df) == bag(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_with_cache(*texts):
        counts_df = token_counts.count_tokens(
            documents(spark, list(enumerate(texts))), BYTES, str(tmp_path)
        )
        return [row[2:] for row in sorted(collect_rows(counts_df))], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert count_with_cache("a b", "a b", None, "") == (
        [(2, False), (2, False), (0, False), (0, False)],
        2,
    )
    assert count_with_cache("a b", "a  b", "a  b") == (
        [(2, True), (3, False), (3, False)],
        3,
    )
    assert count_with_cache("a  b", None) == ([(3, True), (0, True)], 3)
    assert len(list(tmp_path.glob("tokenizer=*/batch=*"))) == 2
