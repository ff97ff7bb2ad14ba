"""Byte-pair encoding and decoding of a corpus, matching the output of the ``tokenizers`` library.

Each task collects the uncached words in a batch of texts, encodes them in one trie traversal, and builds each
text's token ids from its cache. The library is only used to normalise and pre-tokenize uncached pieces of text
that are not printable Latin-1. There is no shuffle, and a failed task can simply be retried.

Token ids are stored as training jobs read them: in one binary value, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Worker, map_batch_slices
from tillhouse.llm.bpe_trie import TrieEncoder
from tillhouse.llm.corpus import texts
from tillhouse.llm.pieces import ArrowCache, split_into_pieces
from tillhouse.llm.tokenizer_files import (
    BYTE_LEVEL_PATTERN,
    WORD_PATTERN,
    TokenizerFile,
    get_preprocessing_steps,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# Prefix that distinguishes special tokens from regular words; it is not in the byte-level alphabet.
SPECIAL_TOKEN_MARKER = " "
# Printable Latin-1 is already normalised, and its character classes and casing are stable across Unicode versions.
PRINTABLE_PIECE_PATTERN = re.compile(r" ?[!-~\xa1-\xff]+")


def encode(
    docs: DataFrame, tokenizer_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, ids)``, optionally adding the round-tripped text as ``decoded``.

    No special tokens are added, but any present in the text are recognised. A null or empty text has no tokens.
    The tokenizer must be a byte-level BPE whose words end at whitespace; any other is rejected.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_file = _load_supported_tokenizer(tokenizer_path)

    def create_worker() -> Worker:
        encoder = TextEncoder(tokenizer_file)
        decoder = TextDecoder(tokenizer_file) if with_decoded else None

        def encode_batch(batch: pa.RecordBatch) -> list:
            encoded = encoder(batch["text"].to_pylist())
            columns = [
                [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded],
                encoded,
            ]
            return [*columns, decoder(encoded)] if decoder else columns

        return encode_batch

    added_schema = "n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batch_slices(
        texts(docs).drop("doc_key"), create_worker, ["doc_id"], added_schema
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, text)``.

    Special tokens are preserved, unknown ids are skipped, and null decodes to an empty string.
    """
    tokenizer_file = _load_supported_tokenizer(tokenizer_path)

    def create_worker() -> Worker:
        decoder = TextDecoder(tokenizer_file)
        return lambda batch: [decoder(batch["ids"].to_pylist())]

    ids_df = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_batch_slices(
        ids_df, create_worker, ["doc_id"], "text string", sized_by="ids"
    )


class WordSplitter:
    """Pre-tokenizes text into byte-level words, prefixing special tokens with ``SPECIAL_TOKEN_MARKER``."""

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        config = json.loads(tokenizer_file.content)
        tokenizer = tokenizer_file.load()
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self._special_token = re.compile(f"({longest_first or '(?!)'})")

        steps = get_preprocessing_steps(config)
        patterns = [WORD_PATTERN for step in steps if step["type"] == "Split"]
        patterns += [BYTE_LEVEL_PATTERN for step in steps if step.get("use_regex")]
        self._plain_word = regex.compile(patterns[0]) if len(patterns) == 1 else None
        self._lowers = {"type": "Lowercase"} in steps
        self._spelling = {
            byte: character for character, byte in _build_byte_alphabet().items()
        }

    def words(self, piece: str) -> tuple[str, ...]:
        """Split one piece of text into words."""
        if (
            self._plain_word
            and PRINTABLE_PIECE_PATTERN.fullmatch(piece)
            and not self._special_token.search(piece)
        ):
            return tuple(
                map(
                    self._spelled,
                    self._plain_word.findall(piece.lower() if self._lowers else piece),
                )
            )
        return tuple(
            word
            for part in self._special_token.split(piece)
            for word in self._by_library(part)
        )

    def _spelled(self, word: str) -> str:
        return (
            word
            if word.isascii() and word[0] != " "
            else word.encode().decode("latin-1").translate(self._spelling)
        )

    def _by_library(self, part: str) -> list[str]:
        if part in self.special:
            return [SPECIAL_TOKEN_MARKER + part]
        normalized = self._normalizer.normalize_str(part) if self._normalizer else part
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]


class TextEncoder:
    """Encodes texts as packed token ids, reusing bounded caches of pieces and words across calls."""

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        self._splitter = WordSplitter(tokenizer_file)
        self._trie = TrieEncoder(json.loads(tokenizer_file.content)["model"])
        self._pieces, self._words = ArrowCache(
            self._encode_pieces, pa.binary()
        ), ArrowCache(self._encode_words, pa.binary())

    def __call__(self, text_batch: Sequence[str]) -> list[bytes]:
        return pc.binary_join(
            self._pieces(split_into_pieces(text_batch)), b""
        ).to_pylist()

    def _encode_pieces(self, pieces: Sequence[str]) -> pa.Array:
        words = pa.array(map(self._splitter.words, pieces), pa.list_(pa.string()))
        return pc.binary_join(self._words(words), b"")

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        packed = {
            SPECIAL_TOKEN_MARKER + token: _pack_ids([token_id])
            for token, token_id in self._splitter.special.items()
        }
        packed |= {
            word: _pack_ids(ids)
            for word, ids in self._trie.encode(
                word for word in words if word not in packed
            )
        }
        return [packed[word] for word in words]


class TextDecoder:
    """Decodes packed token ids, concatenating bytes for a byte-level decoder or else joining tokens with spaces."""

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        config = json.loads(tokenizer_file.content)
        vocabulary = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = _build_byte_alphabet() if config["decoder"] else {}
        self._separator = b"" if config["decoder"] else b" "
        self._spellings = np.full(max(vocabulary.values()) + 1, b"", object)
        for token, token_id in vocabulary.items():
            self._spellings[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

    def __call__(self, encoded: Sequence[bytes]) -> list[str]:
        return [self._text(np.frombuffer(ids, TOKEN_ID_DTYPE)) for ids in encoded]

    def _text(self, ids: np.ndarray) -> str:
        token_bytes = self._spellings[ids[ids < len(self._spellings)]]
        return self._separator.join(token_bytes.tolist()).decode(errors="replace")


def _load_supported_tokenizer(path: str) -> TokenizerFile:
    tokenizer_file = TokenizerFile.read(path)
    if not tokenizer_file.is_piecewise():
        raise ValueError(
            f"{path} is not a byte-level tokenizer whose words end at white space"
        )
    decoder = json.loads(tokenizer_file.content)["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"{path} has an unsupported decoder, {decoder['type']}")
    return tokenizer_file


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_byte_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own byte, and code points from U+0100 to the other bytes in order."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
