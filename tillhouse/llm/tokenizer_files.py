"""Load tokenizer files and check whether their input can be split without changing the tokens."""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# The characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Byte-level pre-tokenization patterns: the first keeps a word's leading space, the second excludes whitespace.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Preprocessing steps that, with these options, are unaffected by splitting at the start of a whitespace run.
PIECEWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer, shipped to executors with the job, and the name of the library that loads it."""

    content: bytes
    library: str

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a local ``.json`` or ``.model`` file. A bare filename is resolved against ``$TOKENIZER_DIR``."""
        resolved_path = (
            Path(path)
            if os.sep in str(path)
            else Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        )
        if resolved_path.suffix not in LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in one of {sorted(LIBRARIES)}, unlike {path}"
            )
        return cls(resolved_path.read_bytes(), LIBRARIES[resolved_path.suffix])

    def version(self) -> str:
        """Return a digest of everything that affects tokenization: the file content and the library version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def load(self):
        """Load the library's native tokenizer with truncation and padding disabled."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            return SentencePieceProcessor(model_proto=self.content)
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def is_piecewise(self) -> bool:
        """Return whether this is a byte-level tokenizer whose input can be split before any whitespace run."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        steps = get_preprocessing_steps(config)
        return (
            all(
                any(
                    supported_step.items() <= step.items()
                    for supported_step in PIECEWISE_STEPS
                )
                for step in steps
            )
            and any(step["type"] == "Split" or step.get("use_regex") for step in steps)
            and steps[-1]["type"] == "ByteLevel"
            and all(map(_is_plain_token, config["added_tokens"]))
        )


def get_preprocessing_steps(config: dict) -> list[dict]:
    """Return the normalizers and pre-tokenizers of a tokenizer config in execution order."""
    stages = (config["normalizer"], "normalizers"), (
        config["pre_tokenizer"],
        "pretokenizers",
    )
    return [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]


def _is_plain_token(added: dict) -> bool:
    """Return whether an added token is matched literally and has no whitespace, so it cannot span pieces."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(added[option] for option in options) and not re.search(
        f"[{WHITE_SPACE}]", added["content"]
    )
