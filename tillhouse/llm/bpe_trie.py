"""Batch byte-pair encoding of words using a depth-first trie traversal.

A string's encoding is the encoding of a prefix followed by one last token. That token is the only suffix of
the string that would not merge with the last token of the remaining prefix (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Each trie node therefore needs just one token id as its state, derived
from the states of its ancestors, and a shared prefix is encoded only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

# Code point offset added to a word's last character when the vocabulary uses an end-of-word suffix.
WORD_END = 0x10000
NO_TOKEN = -1
PAIR_CACHE_SIZE = 1 << 15


def trie_branches(paths: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Traverse the trie of distinct ``paths`` depth-first, yielding ``(branch depth, path)`` for each path."""
    previous = ""
    for path in sorted(paths):
        depth = 0
        for char, previous_char in zip(path, previous):
            if char != previous_char:
                break
            depth += 1
        yield depth, path
        previous = path


class TrieEncoder:
    """Encodes words with the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict) -> None:
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"the model must be plain BPE, not {model['type']} with {unsupported}"
            )
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        token_paths = {
            token_id: token for token, token_id in vocabulary.items() if len(token) == 1
        }
        if self._suffix:
            token_paths |= {
                vocabulary[symbol + self._suffix]: self._path(symbol)
                for symbol in token_paths.values()
            }

        vocab_size = max(vocabulary.values()) + 1
        self._ranks = [-1] * vocab_size
        self._parts = [(NO_TOKEN, NO_TOKEN)] * vocab_size
        self._merges: list[dict[int, int]] = [{} for _ in range(vocab_size)]
        reachable = set(token_paths)
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if (
                token in token_paths
                or left not in token_paths
                or right not in token_paths
            ):
                raise ValueError(
                    f"merge {rank} must make a new token out of earlier ones"
                )
            token_paths[token] = token_paths[left] + token_paths[right]
            self._ranks[token], self._parts[token], self._merges[left][right] = (
                rank,
                (left, right),
                rank,
            )
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)

        self._lengths = [len(token_paths.get(token, "")) for token in range(vocab_size)]
        prefixes = (
            token_paths[token][:end]
            for token in reachable
            for end in range(1, self._lengths[token])
        )
        self._tokens = dict.fromkeys(prefixes, NO_TOKEN) | {
            token_paths[token]: token for token in reachable
        }
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(
            partial(self._stay_apart, before=len(model["merges"]))
        )

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield ``(word, token ids)`` for each distinct word. Words must be non-empty."""
        word_by_path = {self._path(word): word for word in words}
        tokens = self._tokens
        lengths = self._lengths
        may_follow = self._may_follow
        # State per node on the current path: its last token, and the earliest start of a possible token prefix.
        last_tokens, earliest_starts = [NO_TOKEN], [0]
        for prefix_length, path in trie_branches(word_by_path):
            del last_tokens[prefix_length + 1 :], earliest_starts[prefix_length + 1 :]
            for depth in range(prefix_length + 1, len(path) + 1):
                start = earliest_starts[-1]
                while (
                    token := tokens.get(path[start:depth])
                ) is None and start < depth:
                    start += 1
                if token is None:
                    raise ValueError(
                        f"the vocabulary lacks a character of {word_by_path[path]!r}"
                    )
                earliest_starts.append(start)
                while token < 0 or (
                    start and not may_follow(last_tokens[start], token)
                ):
                    start += 1
                    token = tokens.get(path[start:depth], NO_TOKEN)
                last_tokens.append(token)
            reversed_ids, depth = [], len(path)
            while depth:
                reversed_ids.append(last_tokens[depth])
                depth -= lengths[last_tokens[depth]]
            yield word_by_path[path], reversed_ids[::-1]

    def _path(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + WORD_END) if self._suffix else word

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Return True if no merge with rank < ``before`` crosses the boundary between two tokens as they are built.

        Undoes the tokens' own merges in reverse order. When ranks tie, the left merge is the one applied first.
        """
        merges = self._merges
        ranks = self._ranks
        parts = self._parts
        while merges[left].get(right, before) >= before:
            if ranks[left] > ranks[right]:
                before, left = ranks[left], parts[left][1]
            elif ranks[right] >= 0:
                before, right = ranks[right] + 1, parts[right][0]
            else:
                return True
        return False
