"""Count tokens without materializing them, by compiling word-level BPE into a transducer.

The transducer composes two deterministic state machines. :class:`WordSplitter` lowercases text and
applies the tokenizer's split pattern, and :class:`BpeStateMachine` runs BPE on each word's bytes.
"""

from __future__ import annotations

import json
import re
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from innledger.llm.batches import derive_columns, worker_singleton, sanitize_text
from innledger.llm.byte_bpe import build_byte_alphabet
from innledger.llm.transducer import CHUNK_SIZE, Transducer

# The split pattern that WordSplitter implements: contractions, letters, single digits and symbols.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)

_SPACE, _LETTER, _DIGIT, _SIGN, _UNDECIDED = range(5)
_BETWEEN_WORDS = (_SPACE, ())

# Sentinels: the end-of-word marker is not a valid byte, nor the special-token marker a character.
_WORD_END = "Ā"
_SPECIAL_TOKEN_MARKER = "\ud800"
_NO_MERGE_RANK = 1 << 30
_SUCCESSOR_CACHE_SIZE = 1 << 13

WordState = tuple[tuple[str, int, int], ...]


class BpeStateMachine:
    """A deterministic state machine that runs BPE over the bytes of one word.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is also the
    encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    A state is therefore the set of partial tokens that can still end such a sequence. Each
    candidate consists of its byte prefix, a bitmask of the allowed tokens with that prefix, and the
    number of pending tokens before it. The count completed by all candidates is emitted.

    Token ids are assigned in sorted order, so tokens that share a prefix form a contiguous range.
    """

    start: WordState = (("", -1, 0),)

    def __init__(self, tokens: list[str], merges: np.ndarray):
        self.tokens, self.followers = tokens, {}
        self.made_from = {
            merged: (a, b, rank) for rank, (a, b, merged) in enumerate(merges.tolist())
        }
        by_left = defaultdict(list)
        for left, right, rank in self.made_from.values():
            by_left[left].append((right, rank))
        self.merges_of = {
            left: np.array(pairs, np.int32).T for left, pairs in by_left.items()
        }
        prefixes = (
            (i, *part) for i in range(len(tokens)) for part in self._edge_parts(i, 0)
        )
        self.beginnings = np.fromiter(prefixes, (np.int64, 3)).T.copy()

    def _edge_parts(self, token_id: int, side: int) -> list[tuple[int, int]]:
        """Return ``(subtoken, rank of its parent merge)`` down one side of a token's merge tree."""
        parts = [(token_id, _NO_MERGE_RANK)]
        while merge := self.made_from.get(parts[-1][0]):
            parts.append((merge[side], merge[2]))
        return parts

    def _may_follow(self, token_id: int) -> int:
        """Return a bitmask of tokens that can follow ``token_id`` with no cross-boundary merge."""
        if token_id not in self.followers:
            if len(self.followers) >= _SUCCESSOR_CACHE_SIZE:
                self.followers.clear()
            min_ranks = np.full(len(self.tokens), _NO_MERGE_RANK + 1, np.int32)
            for part, parent_rank in self._edge_parts(token_id, 1):
                if part in self.merges_of:
                    right_ids, ranks = self.merges_of[part]
                    np.minimum.at(
                        min_ranks,
                        right_ids[ranks < parent_rank],
                        ranks[ranks < parent_rank],
                    )
            token_ids, parts, parent_rank = self.beginnings
            allowed = np.ones(len(self.tokens), bool)
            allowed[token_ids[min_ranks.take(parts) <= parent_rank]] = False
            bits = np.packbits(allowed, bitorder="little")
            self.followers[token_id] = int.from_bytes(bits.tobytes(), "little")
        return self.followers[token_id]

    def feed(self, state: WordState, symbols: str) -> tuple[WordState, int]:
        """Consume bytes or the end-of-word marker; return the new state and emitted token count."""
        tokens, emitted = self.tokens, 0
        for symbol in symbols:
            candidates, stack = [], list(state)
            while stack:
                prefix, allowed, pending = stack.pop()
                base = bisect_left(tokens, prefix)
                if tokens[base] == prefix and allowed & 1:
                    stack.append(("", self._may_follow(base), pending + 1))
                low = bisect_left(tokens, prefix + symbol, base)
                high = bisect_left(tokens, prefix + chr(ord(symbol) + 1), low)
                if mask := allowed >> (low - base) & ((1 << (high - low)) - 1):
                    candidates.append((prefix + symbol, mask, pending))
            committed = min(pending for _, _, pending in candidates)
            state = tuple(
                sorted((prefix, mask, n - committed) for prefix, mask, n in candidates)
            )
            emitted += committed
        return state, emitted

    def finish(self, state: WordState, suffix: str = "") -> int:
        """Return the number of tokens left to emit if the word ends after ``suffix``."""
        return self.feed(state, suffix + _WORD_END)[1] + 1


class WordSplitter:
    """A character-level state machine that applies the split pattern and feeds each word to BPE.

    A state holds either the current word's kind and BPE state, or the prefix of a possible
    contraction. Lowercasing and character classification are delegated to ``tokenizers`` so that
    both implementations use the same Unicode version.
    """

    def __init__(self, bpe: BpeStateMachine):
        self.bpe, self.characters = bpe, {}
        patterns = {_SPACE: r"\s", _LETTER: r"\p{L}", _DIGIT: r"\p{N}"}
        self.removers = {
            k: pre_tokenizers.Split(Regex(p), "removed") for k, p in patterns.items()
        }

    def _lowered(self, char: str) -> list[tuple[str, int]]:
        if char not in self.characters:
            lowercased = normalizers.Lowercase().normalize_str(char)
            self.characters[char] = [(c, self._kind(c)) for c in lowercased]
        return self.characters[char]

    def _kind(self, char: str) -> int:
        kinds = (
            k
            for k, remover in self.removers.items()
            if not remover.pre_tokenize_str(char)
        )
        return next(kinds, _SIGN)

    def step(self, state: tuple, code_point: int) -> tuple[tuple, int]:
        """Consume one character of NFC text; return the new state and emitted token count."""
        if chr(code_point) == _SPECIAL_TOKEN_MARKER:
            return _BETWEEN_WORDS, self._read(state, " ", _SPACE)[1] + 1
        emitted = 0
        for char, kind in self._lowered(chr(code_point)):
            state, count = self._read(state, char, kind)
            emitted += count
        return state, emitted

    def _read(self, state: tuple, char: str, kind: int) -> tuple[tuple, int]:
        current_kind, word_state = state
        if current_kind == _UNDECIDED:
            return self._decide(word_state, char, kind)
        emitted = 0
        if kind != current_kind or kind in (_SPACE, _DIGIT):
            emitted = 0 if current_kind == _SPACE else self.bpe.finish(word_state)
            if kind == _SPACE:
                return _BETWEEN_WORDS, emitted
            if char == "'":
                return (_UNDECIDED, char), emitted
            word_state = self.bpe.start
        word_state, count = self.bpe.feed(word_state, char.encode().decode("latin-1"))
        return (kind, word_state), emitted + count

    def _decide(self, prefix: str, char: str, kind: int) -> tuple[tuple, int]:
        if prefix + char in _CONTRACTIONS:
            return _BETWEEN_WORDS, self.bpe.finish(self.bpe.start, prefix + char)
        if any(contraction.startswith(prefix + char) for contraction in _CONTRACTIONS):
            return (_UNDECIDED, prefix + char), 0
        word_state, emitted = self.bpe.feed(self.bpe.start, "'")
        state = (_SIGN, word_state)
        for char_and_kind in [
            *((letter, _LETTER) for letter in prefix[1:]),
            (char, kind),
        ]:
            state, count = self._read(state, *char_and_kind)
            emitted += count
        return state, emitted


class TokenCounter:
    """Per-worker token counter backed by the compiled tokenizer."""

    def __init__(
        self, tokens: list[str], merges: np.ndarray, special_tokens: list[str]
    ):
        splitter = WordSplitter(BpeStateMachine(tokens, merges))
        self.transducer = Transducer(_BETWEEN_WORDS, splitter.step)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def _padded(self, text: str) -> str:
        normalize = normalizers.NFC().normalize_str
        text = _SPECIAL_TOKEN_MARKER.join(
            part if unicodedata.is_normalized("NFC", part) else normalize(part)
            for part in self.specials.split(text)
        )
        return text + " " * (CHUNK_SIZE - len(text) % CHUNK_SIZE)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        padded = [self._padded(text) for text in texts]
        symbols = np.frombuffer(
            "".join(padded).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        text_ids = np.repeat(
            np.arange(len(texts)), [len(text) // CHUNK_SIZE for text in padded]
        )
        return self.transducer.count(symbols.reshape(-1, CHUNK_SIZE), text_ids)


def read_word_bpe(path: str) -> tuple[list[str], np.ndarray, list[str]]:
    """Read the sorted vocabulary, merges (as ids) and special tokens from a ``tokenizers`` file.

    The tokenizer must use NFC normalization, lowercasing, ``_SPLIT_PATTERN`` and an end-of-word
    suffix.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    steps = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    splitter = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    suffix = model.get("end_of_word_suffix")
    is_supported = steps == ["NFC", "Replace", "Lowercase"] and suffix
    if not is_supported or splitter.get("pattern") != {"Regex": _SPLIT_PATTERN}:
        raise ValueError(f"{path} is not a lower-casing BPE tokenizer with word ends")
    special_tokens = [token["content"] for token in config["added_tokens"]]
    to_bytes = {ord(char): byte for byte, char in enumerate(build_byte_alphabet())}
    decoded = {
        token: token.removesuffix(suffix).translate(to_bytes)
        + _WORD_END * token.endswith(suffix)
        for token in model["vocab"]
        if token not in special_tokens
    }
    token_ids = {token: i for i, token in enumerate(sorted(decoded, key=decoded.get))}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = np.array(
        [(token_ids[a], token_ids[b], token_ids[a + b]) for a, b in pairs], np.int32
    )
    return sorted(decoded.values()), merges, special_tokens


def count_tokens(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add an ``n_tokens`` column with each full text's token count under the tokenizer at ``path``.

    Counts match the ``tokenizers`` library with no special tokens added; a special token that
    appears in the text counts as one. Null, empty and blank texts have zero tokens, and long texts
    are processed in fixed-size windows. Rows are counted independently, without a shuffle. An
    existing ``n_tokens`` column is replaced.
    """
    counter = worker_singleton(docs.sparkSession, TokenCounter, *read_word_bpe(path))

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [counter().count(texts.to_pylist())]

    return derive_columns(docs, sanitize_text(text_col), "n_tokens bigint", count_batch)
