"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

A vocabulary is a ``tokenizers`` JSON file or a ``.tiktoken`` rank file. Ranks are converted to
merges using the standard byte-to-character table, and produce the same ids as ``tiktoken``.
"""

from __future__ import annotations

import codecs
import json
import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from innledger.llm.batches import (
    binary_array,
    derive_columns,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    worker_singleton,
    sanitize_text,
)

REMEMBERED_BYTES = 32 << 20

_WORDS_PER_CALL = 512
# Words whose only whitespace is one leading space are still tokenized separately when concatenated.
_SPACED_WORD = r"^ [^\p{Z}\p{Cc}]+$"

# Bytes that map to themselves in a byte-level vocabulary.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# Byte classes used to find safe split points. ``_UNSURE`` bytes can start a non-ASCII whitespace
# character, or are control characters that some regex engines treat as whitespace.
_OTHER, _ALPHANUMERIC, _SIGN, _SPACE, _BREAK, _UNSURE = range(6)


def build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next code point from U+0100."""
    code_points = count(0x100)
    return [
        chr(byte if byte in _PRINTABLE else next(code_points)) for byte in range(256)
    ]


def read_vocabulary(path: str) -> str:
    """Load a JSON or rank file as a tokenizer JSON string, so executors do not need the file."""
    if not str(path).endswith(".tiktoken"):
        return _validate_tokenizer(Path(path).read_text(encoding="utf-8"))
    alphabet = build_byte_alphabet()
    lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    ranks = {
        "".join(alphabet[byte] for byte in b64decode(token)): int(n)
        for token, n in lines
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def _validate_tokenizer(tokenizer_json: str) -> str:
    config = json.loads(tokenizer_json)
    pretokenizer = config["pre_tokenizer"] or {}
    is_standard = pretokenizer.get("type") == "ByteLevel" and pretokenizer.get(
        "use_regex", True
    )
    strips_spaces = any(
        token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or not is_standard
        or pretokenizer["add_prefix_space"]
        or strips_spaces
    ):
        raise ValueError(
            "Expected a byte-level BPE tokenizer that does not change its input"
        )
    return tokenizer_json


class ByteBpeTokenizer:
    """A per-worker byte-level BPE tokenizer with a word cache.

    Texts are split into words only where the pre-tokenizer regex would also split them. The library
    encodes each distinct word once, and Arrow expands the ids to every occurrence.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = pa.schema(
            dict.fromkeys(["word", "ids"], pa.binary())
        ).empty_table()
        self.kinds = bytes(map(_classify_byte, range(256)))

        char_to_byte = {char: byte for byte, char in enumerate(build_byte_alphabet())}
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        added_tokens = {i: token.content.encode() for i, token in added_tokens.items()}
        id_to_bytes = {
            i: added_tokens.get(i) or bytes(map(char_to_byte.get, token))
            for token, i in self.tokenizer.get_vocab().items()
        }
        self.specials = [
            re.compile(re.escape(token)) for token in added_tokens.values()
        ]
        self.unknown = max(id_to_bytes) + 1
        self.id_type = np.min_scalar_type(self.unknown)
        decode_table = [
            id_to_bytes.get(i, "�".encode()) for i in range(self.unknown + 1)
        ]
        self.spellings = pa.array(decode_table, pa.large_binary())
        self.widths = pc.binary_length(self.spellings).to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary.cast(pa.binary())).cast(
            pa.large_binary()
        )
        ids, offsets = get_bytes_and_offsets(encoded.take(words.indices))
        offsets = (
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.id_type.itemsize
        )
        return ids.view(self.id_type).astype(np.int32), offsets

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets where the texts can be split without changing pre-tokenization."""
        byte_classes = np.frombuffer(data.tobytes().translate(self.kinds), np.uint8)
        current_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        before_non_space = (next_class <= _SIGN) & ~is_split[1:-1]
        is_last_break = (current_class == _BREAK) & before_non_space
        is_split[:-2] |= is_last_break | (current_class == _SPACE) & before_non_space
        is_split[1:-1] |= is_last_break | (current_class == _ALPHANUMERIC) & (
            next_class == _SIGN
        )
        for pattern in self.specials:
            for match in pattern.finditer(data.data):
                is_split[max(match.start() - 1, 0) : match.end()] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, tokenizing only the cache misses."""
        hits = pc.index_in(self.known["word"], words)
        cached = self.known["ids"].filter(hits.is_valid())
        hits = hits.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        uncached = words.take(misses).cast(pa.large_string())
        is_spaced = pc.match_substring_regex(uncached, _SPACED_WORD).to_numpy(
            zero_copy_only=False
        )
        spaced = misses[is_spaced]
        others = misses[~is_spaced]
        encoded = [
            *self._ask(words.take(spaced), True),
            *self._ask(words.take(others), False),
        ]
        if encoded:
            self._remember(
                words.take(np.append(spaced, others)), pa.concat_arrays(encoded)
            )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, spaced, others])] = np.arange(len(words))
        return (
            pa.chunked_array(cached.chunks + encoded, words.type)
            .combine_chunks()
            .take(order)
        )

    def _ask(self, words: pa.Array, concatenate: bool) -> Iterator[pa.Array]:
        """Tokenize words in batches. One concatenated text encodes faster than many short ones."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            data, offsets = get_bytes_and_offsets(batch)
            texts = (
                [data.tobytes()]
                if concatenate
                else batch.to_numpy(zero_copy_only=False)
            )
            [encoding] = self.tokenizer.encode_batch_fast(
                [[text.decode() for text in texts]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, self.id_type)
            id_offsets = np.searchsorted(lengths_to_offsets(self.widths[ids]), offsets)
            yield binary_array(ids, id_offsets).cast(pa.binary())

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Append to the cache, which is stored as about 16 chunks to avoid copying it in full."""
        chunks = [
            *self.known.to_batches(),
            pa.record_batch([words, ids], self.known.schema),
        ]
        if len(chunks) > 1 and chunks[-2].nbytes < REMEMBERED_BYTES // 16:
            chunks[-2:] = [pa.concat_batches(chunks[-2:])]
        while sum(chunk.get_total_buffer_size() for chunk in chunks) > REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest chunks first.
            chunks = chunks[: len(chunks) * 3 // 4]
        self.known = pa.Table.from_batches(chunks, self.known.schema)

    def spans(
        self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return each token's start and end offsets within its text, in code points."""
        data, text_offsets = get_bytes_and_offsets(texts)
        char_counts = lengths_to_offsets((data & 0xC0) != 0x80)
        bounds = lengths_to_offsets(self.widths[ids])
        base = np.repeat(char_counts[text_offsets[:-1]], np.diff(offsets))
        starts = char_counts[bounds[:-1] + 1] - 1 - base
        ends = char_counts[bounds[1:]] - base
        return [starts.astype(np.int32), ends.astype(np.int32)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids, delimited by ``offsets``, to bytes."""
        ids = np.where((ids < 0) | (ids > self.unknown), self.unknown, ids)
        data, byte_offsets = get_bytes_and_offsets(self.spellings.take(ids))
        return binary_array(data, byte_offsets[offsets])


def _classify_byte(byte: int) -> int:
    if byte == 0x20:
        return _SPACE
    if 0x09 <= byte <= 0x0D:
        return _BREAK
    if byte < 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3):
        return _UNSURE
    if byte >= 0x7F:
        return _OTHER
    return _ALPHANUMERIC if chr(byte).isalnum() else _SIGN


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], ByteBpeTokenizer]:
    """Broadcast the vocabulary at ``path`` and return a tokenizer getter for use inside tasks."""
    return worker_singleton(spark, ByteBpeTokenizer, read_vocabulary(path))


def encode_texts(
    docs: DataFrame,
    path: str,
    text_col: str = "text",
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text into ``ids`` using the vocabulary at ``path``. Does not shuffle.

    If ``offsets`` is true, also add ``starts`` and ``ends``, each token's code point offsets;
    tokens that split a character each span that whole character. If ``round_trip`` is true, also
    add ``decoded``, the ids decoded to bytes in the same pass. No special tokens are inserted, but
    those of a JSON vocabulary are recognized in the text; rank files define none.

    Null or empty texts produce no tokens. Rows are encoded independently, regardless of their id.
    Existing columns with the same names as the output columns are replaced.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, path)
    fields = ["ids array<int>"]
    fields += ["starts array<int>", "ends array<int>"] if offsets else []
    fields += ["decoded binary"] if round_trip else []

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, id_offsets = get_tokenizer().encode(texts)
        per_token = [
            ids,
            *(get_tokenizer().spans(texts, ids, id_offsets) if offsets else []),
        ]
        decoded = [get_tokenizer().decode(ids, id_offsets)] if round_trip else []
        return [list_array(values, id_offsets) for values in per_token] + decoded

    return derive_columns(docs, sanitize_text(text_col), ", ".join(fields), encode)


def decode_ids(rows: DataFrame, path: str, ids_col: str = "ids") -> DataFrame:
    """Decode each list of token ids, adding ``decoded`` (bytes), ``head``, ``text`` and ``tail``.

    A chunk of a longer list may start or end mid-character. ``head`` and ``tail`` hold the partial
    UTF-8 sequences and ``text`` the complete characters between them, so one chunk's tail plus the
    next chunk's head form the split character. Other malformed bytes and null or unknown ids decode
    to U+FFFD. A null list is treated as empty. Existing columns with these names are replaced.
    """
    get_tokenizer = broadcast_tokenizer(rows.sparkSession, path)

    def decode(id_lists: pa.Array) -> list:
        id_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        decoded = get_tokenizer().decode(
            id_lists.flatten().fill_null(-1).to_numpy(), id_offsets
        )
        return [decoded, *zip(*map(_split_partial_utf8, decoded.to_pylist()))]

    schema_ddl = "decoded binary, head binary, text string, tail binary"
    return derive_columns(rows, col(ids_col).cast("array<bigint>"), schema_ddl, decode)


def _split_partial_utf8(data: bytes) -> tuple[bytes, str, bytes]:
    start = re.match(rb"[\x80-\xBF]{0,3}", data).end()
    text, consumed = codecs.utf_8_decode(data[start:], "replace", False)
    return data[:start], text, data[start + consumed :]
