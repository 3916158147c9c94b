"""Word n-gram (shingle) sets as sorted 64-bit hashes, with a global rarest-first ordering."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from innledger.llm.batches import lengths_to_offsets, find_run_starts

NUM_COUNTERS = 1 << 22

# The high bits of a shingle hash are reserved for its frequency class.
_HASH_BITS = 59
_MAX_FREQUENCY_CLASS = 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    texts: pa.Array, width: int, frequency_classes: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's distinct shingles, sorted by frequency class (if given), then by hash.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces one shingle, and a text with no words produces an empty set.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    hashes = hashes[encoded.indices.to_numpy()[is_word]]
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]

    # Zero-pad each text so that windows never cross into the next text and short texts fill one.
    padded = np.insert(hashes, np.repeat(offsets[1:], width), 0)
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        windows = (
            windows ^ windows >> 29 ^ padded[i : i + len(windows)]
        ) * _HASH_MULTIPLIER
    shingles = (windows >> (64 - _HASH_BITS)).astype(np.int64)
    if frequency_classes is not None:
        shingles |= (
            frequency_classes[shingles % NUM_COUNTERS].astype(np.int64) << _HASH_BITS
        )

    shingle_sets = []
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + row * width
        count = max(end - start - width + 1, end > start)
        sorted_shingles = np.sort(shingles[padded_start : padded_start + count])
        shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
    return shingle_sets


def compute_frequency_classes(counters: np.ndarray) -> np.ndarray:
    """Map each shingle hash counter to roughly log2 of its scaled excess over the noise floor."""
    noise_floor = np.median(counters)
    std = np.sqrt(noise_floor) + 1
    excess = np.maximum(
        counters - noise_floor - 2 * std, 0, dtype=np.float32
    ) / np.float32(std)
    return np.minimum(np.ceil(np.log2(1 + excess)), _MAX_FREQUENCY_CLASS).astype(
        np.uint8
    )
