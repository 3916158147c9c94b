"""Trie-based Jaccard similarity join between two bounded lists of sorted sets."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from innledger.llm.batches import lengths_to_offsets, find_run_starts

_MIN_STRIDE = 256


class ProbeBatch:
    """A batch of sorted sets that probe a trie together, indexed by a membership bitmap."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets])
        all_elements = np.sort(np.concatenate(sets))
        self.elements = all_elements[find_run_starts(all_elements)]
        encoded = [np.searchsorted(self.elements, members) for members in sets]
        self.holders = np.zeros((len(self.elements), (len(sets) + 7) // 8), np.uint8)
        for set_idx, ids in enumerate(encoded):
            self.holders[ids, set_idx // 8] |= 0x80 >> set_idx % 8
        self.keys = np.concatenate(
            [ids + i * len(self.elements) for i, ids in enumerate(encoded)]
        )
        self.ends = lengths_to_offsets(self.sizes)[1:]

    def follow(
        self, active: np.ndarray, edge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each active set's overlap with a trie edge and its element count past the edge."""
        upper_bounds = np.searchsorted(self.elements, edge, "right")
        matched = (upper_bounds - 1)[self.elements[upper_bounds - 1] == edge]
        overlap = np.unpackbits(self.holders[matched], axis=1).sum(
            axis=0, dtype=np.int32
        )[active]
        positions = np.searchsorted(
            self.keys, active * len(self.elements) + upper_bounds[-1]
        )
        return overlap, self.ends[active] - positions


class SetTrie:
    """A path-compressed trie of non-empty sorted sets of non-negative integers.

    Sets are stored in lexicographic order, so each subtree is a contiguous range. It branches at
    the minimum common prefix length of adjacent sets in that range.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.numbers = sorted(
            range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes()
        )
        self.paths = [sets[set_idx] for set_idx in self.numbers]
        self.sizes = np.array([len(path) for path in self.paths])
        self.shared = np.array(
            [_common_prefix_length(a, b) for a, b in pairwise(self.paths)]
        )

    def join(
        self, probes: ProbeBatch, threshold: Fraction, pair_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for the pairs that meet the Jaccard threshold.

        Stored set n is only compared with probe m if ``pair_mask[n, m]`` is true. The overlap
        computed along an edge is reused for every set below it. A probe is pruned from a subtree
        once the upper bound on its overlap falls below what the smallest set there requires.
        Subtrees with no active probes are skipped.
        """
        pair_mask = pair_mask[self.numbers]
        all_probes = np.arange(len(probes.sizes))
        stack = [
            (0, len(self.paths), 0, all_probes, np.zeros_like(all_probes), probes.sizes)
        ]
        numer, denom = threshold.as_integer_ratio()
        while stack:
            low, high, depth, active, overlap, remaining = stack.pop()
            min_size = self.sizes[low:high].min()
            max_size = self.sizes[low:high].max()
            end_depth = (
                self.shared[low : high - 1].min() if high - low > 1 else min_size
            )
            viable = pair_mask[low:high].any(axis=0)[active]
            while True:
                max_overlap = overlap + np.minimum(remaining, max_size - depth)
                viable &= max_overlap * (numer + denom) >= numer * (
                    min_size + probes.sizes[active]
                )
                active = active[viable]
                overlap = overlap[viable]
                remaining = remaining[viable]
                if depth == end_depth or not len(active):
                    break
                edge = self.paths[low][
                    depth : min(end_depth, depth + max(_MIN_STRIDE, 2 * depth))
                ]
                edge_overlap, remaining = probes.follow(active, edge)
                overlap = overlap + edge_overlap
                depth = depth + len(edge)
                viable = True
            if len(active) and high - low == 1:
                yield self.numbers[low], active
            elif len(active):
                split_points = (
                    low + 1 + np.flatnonzero(self.shared[low : high - 1] == end_depth)
                )
                for child_range in pairwise([low, *split_points.tolist(), high]):
                    stack.append((*child_range, depth, active, overlap, remaining))


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    mismatches = a[:length] != b[:length]
    return int(mismatches.argmax()) if mismatches.any() else length
