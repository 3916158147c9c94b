"""A deterministic counting transducer, vectorized across chunks of input.

Each chunk is summarized by a state map from entry state to exit state and emitted count.
Map composition is associative, so a parallel prefix scan combines n chunks in log n steps
(Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines", 2014).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

CHUNK_SIZE = 128
MAX_TRANSITIONS = 1 << 20
MAX_STATES = 1 << 17

_WINDOW_CHUNKS = 1 << 12
_LOOK_BACK = 24
_SPECULATIVE_STEPS = 32
_SYMBOL_BITS = 21
_COUNT_BITS = 24
_EMPTY_SLOT = -1
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


class Transducer:
    """A transition table for ``step(state, symbol) -> (state, count)`` over code points.

    A tokenizer's full table would be huge, and a corpus uses only a small part of it. Transitions
    are therefore compiled lazily, and the table is reset when it exceeds its size limits.
    """

    def __init__(
        self, start: Hashable, step: Callable[[Hashable, int], tuple[Hashable, int]]
    ):
        self.start, self.step = start, step
        self._reset()

    def _reset(self) -> None:
        self.states, self.numbers = [self.start], {self.start: 0}
        self.keys, self.moves = np.full(1 << 12, _EMPTY_SLOT), np.zeros(
            1 << 12, np.int64
        )
        self.transitions = 0

    def count(self, chunks: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return the total count emitted for each text.

        ``chunks`` has rows of ``CHUNK_SIZE`` symbols, and ``text_ids`` gives each row's text index
        in ascending order. Every text must end with a symbol that returns to the start state.
        """
        totals = np.zeros(text_ids[-1] + 1, np.int64)
        state = self.start
        for offset in range(0, len(chunks), _WINDOW_CHUNKS):
            if self.transitions > MAX_TRANSITIONS or len(self.states) > MAX_STATES:
                self._reset()
            window = slice(offset, offset + _WINDOW_CHUNKS)
            entries, exits, counts = self._state_maps(
                chunks[window], self._number(state)
            )
            path, cumulative_counts = _prefix_scan(
                entries, exits, counts, len(chunks[window])
            )
            np.add.at(totals, text_ids[window], np.diff(cumulative_counts, prepend=0))
            state = self.states[exits[path[-1]]]
        return totals

    def _state_maps(self, chunks: np.ndarray, first: int) -> list[np.ndarray]:
        """Return entries, exits and counts for all reachable entry states, sorted by entry.

        An entry is encoded as ``chunk << 32 | state``. The tail of the previous chunk almost always
        determines the entry state. Any other exit states of that chunk are added until none are
        missing. They come from repetitive input, so they are also tried speculatively on the next
        few chunks.
        """
        n_chunks = len(chunks)
        predicted, _ = self._run(
            chunks[:-1, -_LOOK_BACK:], np.zeros(n_chunks - 1, np.int64)
        )
        pending = np.arange(n_chunks) << 32 | np.append(first, predicted)
        table = np.empty((3, 0), np.int64)
        while len(pending):
            chunk_ids = pending >> 32
            exits, counts = self._run(chunks[chunk_ids], pending & 0xFFFFFFFF)
            table = np.hstack([table, [pending, exits, counts]])
            next_entries = ((chunk_ids + 1) << 32 | exits)[chunk_ids + 1 < n_chunks]
            missing = next_entries[~np.isin(next_entries, table[0])]
            lookahead = (
                missing[:, None] + (np.arange(_SPECULATIVE_STEPS) << 32)
            ).ravel()
            pending = (
                np.setdiff1d(lookahead[lookahead >> 32 < n_chunks], table[0])
                if len(lookahead)
                else lookahead
            )
        return list(table[:, np.argsort(table[0])])

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep and return their exit states and emitted counts."""
        packed_totals = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << _SYMBOL_BITS | symbols
            slots, missing = self._find(keys)
            if len(missing):
                self._compile(np.unique(keys[missing]))
                slots, _ = self._find(keys)
            transitions = self.moves.take(slots)
            states = transitions >> _COUNT_BITS
            packed_totals += transitions
        return states, packed_totals & ((1 << _COUNT_BITS) - 1)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys by linear probing; return their slots and the indices of missing keys."""
        slot_mask = len(self.keys) - 1
        slots = (keys * _HASH_MULTIPLIER >> (64 - slot_mask.bit_length())) & slot_mask
        mismatched = probing = np.flatnonzero(self.keys.take(slots) != keys)
        while len(probing):
            stored_keys = self.keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[probing] = (slots[probing] + 1) & slot_mask
        return slots, mismatched[self.keys[slots[mismatched]] == _EMPTY_SLOT]

    def _compile(self, keys: np.ndarray) -> None:
        results = (
            self.step(self.states[key >> _SYMBOL_BITS], key & ((1 << _SYMBOL_BITS) - 1))
            for key in keys.tolist()
        )
        values = np.array(
            [self._number(state) << _COUNT_BITS | count for state, count in results]
        )
        self.transitions += len(keys)
        if 3 * self.transitions > len(self.keys):
            used = self.keys != _EMPTY_SLOT
            capacity = 1 << (3 * self.transitions).bit_length()
            keys, values = np.append(keys, self.keys[used]), np.append(
                values, self.moves[used]
            )
            self.keys, self.moves = np.full(capacity, _EMPTY_SLOT), np.zeros(
                capacity, np.int64
            )
        while len(keys):
            slots, _ = self._find(keys)
            self.keys[slots] = keys
            inserted = self.keys[slots] == keys
            self.moves[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _number(self, state: Hashable) -> int:
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id


def _prefix_scan(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the entry taken in each chunk and the cumulative count at its end.

    Uses pointer jumping. After k steps, ``jump`` and ``jump_counts`` hold the composed maps of 2**k
    chunks, and the first 2**k chunks are resolved. Applying those maps doubles the resolved prefix.
    """
    jump = np.searchsorted(entries, ((entries >> 32) + 1) << 32 | exits).clip(
        max=len(exits) - 1
    )
    path = np.zeros(1, np.int64)
    prefix_sums = np.zeros(1, np.int64)
    jump_counts = counts
    while len(path) < size:
        path, prefix_sums = np.append(path, jump[path]), np.append(
            prefix_sums, prefix_sums + jump_counts[path]
        )
        jump, jump_counts = jump[jump], jump_counts + jump_counts[jump]
    return path[:size], (prefix_sums + counts[path])[:size]
