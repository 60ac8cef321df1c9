"""Static range asymmetric numeral systems (rANS; Duda, 2013) coding of interleaved blocks.

A block's symbols are assigned round-robin to ``LANES`` 64-bit states that share one stream of
32-bit words (Giesen, 2014). Blocks share only the frequency table, so coding is vectorized across
blocks, and each block can be decoded independently from its states and words.
"""

from functools import cached_property
from typing import Self

import numpy as np

from feverline.llm.texts import sizes_to_offsets

LANES = 32
PRECISION = 20

_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << 31


class CorruptDataError(ValueError):
    """Raised when stored tokens do not decode to the original data."""


class FrequencyTable:
    """Symbol frequencies normalized to sum to ``2 ** PRECISION``, with 0 for unseen symbols."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self._firsts = sizes_to_offsets(frequencies)[:-1].astype(np.uint64)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Normalize counts into a table, giving every observed symbol a frequency of at least 1."""
        is_observed = counts > 0
        remaining_slots = (1 << PRECISION) - is_observed.sum()
        if remaining_slots < 0:
            raise ValueError(f"more than {1 << PRECISION} different symbols")
        frequencies = is_observed + counts * remaining_slots // counts.sum()
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    def encode(self, blocks: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Encode blocks of equal length (a multiple of ``LANES``) into their states and words."""
        steps = np.ascontiguousarray(
            blocks.reshape(len(blocks), -1, LANES).swapaxes(0, 1)
        )
        states = np.full(steps.shape[1:], _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(steps.shape, "<u4")
        emit_mask = np.empty(steps.shape, bool)
        for step in reversed(range(len(steps))):
            symbols = steps[step].astype(np.intp)
            frequency = self.frequencies[symbols]
            words[step], emit_mask[step] = (
                states,
                states >> (63 - PRECISION) >= frequency,
            )
            states >>= emit_mask[step] * np.uint64(_WORD_BITS)
            quotient = states // frequency
            states += quotient * ((1 << PRECISION) - frequency) + self._firsts[symbols]
        return states, [words[:, i][emit_mask[:, i]] for i in range(len(blocks))]

    def decode(
        self,
        states: np.ndarray,
        words: np.ndarray,
        word_counts: np.ndarray,
        length: int,
    ) -> np.ndarray:
        """Decode ``length`` symbols per block from the blocks' states and concatenated words."""
        offsets = sizes_to_offsets(word_counts)
        cursors = offsets[:-1].copy()
        words = np.append(words, np.uint32(0))
        symbols = np.empty((length // LANES, states.size), "<u4")
        states = states.astype(np.uint64).ravel()
        for step in symbols:
            slots = states & ((1 << PRECISION) - 1)
            step[:] = decoded = self._symbol_of_slot[slots.view(np.int64)].astype(
                np.intp
            )
            states = (
                self.frequencies[decoded] * (states >> PRECISION)
                + slots
                - self._firsts[decoded]
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            read_counts = np.bincount(renorm_lanes // LANES, minlength=len(cursors))
            cursors += read_counts
            word_indices = np.repeat(
                cursors - np.cumsum(read_counts), read_counts
            ) + np.arange(len(renorm_lanes))
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
                word_indices, mode="clip"
            )
        if (states != _STATE_LOWER_BOUND).any() or (cursors != offsets[1:]).any():
            raise CorruptDataError("a block did not end in its starting state")
        return (
            symbols.reshape(len(symbols), -1, LANES)
            .swapaxes(0, 1)
            .reshape(len(cursors), -1)
        )

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))
