"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
the same two tokens. This defines a nondeterministic transducer over candidate token boundaries.
Each deterministic state represents all remaining candidates: it stores the pending bytes and, for
each of their prefixes, the last token of its encoding. Tokens are emitted once all candidates agree
on them, so the lookahead depends on the vocabulary rather than the input length.
"""

import struct
from collections.abc import Mapping
from itertools import pairwise

_END_OF_PIECE = 256
_SYMBOLS = 257
_UNMERGEABLE_RANK = 1 << 32


class Transducer:
    """BPE encoder over ``ranks``, where a token's rank is both its ID and its merge priority.

    Caches up to ``max_moves`` transitions and clears the cache when it is full.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_moves: int = 250_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_moves = max_moves
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode ``piece`` as little-endian 32-bit IDs. An exact vocabulary match gives one ID."""
        if (rank := self._ranks.get(piece)) is not None:
            return rank.to_bytes(4, "little")
        state, output = 0, []
        for symbol in (*piece, _END_OF_PIECE):
            state, emitted = self._moves.get(state + symbol) or self._determinise(
                state, symbol
            )
            output.append(emitted)
        return b"".join(output)

    def lookahead(self) -> int:
        """Return the maximum number of pending bytes in any cached state."""
        return max(map(len, self._numbers))

    def _forget(self) -> None:
        self._moves: dict[int, tuple[int, bytes]] = {}
        self._states: list[tuple[bytes, tuple[int, ...]]] = [(b"", ())]
        self._numbers = {b"": 0}
        self._neighbours: dict[tuple[bytes, bytes], bool] = {}

    def _number(self, pending: bytes, lengths: tuple[int, ...]) -> int:
        if (state_id := self._numbers.get(pending)) is None:
            state_id = self._numbers[pending] = _SYMBOLS * len(self._states)
            self._states.append((pending, lengths))
        return state_id

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        """Compute and cache the transition from ``state`` on ``symbol``.

        ``lengths[i]`` is the length of the last token in the encoding of ``pending[: i + 1]``.
        """
        pending, lengths = self._states[state // _SYMBOLS]
        if len(self._moves) >= self._max_moves:
            self._forget()
            state = self._number(pending, lengths)
        if symbol == _END_OF_PIECE:
            candidates = {len(pending)}
        else:
            pending += bytes((symbol,))
            candidates = {
                i for i in range(len(pending)) if pending[i:] in self._prefixes
            }
            lengths += (self._last_length(pending, lengths, candidates),)
        while len(candidates) > 1:
            candidates.remove(rightmost := max(candidates))
            candidates.add(rightmost - lengths[rightmost - 1])
        end = common_boundary = candidates.pop()
        token_ids = []
        while end:
            token_ids.append(
                self._ranks[pending[(start := end - lengths[end - 1]) : end]]
            )
            end = start
        emitted = struct.pack(f"<{len(token_ids)}I", *reversed(token_ids))
        transition = (
            self._number(pending[common_boundary:], lengths[common_boundary:]),
            emitted,
        )
        self._moves[state + symbol] = transition
        return transition

    def _last_length(
        self, pending: bytes, lengths: tuple[int, ...], candidates: set[int]
    ) -> int:
        """Return the length of the last token in the unique encoding of ``pending``."""
        for start in candidates:
            if (token := pending[start:]) in self._ranks:
                pair = (
                    pending[start - lengths[start - 1] : start] if start else b""
                ), token
                if (is_valid := self._neighbours.get(pair)) is None:
                    is_valid = self._neighbours[pair] = (
                        self._merged(b"".join(pair))[-1] == token
                    )
                if is_valid:
                    return len(token)
        raise AssertionError("every byte string has an encoding")

    def _merged(self, text: bytes) -> list[bytes]:
        parts = [text[i : i + 1] for i in range(len(text))]
        while ranks := [
            self._ranks.get(a + b, _UNMERGEABLE_RANK) for a, b in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == _UNMERGEABLE_RANK:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts
