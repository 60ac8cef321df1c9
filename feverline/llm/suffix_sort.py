"""Depth-limited two-stage suffix sort (Itoh and Tanaka, 1999) of a single task's byte buffer."""

import numpy as np

from feverline.llm.texts import sizes_to_offsets, run_starts

_WORD_BYTES = 8
_MAX_CHAIN_LENGTH = 1024


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They go at the
    end of their first byte's bucket, and one scan over the buckets induces the order of the L-type
    suffixes that precede them.
    """
    order = np.empty(len(data), np.int64)
    is_s_type = _smaller_than_successor(data)
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    bucket_heads = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray, cursors: np.ndarray) -> None:
        first_bytes = data[suffixes]
        sizes = np.bincount(first_bytes, minlength=256)
        positions = np.repeat(
            cursors - sizes_to_offsets(sizes)[:-1], sizes
        ) + np.arange(len(suffixes))
        order[positions] = suffixes[np.argsort(first_bytes, kind="stable")]
        cursors += sizes

    def induce(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        append_to_buckets(predecessors[~is_s_type[predecessors]], bucket_heads)

    s_suffixes = _radix_sort_suffixes(
        data, np.flatnonzero(is_s_type)[::-1].copy(), depth
    )
    append_to_buckets(
        s_suffixes, bucket_offsets[1:] - np.bincount(data[s_suffixes], minlength=256)
    )
    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := bucket_heads[byte]):
            induce(order[scan_start:scan_end])
            scan_start = scan_end
        induce(order[scan_start : bucket_offsets[byte + 1]])
    return order


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array for ``order``, capped at ``depth`` bytes.

    Each entry compares a suffix with the previous one in ``order``. If an adjacent pair extends
    another adjacent pair by the same leading byte, their LCPs differ by one, so only the first
    pair in each such chain is compared.
    """
    size = len(data)
    positions = np.arange(size)
    prev_suffix = np.full(size, size)
    prev_suffix[order[1:]] = order[:-1]
    words = _sliding_words(data, "<u8", 1)
    is_chain_start = positions % _MAX_CHAIN_LENGTH == 0
    extends_chain = (data == data.take(prev_suffix, mode="clip"))[:-1] & (
        np.diff(prev_suffix) == 1
    )
    is_chain_start[1:] |= ~extends_chain
    chain_starts = np.flatnonzero(is_chain_start)
    chain_lengths = np.diff(chain_starts, append=size)
    max_lcp = np.minimum(
        chain_lengths + depth,
        size - np.maximum(chain_starts, prev_suffix[chain_starts]),
    )
    lcp = np.zeros(len(chain_starts), np.int64)
    active = np.arange(len(chain_starts))
    while len(active):
        starts = chain_starts[active]
        offsets = lcp[active]
        diff_bits = words[starts + offsets] ^ words[prev_suffix[starts] + offsets]
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]
    lengths = (
        np.repeat(chain_starts + np.minimum(lcp, max_lcp), chain_lengths) - positions
    )
    return np.minimum(lengths, depth)[order]


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    run_offsets = np.flatnonzero(run_starts(data))
    is_ascending = np.diff(data[run_offsets].astype(np.int16), append=-1) > 0
    return np.repeat(is_ascending, np.diff(run_offsets, append=len(data)))


def _sliding_words(data: np.ndarray, dtype: str, padding: int) -> np.ndarray:
    """Read the 8-byte window at each position as an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(padding + _WORD_BYTES, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,)).astype(
        np.uint64
    )


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Stably sort suffixes one word at a time, re-sorting only the tie groups each word splits."""
    words = _sliding_words(data, ">u8", depth)
    tied = np.arange(len(suffixes))
    is_group_start = tied == 0
    for offset in range(0, depth, _WORD_BYTES):
        if not len(tied):
            break
        keys = words[suffixes[tied] + offset]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[run_starts(keys) & ~is_group_start]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        sorted_indices = indices[np.lexsort((keys[indices], group_ids[indices]))]
        suffixes[tied[indices]], keys[indices] = (
            suffixes[tied[sorted_indices]],
            keys[sorted_indices],
        )
        is_group_start |= run_starts(keys)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        is_group_start = is_group_start[still_tied]
    return suffixes
