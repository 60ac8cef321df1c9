"""Split texts at guaranteed token boundaries so that each distinct chunk is tokenized only once."""

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from feverline.llm.texts import Texts, to_binary_array

# Pre-tokenization pattern for byte-level BPE: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_CHUNKS = 300_000
MAX_CACHED_CHUNK_LENGTH = 32


class ChunkEncoder:
    """Text encoder with a bounded chunk cache, for tokenizers that use ``SPLIT_PATTERN``.

    ``encode`` maps a list of chunks to a list of their token ids as ``TOKEN_ID_DTYPE`` bytes.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        split_offsets = _find_safe_split_offsets(texts)
        dict_array = to_binary_array(texts.data, split_offsets).dictionary_encode()
        chunks = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([chunks[i] for i in cache_misses]), strict=True
        ):
            encoded[i] = ids
        cacheable = (
            (chunks[i], encoded[i])
            for i in cache_misses
            if len(chunks[i]) <= MAX_CACHED_CHUNK_LENGTH
        )
        self._known.update(islice(cacheable, MAX_CACHED_CHUNKS - len(self._known)))
        ids = Texts(pa.array(encoded, pa.large_binary()).take(dict_array.indices))
        byte_offsets = ids.offsets[np.searchsorted(split_offsets, texts.offsets)]
        return (
            ids.data.view(TOKEN_ID_DTYPE),
            np.diff(byte_offsets) // TOKEN_ID_DTYPE.itemsize,
        )


def _find_safe_split_offsets(texts: Texts) -> np.ndarray:
    """Find offsets that are ``SPLIT_PATTERN`` boundaries regardless of the surrounding context.

    These occur between an ASCII letter and a following ASCII non-letter, and before a space that is
    followed by a visible character. In UTF-8, all non-ASCII whitespace starts with C2 or E1 to E3.
    """
    data = texts.data
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
