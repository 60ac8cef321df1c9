"""Binary file format for a shard of tokenized documents. All numbers are little-endian.

=================  ====================================================================
header             magic bytes, document count, vocabulary size, block count, block size
frequencies        per token ID: its slot count in the table shared by all blocks
documents          per document: ID, null flag and token count
checkpoints        per block: word offset, word count, rANS states, CRC-32 of its tokens
metadata checksum  CRC-32 of all preceding sections
words              rANS-encoded words of all blocks
=================  ====================================================================
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np

from feverline.llm.chunks import TOKEN_ID_DTYPE
from feverline.llm.rans import LANES, CorruptDataError, FrequencyTable
from feverline.llm.texts import sizes_to_offsets

MAGIC = b"TOKRANS1"
HEADER = struct.Struct("<8sIIII")
WORD_DTYPE = np.dtype("<u4")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])
CHECKPOINT_DTYPE = np.dtype(
    [
        ("first_word", "<u8"),
        ("n_words", "<u4"),
        ("states", "<u8", LANES),
        ("crc", "<u4"),
    ]
)
BLOCK_TOKENS = 1 << 15
BLOCKS_PER_BATCH = 128


def pack_shard(
    documents: np.ndarray, token_ids: np.ndarray, block_tokens: int = BLOCK_TOKENS
) -> bytes:
    """Serialize ``DOCUMENT_DTYPE`` records and their concatenated token IDs into a shard.

    Requires at least one token. Tokens are split into equal-sized blocks, padded by repeating the
    last token ID.
    """
    n_blocks = -(-len(token_ids) // block_tokens)
    block_size = -(-len(token_ids) // (n_blocks * LANES)) * LANES
    blocks = np.pad(
        token_ids, (0, n_blocks * block_size - len(token_ids)), "edge"
    ).reshape(n_blocks, block_size)
    batches = [
        slice(start, start + BLOCKS_PER_BATCH)
        for start in range(0, n_blocks, BLOCKS_PER_BATCH)
    ]
    vocab_size = int(token_ids.max()) + 1
    counts = sum(
        np.bincount(blocks[batch].ravel(), minlength=vocab_size) for batch in batches
    )
    table = FrequencyTable.from_counts(counts)

    checkpoints, words = np.zeros(n_blocks, CHECKPOINT_DTYPE), []
    for batch in batches:
        checkpoints["states"][batch], encoded = table.encode(blocks[batch])
        words += encoded
    checkpoints["n_words"] = [len(block_words) for block_words in words]
    checkpoints["first_word"] = sizes_to_offsets(checkpoints["n_words"])[:-1]
    checkpoints["crc"] = [zlib.crc32(block.astype(TOKEN_ID_DTYPE)) for block in blocks]
    header = HEADER.pack(MAGIC, len(documents), vocab_size, n_blocks, block_size)
    sections = (table.frequencies.astype(WORD_DTYPE), documents, checkpoints)
    metadata = header + b"".join(section.tobytes() for section in sections)
    return b"".join([metadata, struct.pack("<I", zlib.crc32(metadata)), *words])


class ShardReader:
    """Random-access reader for a shard file. Raises ``CorruptDataError`` on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, 2)
        header = self._read(0, HEADER.size)
        magic, n_documents, vocab_size, n_blocks, self._block_tokens = HEADER.unpack(
            header
        )
        if magic != MAGIC:
            raise CorruptDataError("not a token file")
        sections = (
            (WORD_DTYPE, vocab_size),
            (DOCUMENT_DTYPE, n_documents),
            (CHECKPOINT_DTYPE, n_blocks),
            (WORD_DTYPE, 1),
        )
        offsets = (
            sizes_to_offsets([dtype.itemsize * count for dtype, count in sections])
            + HEADER.size
        )
        metadata = self._read(0, offsets[-1])
        frequencies, self.documents, self._checkpoints, crc = (
            np.frombuffer(metadata, dtype, count, offset)
            for (dtype, count), offset in zip(sections, offsets)
        )
        if zlib.crc32(metadata[: -WORD_DTYPE.itemsize]) != crc[0]:
            raise CorruptDataError("the head of the file fails its checksum")
        self._table = FrequencyTable(frequencies)
        self._words_at = len(metadata)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in the non-empty range ``[start, end)``, reading only its blocks."""
        first_block = start // self._block_tokens
        checkpoints = self._checkpoints[first_block : -(-end // self._block_tokens)]
        byte_offset = self._words_at + WORD_DTYPE.itemsize * int(
            checkpoints["first_word"][0]
        )
        word_counts = checkpoints["n_words"]
        words = np.frombuffer(
            self._read(byte_offset, WORD_DTYPE.itemsize * int(word_counts.sum())),
            WORD_DTYPE,
        )
        blocks = self._table.decode(
            checkpoints["states"], words, word_counts, self._block_tokens
        )
        if [zlib.crc32(block) for block in blocks] != checkpoints["crc"].tolist():
            raise CorruptDataError("a block fails its checksum")
        token_offset = first_block * self._block_tokens
        return blocks.ravel()[start - token_offset : end - token_offset]

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size > self._size:
            raise CorruptDataError("the file is cut short")
        self._file.seek(offset)
        return self._file.read(int(size))
