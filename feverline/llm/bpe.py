"""Byte-level BPE column expressions, with transducer-based encoding and streaming decoding."""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from feverline.functions.columns import ColumnOrName
from feverline.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from feverline.llm.runtime import per_text, ship_package
from feverline.llm.texts import Texts, to_list_array, sizes_to_offsets, to_struct_array
from feverline.llm.transducer import Transducer
from feverline.llm.utf8_stream import Utf8StreamDecoder

DECODE_BATCH_SIZE = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a ``SPLIT_PATTERN`` pre-tokenizer that is consistent with the tokenizer libraries.

    The ``regex`` module is faster but recognizes letters from a newer Unicode version. It is only
    used when all characters are in Python's own Unicode database, where the implementations agree.
    """
    find_all = regex.compile(SPLIT_PATTERN).findall
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or "".join(text.split()).isprintable():
            return find_all(text)
        return [pretoken for pretoken, _ in splitter.pre_tokenize_str(text)]

    return pretokenize


class Codec:
    """Per-process BPE encoder and decoder. Caches determinized transducer states across calls."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks

    def encode(self, texts: Texts) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids, token_counts = self._encoder(texts)
        return to_list_array(ids.view(np.int32), token_counts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()

        def decode_slice(start: int, end: int) -> str:
            starts = range(start, end, DECODE_BATCH_SIZE)
            return "".join(
                self.stream(ids[i : min(i + DECODE_BATCH_SIZE, end)] for i in starts)
            )

        return pa.array(list(map(decode_slice, offsets, offsets[1:])), pa.string())

    def stream(self, batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode batches of token ids, yielding text as soon as it is unambiguous."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._spellings) - 1
        for batch in batches:
            # Negative ids become very large when viewed as unsigned, so they also clamp to unknown_id.
            ids = np.minimum(np.array(batch, np.int64).view(np.uint64), unknown_id)
            tokens = self._spellings.take(ids)
            yield decoder.feed(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield decoder.close()

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        pretokenize = _build_pretokenizer()
        encode = Transducer(self._ranks).encode

        def encode_chunk(chunk: bytes) -> bytes:
            if chunk.removeprefix(b" ").isalpha():
                return encode(chunk)
            pretokens = pretokenize(chunk.decode(errors="replace"))
            return b"".join([encode(pretoken.encode()) for pretoken in pretokens])

        return ChunkEncoder(lambda chunks: list(map(encode_chunk, chunks)))

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes. Unused ids and an extra final entry map to U+FFFD."""
        id_to_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self._ranks.values()) + 2
        )
        for token, rank in self._ranks.items():
            id_to_bytes[rank] = token
        return pa.array(id_to_bytes, pa.binary())


class BytePairEncoding:
    """BPE column functions for a vocabulary that is broadcast to the executors.

    Each match of ``SPLIT_PATTERN`` is encoded separately, and there are no special tokens. Null or
    empty text encodes to an empty list, and a null or empty list decodes to an empty string. Null
    or unknown ids and invalid UTF-8 become U+FFFD. Rows are processed independently, so document
    ids, duplicate rows and other columns have no effect. Texts may be of any length.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        ship_package(spark)
        self._codec = spark.sparkContext.broadcast(Codec(ranks))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of token ids."""
        codec = self._codec
        return per_text(text, lambda texts: codec.value.encode(texts), "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text."""
        codec = self._codec

        @arrow_udf("string")
        def decoded(batch: pa.Array) -> pa.Array:
            return codec.value.decode(batch)

        return decoded(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
        codec = self._codec

        def encode_and_decode(texts: Texts) -> pa.Array:
            ids = codec.value.encode(texts)
            return to_struct_array(ids=ids, decoded=codec.value.decode(ids))

        return per_text(text, encode_and_decode, "ids array<int>, decoded string")
