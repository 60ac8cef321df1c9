"""Write a corpus as entropy-coded token files and read them back in parallel.

The output folder contains ``shards/*.rans`` (see ``shard_format``) and a Parquet ``manifest`` with
each shard's offset in the token stream. Each task attempt uses unique file names and Spark commits
the manifest last, so retries do not affect the result and readers never see partial output.
"""

import json
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64
from tokenizers import Tokenizer

from feverline.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder
from feverline.llm.runtime import RecordBatches, map_batches, settle, to_utf8_bytes
from feverline.llm.shard_format import DOCUMENT_DTYPE, ShardReader, pack_shard
from feverline.llm.texts import Texts, to_binary_array, sizes_to_offsets
from feverline.storage.files import Files

SHARD_TOKENS = 1 << 23
READ_TOKENS = 1 << 22


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each document's token IDs, followed by ``end_id``, in ascending ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. Texts are not truncated, no special tokens are
    added, and special-token strings in the input are encoded as ordinary text. Null or empty text
    produces only ``end_id``.

    Null document IDs sort first, ties are broken by a hash of the text, and duplicate rows are
    preserved. Other columns are ignored, and an empty corpus produces an empty manifest. Each shard
    contains whole documents totalling about ``shard_tokens`` tokens. Raises ``FileExistsError`` if
    ``folder`` already has a manifest.
    """
    spark = docs.sparkSession
    fs = Files(spark, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    fs.make_folder(shard_folder := f"{folder}/shards")
    encoder = spark.sparkContext.broadcast(
        LibraryEncoder(Path(tokenizer_path).read_text("utf-8"))
    )
    sort_keys = ["doc_id", xxhash64("data")]
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("data"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "file string, range_no long, within long, n_documents long, n_tokens long"
    writer_args = (encoder, end_id, shard_tokens, fs.qualified(shard_folder))
    shards = settle(map_batches(sorted_docs, _write_shards, schema, *writer_args))
    partition_sizes = shards.groupBy("range_no").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("range_no")) - col("size")
    manifest = shards.join(
        partition_sizes.select("range_no", partition_offset.alias("before")), "range_no"
    )
    start = (col("before") + col("within")).alias("start")
    manifest.select("file", start, "n_documents", "n_tokens").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, read_tokens: int = READ_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's offset in the token stream, and ``ids`` holds little-endian unsigned
    32-bit integers. Each shard is decoded in independent splits of about ``read_tokens`` tokens.
    The read fails if a file is corrupt.
    """
    shard_folder = Files(spark, folder).qualified(f"{folder}/shards")
    manifest = spark.read.parquet(f"{folder}/manifest")
    n_partitions = 1 + (manifest.agg(F.sum("n_tokens")).first()[0] or 0) // SHARD_TOKENS
    split_start = explode(sequence(lit(0), col("n_tokens") - 1, lit(read_tokens)))
    splits = manifest.select("file", "start", split_start.alias("first")).repartition(
        n_partitions
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(splits, _read_parts, schema, shard_folder, read_tokens)


class LibraryEncoder:
    """A ``tokenizers`` wrapper that encodes each distinct word once when the output is the same."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._by_chunks = (
            ChunkEncoder(self._encode_chunks) if _is_plain_bpe(config) else None
        )

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        if self._by_chunks:
            return self._by_chunks(texts)
        encoded = [
            self._ids(text.decode(errors="replace")) for text in texts.array.to_pylist()
        ]
        return np.fromiter(chain(*encoded), TOKEN_ID_DTYPE), np.array(
            list(map(len, encoded))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _ids(self, text: str | list[str]) -> list[int]:
        is_pretokenized = isinstance(text, list)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )[0].ids

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        words = [chunk.decode(errors="replace") for chunk in chunks]
        encoded = (self._ids(list(batch)) for batch in batched(words, 512))
        token_ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        byte_offsets = sizes_to_offsets([len(word.encode()) for word in words])
        return to_binary_array(
            token_ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[token_ids]), byte_offsets
            ),
        ).to_pylist()


def _is_plain_bpe(config: dict) -> bool:
    """Return whether the tokenizer uses only standard byte-level pre-tokenization and BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _tokenize_batches(
    batches: RecordBatches, encoder: LibraryEncoder, end_id: int
) -> Iterator[tuple]:
    """Yield ``DOCUMENT_DTYPE`` records and token IDs (in the smallest dtype) for each slice."""
    for batch in batches:
        row_offset = 0
        for texts in Texts(batch["data"]).slices():
            token_ids, token_counts = encoder(texts)
            doc_ids = batch["doc_id"].slice(row_offset, len(texts))
            documents = np.zeros(len(texts), DOCUMENT_DTYPE)
            documents["doc_id"], documents["unnamed"] = (
                doc_ids.fill_null(0),
                doc_ids.is_null(),
            )
            documents["n_tokens"] = token_counts + 1
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            yield documents, token_ids.astype(np.min_scalar_type(token_ids.max()))
            row_offset += len(texts)


def _group_into_shards(slices: Iterator[tuple], shard_tokens: int) -> Iterator[tuple]:
    """Group slices into shards, flushing after the document that reaches ``shard_tokens``."""
    buffer, buffered_tokens = [], 0
    for documents, token_ids in slices:
        while buffered_tokens + len(token_ids) >= shard_tokens:
            offsets = sizes_to_offsets(documents["n_tokens"])
            count = np.searchsorted(offsets, shard_tokens - buffered_tokens)
            buffer.append((documents[:count], token_ids[: offsets[count]]))
            yield tuple(map(np.concatenate, zip(*buffer)))
            documents = documents[count:]
            token_ids = token_ids[offsets[count] :]
            buffer = []
            buffered_tokens = 0
        buffer.append((documents, token_ids))
        buffered_tokens += len(token_ids)
    if buffered_tokens:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _write_shards(
    batches: RecordBatches,
    encoder: Broadcast,
    end_id: int,
    shard_tokens: int,
    shard_folder: str,
) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(shard_folder)
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for documents, token_ids in _group_into_shards(
        _tokenize_batches(batches, encoder.value, end_id), shard_tokens
    ):
        file_name = f"{partition_id:06d}-{tokens_written:012d}-{uuid.uuid4().hex}.rans"
        with fs.open_output_stream(f"{folder}/{file_name}") as file:
            file.write(pack_shard(documents, token_ids))
        yield {
            "file": [file_name],
            "range_no": [partition_id],
            "within": [tokens_written],
            "n_documents": [len(documents)],
            "n_tokens": [len(token_ids)],
        }
        tokens_written += len(token_ids)


def _read_parts(
    batches: RecordBatches, shard_folder: str, read_tokens: int
) -> Iterator[dict]:
    """Yield the documents that start within each split."""
    fs, folder = FileSystem.from_uri(shard_folder)
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{split['file']}") as file:
            reader = ShardReader(file)
            offsets = sizes_to_offsets(reader.documents["n_tokens"])
            doc_start, doc_end = np.searchsorted(
                offsets[:-1], [split["first"], split["first"] + read_tokens]
            )
            if doc_start == doc_end:
                continue
            documents, offsets = (
                reader.documents[doc_start:doc_end],
                offsets[doc_start : doc_end + 1],
            )
            token_ids = reader.tokens(offsets[0], offsets[-1])
        yield {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["unnamed"].copy()
            ),
            "start": split["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(token_ids, offsets - offsets[0]).cast(pa.binary()),
        }
