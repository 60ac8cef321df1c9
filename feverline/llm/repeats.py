"""Exact substring deduplication: remove every repeated passage from a corpus using suffix arrays.

A *window* is a string of ``min_bytes`` bytes, and its *anchor* (minimizer) is the smallest hash of
its substrings of a fixed shorter length. Equal windows have equal anchors, so suffixes can be
partitioned by anchor and sorted within each task: a window repeats if its suffix shares a prefix of
``min_bytes`` with a neighbour. Consecutive windows with the same anchor are shuffled as one
*segment*, and segments whose anchor occurs only once are dropped before that shuffle. Anchors only
determine partitioning; matches are confirmed by comparing bytes.

An anchor with too many segments for one task is *hot*. To handle this skew, its segments are
deduplicated and counted, then sorted in small batches to find the repeats within each batch. One
copy of each distinct window is then segmented recursively with longer anchors, up to the full
window length.

Repeated word sequences are found in the same way, after mapping each word to a fixed-width code.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    try_element_at,
    unhex,
    when,
)
from xxhash import xxh32_intdigest

from feverline.functions.columns import with_columns_no_pushdown
from feverline.llm.runtime import (
    RecordBatches,
    document_key,
    map_batches,
    per_text,
    settle,
    to_utf8_bytes,
    rebatch_by_key,
)
from feverline.llm.suffix_sort import common_prefix_lengths, sort_suffixes
from feverline.llm.texts import (
    Texts,
    to_binary_array,
    join_with_offsets,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    to_struct_array,
)
from feverline.operators.joins import salted_join

HOT_ANCHOR_BYTES = 1 << 20

_SEGMENT_WINDOWS = 1024
_SEGMENTS_PER_SORT = 512
_SEGMENTS_PER_BATCH = 8192
_HASH_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_WORD_CODE_DTYPE = np.dtype("<u4")
_SEGMENTS_SCHEMA = (
    "array<struct<start: int, length: int, anchor: long, recurs: boolean>>"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    crowd_bytes: int = HOT_ANCHOR_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per input row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere, in the same text or another. All occurrences are removed, including the first. Spans
    are maximal, sorted and half-open. Null text is treated as empty, and duplicate rows count as
    repeats of each other. Ids may be null or duplicated, other columns are ignored, and empty input
    returns no rows.

    If ``min_words`` is set, a ``word_spans`` column is appended with the byte spans of repeated
    sequences of that many words, as in ``remove_repeats``. It does not affect the other columns.
    """
    df = docs.select(document_key().alias("key"), to_utf8_bytes("text").alias("data"))
    repeats = _find_byte_and_word_repeats(df, min_bytes, min_words, crowd_bytes)
    df = _with_repeats_removed(df, col("data"), repeats, as_text=False)
    result_df = df.select(
        "key.doc_id",
        length("data").cast("long").alias("n_bytes"),
        coalesce("cut.spans", array()).alias("spans"),
        coalesce("cut.kept", "data").alias("kept"),
        coalesce("cut.word_spans", array()).alias("word_spans"),
    )
    return result_df.drop("word_spans") if min_words is None else result_df


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    min_words: int | None = None,
    crowd_bytes: int = HOT_ANCHOR_BYTES,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document, preserving all columns.

    If ``min_words`` is set, repeated sequences of that many words are also removed, regardless of
    byte length or the ASCII whitespace between words. Words are compared by 32-bit hash. Byte and
    word repeats are detected independently on the original input.

    A character split by a span boundary is removed entirely. Documents left without words by the
    removal are dropped. Null and empty texts have nothing to remove and pass through unchanged.
    """
    df = docs.select(document_key().alias("key"), struct("*").alias("row"))
    data = to_utf8_bytes("row.text")
    repeats = _find_byte_and_word_repeats(
        df.select("key", data.alias("data")), min_bytes, min_words, crowd_bytes
    )
    df = _with_repeats_removed(df, data, repeats, as_text=True)
    deduped_text = col("cut.kept").cast("string")
    df = df.filter(deduped_text.isNull() | deduped_text.rlike(r"\S"))
    updated_row = col("row").withField("text", coalesce(deduped_text, "row.text"))
    return df.select(updated_row.alias("row")).select("row.*")


def _find_byte_and_word_repeats(
    texts: DataFrame, min_bytes: int, min_words: int | None, crowd_bytes: int
) -> DataFrame:
    """Return byte ``spans`` and word-code ``coded_spans`` for each ``key`` that has a repeat."""
    if min_bytes < 1 or (min_words is not None and min_words < 1):
        raise ValueError("min_bytes and min_words must be positive")

    def find_spans(df: DataFrame, window_bytes: int) -> DataFrame:
        df = df.withColumn("copies", lit(1).cast("long"))
        anchor_lengths = sorted(
            {-(-window_bytes // 4), window_bytes - window_bytes // 25, window_bytes}
        )
        return settle(
            _find_repeated_spans(df, window_bytes, anchor_lengths, crowd_bytes)
        )

    byte_spans = find_spans(texts, min_bytes)
    empty_spans = array().cast(_SPANS_SCHEMA)
    if min_words is None:
        return byte_spans.withColumn("coded_spans", empty_spans)
    encoded_df = settle(
        texts.select("key", per_text("data", _encode_words, "binary").alias("data"))
    )
    coded_spans = find_spans(encoded_df, min_words * _WORD_CODE_DTYPE.itemsize).toDF(
        "key", "coded_spans"
    )
    joined_df = byte_spans.join(coded_spans, "key", "full")
    return joined_df.withColumns(
        {name: coalesce(name, empty_spans) for name in ("spans", "coded_spans")}
    )


def _with_repeats_removed(
    df: DataFrame, data: Column, repeats: DataFrame, as_text: bool
) -> DataFrame:
    """Add a ``cut`` struct of merged spans and remaining bytes, null for texts without repeats.

    With ``as_text``, also remove repeated word sequences and characters split by a span boundary.
    """

    @arrow_udf(
        f"struct<spans: {_SPANS_SCHEMA}, word_spans: {_SPANS_SCHEMA}, kept: binary>"
    )
    def remove_spans_udf(
        texts: pa.Array, spans: pa.Array, coded_spans: pa.Array
    ) -> pa.Array:
        results = [
            (
                _remove_spans(
                    text.as_py(), row_spans.as_py(), row_coded_spans.as_py(), as_text
                )
                if row_spans.is_valid
                else None
            )
            for text, row_spans, row_coded_spans in zip(texts, spans, coded_spans)
        ]
        fields = {"spans": spans.type, "word_spans": spans.type, "kept": pa.binary()}
        return pa.array(results, pa.struct(fields))

    affected_data = when(col("spans").isNotNull(), data)
    df = df.join(repeats, "key", "left")
    return with_columns_no_pushdown(
        df, cut=remove_spans_udf(affected_data, "spans", "coded_spans")
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, anchor_lengths: Sequence[int], crowd_bytes: int
) -> DataFrame:
    """Return sorted ``spans`` covering the repeats of each ``key`` in ``(key, data, copies)``."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    anchor_bytes = anchor_lengths[0] if anchor_lengths else min_bytes
    texts = texts.filter(length("data") >= min_bytes)
    shared_segments = settle(_find_shared_segments(texts, min_bytes, anchor_bytes))

    def filter_segments(hot: bool) -> DataFrame:
        def should_include(segment: Column) -> Column:
            return ((segment["load"] > crowd_bytes) & lit(bool(anchor_lengths))) == hot

        filtered_df = shared_segments.withColumn(
            "segments", F.filter("segments", should_include)
        )
        return filtered_df.filter(F.size("segments") > 0)

    def extract_segments(hot: bool) -> DataFrame:
        schema = f"{key_ddl}, copies long, offset int, anchor long, data binary"
        return map_batches(
            texts.join(filter_segments(hot), "key"), _copy_segments, schema
        )

    partitioned_df = (
        extract_segments(hot=False).repartition("anchor").sortWithinPartitions("anchor")
    )
    spans_df = map_batches(
        partitioned_df,
        _sort_segments,
        f"{key_ddl}, offset int, spans {_SPANS_SCHEMA}",
        min_bytes,
    )

    if not filter_segments(hot=True).isEmpty():
        hot_df = settle(extract_segments(hot=True)).withColumn(
            "digest", unhex(sha2("data", 256))
        )
        distinct_segments = hot_df.groupBy("digest", "data").agg(
            F.sum("copies").alias("copies")
        )
        hot_spans = _find_hot_anchor_spans(
            distinct_segments, min_bytes, anchor_lengths[1:], crowd_bytes
        )
        hot_df = salted_join(
            hot_df, settle(hot_spans), ["digest"], spread_by=["key", "offset"]
        )
        spans_df = spans_df.union(hot_df.select(*spans_df.columns))
    return _collect_spans(spans_df, "key")


def _find_hot_anchor_spans(
    distinct_segments: DataFrame,
    min_bytes: int,
    anchor_lengths: Sequence[int],
    crowd_bytes: int,
) -> DataFrame:
    """Return the repeated ``spans`` per ``digest`` of distinct ``(digest, data, copies)`` segments.

    No anchor length can separate the windows of a phrase repeated many times. Without
    pre-aggregation, each window would become a separate row with a full copy of its bytes.
    """
    schema = f"digest binary, data binary, copies long, spans {_SPANS_SCHEMA}, firsts {_SPANS_SCHEMA}"
    preaggregated_df = settle(
        map_batches(distinct_segments, _fold_segments, schema, min_bytes)
    )
    start, end = col("start"), col("end")
    first_occurrences = preaggregated_df.select(
        "digest", "data", "copies", inline("firsts")
    ).select(
        struct("digest", start.alias("offset")).alias("key"),
        substring("data", start + 1, end - start).alias("data"),
        "copies",
    )
    local_spans = preaggregated_df.select("digest", lit(0).alias("offset"), "spans")
    global_spans = _find_repeated_spans(
        first_occurrences, min_bytes, anchor_lengths, crowd_bytes
    ).select("key.*", "spans")
    return _collect_spans(local_spans.union(global_spans), "digest").withColumn(
        "spans", _merge_segment_spans("spans")
    )


def _collect_spans(df: DataFrame, group_key: str) -> DataFrame:
    """Shift ``spans`` by their ``offset`` and collect them, sorted and distinct, per group."""
    span = struct(
        *((col("offset") + col(field)).alias(field) for field in ("start", "end"))
    )
    spans = df.select(group_key, "offset", inline("spans"))
    return spans.groupBy(group_key).agg(sort_array(collect_set(span)).alias("spans"))


def _find_shared_segments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each key's ``segments`` whose anchor repeats, with the total bytes per anchor."""
    segment_fn = partial(_segment_texts, min_bytes=min_bytes, anchor_bytes=anchor_bytes)
    segments_col = per_text("data", segment_fn, _SEGMENTS_SCHEMA).alias("segments")
    segments = settle(texts.select("key", "copies", segments_col))
    segments = segments.select("key", "copies", inline("segments"))
    occurrences = F.sum(col("copies") + col("recurs").cast("long"))
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences.alias("occurrences"), F.sum("length").alias("load"))
        .filter(col("occurrences") > 1)
    )
    sorted_segments = sort_array(
        collect_set(struct("start", "length", "anchor", "load"))
    )
    shared_segments = salted_join(
        segments, shared_anchors, ["anchor"], spread_by=["key", "start"]
    )
    return shared_segments.groupBy("key").agg(sorted_segments.alias("segments"))


def _merge_segment_spans(spans: str) -> Column:
    """Merge a segment's overlapping or adjacent spans. Expects a small, sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged_span = last.withField("end", greatest(last["end"], span["end"]))
        extended = array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        appended = array_append(acc, span)
        return when(span["start"] <= last["end"], extended).otherwise(appended)

    return aggregate(spans, array().cast(_SPANS_SCHEMA), merge_span)


def _segment_texts(texts: Texts, min_bytes: int, anchor_bytes: int) -> pa.Array:
    """Split each text into segments, hashing short texts in batches and long texts in chunks."""
    segment_lists = []
    for batch in texts.slices(_HASH_BATCH_SIZE):
        chunk_starts = range(0, len(batch.data) - min_bytes + 1, _HASH_BATCH_SIZE)
        chunk_results = (
            _segment_chunk(batch, start, min_bytes, anchor_bytes)
            for start in chunk_starts
        )
        text_indices, segments = zip(*chunk_results)
        segment_lists.append(
            to_list_array(
                pa.concat_arrays(segments), np.bincount(np.concatenate(text_indices))
            )
        )
    return pa.concat_arrays(segment_lists)


def _segment_chunk(
    texts: Texts, first: int, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, pa.Array]:
    data = texts.data[first : first + _HASH_BATCH_SIZE + min_bytes - 1]
    hashes = _rolling_reduce(
        data.astype(np.uint64) + np.uint64(1), anchor_bytes, _combine_hashes
    )
    anchors = _rolling_reduce(hashes, min_bytes - anchor_bytes + 1, np.minimum)
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    duplicate_hashes = candidate_hashes[~run_starts(candidate_hashes)]

    is_segment_start = run_starts(anchors)
    text_starts = texts.offsets - first
    is_segment_start[text_starts[(text_starts >= 0) & (text_starts < len(anchors))]] = (
        True
    )
    run_offsets = np.flatnonzero(is_segment_start)
    sizes = np.diff(run_offsets, append=len(anchors))
    for start, size in zip(
        run_offsets[sizes > _SEGMENT_WINDOWS], sizes[sizes > _SEGMENT_WINDOWS]
    ):
        is_segment_start[start : start + size : _SEGMENT_WINDOWS] = True

    starts = np.flatnonzero(is_segment_start)
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)) + min_bytes - 1,
        text_starts[text_indices + 1],
    )
    is_valid = ends - starts >= min_bytes
    starts = starts[is_valid]
    ends = ends[is_valid]
    text_indices = text_indices[is_valid]
    return text_indices, to_struct_array(
        start=(starts - text_starts[text_indices]).astype(np.int32),
        length=(ends - starts).astype(np.int32),
        anchor=anchors[starts].view(np.int64),
        recurs=np.isin(anchors[starts], duplicate_hashes),
    )


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _copy_segments(batches: RecordBatches) -> Iterator[dict]:
    """Explode each text's ``segments`` into one row per segment, including its bytes."""
    for batch in batches:
        texts = Texts(batch["data"])
        all_segments = batch["segments"].flatten()
        all_text_indices = pc.list_parent_indices(batch["segments"]).to_numpy()
        for batch_start in range(0, len(all_segments), _SEGMENTS_PER_BATCH):
            segments = all_segments.slice(batch_start, _SEGMENTS_PER_BATCH)
            text_indices = all_text_indices[batch_start : batch_start + len(segments)]
            starts = texts.offsets[text_indices] + segments.field("start").to_numpy()
            ends = starts + segments.field("length").to_numpy()
            yield {
                "key": batch["key"].take(text_indices),
                "copies": batch["copies"].take(text_indices),
                "offset": segments.field("start"),
                "anchor": segments.field("anchor"),
                "data": [
                    texts.data[start:end].tobytes() for start, end in zip(starts, ends)
                ],
            }


def _sort_segments(batches: RecordBatches, min_bytes: int) -> Iterator[dict]:
    for batch in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_SORT):
        encoded = batch["data"].dictionary_encode()
        copies = np.bincount(encoded.indices.to_numpy(), batch["copies"].to_numpy())
        spans = _SortedWindows(encoded.dictionary, min_bytes).repeated(copies)
        yield {
            "key": batch["key"],
            "offset": batch["offset"],
            "spans": spans.take(encoded.indices),
        }


def _fold_segments(batches: RecordBatches, min_bytes: int) -> Iterator[dict]:
    """Add repeated ``spans`` and first-occurrence spans (``firsts``) within each small batch."""
    for batch in batches:
        for start in range(0, len(batch), _SEGMENTS_PER_SORT):
            chunk = batch.slice(start, _SEGMENTS_PER_SORT)
            windows = _SortedWindows(chunk["data"], min_bytes)
            yield {name: chunk[name] for name in ("digest", "data", "copies")} | {
                "spans": windows.repeated(chunk["copies"].to_numpy()),
                "firsts": windows.firsts(),
            }


class _SortedWindows:
    """Windows of distinct segments, grouped into equivalence classes using a suffix array."""

    def __init__(self, segments: pa.Array, min_bytes: int):
        buffer, self.bounds = join_with_offsets(segments, b"\xff")
        data = np.frombuffer(buffer, np.uint8)
        self.min_bytes = min_bytes
        self.owners = np.repeat(np.arange(len(segments)), np.diff(self.bounds))[
            : len(data)
        ]
        self.is_window = np.arange(len(data)) + min_bytes < self.bounds[self.owners + 1]
        suffix_array = sort_suffixes(data, min_bytes)
        self.classes = np.empty_like(suffix_array)
        self.classes[suffix_array] = np.cumsum(
            common_prefix_lengths(data, suffix_array, min_bytes) < min_bytes
        )

    def repeated(self, copies: np.ndarray) -> pa.Array:
        """Return the spans in each segment covered by windows that occur more than once."""
        occurrences = np.bincount(self.classes, copies[self.owners] * self.is_window)
        return self._spans((occurrences[self.classes] > 1) & self.is_window)

    def firsts(self) -> pa.Array:
        """Return the spans in each segment covered by the first occurrence of a window."""
        window_starts = np.flatnonzero(self.is_window)
        is_first = np.zeros_like(self.is_window)
        is_first[
            window_starts[np.unique(self.classes[window_starts], return_index=True)[1]]
        ] = True
        return self._spans(is_first)

    def _spans(self, mask: np.ndarray) -> pa.Array:
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + self.min_bytes - 1
        offsets = self.bounds[self.owners[starts]]
        spans = to_struct_array(
            start=(starts - offsets).astype(np.int32),
            end=(ends - offsets).astype(np.int32),
        )
        return to_list_array(
            spans, np.bincount(self.owners[starts], minlength=len(self.bounds) - 1)
        )


def _encode_words(texts: Texts) -> pa.Array:
    """Encode each text as the concatenated 32-bit hashes of its words."""
    words = texts.words()
    dict_encoded = words.values.dictionary_encode()
    vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = np.fromiter(
        map(xxh32_intdigest, vocabulary), _WORD_CODE_DTYPE, len(vocabulary)
    )
    encoded_texts = to_binary_array(
        codes[dict_encoded.indices.to_numpy()], sizes_to_offsets(words.per_text)
    )
    return encoded_texts.cast(pa.binary())


def _decode_word_spans(data: bytes, coded_spans: list[dict]) -> Iterator[dict]:
    """Map word-code spans to byte spans in the text, ignoring partially covered codes."""
    if not coded_spans:
        return
    in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + data + b" ", np.uint8))
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    for span in coded_spans:
        start_word = -(-span["start"] // _WORD_CODE_DTYPE.itemsize)
        end_word = span["end"] // _WORD_CODE_DTYPE.itemsize
        yield {
            "start": int(word_bounds[start_word, 0]),
            "end": int(word_bounds[end_word - 1, 1]),
        }


def _merge_spans(spans: Iterable[dict]) -> list[dict]:
    merged = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    return merged


def _remove_spans(
    data: bytes, spans: list[dict], coded_spans: list[dict], as_text: bool
) -> dict:
    word_spans = _merge_spans(_decode_word_spans(data, coded_spans))
    merged_spans = _merge_spans(spans + word_spans if as_text else spans)
    starts = [0, *(span["end"] for span in merged_spans)]
    ends = [*(span["start"] for span in merged_spans), len(data)]
    fragments = [data[start:end] for start, end in zip(starts, ends)]
    if as_text:
        fragments = [
            fragment.decode(errors="ignore").encode() for fragment in fragments
        ]
    return {
        "spans": merged_spans,
        "word_spans": word_spans,
        "kept": b"".join(fragments),
    }
