"""Test suffix sorting, and repeated passage removal against brute-force sliding window counts."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feverline.llm import repeats, reports
from feverline.llm.repeats import find_repeats, remove_repeats
from feverline.llm.runtime import settle
from feverline.llm.suffix_sort import common_prefix_lengths, sort_suffixes
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    random_text,
    read_stored_rows,
    split_words,
)

PIECES = [b"\x00", b"\x00" * 9, b"a", b"b", b"ab" * 6, b"\xff", b"a" * 20]


def expected_rows(rows, min_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        encoded[pos : pos + min_bytes]
        for _, encoded in texts
        for pos in range(len(encoded) - min_bytes + 1)
    )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - min_bytes + 1):
            if counts[data[pos : pos + min_bytes]] > 1:
                removal_mask[pos : pos + min_bytes] = b"\x01" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def expected_texts(rows, min_bytes, min_words):
    texts = [(text or "").encode() for _, text in rows]
    word_matches = [list(re.finditer(rb"[^\x20\x09-\x0D]+", data)) for data in texts]
    ngrams = [
        [words[pos : pos + min_words] for pos in range(len(words) - min_words + 1)]
        for words in word_matches
    ]
    counts = Counter(
        tuple(word[0] for word in ngram)
        for doc_ngrams in ngrams
        for ngram in doc_ngrams
    )
    for row, data, doc_ngrams, (*_, spans, _) in zip(
        rows, texts, ngrams, expected_rows(rows, min_bytes)
    ):
        repeated = (
            ngram
            for ngram in doc_ngrams
            if counts[tuple(word[0] for word in ngram)] > 1
        )
        keep_mask = bytearray(b"\x01" * len(data))
        for start, end in [
            *spans,
            *((ngram[0].start(), ngram[-1].end()) for ngram in repeated),
        ]:
            keep_mask[start:end] = bytes(end - start)
        segments = (
            data[slice(*match.span())] for match in re.finditer(b"\x01+", keep_mask)
        )
        remaining_text = "".join(
            segment.decode(errors="ignore") for segment in segments
        )
        if all(keep_mask):
            yield row
        elif split_words(remaining_text):
            yield row[0], remaining_text


def expected_word_spans(rows, min_words):
    texts = [(text or "").encode() for _, text in rows]
    word_matches = [list(re.finditer(rb"[^\x20\x09-\x0D]+", data)) for data in texts]
    ngrams = [
        [words[pos : pos + min_words] for pos in range(len(words) - min_words + 1)]
        for words in word_matches
    ]
    counts = Counter(
        tuple(word[0] for word in ngram)
        for doc_ngrams in ngrams
        for ngram in doc_ngrams
    )
    for data, doc_ngrams in zip(texts, ngrams):
        repeat_mask = bytearray(len(data))
        for ngram in doc_ngrams:
            if counts[tuple(word[0] for word in ngram)] > 1:
                repeat_mask[ngram[0].start() : ngram[-1].end()] = b"\x01" * (
                    ngram[-1].end() - ngram[0].start()
                )
        yield tuple(match.span() for match in re.finditer(b"\x01+", repeat_mask))


def actual_rows(df):
    rows = df.collect()
    return to_multiset(
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(PIECES), min_size=1).map(b"".join),
    st.sampled_from([1, 5, 16, 99]),
)
def test_sorts_suffixes_and_computes_common_prefix_lengths(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    prefixes = [text[pos : pos + depth] for pos in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert common_prefix_lengths(data, suffix_array, depth).tolist() == expected_lcp


def test_report_matches_brute_force_reference(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    word_span_totals = [
        sum(end - start for start, end in word_spans)
        for word_spans in expected_word_spans(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            word_span_bytes,
        )
        for (doc_id, size, spans, remaining), word_span_bytes in zip(
            expected_rows(rows, 400), word_span_totals
        )
    ]
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    assert to_multiset(reports.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("size", [400, 12])
def test_finds_repeats_in_edge_cases(odd_docs, size):
    assert actual_rows(find_repeats(odd_docs, size)) == to_multiset(
        expected_rows(EDGE_CASE_ROWS, size)
    )


def test_repeats_must_meet_min_length_without_crossing_documents(spark):
    texts = ["<abcde>", "[abcde]", "(vwxy)", "{vwxy}", "123", "45", "12345"]
    remaining = dict(
        find_repeats(corpus(spark, enumerate(texts)), 5)
        .select("doc_id", "kept")
        .collect()
    )
    assert [remaining[doc_id].decode() for doc_id in range(7)] == [
        "<>",
        "[]",
        *texts[2:],
    ]


def test_splitting_skewed_anchors_preserves_all_repeats(spark):
    passage = random_text(0, 30)
    rows = [
        (i, random_text(i, i % 25) + passage + random_text(-i, i % 17))
        for i in range(1, 200)
    ]
    rows += [(500, "z" * 700), (501, "z" * 60 + "!"), (502, "yx" * 400)]
    rows += [(503, random_text(9, 40))] * 30
    result = find_repeats(corpus(spark, rows), min_bytes=50, crowd_bytes=200)
    assert actual_rows(result) == to_multiset(expected_rows(rows, 50))


def test_periodic_text_does_not_produce_one_row_per_window(spark, monkeypatch):
    rows = [
        (i, random_text(i, 3) + " to be" * (60 + i) + random_text(-i, 3))
        for i in range(1, 60)
    ]
    rows += [(99, "<" + (" to be" * 9)[:50] + ">")]
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized := settle(df)).count())
        return materialized

    monkeypatch.setattr(repeats, "settle", materialize_and_count)
    result = find_repeats(corpus(spark, rows), min_bytes=50, crowd_bytes=1000)
    assert actual_rows(result) == to_multiset(expected_rows(rows, 50))
    assert max(row_counts) < 20 * len(rows)


def test_reports_word_spans_alongside_byte_spans(spark):
    fifty_words = " ".join(map(str, range(50)))
    rows = EDGE_CASE_ROWS + [
        (-1, f"é {fifty_words} x a"),
        (-2, f"b {fifty_words}\n x c"),
        (-3, f"d {fifty_words} e"),
    ]
    result = find_repeats(corpus(spark, rows), 400, min_words=51)
    assert actual_rows(result.drop("word_spans")) == to_multiset(
        expected_rows(rows, 400)
    )
    expected = [
        (row[0], spans) for row, spans in zip(rows, expected_word_spans(rows, 51))
    ]
    assert [bool(spans) for _, spans in expected[-3:]] == [True, True, False]
    actual = result.select("doc_id", "word_spans").collect()
    assert to_multiset(
        (doc_id, tuple(map(tuple, spans))) for doc_id, spans in actual
    ) == to_multiset(expected)


def test_removal_keeps_columns_and_drops_emptied_documents(odd_docs):
    actual = remove_repeats(odd_docs).collect()
    fully_repeated_texts = {
        random_text(1, 300),
        random_text(2, 120),
        "a" * 3000,
        "ab " * 700,
    }
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row for row in EDGE_CASE_ROWS if row[1] not in fully_repeated_texts
    )
    assert all(row[name] == name for row in actual for name in CLASHING_COLUMNS)


def test_removal_leaves_no_partial_utf8_characters(spark):
    docs = corpus(spark, [(1, "aé shared ä!"), (2, "bũ shared ö?")])
    assert to_multiset(remove_repeats(docs, 8).select("text")) == to_multiset(
        [["a!"], ["b?"]]
    )


def test_removes_repeated_ngrams_regardless_of_byte_length_or_whitespace(spark):
    docs = corpus(
        spark, enumerate(["u a b c v", "w a\tb \n c x", "y a b z", "aa b c", "A B C"])
    )
    actual = dict(remove_repeats(docs, min_words=3).select("doc_id", "text").collect())
    assert actual == {0: "u  v", 1: "w  x", 2: "y a b z", 3: "aa b c", 4: "A B C"}


def test_removal_by_bytes_and_words_matches_brute_force_reference(spark, small_dir):
    rows = EDGE_CASE_ROWS + read_stored_rows(small_dir, "documents", "doc_id", "text")
    rows += [
        (-i, f"{random_text(-i, 9)} {random_text(7, 45 + i % 9)} end{i}")
        for i in range(10, 70)
    ]
    rows += [(-i, f"{i} {random_text(8, 99).replace(' ', '_')} {i}") for i in (70, 71)]
    result = remove_repeats(corpus(spark, rows), 400, 51, crowd_bytes=5000).select(
        "doc_id", "text"
    )
    assert to_multiset(result) == to_multiset(expected_texts(rows, 400, 51))


def test_empty_corpus_has_no_repeats(no_docs):
    assert find_repeats(no_docs).count() == remove_repeats(no_docs).count() == 0


def test_salted_joins_find_all_occurrences_of_frequent_passage(spark, hot_keys):
    rows = [
        (i, random_text(i, 20) + random_text(0, 30) * (i % 3 == 0) + random_text(-i, 9))
        for i in range(60)
    ]
    result = find_repeats(corpus(spark, rows), min_bytes=50, crowd_bytes=1000)
    assert actual_rows(result) == to_multiset(expected_rows(rows, 50))
