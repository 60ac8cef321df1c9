"""Tests for the BPE transducer and token files, using reference tokenizers and round trips."""

import codecs
import hashlib
import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from feverline.llm import reports
from feverline.llm.bpe import BytePairEncoding, Codec, read_ranks
from feverline.llm.chunks import SPLIT_PATTERN
from feverline.llm.rans import CorruptDataError
from feverline.llm.settings import RANKS_FILE, TOKENIZER_FILE, tokenizer_file
from feverline.llm.shard_format import DOCUMENT_DTYPE, ShardReader, pack_shard
from feverline.llm.texts import Texts
from feverline.llm.token_files import (
    LibraryEncoder,
    read_token_files,
    write_token_files,
)
from feverline.llm.transducer import Transducer
from feverline.llm.utf8_stream import Utf8StreamDecoder
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset

# Synthetic fragments that cover every pair of adjacent character classes when combined.
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000'.=1٣aZé日😀\x00"]
FRAGMENTS += ["  ", "'s", "'ll", "the", "ing", "=" * 9]
EDGE_BYTES = b"a\x80\x9f\xa0\xbf\xc2\xe0\xe6\xed\xf0\xf4\xff"
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(RANKS_FILE))


@pytest.fixture(scope="module")
def tokenizer():
    reference = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    reference.encode_special_tokens = True
    return reference


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_codec_matches_tiktoken(name):
    ranks = read_ranks(tokenizer_file(name))
    codec = Codec(ranks)
    reference = build_tiktoken_encoding(ranks)

    @settings(deadline=None, max_examples=300)
    @given(tricky_texts)
    def check(texts):
        ids = codec.encode(Texts(pa.array(texts)))
        assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
        assert codec.decode(ids).to_pylist() == texts

    check()


def test_pretokenization_matches_tiktoken_across_unicode_versions(ranks):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    # An apostrophe starts a contraction after a letter or digit, but is grouped with other symbols.
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    ids = Codec(ranks).encode(Texts(pa.array(texts))).to_pylist()
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    assert [
        text for text, actual_ids in zip(texts, ids) if actual_ids != encode(text)
    ] == []


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_transducer_matches_tiktoken_for_any_merge_order(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    ids = np.frombuffer(Transducer(ranks, max_moves=7).encode(text.encode()), "<u4")
    assert ids.tolist() == build_tiktoken_encoding(ranks).encode_ordinary(text)


def test_lookahead_is_bounded_for_long_inputs(ranks):
    transducer = Transducer(ranks)
    reference = build_tiktoken_encoding(ranks)
    for piece in ("a" * 20_001, "=" * 5003, "thereand" * 2000):
        ids = np.frombuffer(transducer.encode(piece.encode()), "<u4")
        assert ids.tolist() == reference.encode_ordinary(piece)
    assert transducer.lookahead() <= 2 * max(map(len, ranks))


@given(st.lists(st.lists(st.sampled_from(EDGE_BYTES)).map(bytes)))
def test_streaming_utf8_decoding_matches_batch_decoding(blocks):
    decoder = Utf8StreamDecoder()
    text = "".join([*map(decoder.feed, blocks), decoder.close()])
    assert text == codecs.decode(b"".join(blocks), errors="replace")


def test_stream_emits_character_on_final_byte(ranks):
    blocks = [[ranks[bytes([byte])]] for byte in "a😀".encode()]
    assert list(Codec(ranks).stream([*blocks, []])) == ["a", "", "", "", "😀", "", ""]


def test_bpe_report_matches_tiktoken(spark, medium_dir, stored_docs, ranks):
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            digest(" ".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in stored_docs
    ]
    assert to_multiset(reports.bpe_round_trips(spark, medium_dir)) == to_multiset(
        expected
    )


def test_bpe_encodes_and_decodes_edge_case_rows(spark, odd_docs, no_docs, ranks):
    bpe = BytePairEncoding(spark, ranks)
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    rows = odd_docs.select("text", ids := bpe.encode("text"), bpe.decode(ids)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (ids, decoded) == (encode(text or ""), text or "")
        for text, ids, decoded in rows
    )
    assert no_docs.select(bpe.round_trip("text")).collect() == []
    invalid_df = spark.createDataFrame(
        [[None], [[64, None, -1, 10**6]]], "ids array<int>"
    )
    assert to_multiset(invalid_df.select(bpe.decode("ids"))) == to_multiset(
        [[""], ["a" + "\ufffd" * 3]]
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    encoder = LibraryEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=200)
    @given(tricky_texts)
    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder(Texts(pa.array(texts)))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check()


def make_shard(ids, block_tokens):
    return pack_shard(
        np.array([(7, False, len(ids))], DOCUMENT_DTYPE), ids, block_tokens
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 3000), st.sampled_from([1, 2, 70_000]), st.data())
def test_shard_reader_reads_any_token_range(n_tokens, vocab_size, data):
    ids = np.random.default_rng(n_tokens).zipf(1.3, n_tokens) % vocab_size
    start = data.draw(st.integers(0, n_tokens - 1))
    end = data.draw(st.integers(start + 1, n_tokens))
    reader = ShardReader(io.BytesIO(make_shard(ids, 100)))
    assert reader.tokens(start, end).tolist() == ids[start:end].tolist()


def test_shard_size_is_near_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.3, 1_000_000) % 1000
    probabilities = np.bincount(ids) / len(ids)
    assert len(make_shard(ids, 1 << 15)) < 1.03 * -np.log2(probabilities[ids]).sum() / 8


def test_corruption_is_detected_and_other_blocks_stay_readable():
    ids = np.random.default_rng(0).integers(0, 50, 2048)
    content = make_shard(ids, 1024)
    for offset in range(0, len(content), 37):
        corrupted = bytearray(content)
        corrupted[offset] ^= 1
        with pytest.raises(CorruptDataError):
            ShardReader(io.BytesIO(corrupted)).tokens(0, len(ids))
    assert (
        ShardReader(io.BytesIO(content[:-9])).tokens(0, 1024).tolist()
        == ids[:1024].tolist()
    )


def test_token_file_report_matches_reference_tokenizer(
    spark, medium_dir, stored_docs, tokenizer
):
    doc_ids, texts = zip(*sorted(stored_docs))
    ids = [
        [*encoded.ids, 0]
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    lengths = list(map(len, ids))
    checksums = [zlib.crc32(np.array(seq, "<u4")) for seq in ids]
    expected = zip(doc_ids, accumulate(lengths, initial=0), lengths, checksums)
    assert to_multiset(reports.token_file_index(spark, medium_dir)) == to_multiset(
        expected
    )


def test_edge_case_rows_round_trip_through_small_shards(
    spark, odd_docs, tokenizer, tmp_path
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        odd_docs, output_dir, tokenizer_file(TOKENIZER_FILE), shard_tokens=500
    )
    rows = (
        read_token_files(spark, output_dir, read_tokens=700).orderBy("start").collect()
    )
    expected = [
        (doc_id, *tokenizer.encode(text or "").ids, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in rows
    ) == to_multiset(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in rows] == [None] * 3 + non_null_ids
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, tokenizer_file(TOKENIZER_FILE))
    shard_path = next(Path(output_dir).glob("shards/*.rans"))
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_token_files(spark, output_dir).collect()


def test_empty_corpus_has_no_tokens(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_file(TOKENIZER_FILE))
    assert read_token_files(spark, str(tmp_path)).collect() == []
