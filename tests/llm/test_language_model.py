"""Test counts against plain Python, and the network's gradient, normalization and held-out scores."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from feverline.llm import reports
from feverline.llm.language_model import END_SYMBOL, NUM_SUFFIX_BUCKETS, LanguageModel
from feverline.llm.log_bilinear import NOISE_SAMPLES, EMBEDDING_DIM, LogBilinear
from feverline.llm.texts import Texts
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, corpus, split_words


def tokens_of(text):
    return [*split_words(text, lower=True), None]


def expected_baseline_rows(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokens_of(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            log10((n + 1) / total) for n in freqs
        )


def rounded_multiset(rows):
    return to_multiset((*row[:3], round(row[3], 4)) for row in rows)


def test_report_has_exact_counts_and_outperforms_unigram_baseline(
    spark, medium_dir, stored_docs
):
    train_texts = {
        doc_id: text
        for doc_id, text in stored_docs
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    rows = reports.language_model_scores(spark, medium_dir).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert rounded_multiset(actual) == rounded_multiset(
        expected_baseline_rows(stored_docs, train_texts.values())
    )
    assert all(row.held_out == (row.doc_id not in train_texts) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(map(len, map(tokens_of, train_texts.values())))
    }
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)


def test_scores_edge_cases_with_most_words_outside_head_vocabulary(odd_docs):
    scores = (
        LanguageModel.train(odd_docs, own_symbols=5, head_words=20)
        .score(odd_docs)
        .collect()
    )
    assert rounded_multiset(scores) == rounded_multiset(
        expected_baseline_rows(EDGE_CASE_ROWS, [text for _, text in EDGE_CASE_ROWS])
    )
    assert all(-np.inf < row.score < 0 for row in scores)


def test_trains_and_scores_on_empty_corpus(spark, no_docs):
    model = LanguageModel.train(no_docs)
    assert model.score(no_docs).collect() == []
    assert model.score(corpus(spark, [(1, "a b")])).first()[:4] == (1, 3, 0, 0.0)


def test_word_order_is_learned_and_probabilities_sum_to_one(spark):
    text = "one two three four five " * 1000
    docs = corpus(spark, [(i, f"{text}rare{i}") for i in range(40)]).coalesce(2)
    model = LanguageModel.train(docs, own_symbols=5)
    eval_docs = corpus(
        spark, [(1, "one two three four five"), (2, "five three one four two")]
    )
    ordered, shuffled = model.score(eval_docs).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > shuffled.score + 3

    head = model.head.value
    trigrams = head.tokens(Texts(pa.array(["two three"]))).trigrams[
        [2] * len(head.masses)
    ]
    trigrams[:, 2] = range(len(head.masses))
    probs = np.exp(model.network.log_probabilities(trigrams))
    prob_per_count = probs / head.masses
    known = prob_per_count[head.symbols[1:]] @ (head.counts[1:] + 1)
    unknown = prob_per_count[1 : 1 + NUM_SUFFIX_BUCKETS]
    assert probs[END_SYMBOL] + known + unknown.sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences_of_nce_loss():
    rng = np.random.default_rng(0)
    noise = np.array([0.1, 0.2, 0.3, 0.4])
    parameters = rng.normal(0, 0.3, len(LogBilinear.initial(noise, 0).parameters))
    trigrams = rng.integers(0, 4, (6, 3))
    samples = rng.integers(0, 4, NOISE_SAMPLES)

    def loss(flat_params):
        embeddings, context_weights = np.split(
            flat_params[:-4].reshape(-1, EMBEDDING_DIM), [4]
        )
        logits = (
            embeddings[trigrams[:, :2]].reshape(6, -1) @ context_weights @ embeddings.T
            + flat_params[-4:]
        )
        odds = np.exp(logits) / (NOISE_SAMPLES * noise)
        return (
            np.log1p(1 / odds[range(6), trigrams[:, 2]]).sum()
            + np.log1p(odds[:, samples]).sum()
        )

    steps = 1e-5 * np.eye(len(parameters))
    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-5 for step in steps
    ]
    gradient = LogBilinear(noise, parameters).gradient(trigrams[None], samples[None])
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)
