"""Test language identification on held-out and synthetic texts."""

import zlib

import numpy as np
import pytest

from feverline.llm import reports
from feverline.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from feverline.llm.language_id import LanguageClassifier
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)

# Two synthetic languages.
SYLLABLES = {"ka": "ka lo mi ru te sa no vé di pu", "zh": "жу ры ще фы гю ъя"}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (i, random_text(i, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(40)
    ]
    rows += [(1, "unlabelled", None), (2, None, "xx"), (3, "123", "yy"), *rows[:1] * 50]
    return LanguageClassifier.train(
        with_clashing_columns(corpus(spark, rows)), max_examples=60
    )


def test_report_is_accurate_and_calibrated_on_held_out_documents(spark, medium_dir):
    languages = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = reports.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_predicts_known_or_undetermined_language_for_edge_cases(classifier, odd_docs):
    assert classifier.languages == ["ka", "zh"]
    rows = classifier.predict(odd_docs).collect()
    non_alphabetic = [
        (doc_id, 0.0)
        for doc_id, text in EDGE_CASE_ROWS
        if not any(map(str.isalpha, text or ""))
    ]
    assert to_multiset(
        (row.doc_id, row.score) for row in rows if row.lang_pred == "und"
    ) == to_multiset(non_alphabetic)
    assert sum(0.5 <= row.score <= 1 for row in rows) == len(EDGE_CASE_ROWS) - len(
        non_alphabetic
    )
    assert {row.lang_pred for row in rows if row.doc_id in (1, 2**40)} == {"ka"}


def test_prediction_depends_only_on_full_text(spark, classifier):
    text = random_text(1, 3) + " " + random_text(1, 5000, SYLLABLES["zh"])
    docs = corpus(spark, [(1, text, "ka"), (2, "a"), (3, text, "zh")]).coalesce(1)
    first, _, last = classifier.predict(docs).collect()
    assert first[1:] == last[1:] and first.lang_pred == "zh"


def test_trains_and_predicts_on_empty_corpus(spark, classifier, no_docs):
    assert classifier.predict(no_docs).collect() == []
    empty_classifier = LanguageClassifier.train(no_docs)
    assert empty_classifier.predict(corpus(spark, [(1, "a")])).first() == (1, "und", 0)


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(0)
    examples = [
        Example(i % 3, np.array([i % 3, rng.integers(3, 100)]), np.array([1, 0.1]))
        for i in range(600)
    ]
    weights = Ftrl(l1=0.5).fit(examples, 100, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 1.5, (5000, 3))
    labels = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
