"""Test text statistics against a plain Python reference, and learned rules on held-out labels."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col, expr

from feverline.llm import reports
from feverline.llm.decision_lists import Condition, DecisionList
from feverline.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    frame,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_report_counts_match_python_reference(spark, medium_dir, stored_docs):
    verdicts = reports.quality_verdicts(spark, medium_dir)
    expected = [(doc_id, *expected_counts(text)) for doc_id, text in stored_docs]
    assert to_multiset(verdicts.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        expected
    )
    assert verdicts.filter("kept = (base_failed or rule is not null)").isEmpty()


def test_evaluates_and_filters_edge_cases(spark, odd_docs):
    labels = frame(
        spark, [(None, 0), (1, None), (1, 1), (1, 1)], "doc_id long, quality int"
    )
    assert (rules := learn_quality_rules(odd_docs, labels)) == DecisionList()
    expected = [(doc_id, *expected_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(
        evaluate_quality(odd_docs, rules).select("doc_id", *COUNT_COLUMNS)
    ) == to_multiset(expected)
    passing_rows = drop_low_quality(odd_docs, rules).collect()
    assert to_multiset(row[:2] for row in passing_rows) == to_multiset(
        row for row in EDGE_CASE_ROWS if not expected_counts(row[1])[-1]
    )
    assert all(row[name] == name for row in passing_rows for name in CLASHING_COLUMNS)


def test_base_rules_at_threshold_boundaries(spark):
    def make_unique_words(count):
        return " ".join(map(str, range(count)))

    texts = [
        make_unique_words(49),
        make_unique_words(50),
        make_unique_words(30) + " x" * 30,
        make_unique_words(30) + " x" * 31,
    ]
    verdicts = evaluate_quality(
        corpus(spark, enumerate(texts)), DecisionList()
    ).orderBy("doc_id")
    assert [row.kept for row in verdicts.collect()] == [False, True, True, False]


def test_empty_corpus_produces_no_verdicts_or_documents(spark, no_docs, small_dir):
    rules = learn_quality_rules(no_docs, reports.read_table(spark, small_dir, "labels"))
    assert evaluate_quality(no_docs, rules).collect() == []
    assert drop_low_quality(no_docs, rules).collect() == []


def test_learned_rules_generalize_to_held_out_labels(spark, medium_dir):
    docs, labels = (
        reports.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    verdicts = evaluate_quality(docs, rules).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    rates = (
        verdicts.filter("not base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rate_by_label = dict(rates.collect())
    assert pass_rate_by_label[1] > 0.97 and pass_rate_by_label[0] < 0.2


def test_learns_conjunction_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    x, y, z = rng.random((3, 4000))
    is_bad = ((x > 0.6) & (y < 0.5) | (z > 0.9)) ^ (rng.random(4000) < 0.03)
    rules = DecisionList.learn({"x": x, "y": y, "z": z}, is_bad)
    held_out = spark.createDataFrame(rng.random((1000, 3)).tolist(), ["x", "y", "z"])
    is_rejected = rules.first_match({name: col(name) for name in "xyz"}).isNotNull()
    assert (
        held_out.filter(is_rejected != expr("x > 0.6 and y < 0.5 or z > 0.9")).count()
        < 20
    )


def test_returns_name_of_first_matching_rule(spark):
    narrow_rule = [Condition("id", True, 1), Condition("id", False, 2)]
    rules = DecisionList((narrow_rule, [Condition("id", True, 0)]))
    matches = spark.range(4).select(rules.first_match({"id": col("id")})).collect()
    assert [name for name, in matches] == [
        None,
        "id > 0",
        "id > 1 and id <= 2",
        "id > 0",
    ]
