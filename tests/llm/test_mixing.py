"""Test budgets against hand-computed values, and sampling against a full sort of each leaf."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from feverline.llm import reports
from feverline.llm.mixing import MixConfig, allocate_leaf_budgets, mix_documents
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    frame,
    random_text,
    split_words,
)

SUPPLY = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 10),
    ("web", "fr", "c", 150),
    ("books", "en", "d", 200),
]
WEIGHTS = MixConfig(domains={"web": 3, "books": 1}, languages={"en": 2, "fr": 1})


@pytest.mark.parametrize(
    "changes, expected",
    [
        pytest.param(
            {"tokens": 400}, [190, 10, 100, 100], id="a sibling source steps in"
        ),
        pytest.param(
            {"tokens": 800}, [440, 10, 150, 200], id="then a sibling language"
        ),
        pytest.param({"tokens": 1200}, [840, 10, 150, 200], id="then a sibling domain"),
        pytest.param({"tokens": 9000}, [1000, 10, 150, 200], id="everything runs out"),
        pytest.param(
            {"tokens": 1200, "max_epochs": 2}, [580, 20, 300, 300], id="second epochs"
        ),
        pytest.param(
            {"share": 0.25, "sources": {"d": 0}}, [217, 10, 113], id="left out, rounded"
        ),
    ],
)
def test_reallocates_shortfall_to_nearest_leaves(spark, changes, expected):
    leaves = frame(
        spark, SUPPLY, "domain string, lang string, source string, supply long"
    )
    budgets = allocate_leaf_budgets(leaves, replace(WEIGHTS, **changes)).orderBy(
        "source"
    )
    assert [row.budget for row in budgets.collect()] == expected


def test_samples_each_leaf_in_seeded_order_until_budget_is_met(spark):
    rows = [
        (i, random_text(i, 1 + i % 9), "en", "hot" if i % 10 else "rare")
        for i in range(3000)
    ]
    docs = corpus(spark, rows)
    config = MixConfig(tokens=8000, max_epochs=4, seed=7)
    expected = []
    for source in ("hot", "rare"):
        sampled_tokens = 0
        for epoch in range(4):
            sort_key = xxhash64(
                xxhash64("doc_id", "text"), lit(7), lit(epoch).cast("long")
            )
            for row in docs.filter(col("source") == source).orderBy(sort_key).collect():
                if sampled_tokens < 4000:
                    expected.append((row.doc_id, epoch))
                    sampled_tokens += len(split_words(row.text))
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert to_multiset(
        mix_documents(docs.repartition(5), config).select("document.doc_id", "epoch")
    ) == to_multiset(expected)


def test_report_meets_every_budget(spark, medium_dir, stored_docs):
    rows = reports.training_mix(spark, medium_dir).collect()
    token_counts = {doc_id: len(split_words(text)) for doc_id, text in stored_docs}
    budgets = {(row.lang, row.source): row.budget for row in rows}
    sampled_tokens = Counter()
    for row in rows:
        sampled_tokens[row.lang, row.source] += token_counts[row.doc_id]
    assert sum(budgets.values()) == sum(token_counts.values())
    assert all(
        0 <= sampled_tokens[leaf] - budget < max(token_counts.values())
        for leaf, budget in budgets.items()
    )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)


def test_mixing_preserves_non_blank_edge_case_rows(odd_docs):
    mixed_rows = mix_documents(odd_docs, MixConfig()).select("document.*").collect()
    assert to_multiset(row[:2] for row in mixed_rows) == to_multiset(
        row for row in EDGE_CASE_ROWS if split_words(row[1])
    )
    assert all(
        row[name] == name and row.lang is None
        for row in mixed_rows
        for name in CLASHING_COLUMNS
    )


def test_empty_corpus_produces_empty_mix(no_docs):
    assert mix_documents(no_docs, MixConfig(tokens=10)).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig(languages={"en": -1})
