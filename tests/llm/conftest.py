"""Corpus and Spark configuration fixtures shared by the operator tests."""

import pytest

from feverline.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import session_settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def hot_keys(spark, monkeypatch):
    """Simulate large-corpus joins: disable broadcasting and salt keys with only a few rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SLICE_ROWS", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, duplicate IDs and rows, empty and very long texts, and extra columns."""
    return with_clashing_columns(corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus(spark, [])


@pytest.fixture(scope="session")
def stored_docs(medium_dir):
    return read_stored_rows(medium_dir, "documents", "doc_id", "text")
