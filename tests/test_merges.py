"""Tests for shuffle behaviour and edge cases when upserting fetched records."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from feverline.functions.selectors import Span
from feverline.functions.weeks import epiweeks_in
from feverline.operators import joins, partitioning
from feverline.plans.feeds.responses import merge_views
from tests.support import assert_rows, data_files, run_sql, write_table

MERGED_VERSION_PATH = "views/version=00000002"

# All view counts and responses in this module are synthetic.
WEEKS = epiweeks_in(Span(201501, 201520))
VIEW_ROWS = [(f"article_{i}", week, i) for i in range(30) for week in WEEKS]


def response(response_id: int, rows, **fields) -> tuple:
    records = [
        dict(zip(("article", "epiweek", "count"), row), **fields) for row in rows
    ]
    return response_id, "wiki", "", None, json.dumps({"result": 1, "epidata": records})


@pytest.fixture
def merge(spark, tmp_path):
    def run_merge(stored, *responses):
        history_rows = [(i, *row) for i, row in enumerate(stored)]
        history_path = write_table(
            tmp_path / "weekly_views.parquet", "weekly_views", history_rows
        )
        feed_path = write_table(
            tmp_path / "feed_responses.parquet", "feed_responses", responses
        )
        return merge_views(spark, feed_path, str(tmp_path), history_path)

    return run_merge


@pytest.fixture
def shuffles(monkeypatch) -> list[str]:
    """Capture the Exchange nodes in the physical plan that writes the merged partitions."""
    exchanges = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str, **options) -> None:
        if path.endswith(MERGED_VERSION_PATH):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            exchanges.extend(re.findall(r"\bExchange \w+", plan))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return exchanges


def articles_by_file(folder: Path) -> list[list[str]]:
    return [pq.read_table(file)["article"].to_pylist() for file in data_files(folder)]


def test_merge_uses_single_shuffle(merge, shuffles, tmp_path):
    updates = [
        (article, week, count + 1) for article, week, count in VIEW_ROWS[300:500]
    ]
    merged = merge(VIEW_ROWS[:400], response(1, VIEW_ROWS[200:]), response(2, updates))
    assert_rows(merged, run_sql("weekly_views_merge", str(tmp_path)))
    assert len(shuffles) == 1


def test_write_parallelism_scales_with_partition_size(merge, monkeypatch, tmp_path):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 500)
    skewed_rows = [(f"article_{i}", WEEKS[0], 7) for i in range(3_000)]
    assert_rows(
        merge(VIEW_ROWS, response(1, skewed_rows + VIEW_ROWS)),
        run_sql("weekly_views_merge", tmp_path),
    )
    large, *small = map(
        articles_by_file, sorted((tmp_path / MERGED_VERSION_PATH).glob("first_of_*"))
    )
    assert max(map(len, large)) < 600 and max(map(len, small)) <= 2
    assert all(articles == sorted(articles) for articles in large)


@pytest.mark.parametrize(
    ("repeats", "hot_rows"), [(VIEW_ROWS[:1] * 200, 100), (VIEW_ROWS * 3, 10_000)]
)
def test_heavily_duplicated_input_is_deduplicated_first(
    merge, shuffles, monkeypatch, tmp_path, repeats, hot_rows
):
    monkeypatch.setattr(joins, "SLICE_ROWS", hot_rows)
    fetched = [
        (article, week, i) for i, (article, week, _) in enumerate(VIEW_ROWS + repeats)
    ]
    assert_rows(
        merge(VIEW_ROWS, response(1, fetched)),
        run_sql("weekly_views_merge", str(tmp_path)),
    )
    assert len(shuffles) == 2


def test_merge_preserves_stored_nulls_and_accepts_invalid_epiweeks(merge):
    stored = [
        (None, 201501, 1),
        ("a", None, 2),
        (None, None, None),
        ("b", 201501, None),
    ]
    fetched = [
        (None, 201501, 8),
        ("a", None, 8),
        ("b", 201501, None),
        ("a", 7, 9),
        ("", 201502, 3),
    ]
    merged = merge([*stored, ("", 201502, None)], response(1, fetched))
    unchanged = [(*row, "unchanged") for row in stored]
    assert_rows(
        merged, [*unchanged, ("a", 7, 9, "inserted"), ("", 201502, 3, "updated")]
    )


def test_response_id_ties_are_broken_by_remaining_fields(merge):
    merged = merge(
        [("a", 201501, 99), ("c", 201501, 99)],
        *(response(1, [("a", 201501, count)]) for count in (5, 6, 6, 4)),
        *(response(2, [("b", 201501, 10 - issue)], issue=issue) for issue in (1, 2)),
        response(None, [(article, 201501, 1) for article in "ac"]),
        response(3, VIEW_ROWS),
    )
    expected = [("a", 6, "updated"), ("b", 8, "inserted"), ("c", 1, "updated")]
    assert_rows(merged.filter("length(article) = 1").drop("epiweek"), expected)


@pytest.mark.parametrize(
    ("stored", "fetched", "outcome"),
    [(VIEW_ROWS, [], "unchanged"), ([], VIEW_ROWS, "inserted")],
)
def test_merge_handles_empty_source_or_target(merge, stored, fetched, outcome):
    assert_rows(
        merge(stored, response(1, fetched)), [(*row, outcome) for row in VIEW_ROWS]
    )
