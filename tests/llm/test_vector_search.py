"""Tests comparing the pivot index with brute-force search."""

import duckdb
import numpy as np
import pytest

from feverline.llm import reports
from feverline.llm.vector_search import PivotIndex, quantize
from tests.llm.corpora import to_multiset, frame, with_clashing_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        candidates = ((vec_id, vector) for vec_id, vector in rows if vec_id != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def test_report_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(reports.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected and to_multiset(
        reports.nearest_embeddings(spark, medium_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize("n_pivots, shard_rows", [(2, 4096), (8, 40)])
def test_search_is_exact_with_clusters_ties_and_skew(spark, n_pivots, shard_rows):
    rng = np.random.default_rng(0)
    points = rng.integers(-99, 99, (8, 4))[rng.integers(0, 8, 2400)]
    points += rng.integers(-6, 6, points.shape)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    queries = [*rows[::50], (-1, [0, 0, 0, 0]), (-2, [1])]
    index = PivotIndex.build(frame(spark, rows, SCHEMA), n_pivots, shard_rows, 300)
    neighbors_df = index.search(frame(spark, queries, SCHEMA), 5)
    assert to_multiset(neighbors_df) == to_multiset(brute_force_top_k(rows, queries, 5))

    pivots, rings, _ = index.directory.value
    fifth_best_scores = np.sort(points[::50] @ points.T)[:, -5]
    assert (rings.score_caps(points[::50], pivots) < fifth_best_scores[:, None]).any()


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2**30, 1]),
        (2, [2**30, 3]),
        (3, [1]),
        (3, [1]),
        (4, []),
        (5, [-1, -1, 7]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 1]), (8, [2**40, 0])]
    df = with_clashing_columns(frame(spark, valid_rows + invalid_rows, SCHEMA))
    assert to_multiset(PivotIndex.build(df).search(df, 9)) == to_multiset(
        brute_force_top_k(valid_rows, valid_rows, 9)
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.5, -0.001, float("nan"), float("inf"), None, 1e30]
    df = frame(spark, [[values]], "embedding array<float>")
    assert df.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_empty_index_or_queries_return_no_results(spark):
    df = frame(spark, [(1, [1])], SCHEMA)
    assert PivotIndex.build(df.limit(0)).search(df, 5).collect() == []
    assert PivotIndex.build(df).search(df.limit(0), 5).collect() == []
