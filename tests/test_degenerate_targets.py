"""Tests for models when the ILI target is constant or has too few labeled weeks."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feverline.catalog import reports
from tests.support import assert_rows, to_sorted_rows, run_sql, write_table

SQL_CHECKED_JOBS = [
    "article_forecast_ranking",
    "article_ili_correlations",
    "season_cross_validation",
]
SELECTED_ARTICLE_JOBS = [
    "select_and_fit_weekly",
    "forecast_horizon_scores",
    "multi_source_nowcast",
]
SPARSE_MODEL_JOBS = ["lasso_nowcast", "lasso_all_articles", "forward_article_selection"]
SEARCH = "lasso_alpha_search"
REGIONAL = "regional_nowcast_models"


@pytest.fixture
def results_with(spark, awkward_dir, tmp_path):
    """Return a function that runs the models with ILI replaced by ``transform_ili(week, ili)``."""

    def run_models(transform_ili) -> dict[str, pa.Table]:
        data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
        path = data_dir / "ili_records.parquet"
        rows = to_sorted_rows(pq.read_table(path))
        write_table(
            path,
            "ili_records",
            ((*r[:4], transform_ili(r[2], r[4]), None) for r in rows),
        )
        names = [
            *SQL_CHECKED_JOBS,
            *SELECTED_ARTICLE_JOBS,
            *SPARSE_MODEL_JOBS,
            SEARCH,
            REGIONAL,
        ]
        with ThreadPoolExecutor(4) as pool:
            tables = pool.map(
                lambda name: reports()[name](spark, str(data_dir)).toArrow(), names
            )
            results = dict(zip(names, tables, strict=True))
        for name in SQL_CHECKED_JOBS:
            assert_rows(results[name], run_sql(name, str(data_dir)))
        return results

    return run_models


def test_no_model_is_fitted_without_training_weeks(results_with):
    results = results_with(lambda week, ili: ili if week > 201401 else None)
    assert [
        name for name, table in results.items() if table.num_rows
    ] == SQL_CHECKED_JOBS


def test_models_have_no_scores_without_test_weeks(results_with):
    results = results_with(lambda week, ili: ili if week <= 201152 else None)
    assert not any(results[name].num_rows for name in (*SELECTED_ARTICLE_JOBS, SEARCH))
    for name in SPARSE_MODEL_JOBS:
        assert set(to_sorted_rows(results[name].select(["mse", "r2"]))) == {
            (None, None)
        }
    assert set(results[REGIONAL]["actual"].to_pylist()) == {None}
    assert results[REGIONAL]["predicted"].null_count == 0


def test_constant_target_selects_no_articles(results_with):
    results = results_with(lambda week, ili: 1.1)
    selection_jobs = (
        *SELECTED_ARTICLE_JOBS,
        REGIONAL,
        "lasso_nowcast",
        "forward_article_selection",
    )
    assert not any(results[name].num_rows for name in selection_jobs)
    lasso_result = results["lasso_all_articles"].drop_columns("article")
    assert_rows(set(to_sorted_rows(lasso_result)), [(0.0, 1.1, 0.0, 0.0, None)])
    assert [
        row["alpha"] for row in results[SEARCH].to_pylist() if row["is_chosen"]
    ] == ["0.3"]
