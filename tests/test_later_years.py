"""Compare the models with NumPy reference results on synthetic data after the study period."""

from datetime import datetime, time
from itertools import product

import numpy as np
import pytest

from feverline.functions.selectors import Span
from feverline.functions.weeks import epiweeks_in, epiweek_to_date
from feverline.plans.models.named_articles import named_article_models
from feverline.plans.models.selected_articles import select_and_fit_weekly
from feverline.plans.models.study import run_study
from tests.support import assert_rows, write_table

TRAIN = Span(201901, 202010)
TEST = Span(202011, None)
WEEKS = epiweeks_in(Span(201901, 202110))
TRAIN_MASK = np.array([week in TRAIN for week in WEEKS])
COUNTS = np.random.default_rng(0).integers(10, 1000, (len(WEEKS), 2))
ILI = 1 + np.roll(COUNTS @ [0.004, -0.002], 1) + COUNTS @ [0.002, 0.001]


@pytest.fixture(scope="module")
def later_dir(tmp_path_factory):
    series = {"a": COUNTS[:, 0], "b": COUNTS[:, 1]}
    # In the feed, "corrected" is constant except for one count that a later record supersedes.
    feed = [("corrected", WEEKS[0], 1)]
    for name, counts in (series | {"corrected": np.full(len(WEEKS), 5)}).items():
        feed += [
            (name, *week_and_count) for week_and_count in zip(WEEKS, counts.tolist())
        ]
    archive = {
        f"en-{name}": views
        for name, views in (series | {"corrected": ILI * 1000}).items()
    }
    tables = {
        "weekly_views": [(i, *row) for i, row in enumerate(feed)],
        "hourly_views": [
            (name, datetime.combine(epiweek_to_date(week), time()), int(count))
            for name, counts in (archive | {"en": [10**6] * len(WEEKS)}).items()
            for week, count in zip(WEEKS, counts)
        ],
        "ili_records": [
            (0, "nat", week, week, ili, None) for week, ili in zip(WEEKS, ILI)
        ],
        "watchlist_lines": [("a",), ("b",), ("corrected",)],
    }
    data_dir = tmp_path_factory.mktemp("later")
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def best_fit(x, y, train_mask, alpha):
    """Return lasso predictions by searching all coefficient sign patterns (OLS if alpha is 0)."""
    x = x - x[train_mask].mean(axis=0)
    y_mean = y[train_mask].mean()
    x_train = x[train_mask]
    y_train = y[train_mask] - y_mean

    def solve_for_signs(signs):
        x_active = x_train * np.abs(signs)
        return np.linalg.pinv(x_active.T @ x_active) @ (
            x_active.T @ y_train - len(y_train) * alpha * signs
        )

    def objective(slopes):
        return (
            np.mean((x_train @ slopes - y_train) ** 2) / 2
            + alpha * np.abs(slopes).sum()
        )

    sign_patterns = map(np.array, product([-1, 0, 1], repeat=x.shape[1]))
    return (y_mean + x @ min(map(solve_for_signs, sign_patterns), key=objective))[
        ~train_mask
    ]


@pytest.mark.parametrize("source", ["weekly", "hourly", "relative"])
def test_named_article_models_forecast_one_week_ahead(spark, later_dir, caplog, source):
    articles = ["b", "absent", "a"]
    actual = named_article_models(
        spark, later_dir, articles, TRAIN, TEST, 1, 0.05, source
    )
    assert "views: absent" in caplog.text
    x = COUNTS / (10**6 if source == "relative" else np.ptp(COUNTS, axis=0))
    expected = [
        (name, week, value)
        for name, alpha in (("least_squares", 0), ("lasso", 0.05))
        for week, value in zip(
            WEEKS[62:], best_fit(x[:-1], ILI[1:], TRAIN_MASK[1:], alpha)
        )
    ]
    assert_rows(
        actual.select("model_name", "epiweek", "predicted"), expected, tolerance=1e-6
    )


def test_study_uses_custom_train_and_test_ranges(spark, later_dir, tmp_path):
    expected = list(zip(WEEKS[62:], best_fit(COUNTS, ILI, TRAIN_MASK, 0)))
    standalone = select_and_fit_weekly(spark, later_dir, TRAIN, TRAIN, TEST, k=2)
    assert_rows(standalone.select("epiweek", "predicted"), expected)

    predictions = run_study(
        spark, later_dir, str(tmp_path), TRAIN, TEST, k=2
    ).predictions
    assert predictions.select("model_name").distinct().count() == 5
    multiple_weekly = predictions.filter("model_name = 'multiple_weekly'").drop(
        "model_name", "model_rank"
    )
    assert_rows(multiple_weekly, standalone.select(*multiple_weekly.columns))
    with pytest.raises(ValueError, match="use a new folder"):
        run_study(spark, later_dir, str(tmp_path))
