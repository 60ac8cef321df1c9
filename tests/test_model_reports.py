"""Compare the model reports with brute-force results on dense week-by-article matrices."""

from fractions import Fraction
from functools import cached_property
from itertools import product

import numpy as np
import pandas as pd
import pytest

from feverline.functions.weeks import epiweek_to_date
from feverline.plans.feeds.locations import sensor_fusion_models
from feverline.plans.models import selected_articles, sparse
from feverline.plans.models.regional import regional_nowcast_models
from feverline.plans.models.study import forecast_study_run
from tests.support import assert_rows, sql_frame

TRAIN = slice(200801, 201352)
TEST = slice(201401, 201652)
TOLERANCE = 1e-7


class StudyPanels:
    """Study panels loaded from the reference SQL queries as pandas matrices."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.ili = (
            sql_frame("national_ili", data_dir).set_index("epiweek").ili.sort_index()
        )
        self._panels = sql_frame("study_panels", data_dir)

    def matrix(self, source: str, quiet: bool = True) -> pd.DataFrame:
        rows = self._panels[self._panels.source == source]
        rows = rows[rows.noise_period.isna()] if quiet else rows
        return rows.pivot(index="epiweek", columns="article", values="x").sort_index()

    def complete_columns(self, *ranges: slice) -> pd.DataFrame:
        features = pd.concat(
            [self.matrix("weekly").loc[week_range] for week_range in ranges]
        )
        return features[self.ili.reindex(features.index).notna()].dropna(axis="columns")

    @cached_property
    def weekly_fit(self) -> "Fit":
        weekly = self.matrix("weekly")
        relative = self.matrix("relative")
        candidates = relative.columns.intersection(
            weekly.dropna(axis="columns", how="all").columns
        )
        names = select_top_five_features(
            relative[candidates].loc[200801:201226], self.ili
        )
        return Fit(
            weekly[names], self.ili, slice(200801, 201226), slice(201226, 201401)
        )

    @cached_property
    def hourly_fit(self) -> "Fit":
        names = select_top_five_features(
            self.matrix("hourly", quiet=False).loc[200750:201152], self.ili
        )
        features = self.matrix("hourly")[names]
        return Fit(features, self.ili, slice(201101, 201320), slice(201321, 201409))


class Fit:
    """Least-squares model fitted by pseudo-inverse on weeks with no missing values."""

    def __init__(
        self, features: pd.DataFrame, target: pd.Series, train: slice, test: slice
    ):
        target = target.reindex(features.index)
        features = features[target.notna()].dropna()
        self.names = "|".join(features.columns)
        self.train = features.loc[train]
        self.test = features.loc[test]
        self.y_train, self.y_test = target[self.train.index], target[self.test.index]
        centred = (self.train - self.train.mean()).to_numpy()
        self.slopes = np.linalg.pinv(centred, rcond=1e-11) @ (
            self.y_train - self.y_train.mean()
        )
        self.intercept = self.y_train.mean() - self.train.mean() @ self.slopes

    def predict(self, features: pd.DataFrame) -> pd.Series:
        return features @ self.slopes + self.intercept

    def sizes(self) -> tuple[int, int]:
        return len(self.train), len(self.test)

    def train_mse(self) -> float:
        return ((self.predict(self.train) - self.y_train) ** 2).mean()

    def scores(self) -> tuple[float, float]:
        mse = ((self.predict(self.test) - self.y_test) ** 2).mean()
        return mse, 1 - mse / self.y_test.var(ddof=0)

    def use(self, slopes: np.ndarray) -> None:
        self.slopes = slopes
        self.intercept = self.y_train.mean() - self.train.mean() @ slopes

    def objective(self, alpha: float) -> float:
        return self.train_mse() / 2 + alpha * np.abs(self.slopes).sum()


def select_top_five_features(features: pd.DataFrame, target: pd.Series) -> list[str]:
    ranked = []
    for name, column in features.items():
        pairs = pd.DataFrame({"x": column, "y": target}).dropna()
        if pairs.nunique().min() > 1:
            ranked.append((-round(pairs.x.corr(pairs.y), 9), name))
    return [name for _, name in sorted(ranked)[:5]]


def solve_proximal_lasso(fit: Fit, alpha: float) -> np.ndarray:
    """Solve the lasso by accelerated proximal gradient descent, which the library does not use."""
    x = (fit.train - fit.train.mean()).to_numpy()
    y = fit.y_train.to_numpy()
    gram, cov_xy = x.T @ x / len(y), x.T @ y / len(y)
    step = 1 / np.linalg.norm(gram, 2)
    slopes = extrapolated = np.zeros(len(cov_xy))
    for n in range(30_000):
        updated = extrapolated - step * (gram @ extrapolated - cov_xy)
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - step * alpha, 0)
        slopes, extrapolated = thresholded, thresholded + n / (n + 3) * (
            thresholded - slopes
        )
    return slopes


def solve_min_norm_slopes(fit: Fit) -> np.ndarray:
    """Compute minimum-norm slopes as the limit of ridge regression, using rational arithmetic.

    A floating-point pseudo-inverse loses precision when collinear columns are combined with a
    column on a much smaller scale.
    """
    to_rational = np.vectorize(lambda value: Fraction(f"{value:.13g}"), otypes=[object])
    x = to_rational(fit.train.to_numpy())
    y = to_rational(fit.y_train.to_numpy())
    x = x - x.sum(axis=0) / len(x)
    system = np.column_stack(
        [x.T @ x + np.diag([Fraction(1, 10**40)] * x.shape[1]), x.T @ y]
    )
    for row in range(len(system)):
        pivot = system[row] / system[row, row]
        system -= np.outer(system[:, row], pivot)
        system[row] = pivot
    return system[:, -1].astype(float)


def nan_to_none(value: float) -> float | None:
    return None if np.isnan(value) else value


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def study(request) -> StudyPanels:
    return StudyPanels(request.getfixturevalue(request.param))


@pytest.mark.parametrize("source", ["weekly", "hourly"])
def test_select_and_fit(spark, study, source):
    fit = getattr(study, f"{source}_fit")
    summary = (
        fit.names,
        *fit.sizes(),
        100 * len(fit.train) // sum(fit.sizes()),
        *fit.scores(),
    )
    expected = [
        (week, epiweek_to_date(week), fit.y_test[week], predicted, *summary)
        for week, predicted in fit.predict(fit.test).items()
    ]
    report = getattr(selected_articles, f"select_and_fit_{source}")
    assert_rows(report(spark, study.data_dir), expected, TOLERANCE)


def test_scoreboard_contains_top_models_of_each_type(spark, study):
    forecast = sql_frame("article_forecast_ranking", study.data_dir)
    nowcast = sql_frame("article_nowcast_ranking", study.data_dir)
    rankings = {
        "forecast_weekly": forecast.query("model_rank <= 3"),
        "nowcast_weekly": nowcast.query("source == 'weekly' and model_rank <= 3"),
        "nowcast_relative": nowcast.query("source == 'relative' and model_rank <= 5"),
    }
    expected = [
        (name, row.model_rank, row.article, row.n_train, row.n_test, row.mse, row.r2)
        for name, rows in rankings.items()
        for row in rows.itertuples()
    ]
    for name, fit in (
        ("multiple_weekly", study.weekly_fit),
        ("multiple_hourly", study.hourly_fit),
    ):
        expected.append((name, 1, fit.names, *fit.sizes(), *fit.scores()))
    assert_rows(forecast_study_run(spark, study.data_dir), expected, TOLERANCE)


def test_features_are_selected_and_fitted_per_horizon(spark, study):
    expected = []
    for horizon in range(5):
        lagged = study.matrix("weekly").shift(horizon)
        fit = Fit(
            lagged[select_top_five_features(lagged.loc[TRAIN], study.ili)],
            study.ili,
            TRAIN,
            TEST,
        )
        expected.append((horizon, fit.names, *fit.sizes(), *fit.scores()))
    actual = selected_articles.forecast_horizon_scores(spark, study.data_dir)
    assert_rows(actual, expected, TOLERANCE)


def test_sources_are_compared_on_the_same_weeks(spark, study):
    views = study.matrix("weekly")
    names = select_top_five_features(views.loc[TRAIN], study.ili)
    shares = (
        sql_frame("comment_epiweek_shares", study.data_dir)
        .set_index("epiweek")
        .year_share
    )
    features = views[names].assign(share=shares).dropna()
    expected = []
    for name, columns in {
        "views": names,
        "comments": ["share"],
        "both": features.columns,
    }.items():
        fit = Fit(features[columns], study.ili, TRAIN, TEST)
        expected.append((name, *fit.sizes(), fit.train_mse(), *fit.scores()))
    assert_rows(
        selected_articles.multi_source_nowcast(spark, study.data_dir),
        expected,
        TOLERANCE,
    )


def test_models_are_fitted_per_region(spark, study):
    panel = sql_frame("weekly_views_panel", study.data_dir)
    counts = panel.pivot(index="epiweek", columns="article", values="view_count")
    counts = counts.loc[study.matrix("weekly").index]
    expected = []
    for region, rows in sql_frame("regional_ili", study.data_dir).groupby(
        "region_code"
    ):
        ili = rows.set_index("epiweek").ili
        if names := select_top_five_features(counts.loc[TRAIN], ili):
            fit = Fit(counts[names], ili, TRAIN, TEST)
            for week, predicted in fit.predict(counts[names].loc[TEST]).items():
                actual = nan_to_none(ili.get(week, np.nan))
                expected.append(
                    (region, week, fit.names, actual, nan_to_none(predicted))
                )
    assert_rows(regional_nowcast_models(spark, study.data_dir), expected, TOLERANCE)


def test_sensor_models_are_fitted_per_location(spark, study):
    sensors = ["lookup", "chatter", "pharmacy"]
    expected = []
    for location, rows in sql_frame("feed_latest", study.data_dir).groupby(
        "location_code"
    ):
        ili = rows[(rows.feed == "ilinet") & rows.signal_name.isna()].set_index(
            "epiweek"
        )
        readings = rows[(rows.feed == "sensors") & rows.signal_name.isin(sensors)]
        features = readings.pivot(
            index="epiweek", columns="signal_name", values="feed_value"
        )
        features = features.reindex(columns=sensors).sort_index()
        fit = Fit(features, ili.feed_value, slice(None, 201552), slice(201553, None))
        if len(fit.train) >= 20 and len(fit.test):
            fit.use(solve_min_norm_slopes(fit))
            expected.append(
                (location, *fit.sizes(), fit.intercept, *fit.slopes, *fit.scores())
            )
    assert len(expected) > 2
    assert_rows(sensor_fusion_models(spark, study.data_dir), expected, TOLERANCE)


def assert_optimal_lasso(report: pd.DataFrame, fit: Fit, alpha: float) -> None:
    """Assert that the reported coefficients meet the KKT conditions and reproduce the scores."""
    assert sorted(report.article) == sorted(fit.train.columns)
    fit.use(report.set_index("article").coefficient[fit.train.columns].to_numpy())
    neg_gradient = (
        fit.train.T.to_numpy() @ (fit.y_train - fit.predict(fit.train)) / len(fit.train)
    )
    active_mask = fit.slopes != 0
    assert active_mask.any()
    assert neg_gradient[active_mask] == pytest.approx(
        alpha * np.sign(fit.slopes[active_mask])
    )
    assert np.abs(neg_gradient).max() <= alpha + 1e-7
    actual_summary = report[["intercept", "objective", "mse", "r2"]].drop_duplicates()
    expected_summary = (fit.intercept, fit.objective(alpha), *fit.scores())
    assert_rows(actual_summary.itertuples(index=False), [expected_summary], TOLERANCE)


def test_lasso_on_five_articles_matches_exhaustive_sign_search(spark, study):
    features = study.matrix("weekly")[study.weekly_fit.train.columns]
    fit = Fit(features, study.ili, slice(200801, 201226), slice(201226, 201401))
    report = sparse.lasso_nowcast(spark, study.data_dir).toPandas()
    assert_optimal_lasso(report, fit, 0.1)
    x = (fit.train - fit.train.mean()).to_numpy()
    objectives = []
    for signs in map(np.array, product((-1, 0, 1), repeat=x.shape[1])):
        x_active = x * np.abs(signs)
        fit.use(
            np.linalg.pinv(x_active.T @ x_active)
            @ (x_active.T @ fit.y_train - 0.1 * len(x) * signs)
        )
        objectives.append(fit.objective(0.1))
    assert report.objective[0] == pytest.approx(min(objectives))


def test_lasso_on_all_articles_is_optimal(spark, study):
    fit = Fit(study.complete_columns(TRAIN, TEST), study.ili, TRAIN, TEST)
    assert_optimal_lasso(
        sparse.lasso_all_articles(spark, study.data_dir).toPandas(), fit, 0.1
    )


def test_alpha_is_selected_on_validation_weeks(spark, study):
    ranges = slice(200801, 201152), slice(201201, 201352)
    fit = Fit(study.complete_columns(*ranges), study.ili, *ranges)
    results = []
    for alpha in (0.3, 0.1, 0.03, 0.01):
        fit.use(solve_proximal_lasso(fit, alpha))
        results.append((str(alpha), fit.objective(alpha), fit.scores()[0]))
    best = min(results, key=lambda result: result[2])
    expected = [(*result, result is best) for result in results]
    assert_rows(sparse.lasso_alpha_search(spark, study.data_dir), expected, 1e-5)


def test_forward_selection_matches_refitting_every_candidate(spark, study):
    candidates = study.complete_columns(TRAIN, TEST)
    selected, expected = [], []
    best_mse = study.ili[candidates.loc[TRAIN].index].var(ddof=0)
    while len(selected) < min(10, len(candidates.columns)):
        remaining = candidates.columns.difference(selected)
        fits = {
            name: Fit(candidates[[*selected, name]], study.ili, TRAIN, TEST)
            for name in remaining
        }
        _, name = min((round(fit.train_mse(), 9), name) for name, fit in fits.items())
        if best_mse - fits[name].train_mse() <= 1e-6:
            break
        best_mse = fits[name].train_mse()
        selected.append(name)
        expected.append((len(selected), name, best_mse, *fits[name].scores()))
    assert_rows(
        sparse.forward_article_selection(spark, study.data_dir), expected, TOLERANCE
    )
