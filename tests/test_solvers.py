"""Property-based tests for the dense solvers on small, often singular matrices."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from feverline.operators import solvers

deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@st.composite
def problems(draw):
    n_weeks = draw(st.integers(1, 9))
    n_series = draw(st.integers(1, 9))
    features = draw(arrays(float, (n_weeks, n_series), elements=st.integers(-3, 3)))
    return features / 10, draw(arrays(float, n_weeks, elements=st.integers(-9, 9)))


@deterministic_settings
@given(problems())
def test_least_squares_matches_pseudo_inverse_solution(problem):
    features, target = problem
    intercept, slopes = solvers.least_squares(features, target)
    expected = np.linalg.pinv(solvers.centre_columns(features), rcond=1e-10) @ target
    assert slopes == pytest.approx(expected, abs=1e-7)
    assert (target - intercept - features @ slopes).mean() == pytest.approx(0, abs=1e-9)


@deterministic_settings
@given(problems(), st.sampled_from([1, 0.1, 0.01, 0.0001]))
def test_lasso_satisfies_optimality_conditions(problem, alpha):
    features, target = problem
    intercept, slopes = solvers.lasso(features, target, alpha)
    residual = target - intercept - features @ slopes
    neg_gradient = residual @ features / len(target)
    assert residual.mean() == pytest.approx(0, abs=1e-9)
    assert np.abs(neg_gradient).max() <= alpha + 1e-8
    assert neg_gradient[slopes != 0] == pytest.approx(
        alpha * np.sign(slopes[slopes != 0]), abs=1e-8
    )


@deterministic_settings
@given(problems())
def test_candidate_feature_score_matches_full_refit(problem):
    features, target = problem
    selected = np.arange(len(target), dtype=float)[:, np.newaxis]
    for column, score in enumerate(solvers.fit_if_added(features, selected, target)):
        x = np.column_stack([selected, features[:, column]])
        intercept, slopes = solvers.least_squares(x, target)
        assert -score == pytest.approx(
            np.mean((target - intercept - x @ slopes) ** 2), abs=1e-8
        )


def test_lasso_shrinks_single_slope_by_penalty():
    x = np.array([[1.0], [2], [3], [4]])
    intercept, [slope] = solvers.lasso(x, np.array([3.0, 5, 7, 9]), alpha=0.1)
    assert (intercept, slope) == pytest.approx((1.2, 1.92))


def test_matrix_rank_is_scale_invariant():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(30, 2)) * [1e9, 1e-9]
    _, slopes = solvers.least_squares(features, features @ [2e-9, 3e9])
    assert slopes == pytest.approx([2e-9, 3e9], rel=1e-9, abs=0)
