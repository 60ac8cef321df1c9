"""Dense linear algebra on the small matrices produced by Spark aggregations.

Matrices have one row per week and one column per series.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# A column is linearly dependent if its orthogonal component is below this fraction of its norm.
RANK_TOLERANCE = 1e-10

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def centre_columns(matrix: np.ndarray) -> np.ndarray:
    """Mean-centre each column, shifting by the first row so constant columns become exactly 0."""
    shifted = matrix - matrix[0]
    return shifted - shifted.mean(axis=0)


def least_squares(features: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the least-squares intercept and slopes, using the minimum-norm slopes if not unique.

    The rank is computed on unit-norm columns, so it does not depend on feature scale.
    """
    centred = centre_columns(features)
    norms = np.linalg.norm(centred, axis=0)
    norms[norms == 0] = 1
    is_wide = centred.shape[0] < centred.shape[1]
    u, sigma, vt = np.linalg.svd(centred / norms, full_matrices=is_wide)
    rank = int((sigma > RANK_TOLERANCE).sum())
    slopes = (
        vt[:rank].T @ (u[:, :rank].T @ centre_columns(target) / sigma[:rank]) / norms
    )
    # Null space directions don't affect the fit. Undoing the scaling would amplify their rounding
    # errors, so first zero the entries of features that are not part of a linear dependency.
    null_basis = vt[rank:].T
    null_basis = null_basis * (
        np.linalg.norm(null_basis, axis=1, keepdims=True) > RANK_TOLERANCE
    )
    null_basis = np.linalg.qr(null_basis / norms[:, np.newaxis]).Q
    return _with_intercept(
        features, target, slopes - null_basis @ (null_basis.T @ slopes)
    )


def lasso(
    features: np.ndarray, target: np.ndarray, alpha: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and slopes that minimise ``RSS / 2n + alpha * sum(|slopes|)``.

    Uses the active-set method of Osborne, Presnell and Turlach (2000). It reaches the optimum in a
    few steps even for nearly collinear features, where coordinate descent converges slowly.
    """
    x = centre_columns(features)
    y = centre_columns(target)
    gram, cov_xy = x.T @ x / len(y), x.T @ y / len(y)
    gram += 1e-12 * np.diag(gram.diagonal())
    slopes = np.zeros(len(cov_xy))
    for _ in range(100 * len(cov_xy) + 1):
        residual = y - x @ slopes
        violations = np.where(
            slopes == 0, lasso_kkt_violation(x, residual, alpha, slack=1e-9), 0
        )
        if not (violations > 0).any():
            return _with_intercept(features, target, slopes)
        signs = np.sign(slopes)
        signs[violations.argmax()] = np.sign(x[:, violations.argmax()] @ residual)
        while True:
            active = np.flatnonzero(signs)
            trial = np.linalg.solve(
                gram[np.ix_(active, active)], (cov_xy - alpha * signs)[active]
            )
            sign_flips = np.flatnonzero(trial * signs[active] < 0)
            if not sign_flips.size:
                slopes[active] = trial
                break
            steps = slopes[active[sign_flips]] / (
                slopes[active[sign_flips]] - trial[sign_flips]
            )
            slopes[active] += steps.min() * (trial - slopes[active])
            drop_index = active[sign_flips[steps.argmin()]]
            slopes[drop_index] = signs[drop_index] = 0
    raise ArithmeticError(f"the lasso with alpha={alpha} did not converge")


def lasso_kkt_violation(
    features: np.ndarray, residual: np.ndarray, alpha: float, slack: float = 1e-8
) -> np.ndarray:
    """Return each feature's KKT violation, which is positive if it should enter the active set."""
    centred = centre_columns(features)
    tolerance = slack * centred.std(axis=0) * residual.std()
    return np.abs(residual @ centred) / len(residual) - alpha * (1 + slack) - tolerance


def worst_lasso_excess(
    features: np.ndarray, residuals: Sequence[np.ndarray], alphas: Sequence[float]
) -> np.ndarray:
    """Return each feature's maximum ``lasso_kkt_violation / alpha`` across several fits."""
    fits = zip(residuals, alphas, strict=True)
    return np.max(
        [
            lasso_kkt_violation(features, residual, alpha) / alpha
            for residual, alpha in fits
        ],
        0,
    )


def fit_if_added(
    features: np.ndarray, chosen: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the negative MSE of a least-squares fit on ``chosen`` plus each candidate feature."""
    basis = np.linalg.qr(centre_columns(chosen)).Q
    centred = centre_columns(features)
    residual = centre_columns(target)
    residual = residual - basis @ (basis.T @ residual)
    orthogonal = centred - basis @ (basis.T @ centred)
    sq_norms = (orthogonal**2).sum(axis=0)
    is_independent = sq_norms > RANK_TOLERANCE**2 * (centred**2).sum(axis=0)
    gain = np.divide(
        (residual @ orthogonal) ** 2,
        sq_norms,
        out=np.zeros(len(sq_norms)),
        where=is_independent,
    )
    return (gain - residual @ residual) / len(residual)


def _with_intercept(
    features: np.ndarray, target: np.ndarray, slopes: np.ndarray
) -> tuple[float, np.ndarray]:
    return float(target.mean() - features.mean(axis=0) @ slopes), slopes
