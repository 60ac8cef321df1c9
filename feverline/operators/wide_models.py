"""Sparse regression and feature selection for panels with far more series than weeks.

The feature matrix is distributed by column: each series is one row with an array of weekly values.
Each pass scores every series against the current residual and collects only the top candidates, so
no process holds more than the selected columns, regardless of the number of series.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_element_at,
)

from feverline.functions.columns import literal_array
from feverline.functions.selectors import Span
from feverline.operators import solvers
from feverline.operators.ordering import ranking_order
from feverline.operators.records import split_by_time
from feverline.storage.scratch import checkpoint

# Later passes collect more columns, because near-duplicates of one series can fill a small batch.
COLUMNS_PER_PASS = (64, 256, 1024)


@dataclass(frozen=True)
class SparseModel:
    """A linear model on a subset of series, with predictions for every week in the matrix."""

    intercept: float
    slopes: dict[str, float]
    predicted: np.ndarray


class SignalMatrix:
    """A distributed feature matrix over a panel's training and test weeks with non-null ``ili``.

    Series with a missing value in any of those weeks are excluded.
    """

    def __init__(self, df: DataFrame, x: str, train: Span, test: Span):
        self._spark = df.sparkSession
        self._train = train
        self._test = test
        labelled_df = df.filter((train.holds() | test.holds()) & col("ili").isNotNull())
        cell = struct("epiweek", "ili", col(x).cast("double").alias("x"))
        series_df = checkpoint(
            labelled_df.groupBy("article")
            .agg(
                sort_array(collect_list(cell)).alias("cells"),
                F.count(x).alias("n_values"),
            )
            .select("article", "n_values", "cells.epiweek", "cells.ili", "cells.x")
        )
        target_df = series_df.select(inline(arrays_zip("epiweek", "ili"))).distinct()
        target_rows = sorted(target_df.collect())
        self.weeks = np.array([row.epiweek for row in target_rows], dtype=np.int32)
        self.target = np.array([row.ili for row in target_rows], dtype=float)
        self.training = np.array(
            [row.epiweek in train for row in target_rows], dtype=bool
        )
        is_complete = (col("n_values") == len(target_rows)) & lit(
            bool(self.training.any())
        )
        self._columns = series_df.filter(is_complete).select("article", "x")

    def is_empty(self) -> bool:
        """Return whether there are no training weeks or no complete series."""
        return self._columns.isEmpty()

    def best(
        self, score_fn: Callable[[np.ndarray], np.ndarray], count: int
    ) -> list[tuple[str, np.ndarray, float]]:
        """Return ``(name, values, score)`` for the top ``count`` series by training score."""
        train_mask = self.training

        @arrow_udf("double")
        def score_series(values: pa.Array) -> pa.Array:
            matrix = values.flatten().to_numpy().reshape(-1, len(train_mask))
            return pa.array(score_fn(matrix.T[train_mask]), pa.float64())

        scored_df = self._columns.withColumn("merit", score_series("x"))
        top_rows = (
            scored_df.orderBy(*ranking_order("merit", "article")).limit(count).collect()
        )
        return [(row.article, np.array(row.x), row.merit) for row in top_rows]

    def stack(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        """Stack ``columns`` into a feature matrix with one row per week."""
        return np.array(list(columns.values())).reshape(len(columns), len(self.weeks)).T

    def fit(self, columns: dict[str, np.ndarray], solver: Callable) -> SparseModel:
        """Fit a model on ``columns`` over the training weeks and predict every week."""
        features = self.stack(columns)
        intercept, slopes = solver(features[self.training], self.target[self.training])
        slopes_by_name = dict(zip(columns, slopes.tolist(), strict=True))
        return SparseModel(intercept, slopes_by_name, intercept + features @ slopes)

    def coefficients(self, slopes: dict[str, float]) -> DataFrame:
        """Return ``article, coefficient`` for every series, using 0 for those not in ``slopes``."""
        slope_map = map_from_arrays(
            literal_array(slopes, "string"), literal_array(slopes.values(), "double")
        )
        slope = coalesce(try_element_at(slope_map, col("article")), lit(0.0))
        return self._columns.select("article", slope.alias("coefficient"))

    def backtest(self, models: Sequence[SparseModel], **labels: pa.Array) -> DataFrame:
        """Return predictions by ``split``. ``labels`` adds columns with one value per model."""
        model_indices = np.repeat(np.arange(len(models)), len(self.weeks))
        data = {name: values.take(model_indices) for name, values in labels.items()} | {
            "epiweek": np.tile(self.weeks, len(models)),
            "ili": np.tile(self.target, len(models)),
            "predicted": np.array(
                [model.predicted for model in models], dtype=float
            ).ravel(),
        }
        return split_by_time(
            self._spark.createDataFrame(pa.table(data)), self._train, self._test
        )


def fit_lasso(
    matrix: SignalMatrix, alphas: Sequence[float]
) -> dict[float, SparseModel]:
    """Fit a lasso model over all series for each penalty, minimising ``RSS / 2n + alpha * L1``.

    Solves the lasso on a working set, then checks every series against the KKT conditions. The
    series with the largest violations are added until none remain, so the result is the exact
    optimum over all series and ``COLUMNS_PER_PASS`` only affects the number of passes.
    """
    if min(alphas) <= 0:
        raise ValueError(f"penalties must be positive: {alphas}")
    if matrix.is_empty():
        return {}
    working_set: dict[str, np.ndarray] = {}
    for batch_size in chain(COLUMNS_PER_PASS, repeat(COLUMNS_PER_PASS[-1])):
        models = [
            matrix.fit(working_set, partial(solvers.lasso, alpha=alpha))
            for alpha in alphas
        ]
        residuals = [
            (matrix.target - model.predicted)[matrix.training] for model in models
        ]
        score_fn = partial(
            solvers.worst_lasso_excess, residuals=residuals, alphas=alphas
        )
        kkt_violators = {
            name: column
            for name, column, violation in matrix.best(score_fn, batch_size)
            if violation > 0 and name not in working_set
        }
        if not kkt_violators:
            break
        active_set = {
            name for model in models for name, slope in model.slopes.items() if slope
        }
        working_set = {
            name: working_set[name] for name in sorted(active_set)
        } | kkt_violators
    return dict(zip(alphas, models, strict=True))


def select_forward(
    matrix: SignalMatrix, max_steps: int, min_gain: float
) -> list[SparseModel]:
    """Run forward selection on training error and return the least-squares model from each step.

    Stops after ``max_steps``, or once no series reduces the MSE by more than ``min_gain``.
    """
    if matrix.is_empty():
        return []
    target = matrix.target[matrix.training]
    models, selected, mse = [], {}, target.var()
    for _ in range(max_steps):
        selected_features = matrix.stack(selected)[matrix.training]
        score_fn = partial(
            solvers.fit_if_added, chosen=selected_features, target=target
        )
        [(name, column, neg_mse)] = matrix.best(score_fn, 1)
        if mse + neg_mse <= min_gain:
            break
        selected = selected | {name: column}
        mse = -neg_mse
        models.append(matrix.fit(selected, solvers.least_squares))
    return models
