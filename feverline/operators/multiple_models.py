"""Multiple regression on a few selected series, for any number of models at once.

A *design matrix* has one row per model and week, with the predictors in the array ``features``.
``by`` names the columns that identify a model, such as a region or a forecast horizon.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    count,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from feverline.functions.selectors import Span
from feverline.functions.statistics import ErrorMetrics
from feverline.operators import solvers
from feverline.operators.correlation import (
    correlate_series,
    top_correlated,
    filter_valid_correlations,
)
from feverline.operators.records import split_by_time


def select_top_articles(
    pairs: DataFrame, x: str, weeks: Span, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return, per model, an array of up to ``k`` ``articles`` most correlated with ``ili``."""
    correlations = correlate_series(pairs.filter(weeks.holds()), [*by, "article"], x)
    ranked = top_correlated(filter_valid_correlations(correlations), k, by)
    sorted_articles = sort_array(collect_list(struct("article_rank", "article")))[
        "article"
    ]
    return (
        ranked.groupBy(*by)
        .agg(sorted_articles.alias("articles"))
        .filter(size("articles") > 0)
    )


def design_matrix(panel: DataFrame, x: str, model_articles: DataFrame) -> DataFrame:
    """Pivot each model's ``articles`` into ``features``, which is null in weeks missing any of them.

    Columns that ``model_articles`` shares with the panel are join keys; the rest pass through.
    """
    slots = model_articles.select("*", posexplode("articles").alias("slot", "article"))
    join_keys = [name for name in model_articles.columns if name in panel.columns]
    joined = panel.select(*join_keys, "article", "epiweek", x).join(
        slots, [*join_keys, "article"]
    )
    ordered = sort_array(collect_list(struct("slot", col(x).cast("double").alias("x"))))
    features = when(count(x) == size("articles"), ordered["x"])
    return joined.groupBy(*model_articles.columns, "epiweek").agg(
        features.alias("features")
    )


def fit_multiple_regression(
    design: DataFrame, by: Sequence[str], train: Span, y: str = "ili"
) -> DataFrame:
    """Fit least-squares ``intercept`` and ``slopes`` for each model with complete training weeks.

    Rank-deficient models get the minimum-norm slopes. Models are fitted in parallel, each on at
    most one row per week.
    """
    train_df = design.filter(train.holds()).dropna(subset=["features", y])
    fitted = train_df.groupBy(*by).agg(_least_squares(col(y)).alias("solution"))
    return fitted.select(*by, *_coefficients())


def predict(models: DataFrame, design: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add an unclipped ``predicted`` column to the design matrix, dropping rows without a model."""
    joined = design.join(models.select(*by, "intercept", "slopes"), list(by))
    return joined.select(*design.columns, _prediction())


def backtest(
    design: DataFrame,
    by: Sequence[str],
    train: Span,
    test: Span,
    y: str = "ili",
    alpha: float = 0,
) -> DataFrame:
    """Fit on ``train`` and predict the complete weeks of both ranges in a single shuffle.

    Equivalent to ``fit_multiple_regression`` followed by ``predict``, but each row also gets its
    ``split`` and its model's ``intercept`` and ``slopes``. A positive ``alpha`` fits a lasso with
    that penalty instead.
    """
    split_df = split_by_time(design.dropna(subset=["features", y]), train, test)
    solution = _least_squares(when(col("split") == "train", col(y)), alpha)
    return (
        split_df.withColumn("solution", solution.over(Window.partitionBy(*by)))
        .filter(isnotnull("solution"))
        .select(*split_df.columns, *_coefficients())
        .select("*", _prediction())
    )


def score(
    predictions: DataFrame,
    by: Sequence[str],
    predicted: str = "predicted",
    actual: str = "ili",
) -> DataFrame:
    """Compute ``n_weeks``, ``mse`` and ``r2`` per model, over the weeks that have both values."""
    metrics = ErrorMetrics.of(predicted, actual)
    return predictions.groupBy(*by).agg(
        metrics.n.alias("n_weeks"), metrics.mse.alias("mse"), metrics.r2.alias("r2")
    )


def split_summary(
    predictions: DataFrame, by: Sequence[str], y: str = "ili"
) -> DataFrame:
    """Compute ``n_train, n_test, train_percent, train_mse, mse, r2`` per ``backtest`` model."""
    return predictions.groupBy(*by).agg(*_split_scores(y, None))


def with_split_summary(
    predictions: DataFrame, by: Sequence[str], y: str = "ili"
) -> DataFrame:
    """Add each model's ``split_summary`` metrics to every row of a ``backtest`` result."""
    return predictions.select("*", *_split_scores(y, Window.partitionBy(*by)))


def _least_squares(target: Column, alpha: float = 0) -> Column:
    """Build an aggregate fitting ``[intercept, *slopes]`` on labeled rows; null if there are none."""
    fit = partial(solvers.lasso, alpha=alpha) if alpha else solvers.least_squares

    @arrow_udf("array<double>")
    def solve(features: pa.Array, labels: pa.Array) -> list[float] | None:
        y = labels.drop_null().to_numpy()
        if not len(y):
            return None
        matrix = (
            features.filter(labels.is_valid()).flatten().to_numpy().reshape(len(y), -1)
        )
        intercept, slopes = fit(matrix, y)
        return [intercept, *slopes]

    return solve("features", target.cast("double"))


def _coefficients() -> list[Column]:
    solution = col("solution")
    slopes = F.slice(solution, 2, size(solution) - 1)
    return [solution[0].alias("intercept"), slopes.alias("slopes")]


def _prediction() -> Column:
    terms = zip_with("slopes", "features", lambda slope, x: slope * x)
    return aggregate(terms, "intercept", lambda acc, term: acc + term).alias(
        "predicted"
    )


def _split_scores(y: str, window: WindowSpec | None) -> list[Column]:
    train, test = (
        ErrorMetrics.of("predicted", y, col("split") == split, window)
        for split in ("train", "test")
    )
    return [
        train.n.alias("n_train"),
        test.n.alias("n_test"),
        try_divide(train.n * 100, train.n + test.n).cast("int").alias("train_percent"),
        train.mse.alias("train_mse"),
        test.mse.alias("mse"),
        test.r2.alias("r2"),
    ]
