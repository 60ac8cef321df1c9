"""Models with built-in feature selection: lasso and forward selection."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_from_arrays, struct

from feverline.functions.selectors import Span
from feverline.operators.multiple_models import split_summary
from feverline.operators.ordering import top_k
from feverline.operators.wide_models import (
    SignalMatrix,
    SparseModel,
    fit_lasso,
    select_forward,
)
from feverline.plans.inputs import Inputs
from feverline.plans.models.selected_articles import (
    ARTICLES_PER_MODEL,
    WEEKLY_EXPERIMENT,
    Experiment,
    weekly_experiment_design,
)
from feverline.plans.panels.study import quiet_weekly_signals
from feverline.plans.periods import TEST_WEEKS, TRAIN_WEEKS

ALPHA = 0.1
ALPHA_GRID = (0.3, 0.1, 0.03, 0.01)
SEARCH_TRAIN_WEEKS = Span(200801, 201152)
SEARCH_VALIDATION_WEEKS = Span(201201, 201352)
FORWARD_STEPS = 10
FORWARD_MIN_GAIN = 1e-6


def _lasso_scores(matrix: SignalMatrix, models: dict[float, SparseModel]) -> DataFrame:
    """Return ``intercept``, training ``objective``, and test ``mse`` and ``r2`` per ``alpha``."""
    model_attrs = {
        "alpha": list(models),
        "intercept": [model.intercept for model in models.values()],
        "l1_norm": [sum(map(abs, model.slopes.values())) for model in models.values()],
    }
    columns = {
        name: pa.array(values, pa.float64()) for name, values in model_attrs.items()
    }
    scores = split_summary(
        matrix.backtest(list(models.values()), **columns), list(model_attrs)
    )
    objective = col("train_mse") / 2 + col("alpha") * col("l1_norm")
    return scores.select(
        "alpha", "intercept", objective.alias("objective"), "mse", "r2"
    )


def lasso_report(matrix: SignalMatrix, alpha: float) -> DataFrame:
    """Return each series' lasso ``coefficient`` along with the model's intercept and scores."""
    models = fit_lasso(matrix, [alpha])
    scores = _lasso_scores(matrix, models).drop("alpha")
    coefficients = matrix.coefficients(models[alpha].slopes if models else {})
    with_scores = coefficients.withColumn("scores", scores.select(struct("*")).scalar())
    return with_scores.select(*coefficients.columns, "scores.*")


def lasso_nowcast(
    spark: SparkSession,
    data_dir: str,
    rank: Span = WEEKLY_EXPERIMENT.rank,
    train: Span = WEEKLY_EXPERIMENT.train,
    test: Span = WEEKLY_EXPERIMENT.test,
    k: int = ARTICLES_PER_MODEL,
    offset: int = 0,
    alpha: float = ALPHA,
) -> DataFrame:
    """Fit a lasso on the same articles and weeks as ``select_and_fit_weekly``."""
    experiment = Experiment(rank, train, test, k, offset)
    design = weekly_experiment_design(Inputs(spark, data_dir), experiment)
    exploded_features = explode(map_from_arrays("articles", "features")).alias(
        "article", "x"
    )
    pairs = design.select("epiweek", "ili", exploded_features)
    return lasso_report(SignalMatrix(pairs, "x", train, test), alpha)


def lasso_all_articles(
    spark: SparkSession,
    data_dir: str,
    train: Span = TRAIN_WEEKS,
    test: Span = TEST_WEEKS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Fit a single lasso on all watchlist articles, even if there are more articles than weeks."""
    signals = quiet_weekly_signals(Inputs(spark, data_dir), train, test)
    return lasso_report(SignalMatrix(signals, "x", train, test), alpha)


def lasso_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the lasso penalty on all watchlist articles, selecting by validation MSE."""
    signals = quiet_weekly_signals(Inputs(spark, data_dir))
    matrix = SignalMatrix(signals, "x", SEARCH_TRAIN_WEEKS, SEARCH_VALIDATION_WEEKS)
    scores = _lasso_scores(matrix, fit_lasso(matrix, ALPHA_GRID)).dropna(subset=["mse"])
    return top_k(scores, [col("mse"), -col("alpha")], len(ALPHA_GRID), "place").select(
        col("alpha").cast("string"),
        "objective",
        col("mse").alias("validation_mse"),
        (col("place") == 1).alias("is_chosen"),
    )


def forward_article_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection over articles and return the training and test error at each step."""
    signals = quiet_weekly_signals(Inputs(spark, data_dir))
    matrix = SignalMatrix(signals, "x", TRAIN_WEEKS, TEST_WEEKS)
    models = select_forward(matrix, FORWARD_STEPS, FORWARD_MIN_GAIN)
    step_columns = {
        "round_no": pa.array([len(model.slopes) for model in models], pa.int32()),
        "article": pa.array([list(model.slopes)[-1] for model in models], pa.string()),
    }
    scores = split_summary(matrix.backtest(models, **step_columns), list(step_columns))
    return scores.select(*step_columns, "train_mse", "mse", "r2")
