"""Least-squares and lasso regressions on caller-specified articles, weeks and offset."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feverline.functions.selectors import UNBOUNDED_SPAN, Span
from feverline.operators.multiple_models import backtest, with_split_summary
from feverline.operators.records import exclude_periods, union_by_name
from feverline.plans.inputs import Inputs
from feverline.plans.models.selected_articles import (
    articles_with_values,
    build_named_articles_design,
)
from feverline.plans.models.single_article import FORECAST_TEST, FORECAST_TRAIN
from feverline.plans.models.sparse import ALPHA
from feverline.plans.panels.study import source_signals
from feverline.plans.panels.weekly import MATRIX_COLUMNS
from feverline.plans.periods import NOISY_PERIODS
from feverline.storage.scratch import checkpoint

log = logging.getLogger(__name__)

CORE_ARTICLES = tuple(MATRIX_COLUMNS.values())
LATER_WEEKS = Span(first=FORECAST_TEST.first)


def named_article_models(
    spark: SparkSession,
    data_dir: str,
    articles: Sequence[str] = CORE_ARTICLES,
    train: Span = FORECAST_TRAIN,
    test: Span = LATER_WEEKS,
    offset: int = 1,
    alpha: float = ALPHA,
    source: str = "weekly",
    excluded: Sequence[Span] = NOISY_PERIODS,
) -> DataFrame:
    """Return ``least_squares`` and ``lasso`` test predictions and scores for the given articles.

    The predictors are the ``weekly``, ``hourly`` or ``relative`` views over all available years,
    lagged by ``offset`` weeks, skipping ``excluded`` weeks. Missing or constant articles are
    dropped with a warning. The result is empty if there are no articles or no training weeks.
    """
    if alpha <= 0:
        raise ValueError(f"alpha must be positive: {alpha}")
    inputs = Inputs(spark, data_dir)
    model_key = ["model_name", "articles"]
    signals = checkpoint(
        source_signals(inputs, source, [UNBOUNDED_SPAN], articles).drop("ili")
    )
    usable_articles = articles_with_values(signals)
    if dropped := sorted(set(articles) - usable_articles):
        log.warning(
            "left out articles without usable %s views: %s", source, ", ".join(dropped)
        )
    filtered_signals = exclude_periods(signals, excluded)
    design = build_named_articles_design(
        filtered_signals, sorted(usable_articles), inputs.national_ili(), offset
    )
    backtests = (
        backtest(
            design.withColumn("model_name", lit(name)),
            model_key,
            train,
            test,
            alpha=penalty,
        )
        for name, penalty in (("least_squares", 0), ("lasso", alpha))
    )
    test_predictions = with_split_summary(union_by_name(*backtests), model_key).filter(
        col("split") == "test"
    )
    actual = col("ili").alias("actual")
    score_columns = ["n_train", "n_test", "mse", "r2"]
    return test_predictions.select(
        "model_name", "epiweek", actual, "predicted", *score_columns
    )
