"""Simple linear regressions that predict ILI from a single article."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from feverline.functions.selectors import Span
from feverline.functions.statistics import ErrorMetrics, Moments
from feverline.functions.weeks import season
from feverline.operators.panels import lagged_value
from feverline.operators.simple_models import (
    cross_validate,
    fit_per_series,
    rank_models,
    rolling_predictions,
)
from feverline.plans.inputs import Inputs
from feverline.plans.panels.study import (
    quiet_weekly_signals,
    source_signals,
    union_sources,
)
from feverline.plans.periods import (
    MIN_WEEKS,
    TEST_WEEKS,
    TRAIN_WEEKS,
    is_outside_noisy_periods,
)

FORECAST_TRAIN = Span(200801, 201401)
FORECAST_TEST = Span(201401, 201652)
NOWCAST_TRAIN = Span(200751, 201152)
NOWCAST_TEST = Span(201201, 201408)
RECALIBRATION_WEEKS = 104


def article_forecast_ranking(
    spark: SparkSession,
    data_dir: str,
    train: Span = FORECAST_TRAIN,
    test: Span = FORECAST_TEST,
    offset: int = 1,
) -> DataFrame:
    """Fit an ILI forecast ``offset`` weeks ahead per watchlist article and rank by test score."""
    signals = quiet_weekly_signals(Inputs(spark, data_dir), train, test)
    return rank_models(fit_per_series(signals, ["article"], "x", train, test, offset))


def article_nowcast_ranking(
    spark: SparkSession,
    data_dir: str,
    train: Span = NOWCAST_TRAIN,
    test: Span = NOWCAST_TEST,
    offset: int = 0,
) -> DataFrame:
    """Fit nowcasts on each article's scaled and relative views and rank them per source."""

    def fit_source(source: str) -> DataFrame:
        signals = source_signals(Inputs(spark, data_dir), source, [train, test]).filter(
            is_outside_noisy_periods()
        )
        return fit_per_series(signals, ["article"], "x", train, test, offset)

    models = union_sources(weekly=fit_source("weekly"), relative=fit_source("relative"))
    return rank_models(models, by=["source"])


def article_gain_over_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's nowcast with a persistence baseline.

    ILI changes slowly, so the baseline repeats the previous week's value. Each article's model
    adds the ILI change predicted by a regression on the weekly change in views. ``skill`` is the
    relative reduction in test MSE, and is negative when the model is worse than the baseline.
    """
    changes = {
        f"{name}_change": col(name) - lagged_value(["article"], name, 1, "week")
        for name in ("view_count", "ili")
    }
    differenced = (
        Inputs(spark, data_dir)
        .counts_with_ili()
        .filter(is_outside_noisy_periods())
        .withColumns(changes)
    )
    train_moments, test_moments = (
        Moments.of(*changes, weeks.holds()) for weeks in (TRAIN_WEEKS, TEST_WEEKS)
    )
    moments = differenced.groupBy("article").agg(
        train_moments.as_struct().alias("fitted"),
        test_moments.as_struct().alias("tested"),
    )
    train_moments = Moments.from_struct("fitted")
    test_moments = Moments.from_struct("tested")
    return (
        moments.filter((train_moments.n >= MIN_WEEKS) & (test_moments.n > 0))
        .select(
            "article",
            train_moments.n.alias("n_train"),
            test_moments.n.alias("n_test"),
            (test_moments.syy / test_moments.n + F.pow(test_moments.mean_y, 2)).alias(
                "persistence_mse"
            ),
            test_moments.mse_of(train_moments).alias("mse"),
        )
        .withColumn("skill", 1 - try_divide("mse", "persistence_mse"))
    )


def recalibrated_nowcasts(inputs: Inputs) -> DataFrame:
    """Return each article's weekly counts with ``predicted`` from a rolling two-year regression."""
    pairs = inputs.counts_with_ili()
    return rolling_predictions(
        pairs, ["article"], "view_count", RECALIBRATION_WEEKS, MIN_WEEKS
    )


def rolling_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each article's nowcast, refitting weekly on the trailing two years."""
    predictions = recalibrated_nowcasts(Inputs(spark, data_dir)).dropna(subset=["ili"])
    metrics = ErrorMetrics.of("predicted", "ili")
    return predictions.groupBy("article").agg(
        metrics.n.alias("n_predictions"),
        F.min("epiweek").alias("first_epiweek"),
        metrics.mse.alias("mse"),
        metrics.r2.alias("r2"),
    )


def season_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-season-out cross-validation on each article's nowcast."""
    pairs = Inputs(spark, data_dir).counts_with_ili().withColumn("season", season())
    folds = cross_validate(
        pairs.filter(is_outside_noisy_periods()), ["article"], "view_count", "season"
    )
    return folds.filter(col("n_train") >= MIN_WEEKS).drop("slope", "intercept")
