"""Multiple regressions on the articles most correlated with ILI."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    broadcast,
    col,
    collect_set,
    posexplode,
)

from feverline.concurrency import run_concurrently
from feverline.functions.columns import explode_variants, literal_array
from feverline.functions.selectors import Span
from feverline.functions.weeks import epiweek_start, in_date_range, week_days
from feverline.operators.correlation import (
    correlate_series,
    top_correlated,
    filter_valid_correlations,
)
from feverline.operators.joins import align_with_target
from feverline.operators.multiple_models import (
    backtest,
    select_top_articles,
    design_matrix,
    split_summary,
    with_split_summary,
)
from feverline.operators.panels import shift_series, lagged_value
from feverline.operators.records import select_series, filter_epiweeks
from feverline.operators.rollups import epiweek_sums
from feverline.operators.scaling import minmax_normalize
from feverline.plans.comments.trends import comment_epiweek_shares
from feverline.plans.inputs import Inputs
from feverline.plans.panels.hourly import archive_weeks
from feverline.plans.panels.study import (
    quiet_weekly_signals,
    relative_signals,
    source_signals,
)
from feverline.plans.panels.weekly import weekly_panel
from feverline.plans.periods import (
    TEST_WEEKS,
    TRAIN_WEEKS,
    feed_weeks,
    is_outside_noisy_periods,
)
from feverline.storage.scratch import checkpoint

ARTICLES_PER_MODEL = 5
HORIZONS = range(5)


@dataclass(frozen=True)
class Experiment:
    """Week ranges for ranking articles and for training and testing a model."""

    rank: Span
    train: Span
    test: Span
    k: int = ARTICLES_PER_MODEL
    offset: int = 0


WEEKLY_EXPERIMENT = Experiment(
    Span(200801, 201226), Span(200801, 201226), Span(201226, 201401)
)
HOURLY_EXPERIMENT = Experiment(
    Span(200750, 201152), Span(201101, 201320), Span(201321, 201409)
)


def concat_article_names() -> Column:
    """Concatenate a model's article names into a pipe-delimited string, in rank order."""
    return array_join("articles", "|").alias("articles")


def build_top_articles_design(
    ranking_signals: DataFrame,
    fitted: DataFrame,
    target: DataFrame,
    experiment: Experiment,
) -> DataFrame:
    """Build a design matrix from ``fitted`` for the top articles in ``ranking_signals``."""
    top_articles = broadcast(
        select_top_articles(ranking_signals, "x", experiment.rank, experiment.k)
    )
    predictors = shift_series(fitted, ["article"], "x", experiment.offset)
    return align_with_target(design_matrix(predictors, "x", top_articles), target)


def select_then_fit(
    ranking_signals: DataFrame,
    fitted: DataFrame,
    target: DataFrame,
    experiment: Experiment,
) -> DataFrame:
    """Fit a regression on the top-ranked articles and return test predictions with scores."""
    return fit_and_score(
        build_top_articles_design(ranking_signals, fitted, target, experiment),
        experiment,
    )


def build_named_articles_design(
    signals: DataFrame, articles: Sequence[str], target: DataFrame, offset: int
) -> DataFrame:
    """Build a design matrix for the given articles, each lagged by ``offset`` rows."""
    article_names = literal_array(articles, "string").alias("articles")
    selection = broadcast(
        signals.sparkSession.range(1, numPartitions=1).select(article_names)
    )
    predictors = shift_series(signals, ["article"], "x", offset)
    return align_with_target(design_matrix(predictors, "x", selection), target)


def fit_and_score(design: DataFrame, experiment: Experiment) -> DataFrame:
    """Fit a regression on a design matrix and return test predictions with scores."""
    predictions = backtest(design, ["articles"], experiment.train, experiment.test)
    return (
        with_split_summary(predictions, ["articles"])
        .filter(col("split") == "test")
        .select(
            "epiweek",
            epiweek_start().alias("week_start"),
            col("ili").alias("actual"),
            "predicted",
            concat_article_names(),
            "n_train",
            "n_test",
            "train_percent",
            "mse",
            "r2",
        )
    )


def filter_usable_signals(signals: DataFrame, fitted: DataFrame) -> DataFrame:
    """Filter ``signals`` to the articles with at least one non-null ``x`` in ``fitted``."""
    usable_articles = fitted.dropna(subset=["x"]).select("article").distinct()
    return signals.join(usable_articles, "article", "left_semi")


def articles_with_values(signals: DataFrame) -> set[str]:
    """Collect the articles with at least one non-null ``x``. Intended for small article sets."""
    return set(signals.dropna(subset=["x"]).agg(collect_set("article")).first()[0])


def weekly_experiment_design(inputs: Inputs, experiment: Experiment) -> DataFrame:
    """Build a design matrix of scaled feed views for the top watchlist articles.

    Articles are ranked first, by the correlation of their relative views with ILI, so only the
    selected ones are imputed and scaled. Both the ranking and the matrix exclude noisy periods.
    """
    weeks = feed_weeks(experiment.train, experiment.test)
    target = inputs.national_ili()
    (varying_articles, panel_weeks), correlations = run_concurrently(
        inputs.spark,
        lambda: _summarize_feed(inputs, weeks),
        lambda: checkpoint(_relative_correlations(inputs, experiment.rank)),
    )
    candidates = select_series(correlations, varying_articles)
    while True:
        top_rows = (
            top_correlated(candidates, experiment.k)
            .select("article_rank", "article")
            .collect()
        )
        article_names = [row.article for row in sorted(top_rows)]
        panel = weekly_panel(inputs, weeks, article_names, panel_weeks)
        signals = checkpoint(
            minmax_normalize(panel, ["article"], x="view_count").filter(
                is_outside_noisy_periods()
            )
        )
        # A series can end up constant if it varied only in counts that were corrected or replaced.
        if not (
            constant_articles := set(article_names) - articles_with_values(signals)
        ):
            return build_named_articles_design(
                signals, article_names, target, experiment.offset
            )
        candidates = candidates.filter(~col("article").isin(*constant_articles))


def _summarize_feed(inputs: Inputs, weeks: Span) -> tuple[DataFrame, list[int]]:
    """Return watchlist articles with non-constant raw counts and the panel's weeks, in one scan."""
    watchlist_views = select_series(
        filter_epiweeks(inputs.table("weekly_views"), weeks), inputs.watchlist()
    )
    by_article_or_week = watchlist_views.groupingSets(
        [["article"], ["epiweek"]], "article", "epiweek"
    )
    varies = (F.min("view_count") < F.max("view_count")).alias("varies")
    summary = checkpoint(by_article_or_week.agg(varies))
    return summary.filter("varies"), [
        week for week, in summary.select("epiweek").dropna().collect()
    ]


def _relative_correlations(inputs: Inputs, weeks: Span) -> DataFrame:
    archive_span = archive_weeks(inputs, weeks)
    hourly = inputs.hourly_articles().filter(in_date_range("hour_ts", week_days(weeks)))
    panel = epiweek_sums(
        hourly, ["article"], weeks if archive_span.covers(weeks) else archive_span
    )
    pairs = relative_signals(panel, inputs.national_ili()).filter(
        is_outside_noisy_periods() & weeks.holds()
    )
    return filter_valid_correlations(correlate_series(pairs, ["article"], "x"))


def select_and_fit_weekly(
    spark: SparkSession,
    data_dir: str,
    rank: Span = WEEKLY_EXPERIMENT.rank,
    train: Span = WEEKLY_EXPERIMENT.train,
    test: Span = WEEKLY_EXPERIMENT.test,
    k: int = ARTICLES_PER_MODEL,
    offset: int = 0,
) -> DataFrame:
    """Select ``k`` articles by relative views, fit on feed views and return test predictions."""
    inputs = Inputs(spark, data_dir)
    experiment = Experiment(rank, train, test, k, offset)
    return fit_and_score(weekly_experiment_design(inputs, experiment), experiment)


def select_and_fit_hourly(
    spark: SparkSession,
    data_dir: str,
    rank: Span = HOURLY_EXPERIMENT.rank,
    train: Span = HOURLY_EXPERIMENT.train,
    test: Span = HOURLY_EXPERIMENT.test,
    k: int = ARTICLES_PER_MODEL,
    offset: int = 0,
) -> DataFrame:
    """Select ``k`` archive series on ``rank``, fit on ``train`` and return test predictions."""
    inputs = Inputs(spark, data_dir)
    experiment = Experiment(rank, train, test, k, offset)
    signals = checkpoint(source_signals(inputs, "hourly", [rank, train, test]))
    return select_then_fit(
        signals,
        signals.filter(is_outside_noisy_periods()),
        inputs.national_ili(),
        experiment,
    )


def forecast_horizon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score five-article ILI forecasts zero to four weeks ahead, selecting articles per horizon."""
    inputs = Inputs(spark, data_dir)
    model_key = ["horizon", "articles"]
    lagged_values = array(
        *(lagged_value(["article"], "x", horizon) for horizon in HORIZONS)
    )
    lagged = checkpoint(quiet_weekly_signals(inputs).withColumn("x", lagged_values))
    signals = lagged.select(
        "article", "epiweek", "ili", posexplode("x").alias("horizon", "x")
    )
    top_articles = select_top_articles(
        signals, "x", TRAIN_WEEKS, ARTICLES_PER_MODEL, ["horizon"]
    )
    design = design_matrix(signals, "x", broadcast(top_articles))
    design = align_with_target(design, inputs.national_ili())
    scores = split_summary(
        backtest(design, model_key, TRAIN_WEEKS, TEST_WEEKS), model_key
    )
    return scores.filter("n_test > 0").select(
        "horizon", concat_article_names(), "n_train", "n_test", "mse", "r2"
    )


def multi_source_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score nowcasts based on article views, comment activity and both, over the same weeks."""
    inputs = Inputs(spark, data_dir)
    model_key = ["model_name"]
    signals = checkpoint(quiet_weekly_signals(inputs))
    experiment = Experiment(TRAIN_WEEKS, TRAIN_WEEKS, TEST_WEEKS)
    views_design = build_top_articles_design(
        signals, signals, inputs.national_ili(), experiment
    )
    comment_shares = comment_epiweek_shares(spark, data_dir).select(
        "epiweek", "year_share"
    )
    design = align_with_target(views_design, comment_shares).dropna(
        subset=["features", "year_share"]
    )
    variants = explode_variants(
        {"model_name": "views", "features": col("features")},
        {"model_name": "comments", "features": array("year_share")},
        {"model_name": "both", "features": array_append("features", col("year_share"))},
    )
    predictions = backtest(
        design.select("epiweek", "ili", variants), model_key, TRAIN_WEEKS, TEST_WEEKS
    )
    return (
        split_summary(predictions, model_key).filter("n_test > 0").drop("train_percent")
    )
