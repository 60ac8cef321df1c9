"""End-to-end study pipeline, from raw tables to a scoreboard, in resumable stages."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from feverline.concurrency import run_concurrently
from feverline.functions.selectors import Span
from feverline.functions.weeks import epiweek_start
from feverline.operators.panels import shift_series
from feverline.operators.records import union_by_name
from feverline.operators.simple_models import fit_per_series, rank_models
from feverline.plans.inputs import Inputs
from feverline.plans.models.selected_articles import (
    ARTICLES_PER_MODEL,
    HOURLY_EXPERIMENT,
    WEEKLY_EXPERIMENT,
    Experiment,
    select_then_fit,
    filter_usable_signals,
)
from feverline.plans.models.single_article import (
    FORECAST_TEST,
    FORECAST_TRAIN,
    NOWCAST_TEST,
    NOWCAST_TRAIN,
)
from feverline.plans.panels.hourly import archive_weeks, hourly_panel
from feverline.plans.panels.study import relative_signals, scaled_signals
from feverline.plans.panels.weekly import national_target, weekly_panel
from feverline.plans.periods import feed_weeks, is_outside_noisy_periods
from feverline.storage.files import Files
from feverline.storage.scratch import new_scratch_path
from feverline.storage.tables import StoredTable, materialize

MODEL_KEY = ["model_name", "model_rank"]
SCORE_COLUMNS = ["articles", "n_train", "n_test", "mse", "r2"]
PREDICTION_COLUMNS = ["epiweek", "week_start", "articles", "actual", "predicted"]


@dataclass(frozen=True)
class StudyResult:
    """Persisted results and each stage's status in this run: ``built`` or ``found`` (reused)."""

    scoreboard: DataFrame
    predictions: DataFrame
    stages: dict[str, str]


@dataclass(frozen=True)
class _SingleArticleStudy:
    """The top-ranked single-article models for one signals DataFrame."""

    name: str
    signals: DataFrame
    best: int
    train: Span
    test: Span
    offset: int

    def models(self) -> DataFrame:
        fits = fit_per_series(
            self.signals, ["article"], "x", self.train, self.test, self.offset
        )
        return rank_models(fits, self.best).withColumn("model_name", lit(self.name))

    def predictions(self, models: DataFrame) -> DataFrame:
        study_models = broadcast(models.filter(col("model_name") == self.name))
        predictors = shift_series(
            self.signals.join(study_models, "article"), ["article"], "x", self.offset
        )
        output_columns = {
            "week_start": epiweek_start(),
            "articles": col("article"),
            "actual": col("ili"),
            "predicted": col("intercept") + col("slope") * col("x"),
        }
        test_predictions = predictors.filter(self.test.holds()).withColumns(
            output_columns
        )
        return test_predictions.select(*MODEL_KEY, *PREDICTION_COLUMNS).dropna()


def run_study(
    spark: SparkSession,
    data_dir: str,
    output: str,
    train: Span | None = None,
    test: Span | None = None,
    k: int = ARTICLES_PER_MODEL,
    offset: int = 1,
) -> StudyResult:
    """Run every model in the study and persist the scoreboard and test predictions.

    Each model uses its own week ranges within 2007-2016, unless ``train`` and ``test`` override
    them. The multiple regressions use ``k`` articles, and the forecast horizon is ``offset`` weeks.

    Each stage is materialized as a table under ``output``. Completed stages are reused, so use a
    new directory for new data. The ``stages`` table records each stage's status in the last run.
    """
    if (train is None) != (test is None):
        raise ValueError("give both train and test, or neither")
    _register_parameters(
        spark, output, f"train={train} test={test} k={k} offset={offset}"
    )
    custom_spans = [train, test] if train else []
    experiments = [
        Experiment(train, train, test, k) if custom_spans else replace(default, k=k)
        for default in (WEEKLY_EXPERIMENT, HOURLY_EXPERIMENT)
    ]
    forecast_spans = custom_spans or [FORECAST_TRAIN, FORECAST_TEST]
    nowcast_spans = custom_spans or [NOWCAST_TRAIN, NOWCAST_TEST]
    inputs, stages = Inputs(spark, data_dir), {}

    def run_stages(**builders: Callable[[], DataFrame]) -> list[DataFrame]:
        jobs = []
        for name, build in builders.items():
            stages[name] = (
                "found" if StoredTable(spark, f"{output}/{name}").exists() else "built"
            )
            jobs.append(partial(materialize, spark, f"{output}/{name}", build))
        return run_concurrently(spark, *jobs)

    feed_panel, archive_panel, national_ili = run_stages(
        weekly_panel=lambda: weekly_panel(inputs, feed_weeks(*custom_spans)),
        hourly_panel=lambda: hourly_panel(inputs, archive_weeks(inputs, *custom_spans)),
        target=lambda: national_target(inputs, feed_weeks(*custom_spans)),
    )
    target = national_ili.select("epiweek", "ili")
    weekly, hourly = run_stages(
        weekly_signals=lambda: scaled_signals(feed_panel, target).filter(
            is_outside_noisy_periods()
        ),
        hourly_signals=lambda: scaled_signals(archive_panel, target),
    )
    relative = relative_signals(archive_panel, target).filter(
        is_outside_noisy_periods()
    )
    single_article_studies = (
        _SingleArticleStudy("forecast_weekly", weekly, 3, *forecast_spans, offset),
        _SingleArticleStudy("nowcast_weekly", weekly, 3, *nowcast_spans, 0),
        _SingleArticleStudy("nowcast_relative", relative, 5, *nowcast_spans, 0),
    )
    single_article_models, multi_article_results = run_stages(
        line_models=lambda: union_by_name(
            *(study.models() for study in single_article_studies)
        ),
        multiple_models=lambda: _fit_multiple_regressions(
            weekly, relative, hourly, target, *experiments
        ),
    )

    def build_predictions() -> DataFrame:
        single_article_predictions = (
            study.predictions(single_article_models) for study in single_article_studies
        )
        return union_by_name(
            *single_article_predictions,
            multi_article_results.select(*MODEL_KEY, *PREDICTION_COLUMNS),
        )

    def build_scoreboard() -> DataFrame:
        single_article_scores = single_article_models.withColumnRenamed(
            "article", "articles"
        ).select(*MODEL_KEY, *SCORE_COLUMNS)
        return single_article_scores.union(
            multi_article_results.select(*MODEL_KEY, *SCORE_COLUMNS).distinct()
        )

    predictions, scoreboard = run_stages(
        predictions=build_predictions, scoreboard=build_scoreboard
    )
    stage_report = pa.table({"stage": list(stages), "status": list(stages.values())})
    StoredTable(spark, f"{output}/stages").write(spark.createDataFrame(stage_report))
    return StudyResult(scoreboard, predictions, stages)


def _register_parameters(spark: SparkSession, output: str, parameters: str) -> None:
    """Save the run parameters, or raise on a mismatch so incompatible stages are never reused."""
    fs = Files(spark, output)
    parameters_path = f"{output}/_parameters"
    if not fs.exists(parameters_path):
        fs.create(parameters_path, parameters)
    elif (saved_parameters := fs.read(parameters_path)) != parameters:
        raise ValueError(
            f"{output} holds a study with {saved_parameters}; use a new folder"
        )


def _fit_multiple_regressions(
    weekly: DataFrame,
    relative: DataFrame,
    hourly: DataFrame,
    target: DataFrame,
    weekly_experiment: Experiment,
    hourly_experiment: Experiment,
) -> DataFrame:
    args_by_model = {
        "multiple_weekly": (
            filter_usable_signals(relative, weekly),
            weekly,
            target,
            weekly_experiment,
        ),
        "multiple_hourly": (
            hourly,
            hourly.filter(is_outside_noisy_periods()),
            target,
            hourly_experiment,
        ),
    }
    results = (
        select_then_fit(*args).withColumn("model_name", lit(name))
        for name, args in args_by_model.items()
    )
    return union_by_name(*results).withColumn("model_rank", lit(1))


def forecast_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study and return scores for the top single-article and the multiple regressions."""
    return run_study(spark, data_dir, new_scratch_path(spark, "study")).scoreboard


def study_test_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run or resume the study in ``output`` and return each model's weekly test predictions."""
    return run_study(
        spark, data_dir, output or new_scratch_path(spark, "study")
    ).predictions
