"""Persisted nowcast models, one per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feverline.functions.selectors import Span
from feverline.operators.joins import broadcast_if_small
from feverline.operators.multiple_models import (
    select_top_articles,
    design_matrix,
    fit_multiple_regression,
    predict,
)
from feverline.operators.records import filter_epiweeks
from feverline.plans.inputs import Inputs
from feverline.plans.models.selected_articles import (
    ARTICLES_PER_MODEL,
    concat_article_names,
)
from feverline.plans.panels.weekly import weekly_panel
from feverline.plans.periods import TEST_WEEKS, TRAIN_WEEKS, is_outside_noisy_periods
from feverline.storage.scratch import new_scratch_path, checkpoint
from feverline.storage.tables import materialize

MODEL_KEY = ["region_code", "articles"]
REGION_WEEK_KEY = ["region_code", "epiweek"]


def fit_regional_models(
    panel: DataFrame, regional_ili: DataFrame, weeks: Span
) -> DataFrame:
    """Fit each region on its top articles; return ``region_code, articles, intercept, slopes``."""
    pairs = panel.join(broadcast_if_small(regional_ili), "epiweek")
    top_articles = select_top_articles(
        pairs, "view_count", weeks, ARTICLES_PER_MODEL, ["region_code"]
    )
    design = design_matrix(
        panel, "view_count", broadcast_if_small(checkpoint(top_articles))
    )
    return fit_multiple_regression(
        design.join(regional_ili, REGION_WEEK_KEY), MODEL_KEY, weeks
    )


def predict_regions(models: DataFrame, panel: DataFrame) -> DataFrame:
    """Return ``predicted`` ILI for every model and panel week, without refitting."""
    return predict(
        models, design_matrix(panel, "view_count", models.select(*MODEL_KEY)), MODEL_KEY
    )


def regional_nowcast_models(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict each region's ILI for 2014-2016 with its persisted five-article model.

    Models are loaded from ``store`` if they exist; otherwise they are fitted and saved there.
    """
    inputs = Inputs(spark, data_dir)
    panel = checkpoint(
        weekly_panel(inputs).filter(is_outside_noisy_periods()).drop("origin")
    )
    regional_ili = inputs.regional_ili()
    path = store or new_scratch_path(spark, "regional-models")
    models = materialize(
        spark, path, lambda: fit_regional_models(panel, regional_ili, TRAIN_WEEKS)
    )
    return (
        predict_regions(models, filter_epiweeks(panel, TEST_WEEKS))
        .join(regional_ili, REGION_WEEK_KEY, "left")
        .select(
            *REGION_WEEK_KEY,
            concat_article_names(),
            col("ili").alias("actual"),
            "predicted"
        )
    )
