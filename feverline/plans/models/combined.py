"""Weekly national ensemble nowcast from the articles with the lowest recent error."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    sequence,
    size,
    sort_array,
    struct,
)

from feverline.functions.weeks import epiweek_index
from feverline.operators.ordering import ranking_order, top_k
from feverline.plans.inputs import Inputs
from feverline.plans.models.selected_articles import (
    ARTICLES_PER_MODEL,
    concat_article_names,
)
from feverline.plans.models.single_article import (
    RECALIBRATION_WEEKS,
    recalibrated_nowcasts,
)
from feverline.plans.periods import MIN_WEEKS
from feverline.storage.scratch import checkpoint

PREDICTION_INTERVAL_PERCENT = 90


def combined_weekly_nowcast(
    spark: SparkSession, data_dir: str, k: int = ARTICLES_PER_MODEL
) -> DataFrame:
    """Return the weekly mean nowcast of the ``k`` articles with the lowest trailing two-year MSE.

    An article needs a year of scored weeks in that window to be eligible, and drops out if its
    accuracy degrades. ``margin`` is the 90th percentile of the ensemble's absolute error over the
    same window. Weeks without an observed ILI value are also predicted, and data from later weeks
    never changes an earlier row.
    """
    squared_error = F.pow(col("predicted") - col("ili"), 2)
    trailing_window = (
        Window.partitionBy("article")
        .orderBy("week_no")
        .rangeBetween(-RECALIBRATION_WEEKS, -1)
    )
    metrics = {
        "n_scored": count(squared_error).over(trailing_window),
        "mse": avg(squared_error).over(trailing_window),
    }
    eligible = recalibrated_nowcasts(Inputs(spark, data_dir)).withColumn(
        "week_no", epiweek_index()
    )
    eligible = eligible.withColumns(metrics).filter(col("n_scored") >= MIN_WEEKS)
    top_articles = top_k(
        eligible, ranking_order(-col("mse"), "article"), k, "place", ["epiweek"]
    )
    estimates = checkpoint(
        top_articles.groupBy("epiweek", "week_no", col("ili").alias("actual")).agg(
            sort_array(collect_list(struct("place", "article")))["article"].alias(
                "articles"
            ),
            avg("predicted").alias("predicted"),
        )
    )
    with_margins = estimates.join(_interval_margins(estimates), "week_no", "left")
    return with_margins.select(
        "epiweek", concat_article_names(), "predicted", "margin", "actual"
    )


def _interval_margins(estimates: DataFrame) -> DataFrame:
    """Compute each week's prediction interval ``margin`` from the preceding weeks' errors."""
    following_weeks = sequence(col("week_no") + 1, col("week_no") + RECALIBRATION_WEEKS)
    abs_error = F.abs(col("predicted") - col("actual")).alias("error")
    error_histories = (
        estimates.select(explode(following_weeks).alias("week_no"), abs_error)
        .groupBy("week_no")
        .agg(sort_array(collect_list("error")).alias("errors"))
        .filter(size("errors") >= MIN_WEEKS)
    )
    percentile_index = ceil(size("errors") * PREDICTION_INTERVAL_PERCENT / 100).cast(
        "int"
    )
    return error_histories.select(
        "week_no", element_at("errors", percentile_index).alias("margin")
    )
