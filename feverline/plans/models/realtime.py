"""Point-in-time backtests that use only the ILI values published before each predicted week."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from feverline.functions.statistics import ErrorMetrics
from feverline.functions.weeks import epiweek_index, weeks_between
from feverline.operators.feeds import REVISION_ORDER
from feverline.operators.joins import align_with_target
from feverline.operators.records import latest
from feverline.operators.simple_models import rolling_predictions
from feverline.plans.inputs import NATION, Inputs
from feverline.plans.models.single_article import RECALIBRATION_WEEKS
from feverline.plans.periods import MIN_WEEKS

MIN_MSE = 1e-9


def build_vintage_matrix(
    revisions: DataFrame, max_age: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one region's sorted week numbers and a week-by-age matrix of ``ili`` vintages.

    Column ``a`` holds the latest value issued less than ``a`` weeks after the row's week, or NaN
    if there is none. Revisions are deduplicated per week and age in Spark, so the size of the
    collected data is bounded by the number of weeks and ages.
    """
    available_age = greatest(weeks_between("epiweek", "issue") + 1, lit(1))
    with_age = revisions.select(
        epiweek_index().alias("week_no"), available_age.alias("age"), "*"
    )
    latest_revisions = latest(
        with_age.where(col("age") <= max_age), ["week_no", "age"], REVISION_ORDER
    )
    rows = sorted(latest_revisions.select("week_no", "age", "ili").collect())
    weeks = np.unique([row.week_no for row in rows] or [0])
    vintages = np.full((len(weeks), max_age + 1), np.nan)
    for week_no, age, ili in rows:
        vintages[np.searchsorted(weeks, week_no), age:] = ili
    return weeks, vintages


def realtime_predictions(counts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Add a ``realtime`` nowcast to each row, fitted on the ILI values published before its week.

    The nowcast is null if the trailing two years have less than a year of usable weeks. Each week
    uses different vintages of the same history, so running sums don't apply. Instead, each
    article's regressions are vectorized over a single matrix.

    Spark loses partitioning information when rows pass through Python. Apply windows partitioned
    by article before this step, which preserves their output columns.
    """
    sc = counts.sparkSession.sparkContext
    broadcast_vintages = sc.broadcast(
        build_vintage_matrix(revisions, RECALIBRATION_WEEKS)
    )

    def nowcast_series(week_nos: np.ndarray, views: np.ndarray) -> np.ndarray:
        weeks, vintages = broadcast_vintages.value
        row_idx = np.searchsorted(weeks, week_nos).clip(max=len(weeks) - 1)
        lag_idx = np.arange(len(views))[:, None] - np.arange(1, RECALIBRATION_WEEKS + 1)
        in_bounds = lag_idx >= 0
        lag_idx = lag_idx.clip(min=0)
        ages = week_nos[:, None] - week_nos[lag_idx]
        is_usable = (
            in_bounds
            & (ages <= RECALIBRATION_WEEKS)
            & (weeks[row_idx] == week_nos)[lag_idx]
        )
        y = vintages[row_idx[lag_idx], ages * is_usable]
        has_target = ~np.isnan(y)
        n = has_target.sum(axis=1)
        # Center x on the current week's view count, so the prediction is the intercept.
        x, y = (views[lag_idx] - views[:, None]) * has_target, np.nan_to_num(y)
        mean_x, mean_y = (values.sum(axis=1) / n.clip(min=1) for values in (x, y))
        x = (x - mean_x[:, None]) * has_target
        sxx = (x * x).sum(axis=1)
        sxy = (x * (y - mean_y[:, None])).sum(axis=1)
        slope = np.divide(sxy, sxx, out=np.zeros(len(views)), where=sxx > 0)
        return np.where(n >= MIN_WEEKS, mean_y - slope * mean_x, np.nan)

    @arrow_udf("array<double>")
    def nowcast_udf(week_nos: pa.Array, views: pa.Array) -> pa.Array:
        series = zip(week_nos.to_numpy(False), views.to_numpy(False))
        predictions = [
            nowcast_series(weeks, article_views.astype(float))
            for weeks, article_views in series
        ]
        return pa.array(predictions, pa.list_(pa.float64()), from_pandas=True)

    value_columns = [
        name for name in counts.columns if name not in ("article", "epiweek")
    ]
    week_struct = struct("epiweek", epiweek_index().alias("week_no"), *value_columns)
    sorted_weeks = sort_array(collect_list(week_struct)).alias("cell")
    valid_counts = counts.dropna(subset=["article", "epiweek", "view_count"])
    series = valid_counts.groupBy("article").agg(sorted_weeks)
    series = series.withColumn(
        "realtime", nowcast_udf("cell.week_no", "cell.view_count")
    )
    exploded = series.select("article", inline(arrays_zip("cell", "realtime")))
    return exploded.select("article", "cell.*", "realtime").drop("week_no")


def realtime_nowcast_backtest(
    spark: SparkSession, data_dir: str, weekly: bool = False
) -> DataFrame:
    """Measure the look-ahead bias from ILI revisions in each article's ``rolling_recalibration``.

    Compares its MSE with that of the same weekly refit on point-in-time ILI, over the weeks that
    both predict. If ``weekly`` is true, returns the underlying predictions instead of the scores.
    """
    inputs = Inputs(spark, data_dir)
    revisions = inputs.table("ili_records").where(col("region_code") == NATION)
    pairs = align_with_target(inputs.weekly_counts().dropna(), inputs.national_ili())
    revised_predictions = rolling_predictions(
        pairs,
        ["article"],
        "view_count",
        RECALIBRATION_WEEKS,
        MIN_WEEKS,
        keep_unfitted=True,
    )
    predictions = realtime_predictions(revised_predictions, revisions)
    predictions = predictions.dropna().withColumnsRenamed(
        {"predicted": "revised", "ili": "actual"}
    )
    if weekly:
        return predictions.select("article", "epiweek", "actual", "realtime", "revised")
    realtime_mse, revised_mse = (
        ErrorMetrics.of(name, "actual").mse for name in ("realtime", "revised")
    )
    return predictions.groupBy("article").agg(
        count("*").alias("n_predictions"),
        F.min("epiweek").alias("first_epiweek"),
        realtime_mse.alias("realtime_mse"),
        revised_mse.alias("revised_mse"),
        when(revised_mse >= MIN_MSE, realtime_mse / revised_mse).alias("mse_ratio"),
    )
