"""Lead-lag analysis of views against ILI, and detection of view spikes unexplained by ILI."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from feverline.functions.statistics import Moments
from feverline.functions.weeks import season, epiweek_index, weeks_between
from feverline.operators.correlation import correlate_series
from feverline.operators.ordering import ranking_order
from feverline.plans.inputs import Inputs
from feverline.plans.periods import MIN_WEEKS, is_outside_noisy_periods

MAX_LEAD_WEEKS = 4
SPIKE_EXCESS = 3
PERFECT_FIT = 0.999999


def lead_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each article's views with ILI zero to four weeks later and flag the best lead."""
    inputs = Inputs(spark, data_dir)
    target = (
        inputs.national_ili()
        .filter(is_outside_noisy_periods())
        .select(epiweek_index().alias("later"), "ili")
    )
    leads = explode(sequence(lit(0), lit(MAX_LEAD_WEEKS)))
    pairs = (
        inputs.weekly_counts()
        .select(
            "article",
            "view_count",
            when(is_outside_noisy_periods(), epiweek_index()).alias("week_no"),
        )
        .withColumn("lead_weeks", leads)
        .withColumn("later", col("week_no") + col("lead_weeks"))
        .join(broadcast(target), "later", "left")
    )
    correlations = correlate_series(pairs, ["article", "lead_weeks"], "view_count")
    rank_window = Window.partitionBy("article").orderBy(
        ranking_order("r", "lead_weeks")
    )
    is_best = (row_number().over(rank_window) == 1) & isnotnull("r")
    return correlations.withColumn("is_best", is_best)


def season_peak_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of weeks by which peak views lead peak ILI, per article and season."""
    inputs = Inputs(spark, data_dir)

    def peak_epiweek(value_col: str) -> Column:
        return max_by("epiweek", struct(value_col, -col("epiweek")))

    season_col = season().alias("season")
    ili_peaks = (
        inputs.national_ili()
        .dropna()
        .groupBy(season_col)
        .agg(peak_epiweek("ili").alias("ili_peak"))
    )
    view_peaks = (
        inputs.weekly_counts()
        .dropna()
        .groupBy("article", season_col)
        .agg(
            count("*").alias("n_weeks"), peak_epiweek("view_count").alias("views_peak")
        )
    )
    return view_peaks.join(broadcast(ili_peaks), "season", "left").select(
        *view_peaks.columns,
        "ili_peak",
        weeks_between("views_peak", "ili_peak").alias("lead_weeks")
    )


def media_noise_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles per week whose views spike far above the level predicted by ILI.

    ``excess`` is the residual of a per-article linear regression of views on ILI, divided by its
    RMSE. Articles with a perfect fit have zero RMSE and are excluded.
    """
    pairs = Inputs(spark, data_dir).counts_with_ili().dropna()
    article_moments = Moments.of(
        "ili", "view_count", over=Window.partitionBy("article")
    )
    fit = Moments.from_struct("line")
    scaled_residual = (col("view_count") - fit.predict("ili")) / sqrt(fit.mse_of(fit))
    return (
        pairs.withColumn("line", article_moments.as_struct())
        .filter((fit.n >= MIN_WEEKS) & (F.abs(fit.r) < PERFECT_FIT))
        .withColumn("excess", scaled_residual)
        .groupBy("epiweek")
        .agg(
            count("*").alias("n_articles"),
            count_if(col("excess") > SPIKE_EXCESS).alias("n_spiking"),
            avg("excess").alias("mean_excess"),
        )
    )
