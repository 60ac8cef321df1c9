"""Coverage and reconciliation reports for the view sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from feverline.functions.weeks import epi_year, to_epiweek, years_to_epiweek_span
from feverline.operators.calendars import epi_year_ranges, epiweek_calendar
from feverline.operators.joins import diff_sources
from feverline.operators.panels import common_epiweeks, common_series
from feverline.operators.records import filter_epiweeks, union_by_name
from feverline.plans.inputs import Inputs
from feverline.plans.panels.hourly import hourly_panel
from feverline.plans.panels.weekly import weekly_panel
from feverline.plans.periods import STUDY_YEARS


def view_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract weekly feed counts from hourly archive counts for each article-week in both."""
    inputs = Inputs(spark, data_dir)
    hourly = hourly_panel(inputs).withColumnRenamed("view_count", "hourly_count")
    weekly = weekly_panel(inputs).withColumnRenamed("view_count", "weekly_count")
    return diff_sources(hourly, weekly, ["article"], "hourly_count", "weekly_count")


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's weeks in the hourly archive, in the weekly feed, and in both."""
    inputs = Inputs(spark, data_dir)
    hourly = inputs.hourly_articles().select(
        "article", to_epiweek("hour_ts").alias("epiweek"), lit(True).alias("hourly")
    )
    weekly = inputs.table("weekly_views").select(
        "article", "epiweek", lit(True).alias("weekly")
    )
    coverage = (
        union_by_name(hourly, weekly)
        .groupBy("article", "epiweek")
        .agg(bool_or("hourly").alias("hourly"), bool_or("weekly").alias("weekly"))
    )
    shared_week = when(col("hourly") & col("weekly"), col("epiweek"))
    return coverage.groupBy("article").agg(
        count("hourly").alias("hourly_weeks"),
        count("weekly").alias("weekly_weeks"),
        count(shared_week).alias("common_weeks"),
        F.min(shared_week).alias("first_common"),
        F.max(shared_week).alias("last_common"),
    )


def shared_epiweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted epiweeks present in both the hourly archive and the weekly feed."""
    inputs = Inputs(spark, data_dir)
    hourly = inputs.table("hourly_views").select(to_epiweek("hour_ts").alias("epiweek"))
    return common_epiweeks(hourly, inputs.table("weekly_views"))


def shared_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles present in both view sources, as candidates for a shared watchlist."""
    inputs = Inputs(spark, data_dir)
    return common_series(inputs.hourly_articles(), inputs.table("weekly_views"))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed, null and absent weeks per watchlist article and year.

    Each row also includes the epiweek range to request.
    """
    inputs = Inputs(spark, data_dir)
    year_ranges = epi_year_ranges(epiweek_calendar(spark, STUDY_YEARS))
    expected_ranges = (
        inputs.watchlist()
        .withColumn("years", year_ranges.agg(collect_list(struct("*"))).scalar())
        .select("article", inline("years"))
    )
    coverage = (
        filter_epiweeks(inputs.weekly_counts(), years_to_epiweek_span(STUDY_YEARS))
        .groupBy("article", epi_year().alias("epi_year"))
        .agg(
            count("view_count").alias("n_observed"),
            count_if(isnull("view_count")).alias("n_null"),
        )
    )
    return (
        expected_ranges.join(coverage, ["article", "epi_year"], "left")
        .fillna(0)
        .withColumn(
            "n_absent", expr("last_epiweek - first_epiweek + 1 - n_observed - n_null")
        )
    )
