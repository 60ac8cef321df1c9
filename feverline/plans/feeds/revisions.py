"""Point-in-time queries and revision statistics for revised feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, max_by

from feverline.functions.selectors import UNBOUNDED_SPAN, Span
from feverline.functions.weeks import weeks_between
from feverline.operators import feeds
from feverline.plans.inputs import Inputs
from feverline.sources.responses import ILI_FEED

REVISED_LOCATION_FEEDS = ["ilinet", "flusurv", "nidss_flu"]
REVISED_FEEDS = [ILI_FEED, *REVISED_LOCATION_FEEDS]
SELECT_ALL = {"locations": UNBOUNDED_SPAN, "epiweeks": UNBOUNDED_SPAN}
COLUMNS = ["feed", "location_code", "epiweek", "issue", "feed_value"]


def revised_records(inputs: Inputs) -> DataFrame:
    """Union the ILI records with the revised location feed records that have an issue."""
    is_revised = col("feed").isin(REVISED_LOCATION_FEEDS) & isnotnull("issue")
    location_records = (
        inputs.table("feed_records").filter(is_revised).drop("signal_name")
    )
    return location_records.unionByName(inputs.ili_as_feed())


def feed_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values published in the last issue of 2014 and the autumn issues of 2015."""
    records = revised_records(Inputs(spark, data_dir))
    issues = [201453, Span(201540, 201552)]
    return feeds.feed_by_issue(records, REVISED_FEEDS, issues, **SELECT_ALL).select(
        *COLUMNS
    )


def feed_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value as published exactly two weeks after its epiweek."""
    records = revised_records(Inputs(spark, data_dir))
    return feeds.feed_by_lag(records, REVISED_FEEDS, lag=2, **SELECT_ALL).select(
        *COLUMNS
    )


def feed_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revised feeds as of the end of 2015, for backtests without look-ahead bias."""
    records = revised_records(Inputs(spark, data_dir))
    return feeds.feed_latest(records, REVISED_FEEDS, as_of=201552, **SELECT_ALL).select(
        *COLUMNS
    )


def feed_revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare preliminary values with final values, by feed and publication lag in weeks."""
    versions = feeds.deduplicate_issues(revised_records(Inputs(spark, data_dir)))
    week_window = Window.partitionBy("feed", "location_code", "epiweek")
    final_aggs = {"last_issue": F.max("issue"), "final": max_by("feed_value", "issue")}
    return (
        versions.withColumns(
            {name: agg.over(week_window) for name, agg in final_aggs.items()}
        )
        .filter("issue < last_issue")
        .dropna(subset=["feed_value", "final"])
        .groupBy("feed", weeks_between("epiweek", "issue").alias("lag_weeks"))
        .agg(
            count("*").alias("n_versions"),
            avg("feed_value").alias("mean_early"),
            avg("final").alias("mean_final"),
            avg(F.abs(col("feed_value") - col("final"))).alias("mean_abs_revision"),
        )
    )
