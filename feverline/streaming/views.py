"""Streaming jobs for page views: aggregate raw logs and hourly counts, and score weekly counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feverline.functions.selectors import Span
from feverline.functions.titles import strip_project_prefix
from feverline.functions.weeks import to_epiweek
from feverline.operators.records import latest, filter_epiweeks
from feverline.operators.scaling import relative_to_total
from feverline.operators.simple_models import fit_per_series
from feverline.plans.inputs import Inputs
from feverline.plans.logs.totals import totals_and_malformed, totals_table
from feverline.plans.periods import (
    MIN_WEEKS,
    TEST_WEEKS,
    TRAIN_WEEKS,
    is_outside_noisy_periods,
)
from feverline.sources.archive import read_archive_stream
from feverline.sources.pagecounts import classify_lines, read_pagecounts_stream
from feverline.storage.scratch import new_scratch_path, checkpoint
from feverline.storage.tables import Journal, StoredTable, WeeklyTable
from feverline.streaming.replay import (
    assign_delivery_by_time,
    replay,
    assign_delivery_out_of_order,
)
from feverline.streaming.runner import merge_sums, run_stream, upsert_latest

ARTICLE_WEEK_KEY = ["article", "epiweek"]
SCORED_WEEKS = Span(first=TEST_WEEKS.first)


def follow_pagecounts(
    spark: SparkSession, log_root: str, target: str, every: str | None = None
) -> DataFrame:
    """Add each new hourly log to the daily totals for the date in its file name, even if late."""
    totals = totals_table(spark, target)
    quarantine = Journal(spark, f"{target}/quarantine")

    def process_batch(lines: DataFrame, label: str) -> None:
        sums, malformed = totals_and_malformed(classify_lines(lines))
        quarantine.record(malformed, label)
        merge_sums(totals, sums, ["log_date", "title"], label)

    return run_stream(
        read_pagecounts_stream(spark, log_root), totals, process_batch, every
    )


def follow_hourly_views(
    spark: SparkSession, landing: str, target: str, every: str | None = None
) -> DataFrame:
    """Sum incoming hourly counts by week and return them with their share of the project total.

    Only the sums are stored. Shares are computed on read, so a late-arriving project total updates
    every share for that week.
    """
    weekly_sums = WeeklyTable(spark, f"{target}/weekly_sums")

    def process_batch(hourly: DataFrame, label: str) -> None:
        article = strip_project_prefix("series_name")
        week = to_epiweek("hour_ts")
        views = hourly.select(
            article.alias("article"), week.alias("epiweek"), "view_count"
        )
        merge_sums(weekly_sums, views, ARTICLE_WEEK_KEY, label)

    stream_df = read_archive_stream(spark, landing, "hourly_views")
    return relative_to_total(run_stream(stream_df, weekly_sums, process_batch, every))


def save_article_models(
    spark: SparkSession, data_dir: str, models: str, weeks: Span = TRAIN_WEEKS
) -> DataFrame:
    """Fit and save a linear regression of ILI on view count for each article.

    An article needs at least a year (``MIN_WEEKS``) of training weeks outside the noisy periods.
    """
    train_df = (
        Inputs(spark, data_dir)
        .counts_with_ili()
        .filter(is_outside_noisy_periods() & weeks.holds())
    )
    fits = fit_per_series(train_df, ["article"], "view_count", weeks, weeks)
    coefs = fits.filter(col("n_train") >= MIN_WEEKS).select(
        "article", "intercept", "slope"
    )
    return StoredTable(spark, models).store(coefs)


def follow_nowcasts(
    spark: SparkSession,
    landing: str,
    target: str,
    models: str,
    weeks: Span = SCORED_WEEKS,
    every: str | None = None,
) -> DataFrame:
    """Score new weekly counts with saved models; upsert the latest estimate per article-week."""
    coefs = StoredTable(spark, models).read()
    estimates = WeeklyTable(spark, f"{target}/estimates")
    predicted = (col("intercept") + col("slope") * col("view_count")).alias("predicted")

    def process_batch(records: DataFrame, label: str) -> None:
        counts = latest(
            filter_epiweeks(records, weeks), ARTICLE_WEEK_KEY, ["record_id"]
        )
        scored = checkpoint(
            counts.join(coefs, "article").select(*counts.columns, predicted)
        )
        upsert_latest(estimates, scored, ARTICLE_WEEK_KEY, ["record_id"], label)

    stream_df = read_archive_stream(spark, landing, "weekly_views")
    return run_stream(stream_df, estimates, process_batch, every).drop("record_id")


def stream_daily_pagecounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs as a stream in arrival order and return the daily totals."""
    lines = Inputs(spark, data_dir).log_lines()
    return replay(
        lines,
        assign_delivery_by_time(lines, "arrived_at"),
        partial(follow_pagecounts, spark),
    )


def stream_relative_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay hourly counts as a stream and return weekly views and shares of the project total."""
    hourly = Inputs(spark, data_dir).table("hourly_views")
    return replay(
        hourly,
        assign_delivery_out_of_order(*hourly.columns),
        partial(follow_hourly_views, spark),
    )


def stream_article_nowcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-article models, replay the feed through them and return ILI estimates from 2014."""
    models_path = new_scratch_path(spark, "article-models")
    save_article_models(spark, data_dir, models_path)
    views = Inputs(spark, data_dir).table("weekly_views")
    return replay(
        views,
        assign_delivery_out_of_order("record_id"),
        partial(follow_nowcasts, spark, models=models_path),
    )
