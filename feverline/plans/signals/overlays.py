"""Align view signals with ILI on a common time axis for plotting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from feverline.functions.selectors import UNBOUNDED_SPAN, Selector, Span
from feverline.functions.weeks import epiweek_start
from feverline.operators.joins import align_with_target
from feverline.operators.records import select_series, filter_epiweeks
from feverline.operators.rollups import epiweek_sums, weekly_sums
from feverline.operators.scaling import (
    PROJECT_TOTAL,
    mean_normalize,
    minmax_normalize,
    share_of_project,
)
from feverline.plans.inputs import Inputs
from feverline.plans.panels.weekly import weekly_panel
from feverline.plans.periods import ARCHIVE_WEEKS, feed_weeks
from feverline.sources.dated_target import malformed_target_lines, read_dated_target
from feverline.storage.scratch import new_scratch_path
from feverline.storage.tables import StoredTable

OVERLAY_WEEKS = Span(201101, 201401)
OVERLAY_WEEK_ENDS = Span(date(2011, 1, 1), date(2014, 1, 4))


def signal_vs_target(
    panel: DataFrame,
    target: DataFrame,
    weeks: Span,
    articles: DataFrame | Selector = UNBOUNDED_SPAN,
    scale: str = "mean",
) -> DataFrame:
    """Return ``article, epiweek, week_start, scaled_views, ili``, scaled within ``weeks`` only.

    ``scale="mean"`` centers the views and leaves ``ili`` unscaled; ``"minmax"`` scales both to 0-1.
    """
    views = select_series(filter_epiweeks(panel, weeks), articles)
    target = filter_epiweeks(target, weeks)
    if scale == "mean":
        views = mean_normalize(views, ["article"], "view_count", "scaled_views")
    elif scale == "minmax":
        views = minmax_normalize(views, ["article"], scaled_views="view_count")
        target = minmax_normalize(target, [], ili="ili")
    else:
        raise ValueError(f"scale must be 'mean' or 'minmax': {scale!r}")
    return align_with_target(views, target).select(
        "article", "epiweek", epiweek_start().alias("week_start"), "scaled_views", "ili"
    )


def views_ili_overlay(
    spark: SparkSession,
    data_dir: str,
    weeks: Span = OVERLAY_WEEKS,
    articles: Sequence[str] | None = None,
    scale: str = "mean",
) -> DataFrame:
    """Join scaled views of the watchlist or given articles with national ILI over ``weeks``."""
    inputs = Inputs(spark, data_dir)
    panel = weekly_panel(inputs, feed_weeks(weeks), articles)
    return signal_vs_target(panel, inputs.national_ili(), weeks, scale=scale)


def hourly_truth_overlay(
    spark: SparkSession,
    data_dir: str,
    rejects: str | None = None,
    series: Sequence[str] | None = None,
) -> DataFrame:
    """Join mean-normalized weekly totals of all or selected archive series with the ground truth.

    Malformed lines in the dated ground-truth file are written to ``rejects``.
    """
    inputs = Inputs(spark, data_dir)
    truth_path = inputs.path("dated_target_lines")
    rejects = rejects or new_scratch_path(spark, "malformed-target-lines")
    StoredTable(spark, rejects).write(malformed_target_lines(spark, truth_path))
    truth = read_dated_target(spark, truth_path).filter(
        OVERLAY_WEEK_ENDS.holds("week_end")
    )
    totals = weekly_sums(
        inputs.table("hourly_views"), ["series_name"], OVERLAY_WEEK_ENDS
    )
    totals = select_series(
        totals, UNBOUNDED_SPAN if series is None else series, "series_name"
    )
    scaled = mean_normalize(totals, ["series_name"], "view_count", "scaled_views")
    return scaled.join(broadcast(truth), "week_end", "left").select(
        *scaled.columns, "wili"
    )


def weekly_feed_relative_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly feed counts as shares of the project's total views in the hourly archive."""
    inputs = Inputs(spark, data_dir)
    project_views = inputs.table("hourly_views").filter(
        col("series_name") == PROJECT_TOTAL
    )
    counts = filter_epiweeks(inputs.weekly_counts(), ARCHIVE_WEEKS)
    return share_of_project(counts, epiweek_sums(project_views, []))
