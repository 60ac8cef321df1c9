"""Weekly comment activity, normalized by yearly totals to control for forum growth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull, lit, year

from feverline.functions.selectors import Span
from feverline.functions.statistics import Moments
from feverline.functions.weeks import (
    epi_year,
    epiweek_start,
    to_epiweek,
    instant_to_utc_ntz,
    years_to_epiweek_span,
)
from feverline.operators.calendars import (
    build_covering_calendar,
    closed_intervals,
    epiweek_calendar,
)
from feverline.operators.joins import align_with_target, bucket_by_interval
from feverline.operators.ordering import number_rows, sort_by_time
from feverline.operators.panels import reindex_to_target_weeks
from feverline.operators.records import filter_epiweeks, filter_time_range
from feverline.operators.rollups import (
    epiweek_counts,
    epiweek_share_of_year,
    weekly_share_of_year,
    yearly_counts,
)
from feverline.operators.scaling import minmax_normalize
from feverline.plans.inputs import Inputs
from feverline.plans.periods import STUDY_YEARS
from feverline.sources.comments import comments_with_valid_time, with_event_time
from feverline.storage.scratch import checkpoint

OVERLAY_WEEKS = Span(201440, 201552)


def comment_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    closed: str = "both",
    rejects: str | None = None,
) -> DataFrame:
    """Return each Monday-to-Sunday week's share of yearly comments, raw and min-max scaled.

    The ``week_end`` filter is ``[start, end]``, or ``(start, end]`` with ``closed="right"``, and
    is applied after scaling. Comments without a valid timestamp are written to ``rejects``.
    """
    comments = Inputs(spark, data_dir).dated_comments(rejects)
    shares = checkpoint(weekly_share_of_year(comments, "n_comments"))
    scaled = minmax_normalize(shares, [], scaled_share="year_share")
    return filter_time_range(scaled, "week_end", start, end, closed)


def comment_epiweek_shares(
    spark: SparkSession, data_dir: str, intervals: DataFrame | None = None
) -> DataFrame:
    """Return the comment count and share of the calendar year for each week's closed interval.

    ``intervals`` has columns ``epiweek, week_start, starts_at, ends_at``. It defaults to the study
    weeks, each ending on Saturday at 23:00:00.
    """
    if intervals is None:
        intervals = closed_intervals(epiweek_calendar(spark, STUDY_YEARS))
    comments = comments_with_valid_time(Inputs(spark, data_dir).comments())
    timestamps = comments.select(instant_to_utc_ntz("created_at").alias("time"))
    bucketed = bucket_by_interval(timestamps, "time", intervals)
    counts = bucketed.groupBy("epiweek").agg(count("*").alias("n_comments"))
    weeks = intervals.select("epiweek", "week_start").join(counts, "epiweek", "left")
    return epiweek_share_of_year(
        weeks.fillna({"n_comments": 0}), "n_comments", comments
    )


def comment_whole_week_shares(
    spark: SparkSession,
    data_dir: str,
    years: Span | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Return the comment count and yearly share per full epiweek, including Saturday's last hour.

    Covers the epi-years in ``years``, which defaults to the range spanned by the comments.
    Comments without a valid timestamp are written to ``rejects``.
    """
    comments = Inputs(spark, data_dir).dated_comments(rejects)
    counts = checkpoint(epiweek_counts(comments, "n_comments"))
    calendar = (
        epiweek_calendar(spark, years) if years else build_covering_calendar(counts)
    )
    weeks = (
        calendar.select("epiweek")
        .join(counts, "epiweek", "left")
        .fillna({"n_comments": 0})
    )
    return epiweek_share_of_year(weeks, "n_comments", comments)


def forum_yearly_counts(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Count comments per year of each forum's lifetime, showing the growth shares control for.

    Comments without a valid timestamp are written to ``rejects``.
    """
    comments = Inputs(spark, data_dir).dated_comments(rejects)
    return yearly_counts(comments.filter(isnotnull("forum")), ["forum"])


def comment_ili_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min-max scaled comment share and national ILI from autumn 2014 through 2015."""
    target = filter_epiweeks(Inputs(spark, data_dir).national_ili(), OVERLAY_WEEKS)
    shares = comment_epiweek_shares(spark, data_dir).select("epiweek", "year_share")
    aligned = checkpoint(reindex_to_target_weeks(shares, [], target))
    scaled = minmax_normalize(
        aligned, [], scaled_comments="year_share", scaled_ili="ili"
    )
    return scaled.select(
        "epiweek", epiweek_start().alias("week_start"), "scaled_comments", "scaled_ili"
    )


def forum_ili_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each forum's weekly share of its yearly comments with national ILI.

    A forum is evaluated over all weeks of its active years. Weeks without comments are zero-filled
    analytically to avoid materializing a row per week for the many small forums. ``n_comments``
    includes comments with timestamps outside the calendar range.
    """
    inputs = Inputs(spark, data_dir)
    comments = with_event_time(
        inputs.comments().dropna(subset=["forum", "created_utc"])
    )
    target = filter_epiweeks(
        inputs.national_ili(), years_to_epiweek_span(STUDY_YEARS)
    ).dropna()
    target = target.withColumn("year", epi_year())
    periods = [year("day").alias("year"), to_epiweek("day").alias("epiweek")]
    counts = checkpoint(comments.groupBy("forum", *periods).count())
    yearly_totals = counts.groupBy("forum", "year").agg(
        F.sum("count").alias("year_total")
    )
    weekly_totals = counts.groupBy("forum", "epiweek").agg(F.sum("count").alias("n"))
    target_moments = (
        yearly_totals.join(broadcast(target), "year")
        .groupBy("forum")
        .agg(Moments.of("ili", "ili").as_struct().alias("frame"))
    )
    observed_moments = (
        align_with_target(weekly_totals, target, "inner")
        .join(yearly_totals, ["forum", "year"])
        .groupBy("forum")
        .agg(Moments.of(col("n") / col("year_total"), "ili").as_struct().alias("seen"))
    )
    moments = Moments.from_struct("seen").zero_filled(Moments.from_struct("frame"))
    return (
        yearly_totals.groupBy("forum")
        .agg(F.sum("year_total").alias("n_comments"))
        .join(target_moments, "forum", "left")
        .join(observed_moments, "forum", "left")
        .select(
            "forum",
            "n_comments",
            coalesce(moments.n, lit(0)).alias("n_weeks"),
            moments.r.alias("r"),
        )
    )


def comments_time_ordered(
    spark: SparkSession, data_dir: str, n: int | None = None, last: bool = False
) -> DataFrame:
    """Number comments by event time, optionally returning only the first or ``last`` ``n`` rows.

    Timestamps outside the years 1 to 9999 get a row number but null ``created_at`` and ``epiweek``.
    """
    comments = Inputs(spark, data_dir).comments().select("created_utc", "comment_id")
    comments = number_rows(
        comments.dropna(subset=["created_utc"]), comments.columns, "row_no"
    )
    numbered = with_event_time(comments).select(
        "row_no", "comment_id", "created_at", to_epiweek("day").alias("epiweek")
    )
    if n is None:
        return numbered
    within_limit = col("row_no") > comments.count() - n if last else col("row_no") <= n
    return sort_by_time(numbered.filter(within_limit), ["row_no"])
