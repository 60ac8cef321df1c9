"""Daily article views during an outbreak and their correlation with reported cases."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, date_sub, explode, when

from feverline.functions.weeks import date_sequence
from feverline.operators.correlation import correlate_series
from feverline.operators.rollups import case_totals
from feverline.plans.inputs import Inputs
from feverline.sources.daily_views import (
    daily_views,
    read_view_responses,
    unreadable_responses,
)
from feverline.storage.scratch import new_scratch_path
from feverline.storage.tables import StoredTable

log = logging.getLogger(__name__)

OUTBREAK_START = "2015010100"
OUTBREAK_END = "2016123123"
VIEW_SERIES_KEY = ["language", "article"]
WINDOW_DAYS = 7


def outbreak_views(
    inputs: Inputs, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Read daily views per language and article, optionally within ``YYYYMMDDHH`` bounds."""
    responses = read_view_responses(inputs.spark, inputs.path("daily_view_responses"))
    return daily_views(responses, start, end)


def views_before_reports(views: DataFrame, reports: DataFrame) -> DataFrame:
    """Sum each series' views over the seven days ending on each report date.

    ``recent_views`` is null if any day is missing. ``reports`` has one row per ``report_date``,
    which bounds the broadcast size. Days outside every report window are grouped into one row per
    series with null report columns.
    """
    window_end = col("report_date")
    window_dates = explode(
        date_sequence(date_sub(window_end, WINDOW_DAYS - 1), window_end)
    )
    is_complete = window_end.isNotNull() & (count("view_count") == WINDOW_DAYS)
    return (
        views.join(
            broadcast(reports.withColumn("view_date", window_dates)),
            "view_date",
            "left",
        )
        .groupBy(*VIEW_SERIES_KEY, *reports.columns)
        .agg(
            when(is_complete, F.sum(col("view_count").cast("double"))).alias(
                "recent_views"
            )
        )
    )


def article_daily_views(
    spark: SparkSession,
    data_dir: str,
    start: str = OUTBREAK_START,
    end: str = OUTBREAK_END,
    language: str | None = None,
    article: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Return daily views per language and article, sorted by date within each series.

    The bounds use the ``YYYYMMDDHH`` format. Unreadable responses are recorded at ``rejects``.
    """
    responses = read_view_responses(
        spark, Inputs(spark, data_dir).path("daily_view_responses")
    )
    rejects = rejects or new_scratch_path(spark, "unreadable-responses")
    if (
        n_unreadable := StoredTable(spark, rejects)
        .store(unreadable_responses(responses))
        .count()
    ):
        log.warning(
            "left out %d unreadable responses, listed in %s", n_unreadable, rejects
        )
    views = daily_views(responses, start, end, language, article)
    return views.repartition(*VIEW_SERIES_KEY).sortWithinPartitions(
        *VIEW_SERIES_KEY, "view_date"
    )


def outbreak_views_vs_cases(
    spark: SparkSession,
    data_dir: str,
    start: str = OUTBREAK_START,
    end: str = OUTBREAK_END,
) -> DataFrame:
    """Correlate each series' trailing seven-day views with the reported case totals."""
    inputs = Inputs(spark, data_dir)
    reports = case_totals(inputs.case_records()).select("report_date", "reported_cases")
    pairs = views_before_reports(outbreak_views(inputs, start, end), reports)
    correlations = correlate_series(
        pairs, VIEW_SERIES_KEY, "recent_views", "reported_cases"
    )
    return correlations.withColumnRenamed("n_weeks", "n_reports")
