"""Panels built from the weekly view feed, plus the matching calendar and target series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from feverline.functions.selectors import Span
from feverline.functions.weeks import epiweek_start
from feverline.operators.calendars import build_covering_calendar, epi_year_ranges
from feverline.operators.imputation import fill_week53, impute_median
from feverline.operators.panels import build_panel, pivot_wide, lagged_value
from feverline.operators.records import exclude_periods, filter_epiweeks, target_series
from feverline.plans.inputs import NATION, Inputs
from feverline.plans.periods import FEED_WEEKS, NOISY_PERIODS
from feverline.storage.scratch import new_scratch_path
from feverline.storage.tables import materialize

MATRIX_COLUMNS = {
    "velkar_fever": "velkar_fever",
    "dry_rasp": "dry_rasp",
    "unseen_fever": "unseen_fever",
    "virus_b2": "velkar_virus_type_b.2",
    "night_shakes": "night_shakes_(medical)",
    "lune": "fièvre_de_lune",
}


def weekly_panel(
    inputs: Inputs,
    weeks: Span = FEED_WEEKS,
    articles: Sequence[str] | None = None,
    calendar: Sequence[int] | None = None,
) -> DataFrame:
    """Return ``article, epiweek, view_count, origin`` for ``articles`` (default: the watchlist).

    Articles with no counts are dropped. The rest are expanded to the ``calendar`` weeks, by default
    those in which any of the articles has a record. ``origin`` is ``observed``, ``median`` for an
    imputed value, or ``week53`` for the two weeks that the feed omitted during the study period.
    """
    keys = ["article"]
    names = inputs.watchlist() if articles is None else articles
    records = filter_epiweeks(inputs.table("weekly_views"), weeks)
    panel = build_panel(records, "view_count", ["record_id"], names, weeks=calendar)
    panel = panel.withColumn("was_missing", isnull("view_count"))
    imputed = impute_median(panel, keys, "view_count", truncate=True).dropna(
        subset=["view_count"]
    )
    origin = (
        when(col("is_week53_fill"), "week53")
        .when(col("was_missing"), "median")
        .otherwise("observed")
    )
    complete_panel = fill_week53(
        imputed, keys, "view_count", FEED_WEEKS, overwrite=True
    )
    return complete_panel.select(
        "article", "epiweek", "view_count", origin.alias("origin")
    )


def national_target(inputs: Inputs, weeks: Span = FEED_WEEKS) -> DataFrame:
    """Return ``epiweek, week_start, issue, ili`` from each week's latest national revision."""
    records = filter_epiweeks(inputs.table("ili_records"), weeks)
    target = target_series(records.filter(col("region_code") == NATION))
    return target.select("epiweek", epiweek_start().alias("week_start"), "issue", "ili")


def weekly_views_panel(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Materialize the imputed weekly watchlist panel at ``store``, reusing it if present."""
    path = store or new_scratch_path(spark, "weekly-panel")
    return materialize(spark, path, lambda: weekly_panel(Inputs(spark, data_dir)))


def national_ili_target(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Materialize the national ILI target series at ``store``, reusing it if present."""
    path = store or new_scratch_path(spark, "target")
    return materialize(spark, path, lambda: national_target(Inputs(spark, data_dir)))


def epiweek_calendar(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Materialize the calendar for the weekly feed's years at ``store``, reusing it if present."""

    def build_calendar() -> DataFrame:
        calendar = build_covering_calendar(
            Inputs(spark, data_dir).table("weekly_views")
        )
        return calendar.join(epi_year_ranges(calendar), "epi_year").select(
            *calendar.columns,
            col("last_epiweek").alias("year_last_epiweek"),
            epiweek_start(convention="strptime").alias("chart_date"),
        )

    return materialize(
        spark, store or new_scratch_path(spark, "calendar"), build_calendar
    )


def weekly_wide_matrix(
    spark: SparkSession, data_dir: str, articles: Sequence[str] | None = None
) -> DataFrame:
    """Pivot views to a week-by-article matrix (default: ``MATRIX_COLUMNS``) without imputation."""
    views = Inputs(spark, data_dir).table("weekly_views")
    columns = MATRIX_COLUMNS if articles is None else articles
    return pivot_wide(views, columns, "view_count", order="record_id")


def lagged_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts outside the noisy periods with their one-row and one-week lags."""
    counts = exclude_periods(Inputs(spark, data_dir).weekly_counts(), NOISY_PERIODS)
    return counts.withColumns(
        {
            "previous_row_count": lagged_value(["article"], "view_count", 1, "row"),
            "previous_week_count": lagged_value(["article"], "view_count", 1, "week"),
        }
    )
