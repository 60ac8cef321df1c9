"""Input datasets in a data directory and the base views shared across reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feverline.functions.titles import strip_project_prefix
from feverline.operators.joins import align_with_target
from feverline.operators.records import latest_by_series, target_series
from feverline.sources.archive import resolve_input_path, read_archive
from feverline.sources.case_reports import case_records, read_case_reports
from feverline.sources.comments import (
    read_event_log,
    comments_with_valid_time,
    untimed_comments,
)
from feverline.sources.pagecounts import read_pagecounts
from feverline.sources.responses import ILI_FEED, read_responses
from feverline.sources.watchlist import read_watchlist
from feverline.storage.scratch import new_scratch_path
from feverline.storage.tables import StoredTable

log = logging.getLogger(__name__)

NATION = "nat"


@dataclass(frozen=True)
class Inputs:
    """Readers for a data directory, where each input is ``<name>.parquet`` or raw in ``<name>``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Resolve the path of an input."""
        return resolve_input_path(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read an input that is always stored as Parquet."""
        return read_archive(self.spark, self.path(name), name)

    def log_lines(self) -> DataFrame:
        """Read the hourly page-count log lines."""
        return read_pagecounts(self.spark, self.path("pagecount_lines"))

    def watchlist(self) -> DataFrame:
        """Read the distinct watchlist articles."""
        return read_watchlist(self.spark, self.path("watchlist_lines"))

    def responses(self) -> DataFrame:
        """Read the saved feed service responses."""
        return read_responses(self.spark, self.path("feed_responses"))

    def comments(self) -> DataFrame:
        """Read all forum comments."""
        return read_event_log(self.spark, self.path("forum_comments"))

    def dated_comments(self, rejects: str | None = None) -> DataFrame:
        """Return comments with a valid ``day`` and write the rest to ``rejects``."""
        comments = self.comments()
        rejects = rejects or new_scratch_path(self.spark, "untimed-comments")
        invalid_comments = untimed_comments(comments).drop("body_text")
        if count := StoredTable(self.spark, rejects).store(invalid_comments).count():
            log.warning(
                "left out %d comments without a usable time, listed in %s",
                count,
                rejects,
            )
        return comments_with_valid_time(comments)

    def case_records(self) -> DataFrame:
        """Parse all case reports into typed records."""
        return case_records(
            read_case_reports(self.spark, self.path("case_report_lines"))
        )

    def hourly_articles(self) -> DataFrame:
        """Read the hourly archive and add an ``article`` column matching the weekly feed's."""
        return self.table("hourly_views").withColumn(
            "article", strip_project_prefix("series_name")
        )

    def ili_as_feed(self) -> DataFrame:
        """Map the national and regional ILI records to the location feed schema."""
        return self.table("ili_records").select(
            "record_id",
            lit(ILI_FEED).alias("feed"),
            col("region_code").alias("location_code"),
            "epiweek",
            "issue",
            col("ili").alias("feed_value"),
        )

    def weekly_counts(self) -> DataFrame:
        """Return the latest ``article, epiweek, view_count`` records, partitioned by article."""
        return latest_view_counts(self.table("weekly_views"))

    def regional_ili(self) -> DataFrame:
        """Return the latest ILI revisions as ``region_code, epiweek, ili``."""
        return target_series(self.table("ili_records")).drop("issue")

    def national_ili(self) -> DataFrame:
        """Return the latest national ILI revisions as ``epiweek, ili``."""
        return (
            self.regional_ili().filter(col("region_code") == NATION).drop("region_code")
        )

    def counts_with_ili(self) -> DataFrame:
        """Return ``weekly_counts`` left-joined to national ``ili``, partitioned by article."""
        return align_with_target(self.weekly_counts(), self.national_ili())


def latest_view_counts(weekly_views: DataFrame) -> DataFrame:
    """Return the latest stored view count per article and week, even if it is null."""
    return latest_by_series(weekly_views, ["article"], ["record_id"]).drop("record_id")
