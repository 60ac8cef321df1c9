"""Streaming jobs for forum comments and case reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from feverline.functions.weeks import epiweek_start, to_epiweek
from feverline.plans.inputs import Inputs
from feverline.plans.outbreaks.cases import case_totals_and_malformed
from feverline.sources.case_reports import parse_report_lines
from feverline.sources.comments import read_event_log_stream, with_event_time
from feverline.sources.lines import read_lines, read_lines_stream
from feverline.storage.scratch import checkpoint
from feverline.storage.tables import Journal, StoredTable, WeeklyTable
from feverline.streaming.replay import replay, assign_delivery_out_of_order
from feverline.streaming.runner import merge_sums, run_stream, upsert_latest

log = logging.getLogger(__name__)


def follow_comments(
    spark: SparkSession, landing: str, target: str, every: str | None = None
) -> DataFrame:
    """Count distinct comments per epiweek, handling late and duplicate events.

    Deduplication keys are stored by week in the ``counted`` table. Each batch reads and recounts
    only the affected weeks. Keys with an out-of-range timestamp go to ``quarantine``.
    """
    counts = StoredTable(spark, f"{target}/counts")
    seen_keys = WeeklyTable(spark, f"{target}/counted", series="created_utc", weeks=1)

    def process_batch(comments: DataFrame, label: str) -> None:
        events = with_event_time(comments.dropna(subset=["created_utc"]))
        week = to_epiweek("day").alias("epiweek")
        keys = checkpoint(events.select(week, "created_utc", "comment_id").distinct())
        batch_weeks = dict(keys.groupBy("epiweek").count().collect())
        if n_undated := batch_weeks.pop(None, 0):
            Journal(spark, f"{target}/quarantine").record(
                keys.filter(isnull("epiweek")), label
            )
            log.warning(
                "%d comments have no date, listed in %s/quarantine", n_undated, target
            )
        seen_keys.merge(
            keys.dropna(subset=["epiweek"]), lambda old, new: old.union(new).distinct()
        )
        by_week = seen_keys.read(batch_weeks).groupBy(
            "epiweek", epiweek_start().alias("week_start")
        )
        updated_counts = by_week.agg(count("*").alias("n_comments"))
        upsert_latest(counts, updated_counts, ["epiweek"], ["n_comments"], label)

    return run_stream(
        read_event_log_stream(spark, landing), counts, process_batch, every
    )


def follow_case_reports(
    spark: SparkSession, landing: str, target: str, every: str | None = None
) -> DataFrame:
    """Add new report files to the totals per date and case type, quarantining malformed lines."""
    totals = StoredTable(spark, f"{target}/totals")
    quarantine = Journal(spark, f"{target}/quarantine")
    keys = ["report_date", "data_field"]

    def process_batch(lines: DataFrame, label: str) -> None:
        sums, malformed = case_totals_and_malformed(parse_report_lines(lines), keys)
        quarantine.record(malformed, label)
        merge_sums(
            totals, sums.dropna(subset=["data_field"]).drop("n_missing"), keys, label
        )

    return run_stream(
        read_lines_stream(spark, landing, "case_report_lines"),
        totals,
        process_batch,
        every,
    )


def stream_comment_epiweek_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the comment log as a stream and return distinct comment counts per epiweek."""
    comments = Inputs(spark, data_dir).comments().drop("body_text", "author", "forum")
    return replay(
        comments,
        assign_delivery_out_of_order("comment_id", "score"),
        partial(follow_comments, spark),
    )


def stream_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the report files as a stream and return case totals per date and case type."""
    table_name = "case_report_lines"
    lines = read_lines(spark, Inputs(spark, data_dir).path(table_name), table_name)
    return replay(
        lines,
        assign_delivery_out_of_order("file_name"),
        partial(follow_case_reports, spark),
    )
