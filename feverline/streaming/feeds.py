"""Streaming jobs for feed responses and feed records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feverline.operators.feeds import REVISION_ORDER, week_key_columns
from feverline.plans.inputs import Inputs
from feverline.sources.archive import read_archive_stream
from feverline.sources.responses import (
    FETCH_ORDER,
    VIEW_FEED,
    feed_failures,
    parse_responses,
    response_records,
    read_responses_stream,
)
from feverline.storage.scratch import checkpoint
from feverline.storage.tables import Journal, WeeklyTable
from feverline.streaming.replay import replay, assign_delivery_out_of_order
from feverline.streaming.runner import run_stream, upsert_latest


def follow_responses(
    spark: SparkSession, landing: str, target: str, every: str | None = None
) -> DataFrame:
    """Upsert view records from incoming responses and quarantine each failed response once."""
    views = WeeklyTable(spark, f"{target}/views")
    quarantine = Journal(spark, f"{target}/quarantine")

    def process_batch(responses: DataFrame, label: str) -> None:
        parsed = checkpoint(parse_responses(responses))
        quarantine.record(feed_failures(parsed), label)
        records = response_records(parsed, VIEW_FEED)
        valid_records = records.select(
            "article", "epiweek", "view_count", *FETCH_ORDER
        ).dropna()
        upsert_latest(views, valid_records, ["article", "epiweek"], FETCH_ORDER, label)

    return run_stream(
        read_responses_stream(spark, landing), views, process_batch, every
    ).drop("record_no")


def follow_feed_records(
    spark: SparkSession, landing: str, target: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest record per series and week, handling out-of-order revisions."""
    table = WeeklyTable(spark, f"{target}/current", series="location_code")

    def process_batch(records: DataFrame, label: str) -> None:
        upsert_latest(table, records, week_key_columns(records), REVISION_ORDER, label)

    return run_stream(
        read_archive_stream(spark, landing, "feed_records"), table, process_batch, every
    )


def stream_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved responses as a stream and return the latest view counts."""
    responses = Inputs(spark, data_dir).responses()
    return replay(
        responses,
        assign_delivery_out_of_order("response_id"),
        partial(follow_responses, spark),
    )


def stream_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay feed records as an out-of-order stream and return the latest values."""
    records = Inputs(spark, data_dir).table("feed_records")
    return replay(
        records,
        assign_delivery_out_of_order("record_id"),
        partial(follow_feed_records, spark),
    )
