"""Build the weekly dataset from saved feed responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from feverline.functions.selectors import Span
from feverline.functions.weeks import years_to_epiweek_span
from feverline.operators.imputation import impute_median_tiered
from feverline.operators.joins import align_with_target
from feverline.operators.panels import build_panel
from feverline.operators.records import latest, filter_epiweeks
from feverline.plans.inputs import NATION, Inputs
from feverline.plans.periods import STUDY_YEARS
from feverline.sources.responses import (
    FETCH_ORDER,
    ILI_FEED,
    VIEW_FEED,
    feed_failures,
    parse_responses,
    read_responses,
    response_records,
)
from feverline.sources.watchlist import read_watchlist
from feverline.storage.scratch import new_scratch_path, checkpoint
from feverline.storage.tables import write_snapshot

log = logging.getLogger(__name__)


def build_weekly_dataset(
    spark: SparkSession,
    responses: str,
    watchlist: str,
    output: str,
    years: Span = STUDY_YEARS,
) -> DataFrame:
    """Write an imputed panel of the watchlist articles and the national target for ``years``.

    Writes ``view_records``, ``ili_records``, ``panel``, ``target`` and the skipped
    ``failed_responses`` under ``output``, overwriting them on every run. Returns the panel joined
    with the target.
    """
    parsed = checkpoint(parse_responses(read_responses(spark, responses)))
    weeks = years_to_epiweek_span(years)
    views = filter_epiweeks(response_records(parsed, VIEW_FEED), weeks)
    ili = filter_epiweeks(response_records(parsed, ILI_FEED), weeks)
    failures, views, ili = write_snapshot(
        spark,
        output,
        failed_responses=feed_failures(parsed),
        view_records=views.select(*FETCH_ORDER, "article", "epiweek", "view_count"),
        ili_records=ili.select(
            *FETCH_ORDER, "region_code", "epiweek", "issue", "ili", "wili"
        ),
    )
    if n_failed := failures.count():
        log.warning(
            "left out %d failed responses, listed in %s/failed_responses",
            n_failed,
            output,
        )
    panel = build_panel(
        views, "view_count", FETCH_ORDER, names=read_watchlist(spark, watchlist)
    )
    panel = panel.withColumn("was_missing", isnull("view_count"))
    national_ili = ili.filter(col("region_code") == NATION)
    panel, target = write_snapshot(
        spark,
        output,
        panel=impute_median_tiered(panel, ["article"], "view_count"),
        target=latest(national_ili, ["epiweek"], FETCH_ORDER).select("epiweek", "ili"),
    )
    return align_with_target(panel, target)


def weekly_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the 2008-2016 weekly panel with national ILI from saved responses."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "dataset")
    return build_weekly_dataset(
        spark, inputs.path("feed_responses"), inputs.path("watchlist_lines"), output_dir
    )
