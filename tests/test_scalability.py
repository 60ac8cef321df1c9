"""Test that physical plans scale on a cluster and that results do not depend on Spark config."""

import re

import pytest

from feverline.catalog import reports
from feverline.operators import joins
from feverline.plans.feeds.selections import query_feed
from feverline.plans.inputs import Inputs
from feverline.plans.panels.hourly import hourly_panel
from feverline.plans.panels.study import quiet_weekly_signals
from tests.support import assert_rows, run_sql, session_settings


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan, including subqueries."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def count_parquet_scans(plan: str, column: str) -> int:
    return len(re.findall(rf"FileScan parquet \[[^]]*\b{column}#", plan))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("top_correlated_articles", "article"),
        ("study_panels", "article"),
        ("study_panels", "hour_ts"),
        ("noise_exclusion_study", "hour_ts"),
        ("view_source_comparison", "article"),
        ("hourly_daily_sums", "hour_ts"),
        ("views_at_grain", "hour_ts"),
        ("hourly_truth_overlay", "hour_ts"),
        ("approx_heavy_titles", "file_path"),
        ("approx_distinct_titles", "file_path"),
        ("case_report_changes", "raw_line"),
        ("sensor_fusion_models", "feed_value"),
    ],
)
def test_large_inputs_are_scanned_once(spark, small_dir, name, column):
    assert (
        count_parquet_scans(
            get_executed_plan(reports()[name](spark, small_dir)), column
        )
        == 1
    )


@pytest.mark.parametrize("build", [quiet_weekly_signals, hourly_panel])
def test_no_shuffle_after_densification(spark, small_dir, build):
    plan = get_executed_plan(build(Inputs(spark, small_dir)))
    assert "Exchange" not in plan[: plan.index("array_except")]


def test_backtests_share_one_shuffle_and_sort_of_view_counts(spark, small_dir):
    plan = get_executed_plan(
        reports()["realtime_nowcast_backtest"](spark, small_dir, weekly=True)
    )
    assert (
        plan.count("Exchange hashpartitioning(article#")
        == plan.count("Sort [article#")
        == 1
    )


def test_selectors_are_pushed_down_to_scan(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = get_executed_plan(reports()["feed_by_issue"](spark, small_dir))
    pushed = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert len(pushed) == 2 and all(
        "EqualTo(issue,201453)" in filters for filters in pushed
    )


@pytest.mark.parametrize(
    ("grain", "first", "after"),
    [
        ({"dates": 20120301}, "03-01", "03-02"),
        ({"epiweeks": [201203, 201201]}, "01-01", "01-22"),
    ],
)
def test_time_bounds_are_pushed_down_to_hourly_scan(
    spark, small_dir, grain, first, after
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = get_executed_plan(
            query_feed(spark, small_dir, "wiki", articles="en", **grain)
        )
    [pushed] = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert f"GreaterThanOrEqual(hour_ts,2012-{first}" in pushed
    assert f"LessThan(hour_ts,2012-{after}" in pushed


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(reports()["regional_top_articles"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "language_weekly_interest",
        "hourly_matrix_weekly_load",
        "article_nowcast_ranking",
        "comment_epiweek_shares",
        "comments_time_ordered",
        "hourly_daily_sums",
        "log_delivery_gaps",
        "hourly_archive_build",
        "views_at_grain",
    ],
)
def test_results_are_independent_of_broadcasts_and_time_zone(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SLICE_ROWS", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with session_settings(spark, settings):
        assert_rows(reports()[name](spark, awkward_dir), run_sql(name, awkward_dir))
