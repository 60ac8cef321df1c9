"""Tests that task count, not task size, grows with the series count without affecting results."""

from datetime import datetime, timedelta
from uuid import uuid4

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, spark_partition_id

from feverline.catalog import reports
from feverline.functions.selectors import Span
from feverline.functions.weeks import epiweeks_in
from feverline.operators import joins, partitioning
from feverline.operators.panels import build_panel
from feverline.operators.records import latest, latest_by_series
from feverline.plans.inputs import Inputs
from feverline.plans.panels.weekly import weekly_panel
from tests.support import assert_rows, run_sql, session_settings, write_table

ROWS_PER_TASK = 500
ARTICLES = [f"article_{i}" for i in range(60)]
WEEKS = epiweeks_in(Span(201101, 201452))
TIMESTAMPS = [
    datetime(2012, 1, 1) + timedelta(minutes=450 * step) for step in range(200)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def series_dir(tmp_path_factory) -> str:
    # The view counts and ILI values are synthetic.
    weekly_keys = enumerate((article, week) for article in ARTICLES for week in WEEKS)
    names = ["en", "en", *(f"en-{article}" for article in ARTICLES)]
    hourly_keys = enumerate((name, hour) for name in names for hour in TIMESTAMPS)
    tables = {
        "weekly_views": [(i, *key, i**3 % 1009) for i, key in weekly_keys],
        "hourly_views": [
            (*key, i**2 % 97 if i % 5 else None) for i, key in hourly_keys
        ],
        "watchlist_lines": [(article,) for article in ARTICLES],
        "ili_records": [
            (i, "nat", week, week, i**2 % 31 / 7, None) for i, week in enumerate(WEEKS)
        ],
    }
    data_dir = tmp_path_factory.mktemp("series")
    for table, rows in tables.items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def run_counting_tasks(spark, report_name: str, data_dir: str):
    """Run a report and return its rows and the maximum task count across its stages."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = reports()[report_name](spark, data_dir).toArrow()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return rows, max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("listed", [0, 10])
def test_skewed_series_are_deduplicated_before_shuffle(spark, monkeypatch, listed):
    monkeypatch.setattr(partitioning, "LONG_SERIES_ROWS", 100)
    monkeypatch.setattr(partitioning, "MAX_LISTED_SERIES", listed)
    records = spark.range(9_000, numPartitions=3).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 500 END AS article",
        "id % 4 AS epiweek",
        "nullif(id % 7, 0) AS views",
    )

    def deduplicate(df):
        return latest(df, ["article", "epiweek"], ["id"])

    partitioned = partitioning.partition_raw_series(records, ["article"], deduplicate)
    assert get_max_partition_rows(partitioned) < 2 * ROWS_PER_TASK
    assert_rows(latest_by_series(records, ["article"], ["id"]), deduplicate(records))


def test_combined_nowcast_runs_in_small_tasks(spark, series_dir):
    rows, n_tasks = run_counting_tasks(spark, "combined_weekly_nowcast", series_dir)
    assert n_tasks * ROWS_PER_TASK >= len(ARTICLES) * len(WEEKS)
    assert_rows(rows, run_sql("combined_weekly_nowcast", series_dir))


def test_rolling_recalibration_runs_in_small_tasks(spark, series_dir):
    rows, n_tasks = run_counting_tasks(spark, "rolling_recalibration", series_dir)
    assert n_tasks * ROWS_PER_TASK >= len(ARTICLES) * len(WEEKS)
    assert_rows(rows, run_sql("rolling_recalibration", series_dir))


def test_lead_lag_correlations_run_in_small_tasks(spark, series_dir):
    correlations = reports()["lead_lag_correlations"](spark, series_dir)
    assert get_max_partition_rows(correlations) < correlations.count() / 5


def test_forecast_horizon_scoring_runs_in_small_tasks(spark, series_dir):
    rows, n_tasks = run_counting_tasks(spark, "forecast_horizon_scores", series_dir)
    assert n_tasks * ROWS_PER_TASK >= len(ARTICLES) * len(WEEKS)
    assert sorted(rows["horizon"].to_pylist()) == [0, 1, 2, 3, 4]


def test_study_panel_scaling_runs_in_small_tasks(spark, series_dir):
    panels = reports()["study_panels"](spark, series_dir)
    assert get_max_partition_rows(panels) < panels.count() / 10
    assert_rows(panels, run_sql("study_panels", series_dir))


def test_forecast_task_sizing_includes_missing_weeks(spark, series_dir, tmp_path):
    views = [(i, ARTICLES[i % len(ARTICLES)], week, i) for i, week in enumerate(WEEKS)]
    write_table(tmp_path / "weekly_views.parquet", "weekly_views", views)
    for table in ("watchlist_lines.parquet", "ili_records.parquet"):
        (tmp_path / table).symlink_to(f"{series_dir}/{table}")
    rows, n_tasks = run_counting_tasks(spark, "article_forecast_ranking", str(tmp_path))
    assert n_tasks * ROWS_PER_TASK >= len(ARTICLES) * len(WEEKS)
    assert sorted(rows["article"].to_pylist()) == sorted(ARTICLES)


def test_panel_task_sizing_counts_only_watchlist_articles(spark, series_dir, tmp_path):
    watchlist = [(article,) for article in ARTICLES[:6]]
    write_table(tmp_path / "watchlist_lines.parquet", "watchlist_lines", watchlist)
    for table in ("weekly_views.parquet", "ili_records.parquet"):
        (tmp_path / table).symlink_to(f"{series_dir}/{table}")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        n_tasks = weekly_panel(Inputs(spark, str(tmp_path))).rdd.getNumPartitions()
        ranking = reports()["article_forecast_ranking"](spark, str(tmp_path))
    assert (
        (n_tasks - 1) * ROWS_PER_TASK
        < len(watchlist) * len(WEEKS)
        <= n_tasks * ROWS_PER_TASK
    )
    assert_rows(ranking, run_sql("article_forecast_ranking", str(tmp_path)))


def test_tasks_stay_small_when_watchlist_exceeds_broadcast_limit(
    spark, series_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, settings):
        panel = weekly_panel(Inputs(spark, series_dir))
        assert get_max_partition_rows(panel) < len(ARTICLES) * len(WEEKS) / 5
        assert_rows(panel, run_sql("weekly_views_panel", series_dir))


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_panel_includes_only_weeks_of_requested_series(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [("a", 201101, 5), ("a", 201101, 6), ("b", 201102, None), ("c", None, 7)]
    rows += [("unnamed", 201103, 8), (None, 201104, 9)]
    records = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "id int, article string, epiweek int, n int",
    )
    names = spark.createDataFrame(
        [(name,) for name in (*"aabcd", None)], "article string"
    )
    gaps = [(name, week, None) for name in "abc" for week in (201101, 201102)][1:]
    panel = build_panel(records, "n", ["id"], names)
    assert sorted(map(tuple, panel.collect())) == [("a", 201101, 6), *gaps]


@pytest.mark.parametrize(("long_rows", "listed"), [(0, 10), (3_000, 10), (3_000, 0)])
def test_large_split_is_shuffled_by_multiple_map_tasks(
    spark, monkeypatch, long_rows, listed
):
    monkeypatch.setattr(partitioning, "ROWS_PER_SENDER", 1_000)
    monkeypatch.setattr(partitioning, "LONG_SERIES_ROWS", 100)
    monkeypatch.setattr(partitioning, "MAX_LISTED_SERIES", listed)
    records = spark.range(-long_rows, 4_000, numPartitions=1).selectExpr(
        "id", "IF(id < 0, -1, nullif(id % 500, 0)) AS article", "pmod(id, 3) AS epiweek"
    )

    @pandas_udf("bigint")
    def get_task_attempt_id(ids: pd.Series) -> pd.Series:
        return pd.Series(TaskContext.get().taskAttemptId(), ids.index)

    with_task_id = records.withColumn("sender", get_task_attempt_id("id"))
    deduped = latest_by_series(with_task_id, ["article"], ["id"], len(WEEKS)).toArrow()
    assert deduped["sender"].to_pandas().value_counts().max() < len(deduped) / 3
    assert_rows(
        deduped.drop_columns("sender"), latest(records, ["article", "epiweek"], ["id"])
    )


@pytest.mark.parametrize("listed", [0, 10])
def test_hourly_to_daily_aggregation_runs_in_small_tasks(
    spark, series_dir, monkeypatch, listed
):
    monkeypatch.setattr(partitioning, "LONG_SERIES_ROWS", len(TIMESTAMPS))
    monkeypatch.setattr(partitioning, "MAX_LISTED_SERIES", listed)
    sums = reports()["hourly_daily_sums"](spark, series_dir)
    assert get_max_partition_rows(sums) < sums.count() / 5
    assert_rows(sums, run_sql("hourly_daily_sums", series_dir))
