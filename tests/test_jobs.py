"""Tests for batch job recovery, idempotency and late-arriving data. All input is synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from feverline.catalog import reports
from feverline.plans.comments.trends import (
    comment_epiweek_shares,
    comment_weekly_trend,
    comments_time_ordered,
)
from feverline.plans.feeds.responses import merge_ili, merge_views
from feverline.plans.logs.audit import audit_pagecounts
from feverline.plans.logs.hourly_archive import build_hourly_archive
from feverline.plans.models.study import run_study
from feverline.plans.outbreaks.cases import load_case_reports
from feverline.plans.outbreaks.views import article_daily_views
from feverline.plans.panels.dataset import build_weekly_dataset
from feverline.plans.panels.hourly import load_matrices
from feverline.storage.database import append_jdbc, embedded_database
from feverline.storage.tables import Journal, StoredTable
from tests.awkward_data import CASE_HEADER
from tests.delivered_files import write_json_lines, write_lines
from tests.support import (
    assert_rows,
    data_files,
    to_sorted_rows,
    run_sql,
    sql_frame,
    stopping_at,
)


def write_pagecounts_log(root, day: int, hour: int, *lines: str) -> None:
    write_lines(
        root / "2008" / "2008-01" / f"pagecounts-200801{day:02}-{hour:02}0000.gz", lines
    )


def make_january_date(day: int) -> date:
    return date(2008, 1, day)


def test_hourly_archive_can_be_rebuilt_and_read_by_reports(spark, tmp_path):
    def build(*articles: str, **date_range: date):
        watchlist = write_lines(tmp_path / f"{len(articles)}.txt", articles)
        return build_hourly_archive(
            spark, str(logs), watchlist, f"{tmp_path}/hourly_views", **date_range
        )

    write_pagecounts_log(
        logs := tmp_path / "logs",
        1,
        5,
        "en Fever 1 1",
        "en Cough 2 1",
        "en Main_Page 4 1",
    )
    write_pagecounts_log(
        logs, 2, 5, "en Fever 8 1", "en FEVER 16 1", "en Cough 32 1", "de Fever 9 1"
    )
    write_pagecounts_log(logs, 2, 6)
    write_pagecounts_log(logs, 2, 24, "en Fever 9 1")
    build("fever")
    build("fever", "cough", start=make_january_date(2))
    expected = {
        "en": (7, 1, 56, 2),
        "en-fever": (1, 1, 24, 1),
        "en-cough": (0, 0, 32, 1),
    }
    rows = [
        (name, make_january_date(1), *totals[:2]) for name, totals in expected.items()
    ]
    rows += [
        (name, make_january_date(2), *totals[2:]) for name, totals in expected.items()
    ]
    assert_rows(reports()["hourly_daily_sums"](spark, str(tmp_path)), rows)


def test_audit_quarantines_all_malformed_lines(spark, awkward_dir, tmp_path):
    audit = audit_pagecounts(
        spark, f"{awkward_dir}/pagecount_lines.parquet", str(tmp_path)
    )
    stored = (
        StoredTable(spark, str(tmp_path))
        .read()
        .groupBy("file_path", "status")
        .sum("n_lines")
    )
    assert_rows(stored, audit.where(col("status").isin("too_short", "bad_views")))


@pytest.mark.parametrize(
    ("merge", "name", "history", "table", "feed"),
    [
        (merge_views, "weekly_views_merge", "weekly_views", "views", "wiki"),
        (merge_ili, "ili_revisions_merge", "ili_records", "ili", "fluview"),
    ],
)
def test_merge_is_resumable_and_idempotent(
    spark, awkward_dir, tmp_path, merge, name, history, table, feed
):
    responses = f"{awkward_dir}/feed_responses.parquet"
    history = f"{awkward_dir}/{history}.parquet"
    with stopping_at(table, after_commits=1):
        merge(spark, responses, str(tmp_path), history)
    expected = run_sql(name, awkward_dir)
    assert_rows(merge(spark, responses, str(tmp_path), history), expected)
    rerun = merge(spark, responses, str(tmp_path), history)
    assert_rows(rerun.drop("outcome"), expected.drop("outcome"))
    assert rerun.where(col("outcome").isin("inserted", "updated")).isEmpty()
    for kind in ("failed_responses", "incomplete_records"):
        assert (
            not StoredTable(spark, f"{tmp_path}/set_aside/{feed}/{kind}")
            .read()
            .isEmpty()
        )


def test_rerun_overwrites_entire_dataset(spark, tmp_path):
    def build(run_id: int):
        records = {
            "wiki": {"article": "a", "epiweek": 201500 + run_id, "count": run_id},
            "fluview": {"region": "nat", "epiweek": 201500 + run_id, "ili": run_id},
        }
        responses = [
            {
                "response_id": 1,
                "feed": feed,
                "json_body": json.dumps({"result": 1, "epidata": [r]}),
            }
            for feed, r in records.items()
        ]
        path = write_json_lines(tmp_path / f"saved-{run_id}.jsonl", responses)
        watchlist = write_lines(tmp_path / "watchlist.txt", ["a"])
        return build_weekly_dataset(spark, path, watchlist, str(tmp_path / "out"))

    build(1)
    with stopping_at("panel"):
        build(2)
    assert_rows(build(3), [("a", 201503, 3, False, 3.0)])
    for name in ("view_records", "ili_records", "panel", "target"):
        stored = StoredTable(spark, f"{tmp_path}/out/{name}").read()
        assert_rows(stored.select("epiweek"), [(201503,)])


def test_reloading_case_report_replaces_its_rows(spark, tmp_path):
    def make_row(count: int) -> str:
        return f"2016-02-03,A,state,local,A1,NA,NA,{count},cases"

    def read_file_names(table: str):
        return StoredTable(spark, f"{target}/{table}").read().select("file_name")

    target = str(tmp_path / "target")
    write_lines(tmp_path / "first" / "kept.csv", [CASE_HEADER, make_row(1)])
    write_lines(
        tmp_path / "first" / "fixed.csv", ["date,place", make_row(2), make_row(3)]
    )
    write_lines(
        tmp_path / "first" / "emptied.csv", [CASE_HEADER, make_row(4), "broken"]
    )
    load_case_reports(spark, str(tmp_path / "first"), target)
    assert_rows(read_file_names("bad_headers"), [("fixed.csv",)])
    assert_rows(read_file_names("quarantine"), [("fixed.csv",), ("emptied.csv",)])
    write_lines(tmp_path / "second" / "fixed.csv", [CASE_HEADER, make_row(5)])
    write_lines(tmp_path / "second" / "emptied.csv", [CASE_HEADER])
    records = load_case_reports(spark, str(tmp_path / "second"), target)
    assert_rows(
        records.select("file_name", "case_count"), [("kept.csv", 1), ("fixed.csv", 5)]
    )
    assert read_file_names("bad_headers").union(read_file_names("quarantine")).isEmpty()


def test_only_new_matrices_are_loaded(spark, tmp_path):
    exports = tmp_path / "exports"
    target = tmp_path / "target"
    write_lines(exports / "a.csv", ["timestamp,en", "2010-01-03 00:00:00,1", "broken"])
    load_matrices(spark, str(exports), str(target))
    write_lines(exports / "a.csv", ["timestamp,en", "2010-01-03 00:00:00,99"])
    write_lines(
        exports / "b.csv", ["timestamp,en-B", "2010-01-03 00:00:00,2", "broken"]
    )
    write_lines(exports / "no_kept_line.csv", ["timestamp,en", "1999-01-03 00:00:00,2"])
    with stopping_at("panels"):
        load_matrices(spark, str(exports), str(target))
    expected = [("a.csv", "en", 201001, 1), ("b.csv", "b", 201001, 2)]
    assert_rows(load_matrices(spark, str(exports), str(target)), expected)
    paths_before = set(target.rglob("*"))
    assert_rows(load_matrices(spark, str(exports), str(target)), expected)
    assert set(target.rglob("*")) == paths_before
    assert Journal(spark, f"{target}/quarantine").read().count() == 2


@pytest.mark.parametrize(
    "name",
    [
        "weekly_views_panel",
        "hourly_epiweek_panel",
        "national_ili_target",
        "epiweek_calendar",
    ],
)
def test_materialized_table_is_reused_without_inputs(spark, small_dir, tmp_path, name):
    expected = reports()[name](spark, small_dir, store=str(tmp_path))
    assert_rows(
        reports()[name](spark, f"{tmp_path}/nothing", store=str(tmp_path)), expected
    )


def test_saved_regional_models_are_not_refitted(spark, small_dir, tmp_path):
    report = reports()["regional_nowcast_models"]
    first_run = to_sorted_rows(report(spark, small_dir, store=str(tmp_path)))
    files_before = data_files(tmp_path)
    assert_rows(report(spark, small_dir, store=str(tmp_path)), first_run)
    assert first_run and data_files(tmp_path) == files_before


def test_resumed_study_builds_only_incomplete_stages(spark, small_dir, tmp_path):
    with stopping_at("multiple_models"):
        run_study(spark, small_dir, str(tmp_path))
    resumed = run_study(spark, small_dir, str(tmp_path))
    built_stages = {
        stage for stage, status in resumed.stages.items() if status == "built"
    }
    assert built_stages == {"multiple_models", "predictions", "scoreboard"}
    errors = resumed.predictions.groupBy("model_name", "model_rank").agg(
        F.count("*"), avg(F.pow(col("actual") - col("predicted"), 2))
    )
    scores = resumed.scoreboard.select(
        "model_name", "model_rank", "n_test", "mse"
    ).dropna()
    assert_rows(errors, scores)
    rerun = run_study(spark, f"{tmp_path}/nothing", str(tmp_path))
    assert set(rerun.stages.values()) == {"found"}
    assert_rows(rerun.scoreboard, resumed.scoreboard)


def test_trend_date_filter_applies_after_scaling(spark, awkward_dir, tmp_path):
    start, end = date(2016, 1, 3), date(2016, 1, 17)
    filtered_trend = comment_weekly_trend(
        spark, awkward_dir, start, end, "right", str(tmp_path)
    )
    full_trend = to_sorted_rows(run_sql("comment_weekly_trend", awkward_dir))
    assert_rows(filtered_trend, [row for row in full_trend if start < row[0] <= end])
    assert_rows(
        StoredTable(spark, str(tmp_path)).read().select("created_utc"), [(None,)]
    )


def test_comment_shares_accept_custom_intervals(spark, awkward_dir):
    timestamp = datetime(2015, 1, 1, 0, 0, 1)
    intervals = spark.createDataFrame(
        [(201453, date(2014, 12, 28), timestamp, timestamp)],
        "epiweek int, week_start date, starts_at timestamp_ntz, ends_at timestamp_ntz",
    )
    shares = comment_epiweek_shares(spark, awkward_dir, intervals)
    assert_rows(shares.select("epiweek", "n_comments"), [(201453, 1)])


@pytest.mark.parametrize("last", [False, True])
def test_first_and_last_comments(spark, awkward_dir, last):
    row_numbers = sorted(sql_frame("comments_time_ordered", awkward_dir).row_no)
    actual = [
        row.row_no
        for row in comments_time_ordered(spark, awkward_dir, 3, last).collect()
    ]
    assert actual == (row_numbers[-3:] if last else row_numbers[:3])


def test_each_daily_series_is_sorted_by_date(spark, small_dir):
    views = article_daily_views(spark, small_dir).toPandas()
    assert views.groupby(
        ["language", "article"]
    ).view_date.is_monotonic_increasing.all()
