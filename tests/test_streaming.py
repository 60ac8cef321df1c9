"""Tests for file-based streaming jobs with failures and late data. All input is synthetic."""

import json
from datetime import date, datetime

import pytest
from feverline.plans.outbreaks.cases import load_case_reports
from feverline.sources import archive
from feverline.storage.tables import Journal, StoredTable
from feverline.streaming.events import follow_case_reports, follow_comments
from feverline.streaming.feeds import follow_feed_records, follow_responses
from feverline.streaming.views import (
    follow_hourly_views,
    follow_nowcasts,
    follow_pagecounts,
)
from tests.awkward_data import CASE_HEADER
from tests.delivered_files import write_csv, write_json_lines, write_lines
from tests.support import assert_rows, data_files, stopping_at, write_table


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def folders(spark, landing, tmp_path):
    return spark, str(landing), str(tmp_path / "target")


def read_quarantine(spark, tmp_path, column: str):
    return Journal(spark, f"{tmp_path}/target/quarantine").read().select(column)


def test_log_files_are_counted_exactly_once_even_when_late(
    spark, folders, landing, tmp_path
):
    assert_rows(follow_pagecounts(*folders), [])
    log_dir = landing / "2008" / "2008-01"
    write_lines(log_dir / "pagecounts-20080104-000000.gz", ["en Fever 1 1", "en Fever"])
    write_lines(log_dir / "pagecounts-20080104-010000.gz.tmp", ["en Fever 100 1"])
    follow_pagecounts(*folders)
    write_lines(
        log_dir / "pagecounts-20080104-010000.gz",
        ["en Fever 10 1"],
        datetime(2008, 1, 4),
    )
    with stopping_at("totals"):
        follow_pagecounts(*folders)
    expected = [(date(2008, 1, 4), "fever", 2, 11)]
    assert_rows(follow_pagecounts(*folders), expected)
    files_before = data_files(tmp_path)
    assert_rows(follow_pagecounts(*folders), expected)
    assert data_files(tmp_path) == files_before
    assert_rows(read_quarantine(spark, tmp_path, "raw_line"), [("en Fever",)])


def test_batch_committed_before_failure_is_not_reapplied(folders, landing, monkeypatch):
    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    hour = datetime(2016, 1, 3)
    original_write = StoredTable.write
    write_table(landing / "1.parquet", "hourly_views", [("en-Fever", hour, 3)])
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patched.setattr(StoredTable, "write", write_then_fail)
        follow_hourly_views(*folders)
    assert_rows(follow_hourly_views(*folders), [("fever", 201601, 3, 0, None)])
    write_table(landing / "2.parquet", "hourly_views", [("en", hour, 50)])
    assert_rows(follow_hourly_views(*folders), [("fever", 201601, 3, 50, 0.06)])


def test_older_response_does_not_overwrite_newer(spark, folders, landing, tmp_path):
    def make_response(number: int) -> dict:
        body = {
            "result": 1,
            "epidata": [{"article": "a", "epiweek": 201501, "count": number}],
        }
        return {"response_id": number, "feed": "wiki", "json_body": json.dumps(body)}

    write_json_lines(landing / "1.jsonl", [make_response(5)])
    follow_responses(*folders)
    write_json_lines(
        landing / "2.jsonl",
        [make_response(4), make_response(6) | {"json_body": "<html>"}],
    )
    with stopping_at("views"):
        follow_responses(*folders)
    assert_rows(follow_responses(*folders), [("a", 201501, 5, 5)])
    assert_rows(read_quarantine(spark, tmp_path, "response_id"), [(6,)])


def test_older_issue_does_not_overwrite_newer(folders, landing):
    newer = (1, "ilinet", None, "north", 201001, 201003, None)
    write_table(landing / "1.parquet", "feed_records", [newer])
    follow_feed_records(*folders)
    write_table(landing / "2.parquet", "feed_records", [(2, *newer[1:5], 201002, 1.0)])
    assert_rows(follow_feed_records(*folders), [newer])


@pytest.mark.parametrize("stopped_table", ["counted", "counts"])
def test_redelivered_comments_are_deduplicated(folders, landing, stopped_table):
    def make_comment(comment_id: int, score: int) -> dict:
        fields = {
            "comment_id": comment_id,
            "created_utc": 1451779199,
            "forum": "f",
            "author": "a",
        }
        return fields | {"score": score, "body_text": 'two\n"lines"'}

    write_csv(landing / "1.csv", [make_comment(1, 0), make_comment(1, 0)])
    follow_comments(*folders)
    write_csv(landing / "2.csv", [make_comment(1, 7), make_comment(2, 0)])
    with stopping_at(stopped_table):
        follow_comments(*folders)
    assert_rows(follow_comments(*folders), [(201552, date(2015, 12, 27), 2)])


def test_comment_batch_reads_only_affected_week_partitions(
    spark, folders, landing, tmp_path
):
    def ingest_comments(name: str, *times: int):
        nulls = dict.fromkeys(["forum", "author", "score", "body_text"])
        write_csv(
            landing / name,
            [{"comment_id": 1, "created_utc": ts} | nulls for ts in times],
        )
        return follow_comments(*folders).select("epiweek", "n_comments")

    ingest_comments("1.csv", 1451779199)
    for file in data_files(tmp_path / "target" / "counted"):
        file.write_text("spoiled on purpose")
    assert_rows(
        ingest_comments("2.csv", 1451779200, 1451779200_000), [(201552, 1), (201601, 1)]
    )
    assert_rows(read_quarantine(spark, tmp_path, "created_utc"), [(1451779200_000,)])


def test_batch_and_streaming_loads_match_on_nested_directories(
    spark, folders, landing, tmp_path
):
    names = ["report.csv", "late/report.csv", "late/a b/report.csv"]
    for name in names:
        write_lines(
            landing / name, ["2016-02-03,A,state,local,A1,NA,NA,4,cases", "broken"]
        )
    assert_rows(follow_case_reports(*folders), [(date(2016, 2, 3), "local", 12, 3)])
    assert_rows(read_quarantine(spark, tmp_path, "file_name"), zip(names))
    loaded = load_case_reports(spark, str(landing), str(tmp_path / "loaded"))
    assert_rows(loaded.select("file_name", "case_count"), [(name, 4) for name in names])


def test_report_resent_with_new_file_name_is_counted_again(
    spark, folders, landing, tmp_path
):
    lines = [
        CASE_HEADER,
        '"2016-02-03","A,b",state,local,A1,NA,NA,"4",cases\r',
        "2016-02-03,A",
    ]
    for name in ("report.csv", "report-resent.csv"):
        write_lines(landing / name, lines)
        totals = follow_case_reports(*folders)
    assert_rows(totals, [(date(2016, 2, 3), "local", 8, 2)])
    assert_rows(read_quarantine(spark, tmp_path, "reason"), [("field_count",)] * 2)


def test_backlog_is_committed_per_batch(spark, folders, landing, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "BYTES_PER_BATCH", 1)
    for i in range(3):
        write_lines(landing / f"{i}.csv", ["2016-02-03,A,state,local,A1,NA,NA,4,cases"])
    with stopping_at("totals", after_commits=2):
        follow_case_reports(*folders)
    partial_totals = StoredTable(spark, f"{tmp_path}/target/totals").read()
    assert_rows(partial_totals, [(date(2016, 2, 3), "local", 8, 2)])
    assert_rows(follow_case_reports(*folders), [(date(2016, 2, 3), "local", 12, 3)])


def test_revised_view_count_updates_nowcast(spark, folders, landing, tmp_path):
    models_path = str(tmp_path / "models")
    coefficients = spark.createDataFrame(
        [("a", 1.0, 0.5)], ["article", "intercept", "slope"]
    )
    StoredTable(spark, models_path).write(coefficients)
    initial = [
        (2, "a", 201401, 4),
        (3, "a", 201402, 4),
        (4, "b", 201401, 4),
        (5, "a", 201352, 4),
    ]
    write_table(landing / "1.parquet", "weekly_views", initial)
    follow_nowcasts(*folders, models_path)
    updates = [(1, "a", 201401, 9), (6, "a", 201402, None)]
    write_table(landing / "2.parquet", "weekly_views", updates)
    estimates = follow_nowcasts(*folders, models_path)
    assert_rows(estimates, [("a", 201401, 4, 3.0), ("a", 201402, None, None)])
