"""Tests for source readers using files on disk. Malformed lines and bodies are synthetic."""

import json
from datetime import date, datetime

import pytest

from feverline.sources import case_reports, comments, pagecounts, responses
from feverline.sources.daily_views import daily_views, unreadable_responses
from feverline.sources.dated_target import malformed_target_lines, read_dated_target
from feverline.sources.lines import read_lines
from feverline.sources.matrices import read_hourly_matrix
from tests.delivered_files import write_csv, write_json_lines, write_lines
from tests.support import assert_rows, session_settings


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a b+%20é.csv": [f"line {n}\r" for n in range(900)],
        "short.csv.gz": ["", "x"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    write_lines(tmp_path / "unfinished.csv.tmp", ["ignored"])
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_rows(read_lines(spark, str(tmp_path), "matrix_lines"), expected)


def test_date_range_skips_out_of_range_log_files(spark, tmp_path):
    month_dir = tmp_path / "2008" / "2008-01"
    write_lines(
        month_dir / "pagecounts-20080104-000000.gz", ["en Fever 3 10", "de Fieber 1 10"]
    )
    write_lines(month_dir / "pagecounts-20080105-230000.gz", ["en Fever#Signs 2 10"])
    for day in (3, 6):
        (month_dir / f"pagecounts-2008010{day}-000000.gz").write_text("not gzip at all")
    date_range = date(2008, 1, 4), date(2008, 1, 6)
    lines = pagecounts.read_pagecounts_range(spark, str(tmp_path), *date_range)
    requests = pagecounts.article_requests(lines).select("log_date", "title", "views")
    assert_rows(
        requests, [(date(2008, 1, 4), "fever", 3), (date(2008, 1, 5), "fever", 2)]
    )


def test_date_range_prunes_month_directories(spark, tmp_path):
    for subdir in ("2007/2007-12", "2008/2008-01", "2008/2008-02", "2008/resent [1]"):
        write_lines(tmp_path / subdir / "pagecounts-20080104-000000.gz", [subdir])
    date_range = date(2008, 1, 4), date(2008, 2, 1)
    lines = pagecounts.read_pagecounts_range(spark, str(tmp_path), *date_range)
    assert_rows(lines.select("raw_line"), [("2008/2008-01",), ("2008/resent [1]",)])


def test_json_string_is_not_parsed_as_record(spark, tmp_path):
    elements = [
        '{"article": "a"}',
        7,
        {"article": 'b": "c', "count": "1", "epiweek": 201501},
    ]
    response = {
        "response_id": 1,
        "json_body": json.dumps({"result": 1, "epidata": elements}),
    }
    records = responses.read_feed_records(
        spark, write_json_lines(tmp_path / "s.jsonl", [response])
    )
    expected = [
        (1, None, None, None),
        (2, None, None, None),
        (3, 'b": "c', None, 201501),
    ]
    assert_rows(
        records.select("record_no", "article", "view_count", "epiweek"), expected
    )


def test_malformed_cell_or_day_does_not_affect_other_views(spark):
    days = '"2016-01-01": {"A": 5, "B": {"x": 1, "x": 2}, "C": "6"}, "2016-01-02": "{\\"A\\": 7}"'
    rows = [(1, "en.wikipedia", "{" + days + "}")]
    views = daily_views(
        spark.createDataFrame(rows, ["response_id", "project", "json_body"])
    )
    assert_rows(
        views.select("article", "view_count"), [("A", 5), ("B", None), ("C", None)]
    )


def test_extra_fields_report_field_count_regardless_of_line_length(spark):
    lines = spark.createDataFrame(
        [["2016-02-03" + ",x" * n] for n in (9, 30_000)], ["raw_line"]
    )
    assert_rows(
        case_reports.parse_report_lines(lines).select("kind"), [("field_count",)] * 2
    )


def test_overlong_cells_are_reported_and_not_rounded_up(spark, tmp_path):
    cells = ["0." + "9" * 19, "1" * 21, "0" * 30 + "4." + "0" * 30]
    lines = [f"2016-01-02 0{hour}:00:00,{cell}" for hour, cell in enumerate(cells)]
    matrices = read_hourly_matrix(
        spark, write_lines(tmp_path / "a.csv", ["timestamp,en", *lines])
    )
    sums = matrices.sums().selectExpr("hour(period)", "bigint(views)")
    assert_rows(sums, [(0, 0), (1, None), (2, 4)])
    malformed = matrices.malformed_lines().select("file_name", "line_no", "reason")
    assert_rows(malformed, [("a.csv", line_no, "overlong_cell") for line_no in (2, 3)])


def test_strict_mode_error_includes_malformed_log_line(spark, tmp_path):
    write_lines(
        tmp_path / "pagecounts-20080104-000000.gz", ["en Fever 3 10", "en Fever x 10"]
    )
    lines = pagecounts.read_pagecounts(spark, str(tmp_path))
    assert pagecounts.article_requests(lines).count() == 1
    with pytest.raises(Exception, match="20080104-000000.gz: en Fever x 10"):
        pagecounts.article_requests(lines, strict=True).count()


def test_strict_mode_raises_on_first_invalid_response(spark, tmp_path):
    bodies = {
        3: "<p>",
        1: '{"result": 1, "epidata": [{}]}',
        2: '{"result": -2, "message": "no"}',
    }
    rows = [
        {"response_id": i, "feed": "wiki", "json_body": body}
        for i, body in bodies.items()
    ]
    path = write_json_lines(tmp_path / "saved.jsonl", rows)
    assert responses.read_feed_records(spark, path).count() == 1
    with pytest.raises(
        responses.FeedError, match="response 2 failed with result -2: no"
    ):
        responses.read_feed_records(spark, path, strict=True)
    valid_path = write_json_lines(tmp_path / "good.jsonl", rows[1:2])
    assert responses.read_feed_records(spark, valid_path, strict=True).count() == 1


def test_daily_views_filters_by_time_range_language_and_article(spark):
    body = json.dumps({f"2016-01-0{day}": {"A": day, "B": 9} for day in (3, 1, 2, 4)})
    responses_df = spark.createDataFrame(
        [
            (1, "en.wikipedia", body),
            (2, "de.wikipedia", body),
            (3, "en.wikipedia", body[:-1]),
        ],
        "response_id long, project string, json_body string",
    )
    views = daily_views(
        responses_df, "2016010101", "2016010300", language="en", article="A"
    )
    assert_rows(views, [("en", "A", date(2016, 1, day), day) for day in (2, 3)])
    assert_rows(unreadable_responses(responses_df), [(3, "en.wikipedia")])
    with pytest.raises(ValueError, match="YYYYMMDDHH"):
        daily_views(responses_df, "20160101")


def test_comment_columns_are_resolved_by_header(spark, tmp_path):
    text = 'two\r\nlines, "quoted" and a \\'
    rows = [
        {"extra": 1, "body_text": text, "posted": time}
        for time in (86_399, "soon", 10**15)
    ]
    log = comments.read_event_log(
        spark, write_csv(tmp_path / "c.csv", rows), time_col="posted"
    )
    valid_comments = comments.comments_with_valid_time(log).select(
        "day", "body_text", "forum"
    )
    assert_rows(valid_comments, [(date(1970, 1, 1), text.replace("\r\n", "\n"), None)])
    assert comments.untimed_comments(log).count() == 2


def test_malformed_target_lines_are_skipped_and_reported(spark, tmp_path):
    path = write_lines(
        tmp_path / "truth.csv", ["2011-01-01,1", "2011-01-01,2.5\r", "total,3", ""]
    )
    assert_rows(read_dated_target(spark, path), [(date(2011, 1, 1), 2.5)])
    assert_rows(malformed_target_lines(spark, path), [(3, "total,3"), (4, "")])


def test_each_matrix_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        ['timestamp,"en-A,b.c",en', "2016-01-02 23:00:00,2,100", "x,1"],
    )
    write_lines(tmp_path / "b.csv", ["timestamp,en", "2016-01-02 23:00:00,NaN", "x,1"])
    matrices = read_hourly_matrix(spark, str(tmp_path))
    hour = datetime(2016, 1, 2, 23)
    cells = [("a.csv", "en-A,b.c", hour, 2), ("a.csv", "en", hour, 100)]
    assert_rows(matrices.sums(), [*cells, ("b.csv", "en", hour, None)])
    malformed = [
        ("a.csv", 3, "x,1", "field_count"),
        ("b.csv", 3, "x,1", "bad_timestamp"),
    ]
    assert_rows(matrices.malformed_lines(), malformed)
