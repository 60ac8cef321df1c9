"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from feverline.catalog import reports
from feverline.cli import JOBS, build_parser, main
from feverline.functions.selectors import Span
from tests.delivered_files import write_lines
from tests.support import assert_rows, sql_frame

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job_and_report():
    help_text = build_parser().format_help()
    assert all(
        function.__name__ in help_text for function in (*JOBS, *reports().values())
    )


def test_parses_valid_ranges_and_rejects_invalid_ranges(capsys):
    command = ["build_weekly_dataset", "saved", "watchlist", "out", "--years"]
    assert build_parser().parse_args([*command, "2010-2012"]).years == Span(2010, 2012)
    with pytest.raises(SystemExit):
        main([*command, "2010"])
    assert "invalid span value" in capsys.readouterr().err


def test_parses_model_articles_ranges_and_alpha():
    options = (
        "--articles a --test 201901- --alpha 0.5 --excluded 202010-202020 202101-202102"
    )
    args = build_parser().parse_args(["named_article_models", "data", *options.split()])
    assert (args.articles, args.test, args.alpha) == (["a"], Span(first=201901), 0.5)
    assert args.excluded == [Span(202010, 202020), Span(202101, 202102)]


def test_loads_and_publishes_pagecounts(tmp_path, capsys):
    log_dir = tmp_path / "logs"
    target = str(tmp_path / "target")
    for day in (4, 5, 6):
        write_lines(log_dir / f"pagecounts-2008010{day}-000000.gz", ["en Mexico 3 10"])
    main(
        [
            "load_pagecounts",
            str(log_dir),
            target,
            "--end",
            "2008-01-06",
            "--rules",
            "exact",
        ]
    )
    assert capsys.readouterr().out.count("mexico") == 2
    main(
        [
            "publish_pagecounts",
            target,
            "--start",
            "2008-01-05",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert_rows(
        pq.read_table(tmp_path / "out"), [(str(date(2008, 1, 5)), "mexico", 1, 3)]
    )


def test_query_feed_accepts_mixed_selectors(small_dir, tmp_path):
    selectors = [
        "--locations",
        "nat",
        "--epiweeks",
        "201453",
        "201503-201501",
        "--lag",
        "2",
    ]
    main(
        [
            "query_feed",
            small_dir,
            "fluview",
            *selectors,
            "--save",
            str(tmp_path / "out"),
        ]
    )
    expected = sql_frame("feed_by_lag", small_dir).query(
        "location_code == 'nat' and 201453 <= epiweek <= 201503"
    )
    assert len(expected)
    actual = pq.read_table(tmp_path / "out", columns=list(expected.columns))
    assert_rows(actual, expected.itertuples(index=False))
