"""Tests for reports on small synthetic tables with hand-calculated expected results."""

import json
from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from feverline.catalog import reports
from feverline.functions.selectors import Span
from feverline.functions.weeks import epiweeks_in, epiweek_to_date
from feverline.sources.archive import SCHEMAS
from feverline.storage.tables import StoredTable
from tests.support import assert_rows, write_table

# Consecutive weeks outside the noisy periods.
WEEKS = epiweeks_in(Span(201001, 201249))
NEW_YEAR_2017_EPOCH_SECONDS = 1483228800


@pytest.fixture
def report(spark, tmp_path):
    """Return a report runner that takes input tables and options. Omitted tables are empty."""

    def run_report(name: str, **kwargs):
        for table in SCHEMAS:
            write_table(tmp_path / f"{table}.parquet", table, kwargs.pop(table, []))
        return reports()[name](spark, str(tmp_path), **kwargs)

    return run_report


def add_row_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def views(weeks, **series) -> list[tuple]:
    return add_row_ids(
        (name, *row) for name, counts in series.items() for row in zip(weeks, counts)
    )


def build_ili_rows(weeks, values, *revisions) -> list[tuple]:
    versions = [*zip(weeks, weeks, values), *revisions]
    return add_row_ids(
        ("nat", week, issue, value, None) for week, issue, value in versions
    )


def local(feed: str, values, signal: str | None = None) -> list[tuple]:
    issues = WEEKS if feed == "ilinet" else [None] * len(WEEKS)
    return [(feed, signal, "north", *row) for row in zip(WEEKS, issues, values)]


def test_lead_lag_correlations_detect_one_week_lead(report):
    tables = {
        "weekly_views": views(WEEKS, a=[1, 2, 3]),
        "ili_records": build_ili_rows(WEEKS, [3, 1, 2, 3]),
    }
    expected = [(0, 3, -0.5, False), (1, 3, 1.0, True), (2, 2, 1.0, False)]
    expected += [(3, 1, None, False), (4, 0, None, False)]
    assert_rows(report("lead_lag_correlations", **tables).drop("article"), expected)


def test_peak_timing_handles_week_53_and_breaks_ties_by_earliest_week(report):
    weeks = [201451, 201452, 201502, 201540]
    tables = {
        "weekly_views": views(weeks, a=[9, 9, 1, 5]),
        "ili_records": build_ili_rows(weeks, [1, 2, 3]),
    }
    expected = [("a", 2014, 3, 201451, 201502, 4), ("a", 2015, 1, 201540, None, None)]
    assert_rows(report("season_peak_timing", **tables), expected)


def test_media_noise_detects_single_spike(report):
    # A spike of 26 raises its 26-week group mean by 1. Residuals are 25 once, -1 25 times, else 0.
    tables = {
        "weekly_views": views(WEEKS, a=[36, 20] + [10, 20] * 25, perfect=[1, 2] * 26),
        "ili_records": build_ili_rows(WEEKS, [1, 2] * 26),
    }
    stddev = sqrt((25**2 + 25) / 52)
    expected = [
        (201001, 1, 1, 25 / stddev),
        (201002, 1, 0, 0.0),
        (201003, 1, 0, -1 / stddev),
    ]
    assert_rows(
        report("media_noise_weeks", **tables).filter("epiweek <= 201003"), expected
    )


def test_collinearity_of_anticorrelated_and_uncorrelated_candidates(report):
    counts = {
        "a": [1, 2] * 26,
        "b": [9, 5] * 26,
        "c": [1, 1, 2, 2] * 13,
        "short": [1, 2] * 25,
    }
    tables = {
        "weekly_views": views(WEEKS, **counts),
        "ili_records": build_ili_rows(WEEKS, [1, 2] * 26),
    }
    expected = [("a", "b", 52, -1.0), ("a", "c", 52, 0.0), ("b", "c", 52, 0.0)]
    assert_rows(report("candidate_collinearity", **tables), expected)


def test_title_has_zero_share_in_week_without_views(report):
    lines = []
    for i, week in enumerate(WEEKS[:9]):
        file_info = f"pagecounts-{epiweek_to_date(week):%Y%m%d}-000000.gz", datetime(
            2011, 1, 1
        )
        lines += [
            (*file_info, f"en Beach {10 - i} 1"),
            *[(*file_info, "en Fever 1 1")] * i,
        ]
    tables = {"pagecount_lines": lines, "ili_records": build_ili_rows(WEEKS, range(9))}
    result = report("log_signal_discovery", watchlist_lines=[("fever",)], **tables)
    assert_rows(result, [("fever", 1, 1.0, 8, True), ("beach", 2, -1.0, 9, False)])


def test_revision_profile_handles_upward_and_downward_revisions(report):
    revisions = (201001, 201002, 2.5), (201001, 201005, 3.0), (201002, 201003, 2.0)
    profile = report(
        "feed_revision_profile", ili_records=build_ili_rows(WEEKS, [2, 5], *revisions)
    )
    assert_rows(
        profile, [("fluview", 0, 2, 3.5, 2.5, 2.0), ("fluview", 1, 1, 2.5, 3.0, 0.5)]
    )


def test_stored_nowcast_scores_with_single_prediction_error(report):
    records = add_row_ids(local("ilinet", [1, 2, 3]) + local("nowcast", [1, 2, 4, 9]))
    scores = report("stored_nowcast_scores", feed_records=records)
    assert_rows(scores, [("nowcast", "north", 3, 1 / 3, 0.5)])


def test_ili_correlations_for_noisy_and_constant_sensors(report):
    records = local("ilinet", [1, 2, 3]) + local("sensors", [1, 3, 2], "lookup")
    result = report(
        "sensor_ili_correlations",
        feed_records=add_row_ids(records + local("gft", [7, 7])),
    )
    assert_rows(
        result, [("sensors", "lookup", "north", 3, 0.5), ("gft", "", "north", 2, None)]
    )


def test_only_complete_weeks_of_views_are_joined_to_case_reports(report):
    daily = [1] * 7 + [3] * 7 + [2] * 7 + [9] * 6
    body = {
        str(date(2016, 2, 1) + timedelta(i)): {"A": count}
        for i, count in enumerate(daily)
    }
    lines = [
        ("a.csv", n, f"2016-02-{7 * n:02},X,state,new,X1,NA,NA,{n}0,c")
        for n in (1, 2, 3, 4)
    ]
    responses = [(1, "es.wikipedia", json.dumps(body))]
    result = report(
        "outbreak_views_vs_cases",
        daily_view_responses=responses,
        case_report_lines=lines,
    )
    assert_rows(result, [("es", "A", 3, 0.5)])


def test_rolling_recalibration_refits_on_previous_year(report):
    # ILI is views / 10 for a year. Then 30 views predict 3 (actual 5); constant views predict 1.5.
    tables = {
        "weekly_views": views(
            WEEKS, a=[10, 20] * 26 + [30], flat=[7] * 53, young=[1, 2] * 26
        ),
        "ili_records": build_ili_rows(WEEKS, [1, 2] * 26 + [5]),
    }
    expected = [("a", 1, 201101, 4.0, None), ("flat", 1, 201101, 3.5**2, None)]
    assert_rows(report("rolling_recalibration", **tables), expected)


def test_gain_over_persistence(report):
    # ILI deltas are a tenth of view deltas, until +20 views coincide with +3 instead of +2.
    weeks = [*WEEKS[:53], 201401, 201402]
    tables = {
        "weekly_views": views(weeks, a=[10, 20] * 26 + [10, 10, 30]),
        "ili_records": build_ili_rows(weeks, [1, 2] * 26 + [1, 1, 4]),
    }
    assert_rows(
        report("article_gain_over_persistence", **tables),
        [("a", 52, 1, 9.0, 1.0, 8 / 9)],
    )


def test_later_issue_does_not_change_realtime_predictions(report):
    counts = views(WEEKS, a=[10, 20] * 26 + [30])
    values = [1, 2] * 26 + [5]
    doubled = [(week, 201101, 2.0 * value) for week, value in zip(WEEKS[:52], values)]
    for revisions, revised_prediction in (([], 3.0), (doubled, 6.0)):
        tables = {
            "weekly_views": counts,
            "ili_records": build_ili_rows(WEEKS, values, *revisions),
        }
        weekly = report("realtime_nowcast_backtest", weekly=True, **tables)
        assert_rows(weekly, [("a", 201101, 5.0, 3.0, revised_prediction)])
    assert_rows(
        report("realtime_nowcast_backtest", **tables), [("a", 1, 201101, 4.0, 1.0, 4.0)]
    )


def test_realtime_backtest_ignores_nulls_and_duplicates(report):
    counts = [10, 20] * 26 + [30, None, 40]
    rows = [(article, *row) for article in ("a", None) for row in zip(WEEKS, counts)]
    rows += [("a", None, -(10**18)), ("short", WEEKS[52], 30)]
    tables = {
        "weekly_views": add_row_ids(rows) * 2,
        "ili_records": build_ili_rows(WEEKS, [1, 2] * 27),
    }
    weekly = report("realtime_nowcast_backtest", weekly=True, **tables)
    assert_rows(weekly, [("a", 201101, 1.0, 3.0, 3.0)])
    assert_rows(report("realtime_nowcast_backtest", weekly_views=add_row_ids(rows)), [])


def test_combined_nowcast_predicts_week_without_ili_data(report):
    tables = {
        "weekly_views": views(WEEKS, exact=[10, 20] * 52 + [50], flat=[7] * 105),
        "ili_records": build_ili_rows(WEEKS, [1, 2] * 52),
    }
    expected = [(201201, "exact|flat", (5 + 1.5) / 2, None, None)]
    assert_rows(report("combined_weekly_nowcast", **tables), expected)


def test_rank_stability_detects_rank_swap_between_ranges(report):
    counts = views(WEEKS, a=[1, 2] * 10 + [2, 1] * 10, b=[2, 1] * 10 + [1, 2] * 10)
    tables = {"weekly_views": counts, "ili_records": build_ili_rows(WEEKS, [1, 2] * 20)}
    ranges = [Span(201001, 201020), Span(201021, 201040)]
    top_ranked = report(
        "article_rank_stability", ranges=ranges, top=1, only_top=True, **tables
    )
    assert_rows(
        top_ranked,
        [(201001, "a", 20, 1.0, 1, None, 1), (201021, "b", 20, 1.0, 1, 2, 1)],
    )


def test_terms_are_counted_once_per_comment(report):
    bodies = ["ok", "", "Fièvre,FIÈVRE", "ok2", "fièvre ok", "fièvre", None]
    times = (
        NEW_YEAR_2017_EPOCH_SECONDS + 604_800 * min(i // 2, 2)
        for i in range(len(bodies))
    )
    comments = add_row_ids(
        (time, None, None, 0, body) for time, body in zip(times, bodies)
    )
    target = build_ili_rows([201701, 201702, 201703], [1, 2, 3])
    result = report(
        "comment_term_discovery", forum_comments=comments, ili_records=target
    )
    assert_rows(result, [("fièvre", 3, 2, 1.0), ("ok", 3, 3, None)])


def test_comments_with_out_of_range_timestamps_are_not_silently_dropped(
    spark, report, tmp_path
):
    times = {
        "seconds": NEW_YEAR_2017_EPOCH_SECONDS,
        "milliseconds": NEW_YEAR_2017_EPOCH_SECONDS * 1000,
        "absurd": -(2**63),
    }
    tables = {
        "forum_comments": add_row_ids(
            (time, name, "", 0, "") for name, time in times.items()
        )
    }
    ordered = [
        (1, 2, None, None),
        (2, 0, datetime(2017, 1, 1), 201701),
        (3, 1, None, None),
    ]
    assert_rows(report("comments_time_ordered", **tables), ordered)
    assert_rows(
        report("forum_ili_correlations", **tables),
        [(name, 1, 0, None) for name in times],
    )
    for name in (
        "forum_yearly_counts",
        "comments_at_grain",
        "comment_whole_week_shares",
    ):
        result = report(name, rejects=f"{tmp_path}/{name}", **tables)
        rejected = StoredTable(spark, f"{tmp_path}/{name}").read()
        assert_rows(rejected.select("comment_id"), [(1,), (2,)])
    assert_rows(result.filter("n_comments > 0"), [(201701, 1, 1, 1.0)])


def test_reports_accept_article_filters_and_ranges_after_study_period(report):
    weeks = [201901, 201902, 201903, 201904]
    tables = {
        "weekly_views": views(weeks, a=[1, 2, 3, 0], b=[1, 3, 2, 4]),
        "ili_records": build_ili_rows(weeks, [1, 2, 3, 4]),
        "watchlist_lines": [("a",), ("b",)],
    }
    kwargs = {"weeks": Span(201901, 201904), **tables}
    assert_rows(report("top_correlated_articles", k=1, **kwargs), [("b", 1, 0.8, 4)])
    top_ranked = report(
        "top_correlated_articles", k=1, excluded=[Span(first=201904)], **kwargs
    )
    assert_rows(top_ranked, [("a", 1, 1.0, 3)])
    assert_rows(
        report("weekly_wide_matrix", articles=["b"], **tables), zip(weeks, [1, 3, 2, 4])
    )
    overlay = report("views_ili_overlay", articles=["a"], scale="minmax", **kwargs)
    assert_rows(
        overlay.select("epiweek", "scaled_views"), zip(weeks, [1 / 3, 2 / 3, 1.0, 0.0])
    )
