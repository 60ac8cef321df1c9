"""Tests for approximate reports: sketch error bounds and forecasts on held-out data."""

import json
import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, lit

from feverline.plans.logs.traffic import approx_distinct_titles, approx_heavy_titles
from feverline.plans.outbreaks.forecast import forecast_cases, outbreak_case_forecast
from feverline.plans.panels.hourly import approx_hourly_medians
from tests.support import assert_rows, sql_frame, write_table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_title_counts_are_within_five_percent(spark, data_dir):
    lines = sql_frame("english_requests", data_dir)
    periods = {
        "date": [int(f"{day:%Y%m%d}") for day in lines.log_date],
        "epiweek": lines.epiweek,
        "all": 0,
    }
    stacked = pd.concat(
        lines.assign(grain=grain, period=period) for grain, period in periods.items()
    )
    exact = stacked.groupby(["grain", "period"]).title.agg(["size", "nunique"])
    approx = (
        approx_distinct_titles(spark, data_dir)
        .toPandas()
        .set_index(["grain", "period"])
    )
    assert approx.n_lines.to_dict() == exact["size"].to_dict()
    error = (approx.n_titles.reindex(exact.index) - exact["nunique"]).abs()
    assert (error <= 0.05 * exact["nunique"]).all()


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, data_dir):
    exact = sql_frame("log_weekly_shares", data_dir).set_index(["epiweek", "title"])
    weekly_totals = exact.groupby("epiweek").view_count.transform("sum")
    approx = (
        approx_heavy_titles(spark, data_dir).toPandas().set_index(["epiweek", "title"])
    )
    assert approx.index.is_unique
    assert set(exact.index[exact.project_share >= 0.005]) <= set(approx.index)
    assert (exact.project_share[approx.index] >= 0.0045).all()
    assert (approx.week_views == weekly_totals[approx.index]).all()
    undercount = exact.view_count[approx.index] - approx.view_count
    assert undercount.between(0, 0.0005 * approx.week_views).all()


def test_hourly_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    views = pd.read_parquet(f"{data_dir}/hourly_views.parquet").dropna()
    hourly = views.groupby(["series_name", "hour_ts"], as_index=False).view_count.sum()
    by_series_year = dict(
        iter(hourly.groupby(["series_name", hourly.hour_ts.dt.year]).view_count)
    )
    approx = approx_hourly_medians(spark, data_dir).collect()
    assert sorted(row[:2] for row in approx) == sorted(by_series_year)
    for row in approx:
        counts = by_series_year[row[:2]]
        assert row.n_hours == len(counts)
        for quantile, value in ((0.5, row.median_count), (0.99, row.p99_count)):
            assert value in set(counts)
            assert (counts < value).sum() <= (quantile + 0.001) * len(counts) + 1
            assert (counts <= value).sum() >= (quantile - 0.001) * len(counts) - 1


@pytest.fixture(scope="module")
def outbreak(spark):
    """Build a synthetic multi-wave outbreak where views in two languages lead cases by a week."""
    rng = random.Random(5)
    report_dates = [date(2016, 1, 6) + timedelta(weeks=n) for n in range(36)]
    new_cases = [
        round(300 + 250 * math.sin(n * 1.3)) for n in range(len(report_dates) + 1)
    ]
    cases, views = [], []
    for n, (day, total) in enumerate(
        zip(report_dates, np.cumsum(new_cases).tolist(), strict=False)
    ):
        cases += [("North", "local", day, total)] * 2 + [
            ("South", "local", day, 50)
        ] * (n != 20)
        levels = {(language, "Virus"): new_cases[n + 1] for language in ("es", "pt")}
        levels |= {("en", f"Noise_{k}"): rng.randrange(500) for k in range(40)}
        for series, level in levels.items():
            view_dates = (day - timedelta(days=offset) for offset in range(7))
            views += [
                (*series, view_date, level + rng.randrange(20))
                for view_date in view_dates
            ]
    return (
        spark.createDataFrame(
            views, ["language", "article", "view_date", "view_count"]
        ),
        spark.createDataFrame(
            cases, ["location", "data_field", "report_date", "case_count"]
        ),
    )


def test_forecast_selects_leading_indicators_over_noise(outbreak):
    forecasts = forecast_cases(*outbreak).toPandas().sort_values("report_date")
    assert forecasts.actual.isna().tolist() == [False] * 35 + [True]
    holdout = forecasts[10:-1]
    error, baseline_error = (
        (holdout[name] - holdout.actual).abs() for name in ("predicted", "baseline")
    )
    assert error.mean() < 0.05 * baseline_error.mean()
    assert set(holdout.best_signal) <= {"es:Virus:level", "pt:Virus:level"}


def test_forecast_does_not_leak_future_data(outbreak):
    (views_df, cases_df), cutoff = outbreak, lit(date(2016, 5, 11))
    as_of_inputs = views_df.where(col("view_date") <= cutoff), cases_df.where(
        col("report_date") <= cutoff
    )
    expected_df = forecast_cases(views_df, cases_df).where(col("forecast_on") <= cutoff)
    assert_rows(
        forecast_cases(*as_of_inputs).drop("actual"), expected_df.drop("actual")
    )


def test_forecasts_are_invariant_to_date_shift(spark, outbreak, tmp_path):
    (views_df, cases_df), shift = outbreak, timedelta(weeks=209)
    responses = [
        (i, f"{language}.wikipedia", json.dumps({str(day + shift): {article: count}}))
        for i, (language, article, day, count) in enumerate(views_df.collect())
    ]
    lines = [
        ("all.csv", i, f"{day + shift},{location},state,{field},X1,NA,NA,{count},cases")
        for i, (location, field, day, count) in enumerate(cases_df.collect())
    ]
    write_table(
        tmp_path / "daily_view_responses.parquet", "daily_view_responses", responses
    )
    write_table(tmp_path / "case_report_lines.parquet", "case_report_lines", lines)
    shifted_dates = {
        name: date_add(name, shift.days) for name in ("report_date", "forecast_on")
    }
    expected_df = forecast_cases(views_df, cases_df).withColumns(shifted_dates)
    assert_rows(outbreak_case_forecast(spark, str(tmp_path)), expected_df)
