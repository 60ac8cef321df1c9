"""Test operators on small DataFrames against hand-computed or brute-force results."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, spark_partition_id, when

from feverline.functions.selectors import Span
from feverline.operators import (
    calendars,
    imputation,
    joins,
    multiple_models,
    ordering,
    panels,
    records,
    rollups,
    scaling,
    sketches,
    solvers,
    wide_models,
)
from feverline.operators.correlation import correlate_series, top_correlated
from feverline.operators.simple_models import fit_per_series
from feverline.plans.signals.overlays import signal_vs_target
from tests.support import assert_rows, to_sorted_rows, session_settings

GROUP_COLS = ["article"]


@pytest.fixture
def frame(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns))


@pytest.fixture
def series(frame):
    def make_series(counts: dict, name: str = "a"):
        weeks = pa.array(counts, pa.int32())
        values = pa.array(counts.values(), pa.int64())
        return frame(article=[name] * len(counts), epiweek=weeks, view_count=values)

    return make_series


def values(panel, column="view_count") -> dict:
    return dict(to_sorted_rows(panel.select("epiweek", column)))


def test_latest_record_is_kept_even_if_value_is_null(frame):
    df = frame(key=["a", "a", "a", None], issue=[2, None, 1, 1], value=[None, 5, 6, 7])
    assert_rows(records.latest(df, ["key"], ["issue"]), [("a", 2, None), (None, 1, 7)])


def test_time_range_supports_inclusive_or_exclusive_start(frame):
    times = frame(time=[datetime(2016, 1, day) for day in (1, 2, 3)])
    start = date(2016, 1, 1)
    end = datetime(2016, 1, 2)
    assert records.filter_time_range(times, "time", start, end).count() == 2
    assert_rows(records.filter_time_range(times, "time", start, end, "right"), [(end,)])
    with pytest.raises(ValueError, match="closed"):
        records.filter_time_range(times, "time", closed="left")


def test_overlapping_week_appears_in_both_splits(frame):
    split = records.split_by_time(frame(epiweek=[1, 2, 3, 4]), Span(1, 2), Span(2, 3))
    assert_rows(split, [(1, "train"), (2, "train"), (2, "test"), (3, "test")])


def test_union_aligns_columns_by_name(frame):
    unioned = records.union_by_name(
        frame(a=[1], b=[2]), frame(b=[2], a=[1]), frame(b=[3])
    )
    assert_rows(unioned, [(1, 2), (1, 2), (None, 3)])


def test_tiered_median_includes_previously_imputed_values(series):
    panel = series({201501: 1, 201502: 2, 201503: None, 201601: None, 201701: 10})
    imputed = imputation.impute_median_tiered(panel, GROUP_COLS, "view_count")
    assert list(values(imputed).values()) == [1, 2, 1, 1, 10]


def test_imputation_preserves_exact_observed_counts(series):
    panel = series(
        {201501: 2**53 + 1, 201502: None, 201503: -4, 201504: -3, 201505: -9}
    )
    imputed = imputation.impute_median(panel, GROUP_COLS, "view_count", truncate=True)
    assert list(values(imputed).values()) == [2**53 + 1, -3, -4, -3, -9]


@pytest.mark.parametrize(("overwrite", "first_leap"), [(False, 8.0), (True, None)])
def test_week53_is_imputed_with_median_of_prior_weeks(series, overwrite, first_leap):
    panel = series({200853: 8, 201451: 2, 201452: 5, 201450: 1, 201501: 100})
    imputed = imputation.fill_week53(
        panel, GROUP_COLS, "view_count", Span(200801, 201501), overwrite
    )
    assert values(imputed) == values(panel) | {200853: first_leap, 201453: 3.5}
    assert imputed.count() == 6


def test_scaling(series):
    panel = series({1: 2, 2: 4, 3: 12})
    scaled = scaling.minmax_normalize(panel, GROUP_COLS, x="view_count")
    assert values(scaled, "x") == {1: 0, 2: 0.2, 3: 1}
    scaled_on_train = scaling.minmax_normalize(
        panel, GROUP_COLS, Span(1, 2), x="view_count"
    )
    assert values(scaled_on_train, "x") == {1: 0, 2: 1, 3: 5}
    centred = scaling.mean_normalize(panel, GROUP_COLS, "view_count", "x")
    assert values(centred, "x") == {1: -0.4, 2: -0.2, 3: 0.6}
    scaled_constant = scaling.minmax_normalize(series({1: 3, 2: 3}), [], x="view_count")
    assert values(scaled_constant, "x") == {1: None, 2: None}


def test_overlay_scales_signal_and_target_over_selected_weeks(series, frame):
    panel = series({201501: 2, 201502: 4, 201503: 90}).union(
        series({201501: 1}, "other")
    )
    target = frame(epiweek=[201501, 201502, 201503], ili=[3.0, 1.0, 0.0])
    overlay = signal_vs_target(
        panel, target, Span(201501, 201502), ["a"], scale="minmax"
    )
    assert_rows(
        overlay.drop("week_start"), [("a", 201501, 0.0, 1.0), ("a", 201502, 1.0, 0.0)]
    )


def test_row_shift_ignores_gaps_and_week_shift_respects_them(series):
    panel = series({200852: 1, 200853: 2, 200901: 3, 200940: 4})
    by_row = panels.shift_series(panel, GROUP_COLS, "view_count", 1)
    assert list(values(by_row).values()) == [None, 1, 2, 3]
    by_week = panels.shift_series(panel, GROUP_COLS, "view_count", 2, step="week")
    assert list(values(by_week).values()) == [None, None, 1, None]


def test_pivot_supports_special_characters_in_column_names(series):
    names = ["type_b.2", "shakes_(medical)", "`fièvre`", "absent"]
    panel = records.union_by_name(
        *(series({n + 1: n}, name) for n, name in enumerate(names[:3]))
    )
    wide = panels.pivot_wide(panel, names, "view_count")
    assert wide.columns == ["epiweek", *names]
    assert_rows(
        wide, [(1, 0, *[None] * 3), (2, None, 1, None, None), (3, None, None, 2, None)]
    )


def test_interval_join_matches_all_containing_intervals(frame):
    events = frame(
        time=[datetime(2016, 1, day, hour) for day, hour in ((1, 5), (2, 7), (2, 8))]
    )
    intervals = frame(
        name=["long", "instant", "reversed"],
        starts_at=[
            datetime(2015, 12, 1),
            datetime(2016, 1, 2, 7),
            datetime(2016, 2, 1),
        ],
        ends_at=[
            datetime(2016, 1, 2, 7),
            datetime(2016, 1, 2, 7),
            datetime(2016, 1, 1),
        ],
    )
    joined = joins.bucket_by_interval(events, "time", intervals).select(
        F.hour("time"), "name"
    )
    assert_rows(joined, [(5, "long"), (7, "long"), (7, "instant")])


def test_week_conventions_differ_at_year_boundary(frame):
    days = [date(2015, 12, 31), date(2016, 1, 2), date(2016, 1, 3), date(2016, 1, 18)]
    events = frame(day=days, hour_ts=days, view_count=[1] * 4)
    shares = rollups.weekly_share_of_year(events, "n").select(
        F.day("week_end"), "n", "year_share"
    )
    assert_rows(shares, [(3, 3, 1.0), (10, 0, 0.0), (17, 0, 0.0), (24, 1, 1 / 3)])
    sums = rollups.weekly_sums(events, []).select(F.day("week_end"), "view_count")
    assert_rows(sums, [(2, 2), (9, 1), (16, 0), (23, 1)])
    assert_rows(
        rollups.epiweek_counts(events, "n"), [(201552, 2), (201601, 1), (201603, 1)]
    )


def test_epi_year_ranges(spark):
    ranges = calendars.epi_year_ranges(
        calendars.epiweek_calendar(spark, Span(2014, 2015))
    )
    assert_rows(ranges, [(2014, 201401, 201453), (2015, 201501, 201552)])


def test_ranks_by_signed_correlation_and_breaks_ties_by_code_point(frame):
    x = {"é": [2, 4, 6], "z": [1, 2, 3], "falls": [3, 2, 1], "flat": [5, 5, 5]}
    pairs = frame(
        article=np.repeat(list(x), 3), x=sum(x.values(), []), ili=[1, 2, 3] * 4
    )
    ranked = top_correlated(correlate_series(pairs, GROUP_COLS, "x"), 9).select(
        "article_rank", "article"
    )
    assert_rows(ranked, enumerate(["z", "é", "falls", "flat"], 1))


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    value = when(col("id") % 4 > 0, 5_000).otherwise(col("id")).alias("value")
    df = spark.range(12_000).select(value)
    # AQE would otherwise coalesce these small range partitions into one.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = ordering.number_rows(df, ["value"], "row_no")
    expected = enumerate(sorted(row.value for row in df.collect()), 1)
    assert_rows(numbered.select("row_no", "value"), expected)
    partition_sizes = numbered.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 3_000


def test_row_numbering_restarts_per_group(spark):
    df = spark.range(500).selectExpr("id", "nullif(least(id % 9, 2), 0) AS kind")
    numbered = ordering.number_rows(df, [-col("id")], "row_no", by=["kind"])
    assert_rows(numbered, ordering.top_k(df, [-col("id")], 500, "row_no", by=["kind"]))


def test_heavy_hitters_error_bounds_hold_when_sketches_overflow(frame, monkeypatch):
    monkeypatch.setattr(sketches, "ROWS_BETWEEN_TRIMS", 5_000)
    rng = random.Random(3)
    titles = (str(int(rng.paretovariate(0.2))) for _ in range(90_000))
    rows = [(rng.randrange(2), title, rng.randrange(9)) for title in titles]
    week, title, views = zip(*rows, (9, "unread", 0), strict=True)
    weighted = frame(week=week, title=title, views=views).repartition(3)
    estimates = sketches.heavy_hitters(
        weighted, "week", "title", "views", 0.02, 0.01
    ).collect()
    exact, totals = Counter(), Counter()
    for group, item, weight in rows:
        exact[group, item] += weight
        totals[group] += weight
    required_keys = {
        key for key, weight in exact.items() if weight >= 0.02 * totals[key[0]]
    }
    assert required_keys and required_keys <= {
        (row.week, row.title) for row in estimates
    }
    assert any(row.estimate < exact[row.week, row.title] for row in estimates)
    for row in estimates:
        assert row.total == totals[row.week]
        assert 0.01 * row.total <= row.estimate <= exact[row.week, row.title]
        assert exact[row.week, row.title] - row.estimate <= 0.01 * row.total


def test_simple_and_multiple_regression_agree_on_one_predictor(frame):
    ili = [3.0, 5.0, 7.0, 9.0, 10.0, 14.0]
    pairs = frame(article=["a"] * 6, epiweek=range(1, 7), x=np.arange(1.0, 7), ili=ili)
    train, test = Span(1, 4), Span(5, 6)
    assert_rows(
        fit_per_series(pairs, GROUP_COLS, "x", train, test),
        [("a", 4, 2, 2.0, 1.0, 1.0, 0.75)],
    )
    design = pairs.withColumn("features", array("x"))
    summary = multiple_models.split_summary(
        multiple_models.backtest(design, GROUP_COLS, train, test), GROUP_COLS
    )
    assert_rows(summary, [("a", 4, 2, 66, 0.0, 1.0, 0.75)])
    assert multiple_models.backtest(design, GROUP_COLS, Span(8, 9), test).isEmpty()


def test_high_dimensional_lasso_matches_dense_solver(frame, monkeypatch):
    monkeypatch.setattr(wide_models, "COLUMNS_PER_PASS", (8,))
    rng = np.random.default_rng(4)
    x = rng.random((20, 600))
    y = x[:, [5, 300, 599]] @ [3, -2, 4]
    pairs = frame(
        article=np.tile([f"s{n:03}" for n in range(600)], 20),
        epiweek=np.repeat(np.arange(20), 600),
        x=x.ravel(),
        ili=np.repeat(y, 600),
    )
    matrix = wide_models.SignalMatrix(pairs, "x", Span(0, 19), Span(20, 29))
    for alpha, model in wide_models.fit_lasso(matrix, [0.1, 0.01]).items():
        slopes = [
            slope for _, slope in to_sorted_rows(matrix.coefficients(model.slopes))
        ]
        assert slopes == pytest.approx(solvers.lasso(x, y, alpha)[1], abs=1e-7)
        assert len(model.slopes) < 60
