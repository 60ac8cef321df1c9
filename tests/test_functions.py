"""Tests comparing column functions with Python's standard library and worked examples."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from itertools import batched
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from feverline.functions import text, titles, weeks
from feverline.functions.payloads import parse_json_object
from feverline.functions.selectors import UNBOUNDED_SPAN, Span, matches_selector
from feverline.functions.statistics import ErrorMetrics, Moments
from tests.awkward_data import epiweek_of
from tests.support import assert_rows


def evaluate_expressions(spark, values, *expressions) -> list:
    """Evaluate expressions on column ``v`` for each value, preserving input order."""
    result = (
        spark.createDataFrame(pa.table({"v": values})).select(*expressions).toArrow()
    )
    columns = [column.to_pylist() for column in result.columns]
    return columns[0] if len(columns) == 1 else list(zip(*columns, strict=True))


def test_dates_map_to_epiweeks_starting_on_sunday(spark):
    days = [date(1965, 1, 1) + timedelta(days=n) for n in range(76 * 365)]
    week = weeks.to_epiweek("v")
    actual = evaluate_expressions(
        spark, days, week, weeks.epiweek_start(week), weeks.epiweek_index(week)
    )
    sundays = [day - timedelta(days=day.isoweekday() % 7) for day in days]
    assert [row[:2] for row in actual] == list(
        zip(map(epiweek_of, days), sundays, strict=True)
    )
    assert all(weeks.epiweek_to_date(epiweek) == start for epiweek, start, _ in actual)
    assert (
        len({start.toordinal() - 7 * week_index for _, start, week_index in actual})
        == 1
    )


def test_strptime_convention_uses_monday_based_week_numbers(spark):
    epiweeks = [year * 100 + week for year in range(2005, 2020) for week in (1, 30, 52)]
    saturdays = [datetime.strptime(f"{week}6", "%Y%W%w").date() for week in epiweeks]
    actual = evaluate_expressions(spark, epiweeks, weeks.epiweek_start("v", "strptime"))
    assert actual == [saturday - timedelta(days=6) for saturday in saturdays]
    with pytest.raises(ValueError, match="convention"):
        weeks.epiweek_start("v", "iso")


def test_epiweek_ranges_handle_week_53():
    assert weeks.leap_weeks(Span(200750, 201652)) == [200853, 201453]
    assert weeks.epiweeks_in(Span(201452, 201501)) == [201452, 201453, 201501]
    assert weeks.leap_weeks(Span(200901, 201452)) == []
    assert weeks.years_to_epiweek_span(Span(2008, 2014)) == Span(200801, 201453)


def test_seasons_begin_in_week_40(spark):
    actual = evaluate_expressions(
        spark, [200839, 200840, 200853, 200939], weeks.season("v")
    )
    assert actual == [2007, 2008, 2008, 2008]


def test_invalid_date_keys_parse_to_null(spark):
    date_keys = [20080229, 20090229, 20081301, 20080100, 20080199, 2008015, -2008010]
    assert evaluate_expressions(
        spark, pa.array(date_keys, pa.int32()), weeks.from_date_key("v")
    ) == [
        date(2008, 2, 29),
        *[None] * 6,
    ]


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        (3, [3]),
        (Span(4, 2), [2, 3, 4]),
        ([1, Span(3, 4), Span(4, 5)], [1, 3, 4, 5]),
        (Span(last=1), [0, 1]),
        (UNBOUNDED_SPAN, [0, 1, 2, 3, 4, 5]),
        ([], []),
    ],
)
def test_selectors_match_expected_values(spark, selector, expected):
    assert [
        row.id
        for row in spark.range(6).filter(matches_selector("id", selector)).collect()
    ] == expected


def test_percent_decode_matches_stdlib_on_fuzzed_input(spark):
    rng = random.Random(1)
    fragments = [
        "%",
        "+",
        "a",
        "é",
        "😷",
        "2",
        "5",
        "%25",
        "%2B",
        "%-1",
        "%ED",
        "%ed",
        "%F0",
        "%E0",
    ]
    fragments += [f"%{byte:02X}" for byte in range(0x7E, 0x100, 3)]
    raw_titles = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(20_000)
    ]
    assert evaluate_expressions(spark, raw_titles, titles.percent_decode("v")) == [
        unquote_plus(title) for title in raw_titles
    ]


def test_title_fragment_is_stripped_between_decoding_passes(spark):
    expected_keys = {
        "F%65ver#Signs": ("fever", "fever"),
        "C%2B%2B": ("c  ", "c++"),
        "D%2523_minor": ("d#_minor", "d%23_minor"),
        "100%": ("100%", "100%"),
        "#top": ("", ""),
        "İSTANBUL_ΟΔΟΣ": ("İSTANBUL_ΟΔΟΣ".lower(),) * 2,
    }
    decoded = titles.decode_title("v")
    actual = evaluate_expressions(
        spark,
        list(expected_keys),
        titles.title_key(decoded),
        titles.title_key(decoded, False),
    )
    assert actual == list(expected_keys.values())


def test_title_rejection_reason_is_first_failed_rule(spark):
    expected_reasons = {
        "Talk:a b.png": ("namespace", "namespace"),
        "Media_talk:A": (None, None),
        "virus.png": ("lower_case", "lower_case"),
        "état": (None, None),
        "Virus .png": ("file_suffix", "file_suffix"),
        "Mexico": ("file_word", None),
        "New Mexico": ("file_word", "has_space"),
        "PNG": (None, None),
        "Main_Page": ("blacklisted", "blacklisted"),
        "": (None, None),
    }
    actual = evaluate_expressions(
        spark,
        list(expected_reasons),
        titles.title_rejection_reason("v"),
        titles.title_rejection_reason("v", False),
    )
    assert actual == list(expected_reasons.values())


def test_strips_project_prefix_from_series_names(spark):
    actual = evaluate_expressions(
        spark, ["en-Élan", "en-", "en", "EN"], titles.strip_project_prefix("v")
    )
    assert actual == ["élan", "", "en", "EN"]


def test_number_and_date_parsing_is_strict(spark):
    values = [
        "012",
        "-1.50",
        "1\n",
        " 1",
        "1e3",
        "1.",
        "NaN",
        "2016-02-29",
        "0000-01-01",
        "2016",
    ]
    actual = evaluate_expressions(
        spark,
        values,
        text.parse_unsigned_integer("v"),
        text.parse_number("v"),
        text.parse_iso_date("v"),
    )
    null_row = (None, None, None)
    assert actual == [
        (12, 12.0, None),
        (None, -1.5, None),
        *[null_row] * 5,
        (None, None, date(2016, 2, 29)),
        null_row,
        (2016, 2016.0, None),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_records_round_trip(spark, quoting):
    rng = random.Random(quoting)
    fields = ["".join(rng.choices('a,"é\\ #', k=rng.randrange(5))) for _ in range(9000)]
    records = [list(record) for record in batched(fields, 3)]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    assert evaluate_expressions(spark, lines, text.parse_csv_fields("v")) == records
    parsed = evaluate_expressions(
        spark, lines, text.parse_csv_record("v", ["a", "b", "c"])
    )
    assert [[record[name] or "" for name in "abc"] for record in parsed] == records
    assert all(record["malformed"] is None for record in parsed)


def test_json_parser_accepts_only_a_single_complete_object(spark):
    payload = json.dumps({"a": [1, {"b": "}]"}], "c": {"d": None}, "e": "x"})
    # Cover every truncation of a synthetic payload, plus inputs only lenient parsers accept.
    invalid = [payload[:end] for end in range(len(payload))]
    invalid += [
        payload + suffix for suffix in ("x", "}", "]", "]}", ",", ",{}", payload)
    ]
    invalid += [
        payload + suffix
        for suffix in ('],"closed":true} junk', '],"x":[{}', ']},"x":{"":[{}')
    ]
    invalid += [
        f"[{payload}]",
        "null",
        "7",
        '""',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        None,
    ]
    valid = [payload, f" {payload}\r\n", "{}", '{"a": 1, "a": 2}']
    for data_type in ("map<string, string>", "struct<e string>"):
        actual = evaluate_expressions(
            spark, invalid + valid, parse_json_object("v", data_type).isNotNull()
        )
        assert actual == [False] * len(invalid) + [True] * len(valid)


def create_xy_df(spark, x, y, n_partitions=3):
    table = pa.table({"x": pa.array(x, pa.float64()), "y": pa.array(y, pa.float64())})
    return spark.createDataFrame(table).repartition(n_partitions)


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        ([1, 2, 3, None, 9], [3, 5, 7, 1, None], (3, 1.0, 2.0, 1.0)),
        ([0.1] * 7, [1, 2, 3, 4, 5, 6, 7], (7, None, 0.0, 4.0)),
        ([1e-20, 2e-20, 3e-20], [3, 2, 1], (3, -1.0, -1e20, 4.0)),
        ([1], [2], (1, None, 0.0, 2.0)),
        ([None], [2], (0, None, None, None)),
    ],
)
def test_moments_compute_linear_fit_and_correlation(spark, x, y, expected):
    fit = Moments.of("x", "y")
    assert_rows(
        create_xy_df(spark, x, y).agg(fit.n, fit.r, fit.slope, fit.intercept),
        [expected],
    )


def test_zero_filled_sparse_moments_match_dense_correlation(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 3, 60).astype(float)
    y = rng.normal(size=60)
    sparse = Moments.of("x", "y", col("x") > 0).zero_filled(Moments.of("y", "y"))
    assert_rows(
        create_xy_df(spark, x, y).agg(sparse.n, sparse.r),
        [(60, np.corrcoef(x, y)[0, 1])],
    )


def test_error_metrics_score_predictions_without_refitting(spark):
    metrics = ErrorMetrics.of("x", "y")
    assert_rows(
        create_xy_df(spark, [11, 13], [10, 14]).agg(metrics.mse, metrics.r2),
        [(1.0, 0.75)],
    )
    assert_rows(
        create_xy_df(spark, [14, 18], [10, 14]).agg(metrics.mse, metrics.r2),
        [(16.0, -3.0)],
    )
    assert_rows(
        create_xy_df(spark, [1.1] * 7, [0.1] * 7).agg(metrics.mse, metrics.r2),
        [(1.0, None)],
    )
