"""Aggregate log lines, hourly counts, events and reports by day, week and year.

Hourly DataFrames have ``hour_ts`` and ``view_count`` columns; event DataFrames have ``day``. Each
rollup pre-aggregates large series on the map side and fills missing periods only afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    expr,
    greatest,
    hour,
    isnull,
    least,
    lit,
    sequence,
    timestamp_add,
    try_divide,
    when,
)

from feverline.functions.columns import literal_array
from feverline.functions.selectors import UNBOUNDED_SPAN, Span
from feverline.functions.weeks import epi_year, epiweeks_in, to_epiweek, week_ending
from feverline.operators.panels import complete_grid, dates_between
from feverline.operators.partitioning import partition_raw_series, partition_series


def total(column: str | Column) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def daily_pagecounts(requests: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Count lines (``num_entries``) and sum views (``num_requests``) per ``log_date, title``."""
    return requests.groupBy("log_date", "title", *extra_keys).agg(
        count("*").alias("num_entries"), F.sum("views").alias("num_requests")
    )


def case_totals(records: DataFrame, by: Sequence[str] = ("report_date",)) -> DataFrame:
    """Sum raw case counts as ``reported_cases``; count rows (``n_rows``), nulls (``n_missing``)."""
    return records.groupBy(*by).agg(
        total("case_count").alias("reported_cases"),
        count("*").alias("n_rows"),
        count_if(isnull("case_count")).alias("n_missing"),
    )


def daily_sums(hourly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum ``view_count`` per series and ``view_date``, zero-filling the observed date range.

    ``n_hours`` counts the hours with a non-null value, distinguishing a true 0 from missing data.
    """
    timestamp = col("hour_ts")
    dated_df = hourly.withColumns(
        {"view_date": timestamp.cast("date"), "hour": hour(timestamp)}
    )
    hour_start = timestamp_add("HOUR", "hour", col("view_date").cast("timestamp_ntz"))
    # Track on-the-hour timestamps in a bitmask so that only the others need a distinct count.
    encoded_df = dated_df.withColumn("on_the_hour", timestamp == hour_start).select(
        *by,
        "view_date",
        "view_count",
        expr(
            "IF(on_the_hour AND view_count IS NOT NULL, shiftleft(1, hour), 0) AS hours"
        ),
        expr(
            "IF(NOT on_the_hour AND view_count IS NOT NULL, hour_ts, NULL) AS other_time"
        ),
    )
    views = F.sum("view_count").alias("view_count")
    hour_mask = bit_or("hours")

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*by, "view_date", "other_time").agg(
            views, hour_mask.alias("hours")
        )

    n_hours = (bit_count(hour_mask) + count_distinct("other_time")).alias("n_hours")
    sums = (
        partition_raw_series(encoded_df, by, pre_aggregate)
        .groupBy(*by, "view_date")
        .agg(views, n_hours)
    )
    return complete_grid(
        sums, by, "view_date", dates_between(), {"view_count": 0, "n_hours": 0}
    )


def weekly_sums(
    hourly: DataFrame, by: Sequence[str], week_ends: Span = UNBOUNDED_SPAN
) -> DataFrame:
    """Sum ``view_count`` per series and Sunday-to-Saturday week, labelled by ``week_end``.

    Zero-fills the observed range of weeks and keeps only those that end within ``week_ends``.
    """
    # Clamp dates to a week beyond each bound; such rows only show that the data extends past it.
    start, end = (
        lit(bound).cast("date") for bound in (week_ends.first, week_ends.last)
    )
    day = greatest(col("hour_ts").cast("date"), date_sub(start, 7))
    week_end = week_ending(least(day, date_add(end, 7)), "Sat").alias("week_end")
    sums = hourly.groupBy(*by, week_end).agg(F.sum("view_count").alias("view_count"))
    grid = complete_grid(sums, by, "week_end", dates_between(7), {"view_count": 0})
    return grid.filter(week_ends.holds("week_end"))


def epiweek_sums(
    hourly: DataFrame, by: Sequence[str], weeks: Span | None = None
) -> DataFrame:
    """Sum ``view_count`` per series and epiweek.

    If ``weeks`` is given, every series in the input is reindexed to exactly those weeks and
    zero-filled, and the series are counted eagerly to size the partitions. Otherwise each series
    includes only the weeks in which it has a row.
    """
    sums = hourly.groupBy(*by, to_epiweek("hour_ts").alias("epiweek")).agg(
        total("view_count").alias("view_count")
    )
    if weeks is None:
        return sums
    if by:
        n_rows = hourly.select(*by).distinct().count() * len(epiweeks_in(weeks))
        sums = partition_series(sums, by, n_rows)
    return _fill_missing_weeks(sums, by, weeks, "view_count")


def yearly_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per calendar ``year`` as ``year_total``, zero-filling each series' range."""
    counts = events.groupBy(*by, F.year("day").alias("year")).agg(
        count("*").alias("year_total")
    )

    def build_year_range(observed: Column) -> Column:
        return sequence(array_min(observed), array_max(observed))

    return complete_grid(
        counts, by, "year", build_year_range, {"year_total": 0}, per_series=True
    )


def weekly_counts(
    events: DataFrame, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count events per Monday-to-Sunday week (``week_end``), zero-filling each series' range."""
    week_end = week_ending("day", "Sun").alias("week_end")
    counts = events.groupBy(*by, week_end).agg(count("*").alias(count_col))
    return complete_grid(
        counts, by, "week_end", dates_between(7), {count_col: 0}, per_series=True
    )


def epiweek_counts(
    events: DataFrame, count_col: str, by: Sequence[str] = (), weeks: Span | None = None
) -> DataFrame:
    """Count events per full epiweek. If given, reindex every series to ``weeks`` and zero-fill."""
    counts = events.groupBy(*by, to_epiweek("day").alias("epiweek")).agg(
        count("*").alias(count_col)
    )
    return (
        counts if weeks is None else _fill_missing_weeks(counts, by, weeks, count_col)
    )


def weekly_share_of_year(events: DataFrame, count_col: str) -> DataFrame:
    """Return ``weekly_counts`` with ``year_total`` and ``year_share`` by ``week_end`` year."""
    return _add_year_share(
        weekly_counts(events, count_col), count_col, events, F.year("week_end")
    )


def epiweek_share_of_year(
    counts: DataFrame, count_col: str, events: DataFrame
) -> DataFrame:
    """Add ``year_total`` and ``year_share``, treating each epiweek's ``YYYY`` as a calendar year.

    Epi-year and calendar year boundaries differ, so a year's shares may not sum to 1.
    """
    return _add_year_share(counts, count_col, events, epi_year())


def _add_year_share(
    counts: DataFrame, count_col: str, events: DataFrame, year: Column
) -> DataFrame:
    return (
        counts.withColumn("year", year)
        .join(broadcast(yearly_counts(events)), "year", "left")
        .select(*counts.columns, coalesce("year_total", lit(0)).alias("year_total"))
        .withColumn("year_share", try_divide(count_col, "year_total"))
    )


def _fill_missing_weeks(
    df: DataFrame, by: Sequence[str], weeks: Span, value_col: str
) -> DataFrame:
    masked_df = df.withColumn("epiweek", when(weeks.holds(), col("epiweek")))
    expected_weeks = literal_array(epiweeks_in(weeks), "int")
    return complete_grid(masked_df, by, "epiweek", expected_weeks, {value_col: 0})
