"""Panel transformations: gap filling, pivoting, lagging and comparing coverage."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    inline,
    lag,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from feverline.functions.columns import literal_array
from feverline.functions.selectors import UNBOUNDED_SPAN, Selector
from feverline.functions.weeks import date_sequence, epiweek_index
from feverline.operators.joins import align_with_target, fits_broadcast
from feverline.operators.partitioning import partition_series
from feverline.operators.records import latest_by_series, select_series


def complete_grid(
    panel: DataFrame,
    by: Sequence[str],
    period_col: str,
    periods: Column | Callable[[Column], Column] = lambda observed: observed,
    fill_values: Mapping[str, Any] | None = None,
    per_series: bool = False,
) -> DataFrame:
    """Add missing rows so that every series has a row for each of ``periods``.

    ``periods`` is an array column, or a function of the array of periods observed in the whole
    panel (or in each series, with ``per_series``). ``fill_values`` replaces missing and null
    values. A row with a null period is dropped, but its series is still included in the grid.

    The sparse rows are shuffled once and densified within each partition. The result stays
    partitioned by series, so downstream per-series operations need no shuffle.
    """
    fields = [field for field in panel.schema if field.name not in (*by, period_col)]
    cell = when(
        col(period_col).isNotNull(), struct(period_col, *(f.name for f in fields))
    )
    series_df = panel.groupBy(*by).agg(collect_list(cell).alias("cells"))
    existing = col("cells")[period_col]
    if isinstance(periods, Column):
        expected = periods
    elif per_series or not by:
        expected = periods(existing)
    else:
        # Derive the periods from the grouped series to reuse their shuffle and avoid a rescan.
        periods_df = series_df.select(explode(existing).alias(period_col)).agg(
            collect_set(period_col)
        )
        series_df = series_df.withColumn("seen", periods_df.scalar())
        expected = periods(col("seen"))

    def build_null_cell(missing_period: Column) -> Column:
        nulls = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
        return struct(missing_period.alias(period_col), *nulls)

    gaps = transform(array_except("wanted", existing), build_null_cell)
    grid = series_df.withColumn("wanted", expected).select(
        *by, inline(concat("cells", gaps))
    )
    return grid.fillna(dict(fill_values)) if fill_values else grid


def dates_between(step_days: int = 1) -> Callable[[Column], Column]:
    """Return a ``complete_grid`` callback spanning the observed dates in steps of ``step_days``."""
    return lambda observed: date_sequence(
        array_min(observed), array_max(observed), step_days
    )


def reindex_to_target_weeks(
    panel: DataFrame, by: Sequence[str], target: DataFrame
) -> DataFrame:
    """Reindex every series to exactly the target's weeks and join the target values."""
    grid = complete_grid(
        panel, by, "epiweek", target.agg(collect_set("epiweek")).scalar()
    )
    return align_with_target(grid, target, "inner")


def build_panel(
    records: DataFrame,
    value_col: str,
    order: Sequence[str],
    names: DataFrame | Selector = UNBOUNDED_SPAN,
    key_col: str = "article",
    weeks: Sequence[int] | None = None,
) -> DataFrame:
    """Build a dense panel with a row for each series in ``names`` and each week in ``weeks``.

    ``weeks`` defaults to the weeks in which any selected series has a record. Each row holds the
    value of the latest record by ``order``, or null if there is none. The panel is partitioned by
    series, with partitions sized for the row count after gap filling. Other series are filtered
    out before the shuffle, unless ``names`` is too large to broadcast.
    """
    if not isinstance(names, DataFrame):
        records = select_series(records, names, key_col)
    elif fits_broadcast(names := names.select(key_col)):
        records = select_series(records, broadcast(names), key_col)
    else:
        return _build_large_panel(records, value_col, order, names, key_col, weeks)
    if weeks is None:
        weeks = sorted(
            week for week, in records.select("epiweek").dropna().distinct().collect()
        )
    latest_df = latest_by_series(records, [key_col], order, len(weeks)).select(
        key_col, "epiweek", value_col
    )
    return complete_grid(latest_df, [key_col], "epiweek", literal_array(weeks, "int"))


def _build_large_panel(
    records: DataFrame,
    value_col: str,
    order: Sequence[str],
    names: DataFrame,
    key_col: str,
    weeks: Sequence[int] | None,
) -> DataFrame:
    """Implement ``build_panel`` with a shuffle join when ``names`` is too large to broadcast."""
    # Spark repartitions the join side that ends in a shuffle, so the series keep their partitions.
    names = partition_series(names, [key_col], names.count())
    n_weeks = (
        records.select("epiweek").distinct().count() if weeks is None else len(weeks)
    )
    latest_df = latest_by_series(records, [key_col], order, n_weeks).select(
        key_col, "epiweek", value_col
    )
    selected_df = select_series(latest_df, names, key_col)
    if weeks is None:
        return complete_grid(selected_df, [key_col], "epiweek")
    return complete_grid(selected_df, [key_col], "epiweek", literal_array(weeks, "int"))


def with_series_stats(
    panel: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-series aggregates to every row, or global aggregates if ``by`` is empty."""
    if by:
        window = Window.partitionBy(*by)
        return panel.withColumns(
            {name: stat.over(window) for name, stat in aggregates.items()}
        )
    stats = panel.agg(
        struct(*(stat.alias(name) for name, stat in aggregates.items()))
    ).scalar()
    return panel.withColumn("stats", stats).select(*panel.columns, "stats.*")


def pivot_wide(
    records: DataFrame,
    names: Sequence[str] | Mapping[str, str],
    value_col: str,
    order: str | None = None,
    key_col: str = "article",
) -> DataFrame:
    """Pivot ``records`` to wide format, with one row per week and one column per series.

    ``names`` lists the series, or maps output column names to series. Duplicates resolve to the
    record with the highest ``order``. Each task pre-aggregates its records to one row per week.
    """
    columns = names if isinstance(names, Mapping) else {name: name for name in names}
    sort_key = lit(0) if order is None else col(order)
    aggs = [
        max_by(value_col, when(col(key_col) == name, sort_key)).alias(column)
        for column, name in columns.items()
    ]
    return (
        records.groupBy("epiweek").agg(*aggs)
        if aggs
        else records.select("epiweek").distinct()
    )


def lagged_value(
    by: Sequence[str], value_col: str, offset: int, step: str = "row"
) -> Column:
    """Return ``value_col`` lagged by ``offset`` steps within each series.

    ``step="row"`` skips missing weeks. ``step="week"`` lags by calendar weeks and returns null if
    the lagged week has no row.
    """
    window = Window.partitionBy(*by).orderBy(
        "epiweek" if step == "row" else epiweek_index()
    )
    if step == "row":
        return lag(value_col, offset).over(window)
    if step == "week":
        return first(value_col).over(window.rangeBetween(-offset, -offset))
    raise ValueError(f"step must be 'row' or 'week': {step!r}")


def shift_series(
    panel: DataFrame, by: Sequence[str], value_col: str, offset: int, step: str = "row"
) -> DataFrame:
    """Lag ``value_col`` by ``offset``: 0 for a nowcast, 1 for a one-step-ahead forecast."""
    return (
        panel.withColumn(value_col, lagged_value(by, value_col, offset, step))
        if offset
        else panel
    )


def distinct_epiweeks(df: DataFrame) -> DataFrame:
    """Return the distinct epiweeks in ascending order."""
    return df.select("epiweek").distinct().orderBy("epiweek")


def common_epiweeks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the epiweeks present in both DataFrames, in ascending order."""
    return (
        distinct_epiweeks(left).intersect(distinct_epiweeks(right)).orderBy("epiweek")
    )


def common_series(
    left: DataFrame, right: DataFrame, key_col: str = "article"
) -> DataFrame:
    """Return the series keys present in both DataFrames."""
    return left.select(key_col).distinct().intersect(right.select(key_col).distinct())
