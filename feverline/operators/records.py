"""Deduplicate records, filter them by time range or series, and union batches."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from feverline.functions.selectors import Selector, Span, any_of, matches_selector
from feverline.operators.partitioning import partition_raw_series


def latest(
    records: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest record per key by ``order`` (nulls first), even if its values are null.

    ``order`` must be unique within each key. Uses an aggregate rather than a window, so a key with
    millions of duplicates is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in records.columns if name not in (*keys, *order)]
    if len(order) == 1:
        # Scalar columns allow a hash aggregate, whereas a struct forces a sort aggregate.
        last = struct(
            *(max_by(name, *order).alias(name) for name in (*order, *value_cols))
        )
    else:
        last = F.max(struct(*order, *value_cols))
    latest_df = records.groupBy(*keys).agg(last.alias("last"), *aggregates)
    cols = (
        name if name in keys else col("last")[name].alias(name)
        for name in records.columns
    )
    return latest_df.select(*cols, *latest_df.columns[len(keys) + 1 :])


def latest_by_series(
    records: DataFrame, by: Sequence[str], order: Sequence[str], n_weeks: int = 0
) -> DataFrame:
    """Return the ``latest`` record per series and epiweek, partitioned by series.

    Partitions are bounded in size, allowing for each series to be gap-filled to ``n_weeks`` rows.
    """
    deduplicate = partial(latest, keys=[*by, "epiweek"], order=order)
    return deduplicate(partition_raw_series(records, by, deduplicate, n_weeks))


def target_series(records: DataFrame, value_col: str = "ili") -> DataFrame:
    """Return ``region_code, epiweek, issue`` and ``value_col`` for each week's latest revision."""
    latest_df = latest(records, ["region_code", "epiweek"], ["issue", "record_id"])
    return latest_df.select("region_code", "epiweek", "issue", value_col)


def filter_epiweeks(df: DataFrame, weeks: Selector) -> DataFrame:
    """Keep rows whose epiweek matches ``weeks``."""
    return df.filter(matches_selector("epiweek", weeks))


def filter_time_range(
    df: DataFrame,
    time_col: str,
    start: date | None = None,
    end: date | None = None,
    closed: str = "both",
) -> DataFrame:
    """Keep rows in ``[start, end]``, or in ``(start, end]`` with ``closed="right"``."""
    if closed not in ("both", "right"):
        raise ValueError(f"closed must be 'both' or 'right': {closed!r}")
    time = col(time_col)
    data_type = df.schema[time_col].dataType
    if start is not None:
        lower_bound = lit(start.isoformat()).cast(data_type)
        df = df.filter(time >= lower_bound if closed == "both" else time > lower_bound)
    return (
        df if end is None else df.filter(time <= lit(end.isoformat()).cast(data_type))
    )


def outside(periods: Iterable[Span]) -> Column:
    """Return a predicate that is true when a row's epiweek is in none of ``periods``."""
    return ~any_of(period.holds() for period in periods)


def exclude_periods(df: DataFrame, periods: Iterable[Span]) -> DataFrame:
    """Keep rows whose epiweek is outside all of ``periods``."""
    return df.filter(outside(periods))


def split_by_time(df: DataFrame, train: Span, test: Span) -> DataFrame:
    """Label rows ``train`` or ``test`` in ``split``. A week in both ranges appears twice."""
    labels = array(when(train.holds(), "train"), when(test.holds(), "test"))
    return df.withColumn("split", explode(array_compact(labels)))


def select_series(
    df: DataFrame, names: DataFrame | Selector, key_col: str = "article"
) -> DataFrame:
    """Keep the series in ``names``. No broadcast hint is added, as ``names`` may be too large."""
    if isinstance(names, DataFrame):
        return df.join(names.select(key_col), key_col, "left_semi")
    return df.filter(matches_selector(key_col, names))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
