"""Normalize series to comparable scales. Division by zero returns null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, try_divide, when

from feverline.functions.columns import with_columns_no_pushdown
from feverline.functions.selectors import UNBOUNDED_SPAN, Span
from feverline.operators.panels import with_series_stats

PROJECT_TOTAL = "en"


def minmax_normalize(
    panel: DataFrame,
    by: Sequence[str],
    fit_range: Span = UNBOUNDED_SPAN,
    **column_mapping: str,
) -> DataFrame:
    """Add ``(value - min) / (max - min)`` per series for each ``output_col=value_col`` keyword.

    The minimum and maximum are computed over ``fit_range`` only, so later weeks can't leak into a
    model's training data.
    """
    stats, scaled_cols = {}, {}
    for output_col, value_col in column_mapping.items():
        fit_values = when(fit_range.holds(), col(value_col))
        stats |= {
            f"{output_col}_low": F.min(fit_values),
            f"{output_col}_high": F.max(fit_values),
        }
        min_value = col(f"{output_col}_low")
        max_value = col(f"{output_col}_high")
        scaled_cols[output_col] = try_divide(
            col(value_col) - min_value, max_value - min_value
        )
    return with_series_stats(panel, by, **stats).withColumns(scaled_cols).drop(*stats)


def mean_normalize(
    panel: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``(value - mean) / (max - min)`` per series as ``output_col``."""
    stats = {
        "series_mean": avg(value_col),
        "series_low": F.min(value_col),
        "series_high": F.max(value_col),
    }
    mean, min_value, max_value = map(col, stats)
    normalized = try_divide(col(value_col) - mean, max_value - min_value)
    return (
        with_series_stats(panel, by, **stats)
        .withColumn(output_col, normalized)
        .drop(*stats)
    )


def share_of_project(panel: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``project_views`` and ``project_share`` using ``totals`` (``epiweek, view_count``).

    Missing weekly totals default to 0. The totals are aggregated to one row per week, so the
    broadcast size is bounded by the number of weeks.
    """
    weekly_totals = totals.groupBy("epiweek").agg(
        F.sum("view_count").alias("project_views")
    )
    return (
        panel.join(broadcast(weekly_totals), "epiweek", "left")
        .select(
            *panel.columns, coalesce("project_views", lit(0)).alias("project_views")
        )
        .withColumn("project_share", try_divide("view_count", "project_views"))
    )


def relative_to_total(
    panel: DataFrame, total_article: str = PROJECT_TOTAL
) -> DataFrame:
    """Apply ``share_of_project`` using the ``total_article`` rows as totals, and drop them."""
    # Block predicate pushdown for both filters so that a shuffled panel is computed only once.
    df = with_columns_no_pushdown(panel, is_total=col("article") == total_article)
    return share_of_project(
        df.filter("NOT is_total").drop("is_total"), df.filter("is_total")
    )
