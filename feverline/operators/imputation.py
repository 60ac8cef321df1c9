"""Impute missing values in a complete panel using exact medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from feverline.functions.selectors import Span
from feverline.functions.weeks import epi_year, leap_weeks
from feverline.operators.panels import with_series_stats


def impute_median(
    panel: DataFrame, by: Sequence[str], value: str, truncate: bool = False
) -> DataFrame:
    """Replace nulls with the series median, averaging the middle two values for even counts.

    With ``truncate``, the result is a bigint truncated toward zero. An all-null series stays null.
    """
    median = F.median(value).over(Window.partitionBy(*by))
    dtype = "bigint" if truncate else "double"
    return panel.withColumn(value, coalesce(col(value).cast(dtype), median.cast(dtype)))


def impute_median_tiered(panel: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Impute nulls with the series' epi-year median, falling back to its overall median.

    The overall median includes values imputed in the first pass. Imputed values are truncated to
    bigint once, at the end.
    """
    yearly = panel.withColumns({"fill": col(value), "fill_year": epi_year()})
    yearly = impute_median(yearly, [*by, "fill_year"], "fill")
    overall = impute_median(yearly, by, "fill")
    imputed = coalesce(col(value).cast("bigint"), col("fill").cast("bigint"))
    return overall.withColumn(value, imputed).select(*panel.columns)


def fill_week53(
    panel: DataFrame,
    by: Sequence[str],
    value: str,
    weeks: Span,
    overwrite: bool = False,
) -> DataFrame:
    """Impute each week 53 within ``weeks``, since feeds often omit it.

    Each imputed value is the untruncated median of the series' earlier input values, and is flagged
    in ``is_week53_fill``. An existing non-null week 53 is kept unless ``overwrite`` is set.
    Any extra columns are null in the imputed rows.
    """
    epiweek = col("epiweek")
    week53s = leap_weeks(weeks)
    panel = panel.withColumn(value, col(value).cast("double"))
    extras = [
        field for field in panel.schema if field.name not in (*by, "epiweek", value)
    ]
    stats = {"first_week": F.min(epiweek)}
    for week53 in week53s:
        stats[f"median_{week53}"] = F.median(when(epiweek < week53, col(value)))
        stats[f"has_{week53}"] = bool_or((epiweek == week53) & col(value).isNotNull())

    def build_row(week, source_col, extra_cols, is_fill):
        flag = lit(is_fill).alias("is_week53_fill")
        return struct(
            week.alias("epiweek"), col(source_col).alias(value), *extra_cols, flag
        )

    # Emit the imputed rows from each series' first row to avoid another scan or shuffle.
    replaced = epiweek.isin(week53s) & (lit(overwrite) | isnull(value))
    rows = [
        when(
            ~replaced,
            build_row(epiweek, value, [field.name for field in extras], False),
        )
    ]
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in extras]
    for week53 in week53s:
        needs_fill = (epiweek == col("first_week")) & (
            lit(overwrite) | ~col(f"has_{week53}")
        )
        rows.append(
            when(
                needs_fill, build_row(lit(week53), f"median_{week53}", null_cols, True)
            )
        )
    imputed = with_series_stats(panel, by, **stats).select(*by, inline(array(*rows)))
    return imputed.filter(epiweek.isNotNull())
