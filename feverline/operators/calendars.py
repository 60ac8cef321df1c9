"""Calendar tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
)

from feverline.functions.selectors import Span
from feverline.functions.weeks import (
    epi_year,
    epiweek_sequence,
    epiweek_start,
    to_epiweek,
)


def epiweek_calendar(spark: SparkSession, years: Span) -> DataFrame:
    """Return ``epiweek, epi_year, week_start, week_end`` for every week of the given epi-years."""
    return _expand_years_to_weeks(
        spark.range(years.first, years.last + 1, numPartitions=1).toDF("year")
    )


def build_covering_calendar(df: DataFrame) -> DataFrame:
    """Build an ``epiweek_calendar`` from the earliest to the latest epi-year in ``df``."""
    years = sequence(epi_year(F.min("epiweek")), epi_year(F.max("epiweek")))
    return _expand_years_to_weeks(
        df.agg(years.alias("years")).select(explode("years").alias("year"))
    )


def epi_year_ranges(calendar: DataFrame) -> DataFrame:
    """Return ``epi_year, first_epiweek, last_epiweek`` for each year of a calendar."""
    return calendar.groupBy("epi_year").agg(
        F.min("epiweek").alias("first_epiweek"), F.max("epiweek").alias("last_epiweek")
    )


def closed_intervals(calendar: DataFrame, end_time: str = "23:00:00") -> DataFrame:
    """Return each week's ``starts_at`` (Sunday 00:00) and ``ends_at`` (Saturday at ``end_time``).

    The default ends at the start of the week's last hour, which suits hourly data. Events later in
    that hour fall outside every interval.
    """
    ends_at = concat_ws(" ", col("week_end").cast("string"), lit(end_time))
    return calendar.select(
        "epiweek",
        "week_start",
        col("week_start").cast("timestamp_ntz").alias("starts_at"),
        ends_at.cast("timestamp_ntz").alias("ends_at"),
    )


def _expand_years_to_weeks(years: DataFrame) -> DataFrame:
    first_week = col("year").cast("int") * 100 + 1
    last_week = to_epiweek(date_sub(epiweek_start(first_week + 100), 1))
    return years.select(
        explode(epiweek_sequence(first_week, last_week)).alias("epiweek")
    ).select(
        "epiweek",
        epi_year().alias("epi_year"),
        epiweek_start().alias("week_start"),
        date_add(epiweek_start(), 6).alias("week_end"),
    )
