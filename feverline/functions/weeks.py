"""Epidemiological calendar utilities.

An epiweek is encoded as ``YYYYWW``. It runs Sunday to Saturday and week 1 contains 4 January, so a
year has 52 or 53 weeks. Epiweeks sort correctly but are not contiguous: subtract ``epiweek_index``
values, never epiweeks.

Many jobs rely on the fact that a table with one row per week or day has a bounded size (at most 53
or 366 rows per year), regardless of the input volume.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofyear,
    expr,
    floor,
    lit,
    make_date,
    next_day,
    sequence,
    timestamp_add,
    timestamp_seconds,
    transform,
    unix_date,
    unix_micros,
    when,
)

from feverline.functions.columns import ColumnOrName, as_column
from feverline.functions.selectors import Span, all_of

SECONDS_PER_DAY = 86_400
SEASON_FIRST_WEEK = 40


def to_epiweek(day: ColumnOrName) -> Column:
    """Convert a date or ``timestamp_ntz`` to an epiweek. The week's Wednesday determines its year."""
    wednesday = next_day(date_sub(week_ending(day, "Sat"), 7), "Wed")
    week = ((dayofyear(wednesday) + 6) / 7).cast("int")
    return F.year(wednesday) * 100 + week


def to_date_key(day: ColumnOrName) -> Column:
    """Convert a date or ``timestamp_ntz`` to an integer ``YYYYMMDD`` date key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def from_date_key(key: ColumnOrName) -> Column:
    """Convert an eight-digit ``YYYYMMDD`` date key to a date, or null if it is invalid."""
    key = as_column(key)
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    month_start = when(
        (year >= 1000) & month.between(1, 12), make_date(year, month, lit(1))
    )
    candidate_date = date_add(month_start, day - 1)
    return when(dayofmonth(candidate_date) == day, candidate_date)


def week_ending(day: ColumnOrName, weekday: str) -> Column:
    """Return the first ``weekday`` (such as ``"Sat"``) on or after a date or ``timestamp_ntz``."""
    return next_day(date_sub(as_column(day).cast("date"), 1), weekday)


def epi_year(epiweek: ColumnOrName = "epiweek") -> Column:
    """Extract the year (``YYYY``) from an epiweek."""
    return (as_column(epiweek) / 100).cast("int")


def epiweek_start(
    epiweek: ColumnOrName = "epiweek", convention: str = "mmwr"
) -> Column:
    """Return the Sunday that starts an epiweek under the given convention.

    ``"mmwr"`` gives the actual start date. ``"strptime"`` counts from the day before the year's
    first Monday to match charts dated with ``%W``, which is a week late in some years.
    """
    day_in_week_one = {"mmwr": 4, "strptime": 6}
    if convention not in day_in_week_one:
        raise ValueError(
            f"convention must be one of {sorted(day_in_week_one)}: {convention!r}"
        )
    anchor = make_date(epi_year(epiweek), lit(1), lit(day_in_week_one[convention]))
    first_sunday = next_day(date_sub(anchor, 7), "Sun")
    return date_add(first_sunday, (as_column(epiweek).cast("int") % 100 - 1) * 7)


def epiweek_index(epiweek: ColumnOrName = "epiweek") -> Column:
    """Return a week index that is contiguous across year boundaries, including 53-week years."""
    return floor(unix_date(epiweek_start(epiweek)) / 7).cast("int")


def weeks_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar weeks from epiweek ``start`` to epiweek ``end``."""
    return epiweek_index(end) - epiweek_index(start)


def season(epiweek: ColumnOrName = "epiweek") -> Column:
    """Return the start year of the epiweek's illness season (week 40 through week 39)."""
    return epi_year(as_column(epiweek) - SEASON_FIRST_WEEK)


def epoch_to_utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(as_column(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    )


def instant_to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_ntz_to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant, regardless of the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds((as_column(timestamp) - epoch).cast("decimal(18, 6)"))


def date_sequence(first: Column, last: Column, step_days: int = 1) -> Column:
    """Return an array of dates from ``first`` to ``last``, inclusive."""
    epoch_days = sequence(unix_date(first), unix_date(last), lit(step_days))
    return transform(epoch_days, date_from_unix_date)


def epiweek_sequence(first: Column, last: Column) -> Column:
    """Return an array of epiweeks from ``first`` to ``last``, inclusive."""
    sundays = date_sequence(epiweek_start(first), epiweek_start(last), 7)
    return transform(sundays, to_epiweek)


def epiweek_to_date(epiweek: int) -> date:
    """Return an epiweek's start as a Python date, for converting job arguments."""
    year, week = divmod(epiweek, 100)
    anchor = date(year, 1, 4)
    return anchor + timedelta(days=-(anchor.isoweekday() % 7), weeks=week - 1)


def week_days(weeks: Span) -> Span:
    """Return a date range covering an epiweek range. The bounds need not be valid epiweeks."""

    def to_date_bound(epiweek: int | None, is_upper: bool) -> date | None:
        year, week = divmod(epiweek or 0, 100)
        if not date.min.year < year < date.max.year:
            return None
        week = min(max(week, 1), 53 if is_upper else 52)
        return epiweek_to_date(year * 100 + week) + timedelta(days=6 * is_upper)

    return Span(to_date_bound(weeks.first, False), to_date_bound(weeks.last, True))


def stamp_days(stamps: Span) -> Span:
    """Convert a range of ``YYYYMMDD`` keys to dates. An invalid bound leaves that side unbounded."""

    def to_date_bound(date_key: int | None) -> date | None:
        try:
            return date.fromisoformat(f"{date_key or 0:08d}")
        except ValueError:
            return None

    return Span(to_date_bound(stamps.first), to_date_bound(stamps.last))


def in_date_range(time_col: str, dates: Span) -> Column:
    """Build a date range filter on a ``timestamp_ntz`` column that supports predicate pushdown."""
    first, last = (lit(bound).cast("date") for bound in (dates.first, dates.last))
    conditions = [col(time_col) >= first.cast("timestamp_ntz")] if dates.first else []
    conditions += (
        [col(time_col) < date_add(last, 1).cast("timestamp_ntz")] if dates.last else []
    )
    return all_of(conditions)


def last_epiweek(year: int) -> int:
    """Return the last epiweek of an epi-year (week 52 or 53)."""
    return (
        year * 100
        + (epiweek_to_date(year * 100 + 101) - epiweek_to_date(year * 100 + 1)).days
        // 7
    )


def years_to_epiweek_span(years: Span) -> Span:
    """Return the epiweek range covering a range of whole epi-years."""
    return Span(years.first * 100 + 1, last_epiweek(years.last))


def epiweeks_in(weeks: Span) -> list[int]:
    """List all epiweeks in a range."""
    years = range(weeks.first // 100, weeks.last // 100 + 1)
    yearly_ranges = (range(year * 100 + 1, last_epiweek(year) + 1) for year in years)
    return [
        week for year_weeks in yearly_ranges for week in year_weeks if week in weeks
    ]


def leap_weeks(weeks: Span) -> list[int]:
    """List the epiweeks in a range whose week number is 53."""
    return [week for week in epiweeks_in(weeks) if week % 100 == 53]
