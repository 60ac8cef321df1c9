"""Time periods used in the influenza study."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from feverline.functions.selectors import UNBOUNDED_SPAN, Span
from feverline.operators.records import outside

STUDY_YEARS = Span(2008, 2016)
FEED_WEEKS = Span(200750, 201652)
ARCHIVE_WEEKS = Span(200750, 201409)

# Default chronological train/test split.
TRAIN_WEEKS = Span(200801, 201352)
TEST_WEEKS = Span(201401, 201652)

# Periods in which page views were driven by news coverage rather than illness.
PANDEMIC = Span(200914, 200939)
PRESEASON = Span(201250, 201310)
NOISY_PERIODS = (PANDEMIC, PRESEASON)

# At least a year of data is needed to detect seasonality.
MIN_WEEKS = 52


def feed_weeks(*ranges: Span) -> Span:
    """Return ``FEED_WEEKS``, or an unbounded span if ``ranges`` exceed it."""
    return FEED_WEEKS if FEED_WEEKS.covers(*ranges) else UNBOUNDED_SPAN


def is_outside_noisy_periods() -> Column:
    """Return whether a row's epiweek is outside the noisy periods."""
    return outside(NOISY_PERIODS)


def noise_period() -> Column:
    """Return the name of the noisy period containing a row's epiweek, or null."""
    return when(PANDEMIC.holds(), "pandemic").when(PRESEASON.holds(), "preseason")
