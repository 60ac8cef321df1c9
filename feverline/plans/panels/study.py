"""Model inputs: view panels scaled into the feature ``x`` and joined with the target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feverline.functions.selectors import Span
from feverline.operators.joins import align_with_target
from feverline.operators.records import select_series, union_by_name
from feverline.operators.rollups import epiweek_sums
from feverline.operators.scaling import (
    PROJECT_TOTAL,
    minmax_normalize,
    relative_to_total,
)
from feverline.plans.inputs import Inputs
from feverline.plans.panels.hourly import archive_weeks, hourly_panel
from feverline.plans.panels.weekly import weekly_panel
from feverline.plans.periods import feed_weeks, is_outside_noisy_periods, noise_period


def scaled_signals(panel: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``article, epiweek, x, ili`` with counts min-max scaled per article over all weeks."""
    scaled = minmax_normalize(panel, ["article"], x="view_count")
    return align_with_target(scaled.select("article", "epiweek", "x"), target)


def relative_signals(panel: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``article, epiweek, x, ili`` with each count as a share of the project total."""
    shares = relative_to_total(panel).withColumnRenamed("project_share", "x")
    return align_with_target(shares.select("article", "epiweek", "x"), target)


def quiet_weekly_signals(inputs: Inputs, *ranges: Span) -> DataFrame:
    """Return the scaled weekly panel excluding noisy periods, used to fit most models."""
    return source_signals(inputs, "weekly", ranges).filter(is_outside_noisy_periods())


def source_signals(
    inputs: Inputs,
    source: str,
    ranges: Sequence[Span],
    articles: Sequence[str] | None = None,
) -> DataFrame:
    """Build the ``weekly``, ``hourly`` or ``relative`` signals, optionally only for ``articles``.

    The result covers the study period, or all available weeks if ``ranges`` extend beyond it.
    """
    target = inputs.national_ili()
    if source == "weekly":
        return scaled_signals(
            weekly_panel(inputs, feed_weeks(*ranges), articles), target
        )
    if source not in ("hourly", "relative"):
        raise ValueError(f"source must be 'weekly', 'hourly' or 'relative': {source!r}")
    hourly = inputs.hourly_articles()
    if articles is not None:
        hourly = select_series(
            hourly, [*articles, *[PROJECT_TOTAL] * (source == "relative")]
        )
    panel = epiweek_sums(hourly, ["article"], archive_weeks(inputs, *ranges))
    return (scaled_signals if source == "hourly" else relative_signals)(panel, target)


def union_sources(**signals: DataFrame) -> DataFrame:
    """Union the signal DataFrames, labeling each with its keyword name in a ``source`` column."""
    labeled_dfs = (
        df.select(lit(name).alias("source"), "*") for name, df in signals.items()
    )
    return union_by_name(*labeled_dfs)


def study_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the weekly, hourly and relative signals, with ``noise_period`` and ``ili`` columns."""
    inputs = Inputs(spark, data_dir)
    hourly = hourly_panel(inputs)
    target = inputs.national_ili()
    signals = union_sources(
        weekly=scaled_signals(weekly_panel(inputs), target),
        hourly=scaled_signals(hourly, target),
        relative=relative_signals(hourly, target),
    )
    period = noise_period().alias("noise_period")
    return signals.select("source", "article", "epiweek", "x", period, "ili")
