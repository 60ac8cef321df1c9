"""Rank articles by the correlation between their views and influenza-like illness (ILI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from feverline.functions.columns import explode_variants, literal_array
from feverline.functions.selectors import Span
from feverline.functions.statistics import Moments
from feverline.operators.correlation import (
    correlate_series,
    top_correlated,
    filter_valid_correlations,
)
from feverline.operators.joins import align_with_target, broadcast_if_small
from feverline.operators.records import exclude_periods, select_series, filter_epiweeks
from feverline.plans.inputs import Inputs
from feverline.plans.panels.study import source_signals, study_panels
from feverline.plans.panels.weekly import weekly_panel
from feverline.plans.periods import (
    ARCHIVE_WEEKS,
    MIN_WEEKS,
    PANDEMIC,
    feed_weeks,
    is_outside_noisy_periods,
)

TOP_ARTICLES = 10
TOP_PER_GROUP = 5
N_CANDIDATES = 50
RANKING_COLUMNS = ["article", "article_rank", "r", "n_weeks"]


def top_correlated_articles(
    spark: SparkSession,
    data_dir: str,
    weeks: Span = ARCHIVE_WEEKS,
    k: int = TOP_ARTICLES,
    excluded: Sequence[Span] = (),
    source: str = "weekly",
) -> DataFrame:
    """Return the top ``k`` articles by correlation of views with national ILI over ``weeks``.

    ``source`` selects the ``weekly`` feed for watchlist articles, or the archive's ``hourly`` or
    ``relative`` views. Weeks in the ``excluded`` periods are filtered out.
    """
    inputs = Inputs(spark, data_dir)
    if source == "weekly":
        panel = weekly_panel(inputs, feed_weeks(weeks)).withColumnRenamed(
            "view_count", "x"
        )
        pairs = align_with_target(panel, inputs.national_ili())
    else:
        pairs = source_signals(inputs, source, [weeks])
    pairs = exclude_periods(filter_epiweeks(pairs, weeks), excluded)
    return top_correlated(correlate_series(pairs, ["article"], "x"), k).select(
        *RANKING_COLUMNS
    )


def article_ili_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each article's observed views with national ILI, with and without noisy periods."""
    overall = Moments.of("view_count", "ili")
    quiet = Moments.of("view_count", "ili", is_outside_noisy_periods())
    return (
        Inputs(spark, data_dir)
        .counts_with_ili()
        .groupBy("article")
        .agg(
            overall.n.alias("n_all"),
            overall.r.alias("r_all"),
            quiet.n.alias("n_quiet"),
            quiet.r.alias("r_quiet"),
        )
    )


def compare_exclusions(signals: DataFrame, k: int, **scenarios: Column) -> DataFrame:
    """Return the top ``k`` articles per source and scenario, where each scenario is a row filter.

    All scenarios are aggregated in a single pass, so the signals are read once and not duplicated.
    """
    moments = {
        name: Moments.of("x", "ili", condition) for name, condition in scenarios.items()
    }
    aggregated = signals.groupBy("source", "article").agg(
        *(value.as_struct().alias(name) for name, value in moments.items())
    )
    variants = (
        {"scenario": name, "n_weeks": col(name)["n"], "r": Moments.from_struct(name).r}
        for name in scenarios
    )
    correlations = aggregated.select("source", "article", explode_variants(*variants))
    ranked = top_correlated(correlations, k, ["scenario", "source"])
    return ranked.select("scenario", "source", *RANKING_COLUMNS)


def noise_exclusion_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's top five correlations as the noisy periods are successively excluded."""
    source = col("source")
    in_shared_weeks = Span(200801, 201401).holds()
    ranked = compare_exclusions(
        study_panels(spark, data_dir),
        TOP_PER_GROUP,
        all_weeks=(source == "weekly") | Span(200750, 201401).holds(),
        no_pandemic=in_shared_weeks & ~PANDEMIC.holds(),
        quiet=in_shared_weeks & is_outside_noisy_periods(),
    )
    return ranked.filter((col("scenario") != "all_weeks") | (source != "relative"))


def regional_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top five articles by correlation with its ILI outside noisy periods."""
    inputs = Inputs(spark, data_dir)
    # The counts are already partitioned by article, so the join's fan-out needs no shuffle.
    counts = inputs.weekly_counts().filter(is_outside_noisy_periods()).dropna()
    pairs = counts.join(broadcast_if_small(inputs.regional_ili().dropna()), "epiweek")
    correlations = correlate_series(pairs, ["region_code", "article"], "view_count")
    ranked = top_correlated(
        filter_valid_correlations(correlations, MIN_WEEKS),
        TOP_PER_GROUP,
        ["region_code"],
    )
    return ranked.select("region_code", *RANKING_COLUMNS)


def candidate_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the top 50 articles to detect redundant predictors.

    Candidates are selected first, so there are at most 1,225 pairs regardless of feed size.
    """
    inputs = Inputs(spark, data_dir)
    pairs = inputs.counts_with_ili().filter(is_outside_noisy_periods())
    correlations = filter_valid_correlations(
        correlate_series(pairs, ["article"], "view_count"), MIN_WEEKS
    )
    names = [
        row.article for row in top_correlated(correlations, N_CANDIDATES).collect()
    ]
    counts = select_series(inputs.weekly_counts(), names).filter(
        is_outside_noisy_periods()
    )
    right_names = F.filter(
        literal_array(names, "string"), lambda name: name > col("article_a")
    )
    left = counts.toDF("article_a", "epiweek", "a").withColumn(
        "article_b", explode(right_names)
    )
    joined = left.join(
        counts.toDF("article_b", "epiweek", "b"), ["article_b", "epiweek"], "left"
    )
    return correlate_series(joined, ["article_a", "article_b"], "a", "b")
