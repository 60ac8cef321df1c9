"""Stability of the articles' ILI correlation rankings across time periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, first, lit

from feverline.functions.columns import explode_variants
from feverline.functions.selectors import Span
from feverline.functions.weeks import SEASON_FIRST_WEEK, season
from feverline.operators.correlation import correlate_series, filter_valid_correlations
from feverline.operators.ordering import ranking_order, number_rows
from feverline.operators.records import exclude_periods
from feverline.plans.inputs import Inputs
from feverline.plans.periods import NOISY_PERIODS
from feverline.plans.signals.correlations import TOP_PER_GROUP
from feverline.storage.scratch import checkpoint

MIN_RANGE_WEEKS = 20


def article_rank_stability(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[Span] = (),
    excluded: Sequence[Span] = NOISY_PERIODS,
    top: int = TOP_PER_GROUP,
    only_top: bool = False,
) -> DataFrame:
    """Rank articles by correlation with ILI within each range (default: each season).

    An article needs at least 20 observed weeks and nonzero variance in a range to be ranked.
    ``previous_rank`` is its rank in the preceding range, and ``n_top`` counts all ranges in which
    its rank is at most ``top``. If ``only_top`` is set, only those top-ranked rows are returned.
    """
    pairs = exclude_periods(Inputs(spark, data_dir).counts_with_ili(), excluded)
    if ranges:
        range_variants = (
            {
                "stretch": index,
                "range_start": lit(span.first).cast("int"),
                "within": span.holds(),
            }
            for index, span in enumerate(ranges)
        )
        pairs = pairs.select("*", explode_variants(*range_variants)).filter("within")
    else:
        season_start = season() * 100 + SEASON_FIRST_WEEK
        pairs = pairs.withColumns({"stretch": season(), "range_start": season_start})
    correlations = correlate_series(
        pairs, ["stretch", "range_start", "article"], "view_count"
    )
    eligible = checkpoint(filter_valid_correlations(correlations, MIN_RANGE_WEEKS))
    ranked = number_rows(
        eligible, ranking_order("r", "article"), "article_rank", ["stretch"]
    )
    article_window = Window.partitionBy("article")
    prev_rank = first("article_rank").over(
        article_window.orderBy("stretch").rangeBetween(-1, -1)
    )
    is_top = col("article_rank") <= top
    stability_cols = {
        "previous_rank": prev_rank,
        "n_top": count_if(is_top).over(article_window),
    }
    rank_history = ranked.withColumns(stability_cols).drop("stretch")
    return rank_history.filter(is_top) if only_top else rank_history
