"""Correlate series with a target and select the most highly correlated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feverline.functions.statistics import Moments
from feverline.operators.ordering import ranking_order, top_k


def correlate_series(
    pairs: DataFrame,
    by: Sequence[str],
    x: str,
    y: str = "ili",
    where: Column | None = None,
) -> DataFrame:
    """Return each series' complete-pair count ``n_weeks`` and Pearson ``r``, even with no pairs."""
    moments = Moments.of(x, y, where)
    return pairs.groupBy(*by).agg(moments.n.alias("n_weeks"), moments.r.alias("r"))


def filter_valid_correlations(correlations: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Keep non-null correlations computed from at least ``min_weeks`` weeks."""
    return correlations.filter(col("r").isNotNull() & (col("n_weeks") >= min_weeks))


def top_correlated(
    correlations: DataFrame, k: int, by: Sequence[str] = (), key: str = "article"
) -> DataFrame:
    """Return the top ``k`` series per group by signed ``r``, ranked in ``<key>_rank``."""
    return top_k(correlations, ranking_order("r", key), k, f"{key}_rank", by)
