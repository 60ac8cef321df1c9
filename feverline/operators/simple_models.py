"""Simple linear regression per series, fitted and evaluated using only aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from feverline.functions.columns import with_columns_no_pushdown
from feverline.functions.selectors import Span
from feverline.functions.statistics import Moments
from feverline.functions.weeks import epiweek_index
from feverline.operators.ordering import ranking_order, number_rows, top_k
from feverline.operators.panels import shift_series
from feverline.storage.scratch import checkpoint


def fit_per_series(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    train: Span,
    test: Span,
    offset: int = 0,
    y: str = "ili",
) -> DataFrame:
    """Regress ``y`` on ``x`` lagged by ``offset`` rows, separately for each series.

    Returns ``n_train, n_test, slope, intercept, mse, r2``. The test error is derived from the test
    set's moments, so fitting and scoring share one aggregation and predictions are never joined
    back to the panel.
    """
    train_moments = Moments.of(x, y, train.holds())
    test_moments = Moments.of(x, y, test.holds())
    moments_df = (
        shift_series(df, by, x, offset)
        .groupBy(*by)
        .agg(
            train_moments.as_struct().alias("fitted"),
            test_moments.as_struct().alias("tested"),
        )
    )
    return _score_linear_fits(moments_df, by)


def cross_validate(
    df: DataFrame, by: Sequence[str], x: str, fold_col: str, y: str = "ili"
) -> DataFrame:
    """Return the ``fit_per_series`` columns for each fold, trained on the series' other folds.

    Moments are computed once per fold (e.g. a season) and then pooled for training.
    """
    folds_df = (
        df.dropna(subset=[x, y])
        .groupBy(*by, fold_col)
        .agg(Moments.of(x, y).as_struct().alias("tested"))
        .withColumn(
            "folds",
            collect_list(struct(fold_col, "tested")).over(Window.partitionBy(*by)),
        )
        .filter(size("folds") > 1)
    )
    train_folds = F.filter("folds", lambda fold: fold[fold_col] != col(fold_col))[
        "tested"
    ]
    pooled_df = with_columns_no_pushdown(folds_df, fitted=Moments.pooled(train_folds))
    return _score_linear_fits(pooled_df, [*by, fold_col])


def rolling_predictions(
    df: DataFrame,
    by: Sequence[str],
    count_col: str,
    window_weeks: int,
    min_pairs: int,
    y: str = "ili",
    keep_unfitted: bool = False,
) -> DataFrame:
    """Add ``predicted`` from a rolling regression on the prior ``window_weeks`` calendar weeks.

    The predicted week may have a null ``y``. Rows with fewer than ``min_pairs`` complete pairs in
    their window are dropped, or get a null prediction with ``keep_unfitted``. Rolling sums are
    differences of cumulative sums, so the cost is independent of the window length. ``count_col``
    must hold integers: all large terms are summed as integers, which keeps the differences exact
    after a spike has left the window.
    """
    window = Window.partitionBy(*by).orderBy("week_no")
    # Use the same ordering as the cumulative sums so that both windows share one sort.
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekly_df = df.dropna(subset=[count_col]).withColumn("week_no", epiweek_index())
    weekly_df = weekly_df.withColumn(
        "dx", col(count_col) - F.min(count_col).over(full_window)
    )

    def rolling_sum(value: Column) -> Column:
        paired_value = when(isnotnull(y), value)
        cumulative_sum, expired_sum = (
            F.sum(paired_value).over(
                window.rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (-1, -window_weeks - 1)
        )
        return cumulative_sum - coalesce(expired_sum, lit(0))

    dx = col("dx")
    dx_decimal = col("dx").cast("decimal(19, 0)")
    product = dx * col(y)
    sums = weekly_df.select(
        "*",
        rolling_sum(lit(1)).alias("n"),
        rolling_sum(dx).alias("sx"),
        rolling_sum(dx_decimal * dx_decimal).alias("sxx"),
        rolling_sum(col(y)).alias("sy"),
        (rolling_sum(floor(product)) + rolling_sum(product - floor(product))).alias(
            "sxy"
        ),
    )
    n, sx, sxx, sy, sxy = map(col, ("n", "sx", "sxx", "sy", "sxy"))
    denominator = (sxx * n - sx.cast("decimal(19, 0)") * sx).cast("double")
    slope = coalesce(try_divide(sxy * n - sy * sx, denominator), lit(0.0))
    predicted = (sy + slope * (dx * n - sx)) / n
    has_min_pairs = n >= max(min_pairs, 1)
    if keep_unfitted:
        return sums.select(
            *df.columns, when(has_min_pairs, predicted).alias("predicted")
        )
    return sums.filter(has_min_pairs).select(*df.columns, predicted.alias("predicted"))


def rank_models(
    fits: DataFrame,
    k: int | None = None,
    by: Sequence[str] = (),
    key_col: str = "article",
) -> DataFrame:
    """Add ``model_rank`` by test ``r2`` within each group, keeping only the top ``k`` if given."""
    order = ranking_order("r2", key_col)
    if k is None:
        # Checkpoint first: range partitioning samples its input, which would fit every model twice.
        return number_rows(checkpoint(fits), order, "model_rank", by)
    return top_k(fits, order, k, "model_rank", by)


def _score_linear_fits(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    train_moments = Moments.from_struct("fitted")
    test_moments = Moments.from_struct("tested")
    return moments_df.withColumn("mse", test_moments.mse_of(train_moments)).select(
        *keys,
        train_moments.n.alias("n_train"),
        test_moments.n.alias("n_test"),
        train_moments.slope.alias("slope"),
        train_moments.intercept.alias("intercept"),
        "mse",
        test_moments.r2_of("mse").alias("r2"),
    )
