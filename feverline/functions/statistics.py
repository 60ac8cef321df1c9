"""Aggregate expressions for correlation, simple linear regression and error metrics.

All of them support partial aggregation, so millions of series need only one ``groupBy``.
Undefined results are null rather than NaN, and never raise an error under ANSI mode.
"""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    sqrt,
    try_divide,
    when,
)

from feverline.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, means and centered sums of squares and cross products of ``(x, y)`` pairs.

    The sum of squares of a constant variable is exactly 0. Constants are detected by comparing min
    and max rather than with a tolerance, so floating-point noise is not mistaken for variance and
    very small real variance is preserved.
    """

    n: Column
    mean_x: Column
    mean_y: Column
    sxx: Column
    syy: Column
    sxy: Column

    @classmethod
    def of(
        cls,
        x: ColumnOrName,
        y: ColumnOrName,
        where: Column | None = None,
        over: WindowSpec | None = None,
    ) -> Self:
        """Build aggregate or window expressions over rows where both inputs are non-null."""
        x, y = _complete_pairs(x, y, where)
        mean_x, sxx = _mean_and_sum_of_squares(x, over)
        mean_y, syy = _mean_and_sum_of_squares(y, over)
        n = _apply_window(count(x), over)
        sxy = _apply_window(regr_sxy(y, x), over)
        return cls(n, mean_x, mean_y, sxx, syy, sxy)

    @classmethod
    def from_struct(cls, struct: ColumnOrName) -> Self:
        """Unpack moments from a struct column created by ``as_struct``."""
        return cls(*(as_column(struct)[field.name] for field in fields(cls)))

    @classmethod
    def pooled(cls, partials: Column) -> Column:
        """Merge an array of ``as_struct`` values into one. Each element must have ``n > 0``."""

        def merge(acc: Column, partial: Column) -> Column:
            merged = cls.from_struct(acc).merged(cls.from_struct(partial)).as_struct()
            return when(acc.isNull(), partial).otherwise(merged)

        double_fields_ddl = ", ".join(
            f"{field.name} double" for field in fields(cls)[1:]
        )
        initial_value = lit(None).cast(f"struct<n bigint, {double_fields_ddl}>")
        return F.aggregate(partials, initial_value, merge)

    def as_struct(self) -> Column:
        """Pack all six fields into a struct column."""
        return F.struct(
            *(getattr(self, field.name).alias(field.name) for field in fields(self))
        )

    def merged(self, other: Self) -> Self:
        """Merge the moments of two disjoint sets of pairs (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        other_fraction = other.n / n
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        weight = self.n * other_fraction
        return type(self)(
            n,
            self.mean_x + dx * other_fraction,
            self.mean_y + dy * other_fraction,
            self.sxx + other.sxx + dx * dx * weight,
            self.syy + other.syy + dy * dy * weight,
            self.sxy + other.sxy + dx * dy * weight,
        )

    def zero_filled(self, full: Self) -> Self:
        """Return moments over all rows of ``full`` (same ``y`` series), filling missing ``x`` with 0.

        This allows correlating a sparse series over all weeks without densifying it.
        """
        total_x = self.n * self.mean_x
        return type(self)(
            full.n,
            try_divide(total_x, full.n),
            full.mean_y,
            self.sxx + total_x * self.mean_x * try_divide(full.n - self.n, full.n),
            full.syy,
            self.sxy + total_x * (self.mean_y - full.mean_y),
        )

    @property
    def r(self) -> Column:
        """Pearson correlation; null for fewer than two pairs or if either variable is constant."""
        return try_divide(self.sxy, sqrt(self.sxx) * sqrt(self.syy))

    @property
    def slope(self) -> Column:
        """Least-squares slope of y on x; 0 if x is constant and null if there are no pairs."""
        return when(self.n > 0, coalesce(try_divide(self.sxy, self.sxx), lit(0.0)))

    @property
    def intercept(self) -> Column:
        """Intercept of the least-squares line."""
        return self.mean_y - self.slope * self.mean_x

    def predict(self, x: ColumnOrName) -> Column:
        """Predict y at ``x`` using the least-squares line."""
        return self.mean_y + self.slope * (as_column(x) - self.mean_x)

    def mse_of(self, model: Self) -> Column:
        """Compute the mean squared error on these pairs of a linear model fitted to other data."""
        slope = model.slope
        residual_var = try_divide(
            self.syy + slope * (slope * self.sxx - self.sxy * 2), self.n
        )
        bias = self.mean_y - model.predict(self.mean_x)
        return greatest(residual_var, lit(0.0)) + F.pow(bias, 2)

    def r2_of(self, mse: ColumnOrName) -> Column:
        """Compute R-squared from ``mse`` with ``mean_y`` as the baseline; null if y is constant."""
        return 1 - try_divide(as_column(mse) * self.n, self.syy)


@dataclass(frozen=True, eq=False)
class ErrorMetrics:
    """Prediction error metrics. Predictions are scored without refitting, so ``r2`` can be negative."""

    n: Column
    mse: Column
    r2: Column

    @classmethod
    def of(
        cls,
        predicted: ColumnOrName,
        actual: ColumnOrName,
        where: Column | None = None,
        over: WindowSpec | None = None,
    ) -> Self:
        """Build aggregate or window expressions over rows where both inputs are non-null."""
        moments = Moments.of(predicted, actual, where, over)
        predicted, actual = _complete_pairs(predicted, actual, where)
        mse = _apply_window(avg(F.pow(predicted - actual, 2)), over)
        return cls(moments.n, mse, moments.r2_of(mse))


def _complete_pairs(
    x: ColumnOrName, y: ColumnOrName, where: Column | None
) -> tuple[Column, Column]:
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    is_included = x.isNotNull() & y.isNotNull()
    if where is not None:
        is_included &= where
    return when(is_included, x), when(is_included, y)


def _mean_and_sum_of_squares(
    value: Column, over: WindowSpec | None
) -> tuple[Column, Column]:
    """Return the mean and centered sum of squares. Both are exact for constant input."""
    min_value = _apply_window(F.min(value), over)
    has_variance = min_value < _apply_window(F.max(value), over)
    mean = when(has_variance, _apply_window(avg(value), over)).otherwise(min_value)
    return mean, when(
        has_variance, _apply_window(regr_sxx(value, value), over)
    ).otherwise(0.0)


def _apply_window(aggregate: Column, over: WindowSpec | None) -> Column:
    return aggregate if over is None else aggregate.over(over)
