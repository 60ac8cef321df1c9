"""Selectors: a single value, an inclusive range, or a list that mixes both."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from feverline.functions.columns import ColumnOrName, as_column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


@dataclass(frozen=True)
class Span:
    """An inclusive range. Reversed bounds are swapped; ``None`` means unbounded on that side."""

    first: Any = None
    last: Any = None

    def __post_init__(self):
        first, last = self.first, self.last
        if first is not None and last is not None and last < first:
            object.__setattr__(self, "first", last)
            object.__setattr__(self, "last", first)

    def __contains__(self, value) -> bool:
        meets_lower_bound = self.first is None or self.first <= value
        return meets_lower_bound and (self.last is None or value <= self.last)

    def covers(self, *others: Self) -> bool:
        """Return whether this range fully contains all the given ranges."""
        return all(
            bound is None if other_bound is None else other_bound in self
            for other in others
            for bound, other_bound in (
                (self.first, other.first),
                (self.last, other.last),
            )
        )

    def holds(self, column: ColumnOrName = "epiweek") -> Column:
        """Build a range filter on the column that supports predicate pushdown."""
        value = as_column(column)
        bounds = ((operator.ge, self.first), (operator.le, self.last))
        return all_of(
            op(value, lit(bound)) for op, bound in bounds if bound is not None
        )


UNBOUNDED_SPAN = Span()

Selector = int | str | Span | Iterable[int | str | Span]


def selector_items(selector: Selector) -> list:
    """Normalize a selector to a list of values and ranges."""
    if isinstance(selector, DataFrame):
        raise TypeError("a DataFrame cannot stand for a list of values here")
    return [selector] if isinstance(selector, int | str | Span) else list(selector)


def matches_selector(column: ColumnOrName, selector: Selector) -> Column:
    """Build a predicate that matches the column against any of the selector's values or ranges."""
    items = selector_items(selector)
    conditions = [item.holds(column) for item in items if isinstance(item, Span)]
    if values := [item for item in items if not isinstance(item, Span)]:
        conditions.append(as_column(column).isin(values))
    return any_of(conditions)
