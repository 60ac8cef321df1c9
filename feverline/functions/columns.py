"""Small helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as the built-in functions do."""
    return col(column) if isinstance(column, str) else column


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending all values in one JVM call (``lit`` makes one per element)."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_variants(*variants: Mapping[str, Any]) -> Column:
    """Return a generator expression that explodes each input row into one row per variant.

    Each variant must map the same output column names to columns or literals.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown for filters on them.

    Catalyst pushes a filter below ``withColumn`` by inlining the column's expression, which would
    reparse a line for every predicate. Generator output is never inlined.
    """
    return df.select("*", explode_variants(columns))
