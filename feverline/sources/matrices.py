"""Read wide hourly CSV exports: a ``timestamp`` column followed by one column per series.

Each file has its own header, so a single ``read.csv`` cannot load them all. Instead, lines are
split into cells and matched to the header by position, which reads any number of files in one scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    when,
)

from feverline.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_no_pushdown,
)
from feverline.functions.text import parse_csv_fields, parse_iso_timestamp, parse_number
from feverline.operators.joins import broadcast_if_small, lookup_join
from feverline.sources.archive import repartition_small_input
from feverline.sources.lines import read_lines
from feverline.storage.scratch import checkpoint

# Decimal addition is exact, so a truncated sum does not depend on the aggregation order.
CELL_TYPE = "decimal(38, 18)"
# Matches a cell with more integer or fractional digits than CELL_TYPE can hold.
_OVERLONG_CELL = (
    r',"?-?(0*+[0-9]{21,}+(\.[0-9]+)?|[0-9]++\.[0-9]{18}0*+[0-9]+)"?(,|\r?$)'
)


class HourlyMatrices:
    """Hourly exports parsed from ``lines``, a DataFrame of ``file_name, line_no, raw_line``."""

    def __init__(self, lines: DataFrame):
        self._headers = checkpoint(_headers(lines))
        header_info = self._headers.select(
            "file_name", "header_no", size("names").alias("width")
        )
        lines = repartition_small_input(lines, "file_name", "line_no")
        body = lookup_join(lines, header_info, ["file_name"], spread_by=["line_no"])
        body = with_columns_no_pushdown(
            body.filter("line_no > header_no"), fields=parse_csv_fields("raw_line")
        )
        body = with_columns_no_pushdown(
            body, hour_ts=parse_iso_timestamp(get("fields", 0))
        )
        bad_field_count = size("fields") != col("width")
        bad_timestamp = isnull("hour_ts")
        reason = when(bad_field_count, "field_count").when(
            bad_timestamp, "bad_timestamp"
        )
        self._body = body.withColumn("reason", reason)

    def malformed_lines(self) -> DataFrame:
        """Return lines that could not be fully parsed, each with a ``reason``.

        Lines flagged ``field_count`` or ``bad_timestamp`` are excluded from sums. Lines flagged
        ``overlong_cell`` are still included: the cell is truncated to 18 decimal places, or
        ignored if it has more than 20 integer digits.
        """
        overlong_reason = when(col("raw_line").rlike(_OVERLONG_CELL), "overlong_cell")
        malformed = self._body.withColumn("reason", coalesce("reason", overlong_reason))
        malformed = malformed.filter(col("reason").isNotNull())
        return malformed.select("file_name", "line_no", "raw_line", "reason")

    def sums(self, period: ColumnOrName = "hour_ts") -> DataFrame:
        """Sum each series by period of ``hour_ts`` into ``file_name, series_name, period, views``.

        Lines with a null period are dropped, and ``views`` is null if no cell is numeric. Cells
        are aggregated before joining the series names, so only the sums are shuffled.
        """
        cells = (
            with_columns_no_pushdown(
                self._body.filter(isnull("reason")), period=as_column(period)
            )
            .filter(col("period").isNotNull())
            .select(
                "file_name", "period", posexplode("fields").alias("position", "cell")
            )
            .filter("position > 0")
        )
        sums = cells.groupBy("file_name", "position", "period").agg(
            F.sum(_cell_value(col("cell"))).alias("views")
        )
        series_names = self._headers.select(
            "file_name", posexplode("names").alias("position", "series_name")
        )
        series_sums = sums.join(series_names, ["file_name", "position"])
        return series_sums.select("file_name", "series_name", "period", "views")


def _cell_value(cell: Column) -> Column:
    """Parse a cell as a decimal. Truncate excess decimal places first, since a cast would round."""
    truncated = regexp_replace(cell, r"(\.[0-9]{18})[0-9]+", "$1")
    return parse_number(
        when(octet_length(cell) > 20, truncated).otherwise(cell), CELL_TYPE
    )


def _headers(lines: DataFrame) -> DataFrame:
    """Extract each file's first line as ``header_no`` and ``names`` without sorting the lines."""
    header_keys = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    headers = lines.join(
        broadcast_if_small(checkpoint(header_keys)),
        ["file_name", "line_no"],
        "left_semi",
    )
    return headers.distinct().select(
        "file_name",
        col("line_no").alias("header_no"),
        parse_csv_fields("raw_line").alias("names"),
    )


def read_hourly_matrix(spark: SparkSession, path: str) -> HourlyMatrices:
    """Read a single export, a directory of exports or an archive of their lines."""
    return HourlyMatrices(read_lines(spark, path, "matrix_lines"))
