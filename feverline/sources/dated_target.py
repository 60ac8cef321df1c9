"""Read the headerless ground-truth file, which has a date and a weighted illness rate per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, max_by, size, split, when

from feverline.functions.text import parse_iso_date, parse_number, strip_trailing_cr
from feverline.sources.lines import read_lines


def read_dated_target(spark: SparkSession, path: str) -> DataFrame:
    """Read ``week_end, wili``, keeping the last line per date. Non-numeric values become null."""
    lines = _read_parsed_lines(spark, path).filter(col("week_end").isNotNull())
    return lines.groupBy("week_end").agg(max_by("wili", "line_no").alias("wili"))


def malformed_target_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``line_no, raw_line`` for lines with an invalid date or the wrong field count."""
    return (
        _read_parsed_lines(spark, path)
        .filter(isnull("week_end"))
        .select("line_no", "raw_line")
    )


def _read_parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path, "dated_target_lines", names="*")
    fields = split(strip_trailing_cr("raw_line"), ",")
    week_end = when(size(fields) == 2, parse_iso_date(get(fields, 0)))
    return lines.withColumns(
        {"week_end": week_end, "wili": parse_number(get(fields, 1))}
    )
