"""Read weekly CSV case reports, whose quoting and line endings vary between files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, when

from feverline.functions.columns import with_columns_no_pushdown
from feverline.functions.selectors import all_of
from feverline.functions.text import (
    parse_csv_record,
    parse_iso_date,
    parse_unsigned_integer,
    strip_trailing_cr,
)
from feverline.sources.lines import read_lines

# Expected header of a case report.
FIELDS = (
    "report_date",
    "location",
    "location_type",
    "data_field",
    "data_field_code",
    "time_period",
    "time_period_type",
    "value",
    "unit",
)
NULL_VALUES = ["", "NA"]
MALFORMED_KINDS = ["field_count", "bad_date"]


def read_case_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read all reports in a directory and classify their lines with ``parse_report_lines``."""
    return parse_report_lines(read_lines(spark, path, "case_report_lines"))


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's nine string fields into ``record`` and classify the line in ``kind``.

    The kinds are ``record``, ``header``, ``blank``, ``field_count`` and ``bad_date``.
    """
    parsed = with_columns_no_pushdown(
        lines, record=parse_csv_record("raw_line", FIELDS)
    )
    record = col("record")
    kind = (
        when(strip_trailing_cr("raw_line") == "", "blank")
        .when(record["malformed"].isNotNull(), "field_count")
        .when(parse_iso_date(record["report_date"]).isNotNull(), "record")
        .when(all_of(record[name] == name for name in FIELDS), "header")
        .otherwise("bad_date")
    )
    return with_columns_no_pushdown(parsed, kind=kind)


def case_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records, with fields cast by ``cast_report_fields``."""
    return cast_report_fields(parsed.filter(col("kind") == "record"))


def cast_report_fields(parsed: DataFrame) -> DataFrame:
    """Extract typed columns, with ``value`` as ``case_count``. Empty and ``NA`` become null."""
    record = col("record")
    typed_cols = {
        "report_date": parse_iso_date(record["report_date"]).alias("report_date"),
        "value": parse_unsigned_integer(record["value"]).alias("case_count"),
    }
    string_cols = {
        name: when(~record[name].isin(NULL_VALUES), record[name]).alias(name)
        for name in FIELDS
    }
    return parsed.select("*", *(string_cols | typed_cols).values()).drop(
        "raw_line", "record", "kind"
    )


def malformed_report_lines(parsed: DataFrame) -> DataFrame:
    """Return lines that are not records, headers or blank, each with a rejection ``reason``."""
    malformed = parsed.filter(col("kind").isin(MALFORMED_KINDS))
    return malformed.drop("record").withColumnRenamed("kind", "reason")


def header_mismatches(parsed: DataFrame) -> DataFrame:
    """Return ``file_name, first_line`` for files that do not start with the expected header."""
    first_line = min_by(struct("kind", "raw_line"), "line_no").alias("first")
    mismatched = (
        parsed.groupBy("file_name")
        .agg(first_line)
        .filter(col("first.kind") != "header")
    )
    return mismatched.select("file_name", col("first.raw_line").alias("first_line"))
