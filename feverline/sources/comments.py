"""Read forum comments from CSV files with a header, quoted multiline text and Unix timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, timestamp_seconds, when
from pyspark.sql.types import StructType

from feverline.functions.selectors import Span
from feverline.functions.weeks import epoch_to_utc_date
from feverline.sources.archive import (
    CSV_FILES,
    SCHEMAS,
    file_stream_reader,
    is_archive,
    read_archive,
    read_archive_stream,
)

# Fail the read on a mismatched header instead of silently misaligning that file's columns.
CSV_DIALECT = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}

# Epoch seconds for years 1 to 9999. Out-of-range values, such as epoch milliseconds, are invalid.
VALID_EPOCH_SECONDS = Span(-62_135_596_800, 253_402_300_799)


def read_event_log(
    spark: SparkSession, path: str, time_col: str = "created_utc"
) -> DataFrame:
    """Read comments, matching columns by header. Missing columns and failed casts become null.

    Spark's CSV reader also normalizes the file's line endings to line feeds inside quoted text.
    """
    if is_archive(path):
        return read_archive(spark, path, "forum_comments")
    raw_comments = spark.read.csv(
        path, pathGlobFilter=CSV_FILES, recursiveFileLookup=True, **CSV_DIALECT
    )
    return _cast_to_schema(raw_comments.withColumn("created_utc", col(time_col)))


def read_event_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream new comment files from a directory. Each must have the six standard columns."""
    if is_archive(path):
        return read_archive_stream(spark, path, "forum_comments")
    column_names = StructType.fromDDL(SCHEMAS["forum_comments"]).names
    reader = file_stream_reader(spark).schema(
        ", ".join(f"{name} string" for name in column_names)
    )
    return _cast_to_schema(
        reader.options(**CSV_DIALECT).csv(path, pathGlobFilter=CSV_FILES)
    )


def with_event_time(comments: DataFrame) -> DataFrame:
    """Add the ``created_at`` timestamp and its UTC ``day``; both are null if out of range."""
    epoch_seconds = when(_has_valid_time(), col("created_utc"))
    time_cols = {
        "created_at": timestamp_seconds(epoch_seconds),
        "day": epoch_to_utc_date(epoch_seconds),
    }
    return comments.withColumns(time_cols)


def comments_with_valid_time(comments: DataFrame) -> DataFrame:
    """Return comments with a valid timestamp, adding the ``with_event_time`` columns."""
    return with_event_time(comments.filter(_has_valid_time()))


def untimed_comments(comments: DataFrame) -> DataFrame:
    """Return comments whose timestamp is null or out of range."""
    return comments.filter(isnull("created_utc") | ~_has_valid_time())


def _has_valid_time() -> Column:
    return VALID_EPOCH_SECONDS.holds("created_utc")


def _cast_to_schema(raw_comments: DataFrame) -> DataFrame:
    input_cols = set(raw_comments.columns)
    return raw_comments.select(
        *(
            (col(field.name) if field.name in input_cols else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(SCHEMAS["forum_comments"])
        )
    )
