"""Input table schemas and shared readers.

An input is either the raw source files or a Parquet archive of the same content, identified by a
path ending in ``.parquet``. Readers return the schema listed here for both formats, so jobs do not
depend on the input format. Timestamps are timezone-naive and represent UTC.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feverline.storage.files import Files
from feverline.storage.tables import StoredTable

SCHEMAS = {
    "pagecount_lines": "file_path string, arrived_at timestamp_ntz, raw_line string",
    "hourly_views": "series_name string, hour_ts timestamp_ntz, view_count bigint",
    "matrix_lines": "file_name string, line_no bigint, raw_line string",
    "weekly_views": "record_id bigint, article string, epiweek int, view_count bigint",
    "watchlist_lines": "raw_line string",
    "ili_records": (
        "record_id bigint, region_code string, epiweek int, issue int, ili double, wili double"
    ),
    "feed_records": (
        "record_id bigint, feed string, signal_name string, location_code string, "
        "epiweek int, issue int, feed_value double"
    ),
    "feed_responses": (
        "response_id bigint, feed string, request_params string, fetched_at timestamp_ntz, "
        "json_body string"
    ),
    "daily_view_responses": "response_id bigint, project string, json_body string",
    "case_report_lines": "file_name string, line_no bigint, raw_line string",
    "dated_target_lines": "line_no bigint, raw_line string",
    "forum_comments": (
        "comment_id bigint, created_utc bigint, forum string, author string, score int, "
        "body_text string"
    ),
}

ARCHIVE_SUFFIX = ".parquet"

# Input directories also contain notes and partially written files, which must be skipped.
CSV_FILES = "*.{csv,CSV,csv.gz}"

# Process backlogs in micro-batches of this size, so an interruption loses at most one batch.
BYTES_PER_BATCH = 256 * 1024**3


def is_archive(path: str) -> bool:
    """Return whether the path refers to a Parquet archive rather than raw source files."""
    return path.rstrip("/").endswith(ARCHIVE_SUFFIX)


def resolve_input_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path under ``data_dir``: ``<table>.parquet`` if it exists, else ``<table>``."""
    raw_path = f"{str(data_dir).rstrip('/')}/{table}"
    archive_path = raw_path + ARCHIVE_SUFFIX
    return archive_path if Files(spark, archive_path).exists(archive_path) else raw_path


def read_archive(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files or a job-managed ``StoredTable`` with the declared schema."""
    if (stored_table := StoredTable(spark, path)).exists():
        return stored_table.read().to(StructType.fromDDL(SCHEMAS[table]))
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_saved_responses(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read saved API responses from JSON Lines (one line per request) or an archive."""
    if is_archive(path):
        return repartition_small_input(read_archive(spark, path, table), "response_id")
    return repartition_small_input(
        spark.read.json(path, SCHEMAS[table], recursiveFileLookup=True), "response_id"
    )


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition input that is expensive to parse if it would use fewer than half the cores.

    Large inputs already have enough splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that discovers new files recursively, regardless of their age.

    By default Spark ignores a new file that is over a week older than the newest one it has seen.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=BYTES_PER_BATCH,
    )


def read_archive_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream new Parquet files from a directory with the table's declared schema."""
    return file_stream_reader(spark).schema(SCHEMAS[table]).parquet(path)
