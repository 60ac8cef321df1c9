"""Read and parse hourly page-count logs.

Logs are stored as ``YYYY/YYYY-MM/pagecounts-YYYYMMDD-HHMMSS.gz``, with lines in the format
``project title views bytes``. The date is only available from the file name.
"""

import os.path
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    split,
    substring,
    substring_index,
    timestamp_add,
    when,
)

from feverline.functions.columns import with_columns_no_pushdown
from feverline.functions.selectors import Span, any_of
from feverline.functions.text import parse_unsigned_integer
from feverline.functions.titles import decode_title, title_rejection_reason, title_key
from feverline.functions.weeks import from_date_key, instant_to_utc_ntz
from feverline.sources.archive import (
    SCHEMAS,
    file_stream_reader,
    is_archive,
    read_archive,
    read_archive_stream,
)
from feverline.storage.files import Files, escape_glob
from feverline.storage.tables import empty_dataframe

NAME_PREFIX = "pagecounts-"
STAMP_LENGTH = len("YYYYMMDD")

# Estimated size of an archived line, used to size commits.
LINE_BYTES = 64

KEPT = "kept"
MALFORMED_STATUSES = ["too_short", "bad_views"]


@dataclass(frozen=True)
class LogRules:
    """Rules for filtering article requests and normalizing their titles.

    ``project=None`` selects every language edition, i.e. every project code of only letters a-z.
    See ``title_rejection_reason`` and ``title_key`` for the other two options.
    """

    project: str | None = "en"
    loose_extensions: bool = True
    decode_again: bool = True


ENGLISH = LogRules()
ALL_LANGUAGES = LogRules(project=None)
EXACT_TITLES = LogRules(loose_extensions=False, decode_again=False)


class LogDay(NamedTuple):
    """The date, approximate size in bytes and directories of one day's logs."""

    day: date
    size: int
    folders: list[str]


def with_log_date(df: DataFrame) -> DataFrame:
    """Add ``log_date``, parsed from ``file_path``; null unless the file is a completed hourly log.

    This runs for every line, so using a regex and a date parser would double the cost of a scan.
    """
    file_name = col("log_name")
    date_key = col("log_stamp")
    date_digits = substring(file_name, len(NAME_PREFIX) + 1, STAMP_LENGTH)
    separator = substring(file_name, len(NAME_PREFIX) + STAMP_LENGTH + 1, 1)
    is_log = (
        file_name.startswith(NAME_PREFIX)
        & (separator == "-")
        & file_name.endswith(".gz")
    )
    with_name = df.withColumn("log_name", substring_index("file_path", "/", -1))
    with_date_key = with_columns_no_pushdown(
        with_name, log_stamp=when(is_log, date_digits.try_cast("int"))
    )
    return with_columns_no_pushdown(
        with_date_key, log_date=from_date_key(date_key)
    ).drop("log_name", "log_stamp")


def arrived_within(hours: int) -> Column:
    """Return whether a line arrived less than ``hours`` after the start of its ``log_date``."""
    midnight = col("log_date").cast("timestamp_ntz")
    return col("arrived_at") < timestamp_add("HOUR", lit(hours), midnight)


def read_pagecounts(spark: SparkSession, root: str) -> DataFrame:
    """Read ``file_path, arrived_at, raw_line`` for every line of every file under ``root``."""
    if is_archive(root):
        return read_archive(spark, root, "pagecount_lines")
    return _select_log_columns(spark.read.text(root, recursiveFileLookup=True))


def list_log_files(
    spark: SparkSession, root: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """List ``file_path, size, log_date`` for logs in the date range ``[start, end)``.

    Year and month directories outside the range are pruned without being listed.
    """
    date_range = Span(start, end and end - timedelta(days=1))
    if start and end and end <= start:
        files = empty_dataframe(spark, "file_path string, size long")
    elif is_archive(root):
        lines = read_pagecounts(spark, root)
        if start and end:
            lines = lines.filter(
                _path_pushdown_filter(
                    [start + timedelta(offset) for offset in range((end - start).days)]
                )
            )
        files = lines.groupBy("file_path").agg((count("*") * LINE_BYTES).alias("size"))
    elif paths := list(_prune_paths(Files(spark, root), root.rstrip("/"), date_range)):
        # When the content column is not selected, binaryFile lists files without opening them.
        listing = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
        files = listing.select("path", "length").toDF("file_path", "size")
    else:
        files = empty_dataframe(spark, "file_path string, size long")
    return with_log_date(files).filter(
        isnotnull("log_date") & date_range.holds("log_date")
    )


def list_log_days(files: DataFrame) -> list[LogDay]:
    """Aggregate the output of ``list_log_files`` into one ``LogDay`` per date, sorted by date."""
    directory = regexp_replace("file_path", "/[^/]*$", "")
    daily_rows = (
        files.groupBy("log_date").agg(F.sum("size"), collect_set(directory)).collect()
    )
    return sorted(LogDay(*row) for row in daily_rows)


def read_pagecount_days(
    spark: SparkSession, root: str, log_days: Sequence[LogDay]
) -> DataFrame:
    """Read lines for the given days without opening other logs or listing other directories."""
    if not log_days:
        return empty_dataframe(spark, SCHEMAS["pagecount_lines"])
    date_keys = [f"{log_day.day:%Y%m%d}" for log_day in log_days]
    if not is_archive(root):
        file_glob = NAME_PREFIX + "{" + ",".join(date_keys) + "}-*.gz"
        directories = sorted(
            {
                escape_glob(directory)
                for log_day in log_days
                for directory in log_day.folders
            }
        )
        return _select_log_columns(
            spark.read.text([f"{directory}/{file_glob}" for directory in directories])
        )
    date_key = substring(
        substring_index("file_path", "/", -1), len(NAME_PREFIX) + 1, STAMP_LENGTH
    )
    return read_pagecounts(spark, root).filter(
        _path_pushdown_filter([log_day.day for log_day in log_days])
        & date_key.isin(date_keys)
    )


def read_pagecounts_range(
    spark: SparkSession, root: str, start: date, end: date
) -> DataFrame:
    """Read log lines in the date range ``[start, end)``."""
    return read_pagecount_days(
        spark, root, list_log_days(list_log_files(spark, root, start, end))
    )


def read_pagecounts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines from new log files under ``root``."""
    if is_archive(root):
        return read_archive_stream(spark, root, "pagecount_lines")
    return _select_log_columns(
        file_stream_reader(spark).text(root, pathGlobFilter=f"{NAME_PREFIX}*.gz")
    )


def classify_lines(lines: DataFrame, rules: LogRules = ENGLISH) -> DataFrame:
    """Parse each line and set its ``status`` to ``kept`` or the first rule that rejects it.

    Also adds ``log_date, project, raw_title, views, decoded_title`` and, for kept lines, ``title``.
    """
    fields = col("fields")
    project = get(fields, 0)
    matches_project = (
        project == rules.project if rules.project else project.rlike(r"\A[a-z]+\z")
    )
    parsed = with_columns_no_pushdown(
        with_log_date(lines), fields=split("raw_line", " ", 4)
    )
    parsed = with_columns_no_pushdown(
        parsed,
        project=project,
        wanted=matches_project,
        raw_title=get(fields, 1),
        views=when(matches_project, parse_unsigned_integer(get(fields, 2))),
        decoded_title=when(matches_project, decode_title(get(fields, 1))),
    )
    status = (
        when(isnull("log_date"), "stray_file")
        .when(F.size(fields) < 4, "too_short")
        .when(~col("wanted"), "other_project")
        .when(isnull("views"), "bad_views")
        .otherwise(
            coalesce(
                title_rejection_reason("decoded_title", rules.loose_extensions),
                lit(KEPT),
            )
        )
    )
    title = when(col("status") == KEPT, title_key("decoded_title", rules.decode_again))
    return (
        with_columns_no_pushdown(parsed, status=status)
        .withColumn("title", title)
        .drop("fields", "wanted")
    )


def article_requests(
    lines: DataFrame, rules: LogRules = ENGLISH, strict: bool = False
) -> DataFrame:
    """Return lines kept by ``classify_lines``. With ``strict``, fail on invalid view counts."""
    if rules.project:
        lines = lines.filter(col("raw_line").startswith(f"{rules.project} "))
    is_kept = col("status") == KEPT
    if strict:
        error_message = format_string(
            "views are not a number in %s: %s", "file_path", "raw_line"
        )
        is_kept = when(
            col("status") == "bad_views", raise_error(error_message)
        ).otherwise(is_kept)
    return classify_lines(lines, rules).filter(is_kept).drop("status")


def _path_pushdown_filter(days: Sequence[date]) -> Column:
    """Build a coarse date predicate on ``file_path`` that lets Parquet skip row groups."""
    date_keys = sorted(f"{day:%Y%m%d}" for day in days)
    prefix_length = len("YYYYMM") if len(date_keys) <= 366 else len("YYY")
    groups = (
        list(group)
        for _, group in groupby(date_keys, lambda date_key: date_key[:prefix_length])
    )
    prefixes = (NAME_PREFIX + os.path.commonprefix(group) for group in groups)
    return any_of(col("file_path").contains(prefix) for prefix in prefixes)


def _prune_paths(fs: Files, directory: str, date_range: Span) -> Iterator[str]:
    """Yield paths covering a directory, pruning out-of-range ``YYYY`` and ``YYYY-MM`` children."""
    period_pattern = re.compile(r".*/([0-9]{4}(?:-[0-9]{2})?)")
    if date_range == Span() or not any(
        map(period_pattern.fullmatch, fs.glob_descending(f"{directory}/[0-9]*"))
    ):
        yield directory
        return
    first_day = (date_range.first or date.min).isoformat()
    last_day = (date_range.last or date.max).isoformat()
    for child in fs.glob(f"{directory}/*"):
        period = match[1] if (match := period_pattern.fullmatch(child)) else ""
        if first_day[: len(period)] <= period <= last_day:
            is_year = len(period) == len("YYYY")
            yield from (
                _prune_paths(fs, escape_glob(child), date_range)
                if is_year
                else [escape_glob(child)]
            )


def _select_log_columns(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file_path"),
        instant_to_utc_ntz("_metadata.file_modification_time").alias("arrived_at"),
        col("value").alias("raw_line"),
    )
