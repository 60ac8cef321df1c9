"""Build the hourly view archive from raw logs, to study new articles and periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    substring,
    substring_index,
    timestamp_add,
    try_sum,
    when,
)

from feverline.functions.columns import explode_variants
from feverline.functions.weeks import utc_ntz_to_instant
from feverline.operators.joins import fits_broadcast
from feverline.operators.records import union_by_name
from feverline.operators.scaling import PROJECT_TOTAL
from feverline.plans.inputs import Inputs
from feverline.sources.archive import BYTES_PER_BATCH
from feverline.sources.pagecounts import (
    NAME_PREFIX,
    STAMP_LENGTH,
    LogDay,
    classify_lines,
    list_log_days,
    list_log_files,
    read_pagecount_days,
)
from feverline.sources.watchlist import read_watchlist
from feverline.storage.scratch import new_scratch_path, checkpoint
from feverline.storage.tables import StoredTable, batch_by_size

FILE_KEY = ["log_date", "file_path"]


def build_hourly_archive(
    spark: SparkSession,
    log_root: str,
    watchlist: str,
    target: str,
    start: date | None = None,
    end: date | None = None,
    bytes_per_commit: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Write hourly views for the watchlist articles and the project total in ``[start, end)``.

    Each day overwrites its partition, so reloading never double-counts, even with a longer
    watchlist. If ``target`` is ``<data_dir>/hourly_views``, the reports use it as their hourly
    archive. Returns the full archive.
    """
    archive = StoredTable(
        spark, target, partition_by="log_date", cluster_by=["series_name"]
    )
    files = checkpoint(list_log_files(spark, log_root, start, end))
    articles = read_watchlist(spark, watchlist)

    def write_batch(days: Sequence[LogDay]) -> None:
        dates = [log_day.day for log_day in days]
        lines = read_pagecount_days(spark, log_root, days)
        views = hourly_views(lines, files.filter(col("log_date").isin(dates)), articles)
        archive.write(views, replacing=dates)

    for days in batch_by_size(
        list_log_days(files), lambda log_day: log_day.size, bytes_per_commit
    ):
        write_batch(days)
    if not archive.exists():
        write_batch([])
    return archive.read().drop("log_date")


def hourly_views(lines: DataFrame, files: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return ``series_name, hour_ts, log_date, view_count`` for watchlist articles and the project.

    The project total includes rejected titles and has a row for every hour in ``files``.
    Files without a valid hour in their name are skipped. Sums that overflow 64 bits are null.
    """
    requests = classify_lines(
        lines.filter(col("raw_line").startswith(f"{PROJECT_TOTAL} "))
    )
    requests = requests.dropna(subset=["views"]).filter(col("status") != "too_short")
    if fits_broadcast(watchlist):
        watchlist = broadcast(watchlist)
    else:
        requests = requests.groupBy(*FILE_KEY, "title").agg(_sum_views_or_null())
    joined = requests.join(watchlist, col("title") == col("article"), "left")
    totals = joined.groupBy(*FILE_KEY, "article").agg(_sum_views_or_null())
    article_series_name = concat(lit(f"{PROJECT_TOTAL}-"), "article")
    series = explode_variants(
        {"series_name": PROJECT_TOTAL}, {"series_name": article_series_name}
    )
    return (
        union_by_name(totals, files.select(*FILE_KEY, lit(0).alias("views")))
        .select(series, _log_hour().alias("hour_ts"), "log_date", "views")
        .dropna(subset=["series_name", "hour_ts"])
        .groupBy("series_name", "hour_ts", "log_date")
        .agg(_sum_views_or_null().alias("view_count"))
    )


def hourly_archive_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly archive of watchlist and project views from the raw logs."""
    inputs = Inputs(spark, data_dir)
    target = new_scratch_path(spark, "hourly-views")
    log_root = inputs.path("pagecount_lines")
    watchlist = inputs.path("watchlist_lines")
    archive = build_hourly_archive(spark, log_root, watchlist, target)
    return archive.withColumn("hour_ts", utc_ntz_to_instant("hour_ts"))


def _sum_views_or_null() -> Column:
    """Sum ``views``, returning null if this or an upstream aggregation overflows."""
    return when(count("views") == count("*"), try_sum("views")).alias("views")


def _log_hour() -> Column:
    file_name = substring_index("file_path", "/", -1)
    digits = substring(file_name, len(NAME_PREFIX) + STAMP_LENGTH + 2, 2)
    hour = when(digits.rlike("[01][0-9]|2[0-3]"), digits.cast("int"))
    return timestamp_add("HOUR", hour, col("log_date").cast("timestamp_ntz"))
