"""Data quality audits of the logs: dropped lines, delivery gaps and title normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from feverline.operators.joins import with_group_size
from feverline.operators.panels import complete_grid, dates_between
from feverline.plans.inputs import Inputs
from feverline.plans.logs.totals import ON_TIME_HOURS
from feverline.sources.pagecounts import (
    MALFORMED_STATUSES,
    arrived_within,
    article_requests,
    classify_lines,
    read_pagecounts,
    with_log_date,
)
from feverline.storage.scratch import new_scratch_path, checkpoint
from feverline.storage.tables import StoredTable


def audit_pagecounts(spark: SparkSession, log_root: str, quarantine: str) -> DataFrame:
    """Count lines by file and status, and quarantine malformed lines with their counts."""
    malformed_text = when(
        col("status").isin(MALFORMED_STATUSES), col("raw_line")
    ).alias("raw_line")
    line_counts = checkpoint(
        classify_lines(read_pagecounts(spark, log_root))
        .groupBy("file_path", "status", malformed_text)
        .agg(count("*").alias("n_lines"))
    )
    StoredTable(spark, quarantine).write(
        line_counts.filter(col("raw_line").isNotNull())
    )
    return line_counts.groupBy("file_path", "status").agg(
        F.sum("n_lines").alias("n_lines")
    )


def pagecount_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines kept and the lines dropped by each rule, per log file."""
    log_root = Inputs(spark, data_dir).path("pagecount_lines")
    return audit_pagecounts(
        spark, log_root, new_scratch_path(spark, "malformed-log-lines")
    )


def log_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered and late-arriving files for each day in the logs' date range.

    Days without files were never delivered, and days with late files need a backfill.
    """
    lines_by_file = Inputs(spark, data_dir).log_lines().groupBy("file_path")
    files = with_log_date(lines_by_file.agg(F.max("arrived_at").alias("arrived_at")))
    daily = (
        files.filter(isnotnull("log_date"))
        .groupBy("log_date")
        .agg(
            count("*").alias("n_files"),
            count_if(~arrived_within(ON_TIME_HOURS)).alias("n_late_files"),
        )
    )
    return complete_grid(
        daily, [], "log_date", dates_between(), {"n_files": 0, "n_late_files": 0}
    )


def title_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw spelling to its normalized title, with the number of spellings per title."""
    spellings = checkpoint(
        article_requests(Inputs(spark, data_dir).log_lines())
        .groupBy("raw_title", "decoded_title", "title")
        .agg(count("*").alias("n_lines"), F.sum("views").alias("view_count"))
    )
    return with_group_size(
        spellings, "title", spread_by="raw_title", size="n_spellings"
    )
