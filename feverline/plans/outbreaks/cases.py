"""Case report ingestion, aggregation and per-location change tracking."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    isnotnull,
    isnull,
    last,
    struct,
    when,
)

from feverline.concurrency import run_concurrently
from feverline.operators.panels import complete_grid
from feverline.operators.rollups import case_totals
from feverline.plans.inputs import Inputs
from feverline.sources.case_reports import (
    MALFORMED_KINDS,
    case_records,
    header_mismatches,
    malformed_report_lines,
    read_case_reports,
    cast_report_fields,
)
from feverline.storage.scratch import new_scratch_path, checkpoint
from feverline.storage.tables import FileTable, StoredTable

log = logging.getLogger(__name__)

CASE_SERIES_KEY = ["location", "data_field"]


def load_case_reports(
    spark: SparkSession, reports: str, target: str, parts: int = 8
) -> DataFrame:
    """Load report files into the target's ``records`` table, replacing rows of reloaded files.

    Malformed lines go to ``quarantine``, and files without the expected header are listed in
    ``bad_headers``. The load is written as ``parts`` partitions. Replacing a file later rewrites
    one partition, so use more for large loads. Returns all records.
    """
    parsed = checkpoint(read_case_reports(spark, reports))
    files = parsed.select("file_name").distinct()

    def replace_files(table_name: str, df: DataFrame) -> DataFrame:
        return FileTable(spark, f"{target}/{table_name}").replace_files(
            files, df, parts
        )

    records, bad_headers, _ = run_concurrently(
        spark,
        lambda: replace_files("records", case_records(parsed)),
        lambda: replace_files("bad_headers", header_mismatches(parsed)),
        lambda: replace_files("quarantine", malformed_report_lines(parsed)),
    )
    if n_mismatched := bad_headers.count():
        log.warning(
            "%d files have another header, listed in %s/bad_headers",
            n_mismatched,
            target,
        )
    return records


def case_totals_and_malformed(
    parsed: DataFrame, by: Sequence[str] = ("report_date",)
) -> tuple[DataFrame, DataFrame]:
    """Return the ``case_totals`` of the valid records and the ``malformed_report_lines``.

    Both are derived from one checkpointed aggregate, so each line is read and parsed only once.
    """
    kind = col("kind")
    line_columns = [name for name in parsed.columns if name not in ("record", "kind")]
    error_details = when(kind != "record", struct(*line_columns, kind.alias("reason")))
    lines = parsed.filter(kind.isin("record", *MALFORMED_KINDS)).withColumn(
        "problem", error_details
    )
    aggregated = checkpoint(case_totals(cast_report_fields(lines), [*by, "problem"]))
    exploded_lines = explode(array_repeat("problem", col("n_rows").cast("int"))).alias(
        "line"
    )
    malformed = (
        aggregated.filter(isnotnull("problem")).select(exploded_lines).select("line.*")
    )
    return aggregated.filter(isnull("problem")).drop("problem"), malformed


def case_changes(records: DataFrame) -> DataFrame:
    """Return each series' ``case_count`` and its change for every report date from its first on.

    Changes are relative to the last non-null count, skipping reports that omit the series.
    """
    counts = (
        records.dropna(subset=[*CASE_SERIES_KEY, "case_count"])
        .groupBy(*CASE_SERIES_KEY, "report_date")
        .agg(F.max("case_count").alias("case_count"))
    )
    grid = complete_grid(counts, CASE_SERIES_KEY, "report_date")
    series_window = Window.partitionBy(*CASE_SERIES_KEY).orderBy("report_date")
    previous_count = last("case_count", True).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    change = col("case_count") - col("previous")
    status = (
        when(isnull("case_count"), "missing")
        .when(isnull("previous"), "first")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("same")
    )
    return (
        grid.withColumn("previous", previous_count)
        .dropna(how="all", subset=["case_count", "previous"])
        .select(*grid.columns, change.alias("case_change"), status.alias("status"))
    )


def case_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all case reports, regardless of CSV dialect, into one typed table and return it."""
    reports_path = Inputs(spark, data_dir).path("case_report_lines")
    return load_case_reports(
        spark, reports_path, new_scratch_path(spark, "case-reports")
    )


def case_report_totals(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Sum case counts as reported for each date, writing malformed lines to ``rejects``."""
    parsed = read_case_reports(spark, Inputs(spark, data_dir).path("case_report_lines"))
    rejects = rejects or new_scratch_path(spark, "malformed-reports")
    totals, malformed = case_totals_and_malformed(parsed)
    StoredTable(spark, rejects).write(malformed)
    return totals


def case_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's cumulative case change between reports: up, same, down or missing."""
    return case_changes(Inputs(spark, data_dir).case_records())
