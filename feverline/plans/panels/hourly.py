"""Panels and aggregates built from the hourly archive and wide-format hourly exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    isnotnull,
    percentile_approx,
    when,
    year,
)

from feverline.functions.selectors import Span
from feverline.functions.titles import strip_project_prefix
from feverline.functions.weeks import epiweek_sequence, to_epiweek
from feverline.operators.joins import lookup_join
from feverline.operators.panels import complete_grid
from feverline.operators.rollups import daily_sums, epiweek_sums
from feverline.plans.inputs import Inputs
from feverline.plans.periods import ARCHIVE_WEEKS
from feverline.sources.lines import read_lines
from feverline.sources.matrices import HourlyMatrices, read_hourly_matrix
from feverline.storage.scratch import new_scratch_path, checkpoint
from feverline.storage.tables import Journal, materialize

QUANTILE_ACCURACY = 1_000


def hourly_panel(inputs: Inputs, weeks: Span = ARCHIVE_WEEKS) -> DataFrame:
    """Return ``article, epiweek, view_count`` for every archive series and week, zero-filled."""
    return epiweek_sums(inputs.hourly_articles(), ["article"], weeks)


def archive_weeks(inputs: Inputs, *ranges: Span) -> Span:
    """Return ``ARCHIVE_WEEKS``, or the archive's full epiweek span if ``ranges`` exceed it."""
    if ARCHIVE_WEEKS.covers(*ranges):
        return ARCHIVE_WEEKS
    bounds = (to_epiweek(agg_func("hour_ts")) for agg_func in (F.min, F.max))
    first, last = inputs.table("hourly_views").agg(*bounds).first()
    return ARCHIVE_WEEKS if first is None else Span(first, last)


def matrix_panels(matrices: HourlyMatrices, weeks: Span) -> DataFrame:
    """Return ``file_name, article, epiweek, view_count`` from each export's first to last week."""
    epiweek = to_epiweek("hour_ts")
    weekly_totals = (
        matrices.sums(when(weeks.holds(epiweek), epiweek))
        .groupBy(
            "file_name",
            strip_project_prefix("series_name").alias("article"),
            col("period").alias("epiweek"),
        )
        .agg(F.sum("views").cast("bigint").alias("view_count"))
    )
    # Every line has all of its file's columns, so each article spans the same weeks as the file.
    return complete_grid(
        weekly_totals,
        ["file_name", "article"],
        "epiweek",
        lambda epiweeks: epiweek_sequence(array_min(epiweeks), array_max(epiweeks)),
        {"view_count": 0},
        per_series=True,
    )


def load_matrices(
    spark: SparkSession, exports: str, target: str, weeks: Span = ARCHIVE_WEEKS
) -> DataFrame:
    """Incrementally load new wide-format exports into ``target`` as weekly panels.

    Existing panels are reused and malformed lines go to ``quarantine``. Returns all panels.
    """
    files, quarantine, panels = (
        Journal(spark, f"{target}/{name}") for name in ("files", "quarantine", "panels")
    )
    lines = read_lines(spark, exports, "matrix_lines")
    load_ids = panels.partitions()
    new_files = lines.select("file_name").distinct()
    if load_ids:
        new_files = checkpoint(
            new_files.join(files.read(load_ids), "file_name", "left_anti")
        )
        lines = lookup_join(
            lines, new_files, ["file_name"], spread_by=["line_no"], how="left_semi"
        )
    if not load_ids or not new_files.isEmpty():
        matrices = HourlyMatrices(lines)
        load_id = f"load-{len(load_ids) + 1}"
        files.record(new_files, load_id)
        quarantine.record(matrices.malformed_lines(), load_id)
        panels.record(matrix_panels(matrices, weeks), load_id)
    return panels.read().drop("delivery")


def hourly_matrix_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each wide-format hourly export using its own header and store it as a weekly panel."""
    exports_path = Inputs(spark, data_dir).path("matrix_lines")
    return load_matrices(spark, exports_path, new_scratch_path(spark, "matrices"))


def hourly_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide exports to the archive's long format, one row per file, series and hour."""
    cells = read_hourly_matrix(
        spark, Inputs(spark, data_dir).path("matrix_lines")
    ).sums()
    return cells.select(
        "file_name",
        "series_name",
        col("period").alias("hour_ts"),
        col("views").cast("bigint").alias("view_count"),
    )


def hourly_epiweek_panel(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Materialize the archive as a zero-filled weekly panel at ``store``, reusing it if present."""
    path = store or new_scratch_path(spark, "hourly-panel")
    return materialize(spark, path, lambda: hourly_panel(Inputs(spark, data_dir)))


def hourly_daily_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily totals per archive series, with the number of hours in each."""
    return daily_sums(Inputs(spark, data_dir).table("hourly_views"), ["series_name"])


def approx_hourly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p99 hourly views per series and year, within a 0.1% rank error."""
    hourly_counts = (
        Inputs(spark, data_dir)
        .table("hourly_views")
        .filter(isnotnull("view_count"))
        .groupBy("series_name", "hour_ts")
        .agg(F.sum("view_count").alias("view_count"))
    )
    quantiles = percentile_approx("view_count", [0.5, 0.99], QUANTILE_ACCURACY)
    return hourly_counts.groupBy("series_name", year("hour_ts").alias("view_year")).agg(
        count("*").alias("n_hours"),
        quantiles[0].alias("median_count"),
        quantiles[1].alias("p99_count"),
    )
