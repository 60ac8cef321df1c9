"""Test helpers for comparing results and running the reports' reference SQL."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from feverline.catalog import load_report_sql
from feverline.sources.archive import SCHEMAS
from feverline.storage.files import Files
from feverline.storage.tables import COMPLETE_MARKER

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table: str, rows: Iterable[tuple]) -> str:
    """Write rows as a Parquet file with the schema of an input table."""
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table)
        return connection.sql(load_report_sql(name)).to_arrow_table()


def sql_frame(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(name, data_dir).to_pandas()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to tuples, sorted by non-float columns and then by float columns."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    rows = [tuple(map(_normalize_value, row)) for row in result]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=lambda i: i in float_indices)
        return [(row[i] is None, 0 if row[i] is None else row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def assert_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that two results have the same rows in any order, with floats within ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"extra: {(actual + expected)[-1:]}"


@contextmanager
def stopping_at(table: str, after_commits: int = 0) -> Iterator[None]:
    """Inject a commit failure for ``table`` and assert that the job raises it.

    The first ``after_commits`` commits succeed. The next one fails after its data files are
    written but before its completion marker is created.
    """
    original_create = Files.create
    commit_counter = count()

    def create_or_fail(fs: Files, path: str, text: str) -> None:
        is_commit = path.endswith(COMPLETE_MARKER) and f"/{table}/version=" in path
        if is_commit and next(commit_counter) >= after_commits:
            raise RuntimeError("stopped for the test")
        original_create(fs, path, text)

    with patch.object(Files, "create", create_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def data_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet part files under a directory."""
    return set(directory.rglob("part-*.parquet"))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-4
        )
    return actual == expected
