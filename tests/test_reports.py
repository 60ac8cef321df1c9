"""Compare each report with its reference SQL query on regular, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from feverline.catalog import reports, sql_files
from tests.support import assert_rows, run_sql

REPORTS_WITH_SQL = [name for name in reports() if name in sql_files()]
REPORTS_WITHOUT_SQL = [name for name in reports() if name not in sql_files()]


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


@pytest.fixture(scope="module")
def running(spark, request):
    """Run the selected tests' reports concurrently, since each is mostly idle on small tables."""

    def run(name: str, data_dir: str) -> pa.Table:
        return reports()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    data_dirs = {
        case["folder"]: request.getfixturevalue(case["folder"]) for case in cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run, case["name"], data_dirs[case["folder"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(running, request, name, folder):
    expected = run_sql(name, request.getfixturevalue(folder))
    actual = running[name, folder].result()
    assert get_column_types(actual) == get_column_types(expected)
    assert_rows(actual, expected)
    assert expected.num_rows > 0 or folder != "awkward_dir"


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_report_returns_no_rows_for_empty_input(running, name, folder):
    assert running[name, folder].result().num_rows == 0
