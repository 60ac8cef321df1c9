"""Look up reports and their reference SQL queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from feverline import plans, streaming

Report = Callable[..., DataFrame]

_USES_PREFIX = "-- uses: "


@cache
def reports() -> dict[str, Report]:
    """Discover public functions that require exactly ``(spark, data_dir)``, in module order."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            registry |= {
                name: obj
                for name, obj in members.items()
                if _is_report(obj, module.name)
            }
    return registry


def _is_report(member, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ]
    return required == ["spark", "data_dir"] and not member.__name__.startswith("_")


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's ``.sql`` files, keyed by query name (the file stem)."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_report_sql(name: str) -> str:
    """Build a single DuckDB query over the input tables that returns the same rows as a report.

    A SQL file declares its dependencies with a ``-- uses: a, b`` line. They are prepended as
    common table expressions (CTEs).
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(", "):
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
