"""Command-line interface. Each job and report is a subcommand built from its function signature."""

import argparse
import inspect
import logging
import re
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from feverline.catalog import reports
from feverline.functions.selectors import UNBOUNDED_SPAN, Span
from feverline.operators.feeds import FEEDS
from feverline.plans.feeds.responses import merge_ili, merge_views
from feverline.plans.feeds.selections import query_feed
from feverline.plans.logs.audit import audit_pagecounts
from feverline.plans.logs.hourly_archive import build_hourly_archive
from feverline.plans.logs.interest import store_weekly_shares
from feverline.plans.logs.totals import (
    backfill_pagecounts,
    load_pagecounts,
    publish_pagecounts,
)
from feverline.plans.models.study import StudyResult, run_study
from feverline.plans.outbreaks.cases import load_case_reports
from feverline.plans.panels.dataset import build_weekly_dataset
from feverline.plans.panels.hourly import load_matrices
from feverline.session import start_session
from feverline.sources.pagecounts import ENGLISH, EXACT_TITLES, LogRules
from feverline.storage.tables import list_superseded
from feverline.streaming import events, feeds, views

JOBS = (
    load_pagecounts,
    backfill_pagecounts,
    publish_pagecounts,
    audit_pagecounts,
    store_weekly_shares,
    build_hourly_archive,
    load_matrices,
    load_case_reports,
    build_weekly_dataset,
    merge_views,
    merge_ili,
    query_feed,
    run_study,
    list_superseded,
    views.save_article_models,
    views.follow_pagecounts,
    views.follow_hourly_views,
    views.follow_nowcasts,
    feeds.follow_responses,
    feeds.follow_feed_records,
    events.follow_comments,
    events.follow_case_reports,
)

SELECTORS = {
    name for feed in FEEDS.values() for name in (*feed.required, *feed.optional)
}
TEXT_SELECTORS = {"locations", "articles", "names", "query", "system"}


def span(text: str) -> Span:
    """Parse a range such as ``200801-201352`` or the open-ended ``201401-``."""
    first, last = text.split("-")
    return Span(int(first), int(last) if last else None)


def rules(text: str) -> LogRules:
    """Look up title rules by name: ``standard`` or ``exact``."""
    rules_by_name = {"standard": ENGLISH, "exact": EXACT_TITLES}
    if text not in rules_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(rules_by_name)}")
    return rules_by_name[text]


def number_or_span(text: str) -> int | Span:
    """Parse an integer, an integer range or the ``*`` wildcard."""
    if text == "*":
        return UNBOUNDED_SPAN
    return span(text) if re.fullmatch("[0-9]+-[0-9]+", text) else int(text)


def name_or_all(text: str) -> str | Span:
    """Parse a name or the ``*`` wildcard."""
    return UNBOUNDED_SPAN if text == "*" else text


# Options passed to ``add_argument`` for each parameter type.
ARGPARSE_OPTIONS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    Span: {"type": span},
    LogRules: {"type": rules},
    Sequence[str]: {"nargs": "+"},
    Sequence[Span]: {"type": span, "nargs": "*"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job and report."""
    parser = argparse.ArgumentParser(
        prog="feverline",
        description="Estimate and forecast disease activity from web traffic.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in (*JOBS, *reports().values()):
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__,
            help=doc.splitlines()[0].replace("%", "%%"),
            description=doc,
        )
        subparser.set_defaults(function=function)
        _add_arguments(subparser, function)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type, *_ = typing.get_args(param_type)
        if parameter.kind is parameter.VAR_KEYWORD:
            _add_selectors(parser)
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **ARGPARSE_OPTIONS_BY_TYPE[param_type])
        elif param_type in ARGPARSE_OPTIONS_BY_TYPE:
            parser.add_argument(
                _to_flag(name),
                **ARGPARSE_OPTIONS_BY_TYPE[param_type],
                default=argparse.SUPPRESS,
            )


def _add_selectors(parser: argparse.ArgumentParser) -> None:
    for name in sorted(SELECTORS):
        converter = name_or_all if name in TEXT_SELECTORS else number_or_span
        parser.add_argument(
            _to_flag(name), type=converter, nargs="+", default=argparse.SUPPRESS
        )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then preview its result or write the full result as Parquet."""
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feverline").setLevel(logging.INFO)
    for name in SELECTORS & arguments.keys() if function is query_feed else ():
        if len(arguments[name]) == 1:
            [arguments[name]] = arguments[name]
    result = function(start_session(), **arguments)
    result_df: DataFrame = (
        result.scoreboard if isinstance(result, StudyResult) else result
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
