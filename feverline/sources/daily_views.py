"""Read saved daily page-view API responses, with bodies of the form ``{date: {article: views}}``."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    left,
    length,
    max_by,
    posexplode,
    struct,
    transform_values,
    when,
)

from feverline.functions.columns import with_columns_no_pushdown
from feverline.functions.payloads import parse_json_object, blank_json_strings
from feverline.functions.selectors import Span
from feverline.functions.text import parse_iso_date
from feverline.sources.archive import read_saved_responses

PROJECT_SUFFIX = ".wikipedia"


def read_view_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read ``response_id, project, json_body`` from JSON Lines files or an archive."""
    return read_saved_responses(spark, path, "daily_view_responses")


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return ``response_id, project`` where the body is not a single complete JSON object."""
    return responses.filter(parse_json_object("json_body", "struct<>").isNull()).drop(
        "json_body"
    )


def daily_views(
    responses: DataFrame,
    start: str | None = None,
    end: str | None = None,
    language: str | None = None,
    article: str | None = None,
) -> DataFrame:
    """Return ``language, article, view_date, view_count`` for days that start within the bounds.

    The bounds are inclusive ``YYYYMMDDHH`` strings. Overlapping responses are deduplicated by
    keeping the last occurrence in the latest response, even if its view count is null.
    """
    start_date = _parse_date_bound(start, later_by_hours=23) if start else None
    end_date = _parse_date_bound(end) if end else None
    in_bounds = Span(first=start_date).holds("view_date") & Span(last=end_date).holds(
        "view_date"
    )
    project = col("project")
    matches_project = (
        project == language + PROJECT_SUFFIX
        if language
        else project.endswith(PROJECT_SUFFIX)
    )
    days = responses.filter(matches_project).select(
        "response_id",
        left(project, length(project) - len(PROJECT_SUFFIX)).alias("language"),
        posexplode(_parse_views_by_day("json_body")).alias("day_no", "day", "articles"),
    )
    article_views = (
        with_columns_no_pushdown(days, view_date=parse_iso_date("day"))
        .filter(col("view_date").isNotNull() & in_bounds)
        .select("*", posexplode("articles").alias("cell_no", "article", "views"))
    )
    if article is not None:
        article_views = article_views.filter(col("article") == article)
    order_key = struct("response_id", "day_no", "cell_no")
    return article_views.groupBy("language", "article", "view_date").agg(
        max_by("views", order_key).alias("view_count")
    )


def _parse_views_by_day(body_col: str) -> Column:
    """Parse ``{date: {article: views}}``. Days or counts of the wrong JSON type become null."""

    def parse_article_views(_: Column, day_json: Column) -> Column:
        raw_counts = from_json(day_json, "map<string, string>")
        return transform_values(raw_counts, lambda _, value: value.try_cast("bigint"))

    # A single type mismatch fails the typed parse; only then fall back to parsing each value.
    fallback = transform_values(
        from_json(blank_json_strings(body_col), "map<string, string>"),
        parse_article_views,
    )
    is_object = parse_json_object(body_col, "struct<>").isNotNull()
    typed = parse_json_object(body_col, "map<string, map<string, bigint>>")
    return coalesce(typed, when(is_object, fallback))


def _parse_date_bound(text: str, later_by_hours: int = 0) -> date:
    if not re.fullmatch("[0-9]{10}", text):
        raise ValueError(f"a bound must be YYYYMMDDHH: {text!r}")
    return (
        datetime.strptime(text, "%Y%m%d%H") + timedelta(hours=later_by_hours)
    ).date()
