"""Query stored surveillance feeds.

Weekly feeds are DataFrames of ``record_id, feed, location_code, epiweek, feed_value``, plus
``issue`` for feeds with revisions and ``signal_name`` for feeds with several signals. A request
specifies a feed and selectors; pass ``UNBOUNDED_SPAN`` to match all values of a required selector.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    isnotnull,
    isnull,
    when,
)

from feverline.functions.columns import explode_variants
from feverline.functions.selectors import (
    UNBOUNDED_SPAN,
    Selector,
    Span,
    all_of,
    any_of,
    matches_selector,
    selector_items,
)
from feverline.functions.weeks import (
    to_date_key,
    in_date_range,
    stamp_days,
    to_epiweek,
    week_days,
    weeks_between,
)
from feverline.operators.records import latest, select_series
from feverline.operators.rollups import total

REVISION_SELECTORS = ("issues", "lag", "as_of")
GRAIN_SELECTORS = ("dates", "epiweeks")
SINGLE_VALUED = {"query", "system", "epiweek", "version", "lag", "as_of"}

# A newer issue takes precedence, even if an older issue was stored after it.
REVISION_ORDER = ("issue", "record_id")


@dataclass(frozen=True)
class Feed:
    """The required and optional selectors of a feed."""

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def has_grains(self) -> bool:
        """Whether the feed is aggregated from timestamped counts to a daily or weekly grain."""
        return "dates" in self.optional


_LOCATION_WEEK_SELECTORS = ("locations", "epiweeks")

FEEDS = {
    "fluview": Feed(_LOCATION_WEEK_SELECTORS, REVISION_SELECTORS),
    "flusurv": Feed(_LOCATION_WEEK_SELECTORS, REVISION_SELECTORS),
    "ilinet": Feed(_LOCATION_WEEK_SELECTORS, (*REVISION_SELECTORS, "version")),
    "stateili": Feed(_LOCATION_WEEK_SELECTORS),
    "gft": Feed(_LOCATION_WEEK_SELECTORS),
    "ght": Feed((*_LOCATION_WEEK_SELECTORS, "query")),
    "twitter": Feed(("locations",), GRAIN_SELECTORS),
    "wiki": Feed(("articles",), (*GRAIN_SELECTORS, "hours")),
    "cdc": Feed(_LOCATION_WEEK_SELECTORS),
    "nidss_flu": Feed(_LOCATION_WEEK_SELECTORS, REVISION_SELECTORS),
    "nidss_dengue": Feed(_LOCATION_WEEK_SELECTORS),
    "forecast": Feed(("system", "epiweek"), ("locations",)),
    "signals": Feed(("names", *_LOCATION_WEEK_SELECTORS)),
    "sensors": Feed(("names", *_LOCATION_WEEK_SELECTORS)),
    "nowcast": Feed(_LOCATION_WEEK_SELECTORS),
}

_SELECTOR_ALIASES = {"regions": "locations", "states": "locations"}
_SELECTOR_COLUMNS = {
    "locations": "location_code",
    "articles": "article",
    "epiweeks": "epiweek",
    "epiweek": "epiweek",
    "names": "signal_name",
    "query": "signal_name",
    "system": "signal_name",
    "issues": "issue",
    "version": "issue",
}


class FeedRequest:
    """Selectors for one or more feeds, validated on construction.

    ``regions`` and ``states`` are aliases for ``locations``. A selector on a stored column can be a
    DataFrame containing that column instead of a list. An empty list raises ``ValueError``.
    """

    def __init__(
        self, feeds: str | Sequence[str], **selectors: Selector | DataFrame | None
    ):
        self.feeds = [feeds] if isinstance(feeds, str) else list(feeds)
        given = {name: value for name, value in selectors.items() if value is not None}
        self.selectors = {
            _SELECTOR_ALIASES.get(name, name): value for name, value in given.items()
        }
        if len(self.selectors) < len(given):
            raise ValueError("give only one of locations, regions and states")
        names = self.selectors.keys()
        if len(conflicting := sorted(names & {*REVISION_SELECTORS, "version"})) > 1:
            raise ValueError(f"{' and '.join(conflicting)} cannot be combined")
        for name in names & SINGLE_VALUED:
            if not isinstance(self.selectors[name], int | str):
                raise ValueError(f"{name} takes a single value")
        for name, value in self.selectors.items():
            if not isinstance(value, int | str | Span | DataFrame):
                self.selectors[name] = selector_items(value)
                if not self.selectors[name]:
                    raise ValueError(f"{name} is empty; pass EVERY to ask for all")
        for feed in self.feeds:
            self._check_against(feed)

    def _check_against(self, name: str) -> None:
        if name not in FEEDS:
            raise ValueError(f"unknown feed {name!r}; known are {', '.join(FEEDS)}")
        feed, given = FEEDS[name], self.selectors.keys()
        if missing := [selector for selector in feed.required if selector not in given]:
            raise ValueError(f"{name} requires {', '.join(missing)}")
        if unsupported := sorted(given - {*feed.required, *feed.optional}):
            raise ValueError(f"{name} does not take {', '.join(unsupported)}")
        if feed.has_grains and len(given & set(GRAIN_SELECTORS)) != 1:
            raise ValueError(f"{name} requires exactly one of dates and epiweeks")

    def condition(self) -> Column:
        """Build the predicate for weekly records that match the request."""
        if unsupported := sorted(self.selectors.keys() & {"dates", "hours"}):
            raise ValueError(
                f"weekly records have no {unsupported[0]}; use feed_at_grain"
            )
        predicates = (_test(name, value) for name, value in self.selectors.items())
        return col("feed").isin(self.feeds) & all_of(predicates)

    def series(self) -> tuple[str, Selector | DataFrame]:
        """Return the series key column of a timestamped feed and its requested values."""
        if weekly_feeds := [name for name in self.feeds if not FEEDS[name].has_grains]:
            raise ValueError(
                f"{weekly_feeds[0]} is only published weekly; use feed_select"
            )
        [selector] = FEEDS[self.feeds[0]].required
        return _SELECTOR_COLUMNS[selector], self.selectors[selector]

    def period(self) -> tuple[str, Column]:
        """Return the requested grain and the period of ``hour_ts`` (null if not selected)."""
        is_daily = "dates" in self.selectors
        period = to_date_key("hour_ts") if is_daily else to_epiweek("hour_ts")
        matches = matches_selector(
            hour("hour_ts"), self.selectors.get("hours", UNBOUNDED_SPAN)
        )
        matches &= matches_selector(
            period, self.selectors["dates" if is_daily else "epiweeks"]
        )
        return "date" if is_daily else "epiweek", when(matches, period)

    def time_bounds(self) -> Column:
        """Build a simple range predicate on ``hour_ts`` that covers all requested periods."""
        is_daily = "dates" in self.selectors
        items = selector_items(self.selectors["dates" if is_daily else "epiweeks"])
        spans = [item if isinstance(item, Span) else Span(item, item) for item in items]
        starts = [span.first for span in spans]
        ends = [span.last for span in spans]
        start = None if None in starts else min(map(int, starts))
        end = None if None in ends else max(map(int, ends))
        return in_date_range(
            "hour_ts", (stamp_days if is_daily else week_days)(Span(start, end))
        )


def _test(selector: str, value: Selector | DataFrame) -> Column:
    if isinstance(value, DataFrame):
        return col(_SELECTOR_COLUMNS[selector]).isin(
            value.select(_SELECTOR_COLUMNS[selector])
        )
    if selector == "lag":
        return weeks_between("epiweek", "issue") == value
    if selector == "as_of":
        return col("issue") <= value
    return matches_selector(_SELECTOR_COLUMNS[selector], value)


def week_key_columns(records: DataFrame) -> list[str]:
    """Return the columns present in ``records`` that identify a series and week."""
    key_cols = ("feed", "signal_name", "location_code", "article", "epiweek")
    return [name for name in key_cols if name in records.columns]


def get_latest_records(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest record per series and week, by highest issue and then last stored."""
    order_cols = [name for name in REVISION_ORDER if name in records.columns]
    return latest(records, week_key_columns(records), order_cols, *aggregates)


def deduplicate_issues(records: DataFrame) -> DataFrame:
    """Keep the last stored record for each series, week and issue."""
    return latest(records, [*week_key_columns(records), "issue"], ["record_id"])


def filter_by_requests(records: DataFrame, *requests: FeedRequest) -> DataFrame:
    """Return the records that match any request, once each, in a single scan."""
    return records.filter(any_of(request.condition() for request in requests))


def feed_select(
    records: DataFrame, feeds: str | Sequence[str], **selectors
) -> DataFrame:
    """Return the records that match the selectors, including revisions and duplicates."""
    return filter_by_requests(records, FeedRequest(feeds, **selectors))


def feed_latest(
    records: DataFrame, feeds: str | Sequence[str], **selectors
) -> DataFrame:
    """Return the latest value for each selected week, optionally ``as_of`` a given issue."""
    return get_latest_records(feed_select(records, feeds, **selectors))


def feed_by_issue(
    records: DataFrame, feeds: str | Sequence[str], issues: Selector, **selectors
) -> DataFrame:
    """Return the values published in the given issues, with no fallback for missing issues."""
    return deduplicate_issues(feed_select(records, feeds, issues=issues, **selectors))


def feed_by_lag(
    records: DataFrame, feeds: str | Sequence[str], lag: int, **selectors
) -> DataFrame:
    """Return the values published exactly ``lag`` calendar weeks after the week they describe."""
    return deduplicate_issues(feed_select(records, feeds, lag=lag, **selectors))


def aggregate_by_grain(
    hourly: DataFrame, value: str, *requests: FeedRequest
) -> DataFrame:
    """Sum timestamped counts to ``grain, <key>, period, <value>``, for all requests in one scan.

    ``dates`` selects ``YYYYMMDD`` periods, ``epiweeks`` selects ``YYYYWW`` periods and ``hours``
    filters by hour of day. The requests must select the same series, optionally via a DataFrame, at
    different grains. Missing periods are not zero-filled.
    """
    key, names = requests[0].series()
    if any(request.series() != (key, names) for request in requests):
        raise ValueError(
            "requests that are answered together must name the same series"
        )
    periods = dict(request.period() for request in requests)
    if len(periods) < len(requests):
        raise ValueError("requests that are answered together must differ in grain")
    variants = explode_variants(
        *({"grain": grain, "period": period} for grain, period in periods.items())
    )
    totals = (
        hourly.filter(any_of(request.time_bounds() for request in requests))
        .select(key, value, variants)
        .filter(isnotnull("period"))
        .groupBy("grain", key, "period")
        .agg(total(value).alias(value))
    )
    return select_series(totals, names, key).select(*totals.columns)


def feed_at_grain(
    hourly: DataFrame, feed: str, value: str = "view_count", **selectors
) -> DataFrame:
    """Return the daily or weekly totals for a single request."""
    return aggregate_by_grain(hourly, value, FeedRequest(feed, **selectors))


def summarize_feeds(records: DataFrame, by: Sequence[str] = ("feed",)) -> DataFrame:
    """Profile each feed: row, null and exact distinct counts, week range and latest issue."""
    return records.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(isnull("feed_value")).alias("n_null_values"),
        count_distinct("location_code").alias("n_keys"),
        count_distinct("epiweek").alias("n_weeks"),
        F.min("epiweek").alias("first_epiweek"),
        F.max("epiweek").alias("last_epiweek"),
        F.max("issue").alias("last_issue"),
    )
