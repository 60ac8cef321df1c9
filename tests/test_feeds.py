"""Tests for feed request validation and revision selection."""

import pytest

from feverline.functions.selectors import UNBOUNDED_SPAN, Span, selector_items
from feverline.operators import feeds
from feverline.operators.feeds import FEEDS, FeedRequest
from feverline.plans.feeds.selections import query_feed
from feverline.plans.inputs import Inputs
from tests.support import assert_rows

SCALAR_PARAMS = {"query": "velkar fever", "system": "sys_a", "epiweek": 201601}
BASE_SELECTORS = {"regions": "nat", "epiweeks": Span(201452, 201401)}


def build_minimal_selectors(feed: str) -> dict:
    selectors = {
        name: SCALAR_PARAMS.get(name, UNBOUNDED_SPAN) for name in FEEDS[feed].required
    }
    return selectors | (
        {"dates": UNBOUNDED_SPAN} if "dates" in FEEDS[feed].optional else {}
    )


@pytest.fixture
def revisions(spark):
    versions = [(4, 201452, 5.0), (2, 201453, 9.9), (3, 201453, 5.5), (1, 201501, 5.4)]
    return spark.createDataFrame(
        [("fluview", "nat", 201452, *version) for version in versions],
        "feed string, location_code string, epiweek int, record_id long, issue int, "
        "feed_value double",
    )


@pytest.mark.parametrize("feed", FEEDS)
def test_feed_returns_rows_and_enforces_required_selectors(spark, medium_dir, feed):
    selectors = build_minimal_selectors(feed)
    assert not query_feed(spark, medium_dir, feed, **selectors).isEmpty()
    for name in selectors:
        with pytest.raises(ValueError, match=f"{feed} requires"):
            FeedRequest(feed, **selectors | {name: None})


@pytest.mark.parametrize(
    ("feed", "selectors", "complaint"),
    [
        ("fluview", {"issues": 201501, "lag": 0}, "issues and lag cannot be combined"),
        ("wiki", {"epiweeks": 201501}, "exactly one of dates and epiweeks"),
        ("gft", {"lag": 1}, "does not take lag"),
        ("ght", {"query": ["a", "b"]}, "single value"),
        ("wiki", {"articles": []}, "articles is empty"),
        ("stateili", {"states": "x"}, "only one of"),
    ],
)
def test_rejects_invalid_requests(feed, selectors, complaint):
    with pytest.raises(ValueError, match=complaint):
        FeedRequest(feed, **build_minimal_selectors(feed) | selectors)


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        (FeedRequest("wiki", articles="b", epiweeks=UNBOUNDED_SPAN), "same series"),
        (
            FeedRequest("wiki", articles="a", dates=UNBOUNDED_SPAN, hours=3),
            "differ in grain",
        ),
        (
            FeedRequest("gft", locations="a", epiweeks=UNBOUNDED_SPAN),
            "only published weekly",
        ),
    ],
)
def test_shared_scan_rejects_incompatible_requests(revisions, second, complaint):
    first = FeedRequest("wiki", articles="a", dates=UNBOUNDED_SPAN)
    with pytest.raises(ValueError, match=complaint):
        feeds.aggregate_by_grain(revisions, "feed_value", first, second)


def test_dataframe_selector_matches_equivalent_list(spark, small_dir):
    records_df = Inputs(spark, small_dir).ili_as_feed()
    locations_df = records_df.filter("location_code = 'reg1'").select("location_code")
    dataframe_result, list_result = (
        feeds.feed_select(
            records_df, "fluview", locations=selector, epiweeks=Span(201501, 201510)
        )
        for selector in (locations_df, ["reg1"])
    )
    assert_rows(dataframe_result, list_result)
    assert 0 < list_result.count() < records_df.count()
    with pytest.raises(TypeError, match="DataFrame"):
        selector_items(locations_df)


def test_rejects_unknown_feed():
    with pytest.raises(ValueError, match="unknown feed"):
        FeedRequest("weather", locations=UNBOUNDED_SPAN)


def test_each_request_type_returns_expected_revisions(revisions):
    results_by_expected_value = {
        5.4: feeds.feed_latest(revisions, "fluview", **BASE_SELECTORS),
        5.5: feeds.feed_by_lag(revisions, "fluview", lag=1, **BASE_SELECTORS),
        5.0: feeds.feed_latest(revisions, "fluview", as_of=201452, **BASE_SELECTORS),
    }
    for expected, result_df in results_by_expected_value.items():
        assert_rows(result_df.select("feed_value"), [(expected,)])
    by_issue_df = feeds.feed_by_issue(
        revisions, "fluview", Span(201453, 201510), **BASE_SELECTORS
    )
    assert_rows(
        by_issue_df.select("issue", "feed_value"), [(201453, 5.5), (201501, 5.4)]
    )
    assert feeds.feed_select(revisions, "fluview", **BASE_SELECTORS).count() == 4


def test_issues_and_lag_are_mutually_exclusive(revisions):
    for query_fn in (feeds.feed_by_issue, feeds.feed_by_lag):
        with pytest.raises(ValueError, match="cannot be combined"):
            query_fn(revisions, "fluview", issues=201501, lag=2, **BASE_SELECTORS)
