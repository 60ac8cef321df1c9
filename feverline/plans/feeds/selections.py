"""Ad hoc and predefined queries against the stored feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from feverline.functions.selectors import UNBOUNDED_SPAN, Selector, Span
from feverline.functions.weeks import instant_to_utc_ntz
from feverline.operators import feeds
from feverline.operators.feeds import FeedRequest
from feverline.operators.records import union_by_name
from feverline.plans.inputs import Inputs
from feverline.sources.responses import ILI_FEED, VIEW_FEED

POST_FEED = "twitter"
DAYTIME_VIEWS = {"dates": Span(20110101, 20140104), "hours": [0, Span(8, 17)]}
EVENING_VIEWS = {"epiweeks": Span(200801, 201352), "hours": Span(18, 23)}
REQUESTED_WEEKS = [201453, Span(201510, 201530), Span(201620, 201525)]


def _comments_as_feed(inputs: Inputs, rejects: str | None = None) -> DataFrame:
    """Map comments to the social media feed schema."""
    return (
        inputs.dated_comments(rejects)
        .filter(isnotnull("forum"))
        .select(
            col("forum").alias("location_code"),
            instant_to_utc_ntz("created_at").alias("hour_ts"),
            lit(1).alias("n_comments"),
        )
    )


def query_feed(
    spark: SparkSession, data_dir: str, feed: str, **selectors: Selector
) -> DataFrame:
    """Query a feed from its source table.

    Views and posts are summed at the requested grain, using the forum as a post's location. Other
    feeds return each week's latest value, or the versions selected by ``issues`` or ``lag``.
    """
    inputs = Inputs(spark, data_dir)
    if feed == VIEW_FEED:
        return feeds.feed_at_grain(inputs.hourly_articles(), feed, **selectors)
    if feed == POST_FEED:
        return feeds.feed_at_grain(
            _comments_as_feed(inputs), feed, "n_comments", **selectors
        )
    records = inputs.ili_as_feed() if feed == ILI_FEED else inputs.table("feed_records")
    if selectors.get("issues") is not None:
        return feeds.feed_by_issue(records, feed, **selectors)
    return feeds.feed_latest(records, feed, **selectors)


def feed_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrevised feed records for selected weeks and signals across all locations."""
    common_filters = {"locations": UNBOUNDED_SPAN, "epiweeks": REQUESTED_WEEKS}
    return feeds.filter_by_requests(
        Inputs(spark, data_dir).table("feed_records").drop("issue"),
        FeedRequest(
            ["gft", "cdc", "stateili", "nidss_dengue", "nowcast"], **common_filters
        ),
        FeedRequest("ght", query="velkar fever", **common_filters),
        FeedRequest(
            ["signals", "sensors"], names=["lookup", "pharmacy"], **common_filters
        ),
        FeedRequest("forecast", system="sys_a", epiweek=201601),
    )


def feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and version count for each location feed series and week."""
    records = Inputs(spark, data_dir).table("feed_records")
    return feeds.get_latest_records(records, count("*").alias("n_versions"))


def views_at_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum watchlist article views: daily for midnight and office hours, weekly for evenings."""
    inputs = Inputs(spark, data_dir)
    watchlist = inputs.watchlist()
    return feeds.aggregate_by_grain(
        inputs.hourly_articles(),
        "view_count",
        FeedRequest(VIEW_FEED, articles=watchlist, **DAYTIME_VIEWS),
        FeedRequest(VIEW_FEED, articles=watchlist, **EVENING_VIEWS),
    )


def comments_at_grain(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Count each forum's comments by day and by epiweek, in the social media feed's format.

    Comments without a valid timestamp are written to ``rejects``.
    """
    counts = feeds.aggregate_by_grain(
        _comments_as_feed(Inputs(spark, data_dir), rejects),
        "n_comments",
        FeedRequest(POST_FEED, locations=UNBOUNDED_SPAN, dates=UNBOUNDED_SPAN),
        FeedRequest(POST_FEED, locations=UNBOUNDED_SPAN, epiweeks=UNBOUNDED_SPAN),
    )
    return counts.withColumnRenamed("location_code", "forum")


def feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored feed: rows, null values, keys, weeks and the latest issue."""
    inputs = Inputs(spark, data_dir)
    views = inputs.table("weekly_views").select(
        lit(VIEW_FEED).alias("feed"),
        col("article").alias("location_code"),
        "epiweek",
        col("view_count").cast("double").alias("feed_value"),
    )
    tables = {
        "weekly_views": views,
        "ili_records": inputs.ili_as_feed(),
        "feed_records": inputs.table("feed_records"),
    }
    tagged_tables = (
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    return feeds.summarize_feeds(union_by_name(*tagged_tables), ["table_name", "feed"])
