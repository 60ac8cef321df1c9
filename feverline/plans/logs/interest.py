"""Weekly traffic shares by title and language, computed directly from the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from feverline.functions.statistics import Moments
from feverline.functions.weeks import to_epiweek
from feverline.operators.correlation import top_correlated
from feverline.operators.joins import align_with_target, fits_broadcast
from feverline.operators.rollups import total
from feverline.plans.inputs import Inputs
from feverline.sources.pagecounts import (
    ALL_LANGUAGES,
    article_requests,
    read_pagecounts,
)
from feverline.storage.scratch import new_scratch_path, checkpoint
from feverline.storage.tables import StoredTable

CANDIDATE_TITLES = 100
MIN_WEEKS_SEEN = 8


def weekly_title_shares(requests: DataFrame) -> DataFrame:
    """Compute ``n_days`` with requests, ``view_count`` and ``project_share`` per title and epiweek."""
    day_mask = bit_or(expr("shiftleft(1, dayofweek(log_date))"))
    weekly = checkpoint(
        requests.groupBy("title", to_epiweek("log_date").alias("epiweek")).agg(
            bit_count(day_mask).cast("bigint").alias("n_days"),
            F.sum("views").alias("view_count"),
        )
    )
    totals = weekly.groupBy("epiweek").agg(
        F.sum(col("view_count").cast("double")).alias("total")
    )
    share = try_divide("view_count", "total").alias("project_share")
    return align_with_target(weekly, totals).select(*weekly.columns, share)


def store_weekly_shares(spark: SparkSession, log_root: str, target: str) -> DataFrame:
    """Write the weekly panel of all titles in the logs, overwriting ``target``."""
    shares = weekly_title_shares(article_requests(read_pagecounts(spark, log_root)))
    return StoredTable(spark, target).store(shares)


def log_weekly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each title's weekly views and share of English article traffic."""
    log_root = Inputs(spark, data_dir).path("pagecount_lines")
    return store_weekly_shares(
        spark, log_root, new_scratch_path(spark, "weekly-shares")
    )


def log_signal_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 titles whose traffic share is most correlated with national ILI.

    A title's share is 0 in weeks without views. Most titles are sparse, so those zeros are
    included in the correlation analytically, not materialized.
    """
    inputs = Inputs(spark, data_dir)
    shares = weekly_title_shares(article_requests(inputs.log_lines()))
    joined = align_with_target(shares, inputs.national_ili(), "inner").dropna()
    study_weeks = joined.select("epiweek", "ili").distinct()
    target_moments = study_weeks.agg(Moments.of("ili", "ili").as_struct()).scalar()
    stats = joined.groupBy("title").agg(
        Moments.of("project_share", "ili").as_struct().alias("seen")
    )
    moments = Moments.from_struct("seen").zero_filled(Moments.from_struct("frame"))
    correlations = stats.withColumn("frame", target_moments).select(
        "title", moments.r.alias("r"), col("seen.n").alias("weeks_seen")
    )
    candidates = correlations.filter(col("weeks_seen") >= MIN_WEEKS_SEEN).dropna()
    top_titles = top_correlated(candidates, CANDIDATE_TITLES, key="title")
    return top_titles.join(_watched_titles(inputs), "title", "left").select(
        "title",
        "title_rank",
        "r",
        "weeks_seen",
        isnotnull("watched").alias("on_watchlist"),
    )


def language_weekly_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watchlist articles' share of views per language edition and week."""
    inputs = Inputs(spark, data_dir)
    requests = article_requests(inputs.log_lines(), ALL_LANGUAGES).select(
        col("project").alias("language"),
        to_epiweek("log_date").alias("epiweek"),
        "title",
        "views",
    )
    watchlist = _watched_titles(inputs)
    if fits_broadcast(watchlist):
        joined = requests.join(broadcast(watchlist), "title", "left")
    else:
        totals = requests.groupBy("language", "epiweek", "title").agg(
            F.sum("views").alias("views")
        )
        joined = totals.join(watchlist, "title", "left")
    return (
        joined.groupBy("language", "epiweek")
        .agg(
            F.sum("views").alias("total_views"),
            total(when(col("watched"), col("views"))).alias("watched_views"),
        )
        .withColumn("watched_share", try_divide("watched_views", "total_views"))
    )


def _watched_titles(inputs: Inputs) -> DataFrame:
    return inputs.watchlist().select(
        col("article").alias("title"), lit(True).alias("watched")
    )
