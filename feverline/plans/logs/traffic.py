"""Approximate traffic metrics, cheap enough to run on every log delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hll_sketch_estimate, hll_union_agg

from feverline.functions.columns import explode_variants
from feverline.functions.weeks import to_date_key, to_epiweek
from feverline.operators.sketches import distinct_sketch, heavy_hitters
from feverline.plans.inputs import Inputs
from feverline.sources.pagecounts import article_requests

HEAVY_HITTER_SHARE = 0.005
HEAVY_HITTER_ERROR = 0.0005


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and approximate distinct title counts per day, per epiweek and overall.

    Builds one HyperLogLog sketch per day and merges the sketches for the coarser grains.
    """
    daily_sketches = (
        article_requests(Inputs(spark, data_dir).log_lines())
        .groupBy("log_date")
        .agg(count("*").alias("n_lines"), distinct_sketch("title").alias("sketch"))
    )
    periods = explode_variants(
        {"grain": "date", "period": to_date_key("log_date")},
        {"grain": "epiweek", "period": to_epiweek("log_date")},
        {"grain": "all", "period": 0},
    )
    return (
        daily_sketches.select(periods, "n_lines", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_titles"),
        )
    )


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with at least 0.5% of a week's views, e.g. from news spikes or crawlers.

    Counts are underestimated by at most 0.05% of the week's views.
    """
    requests = article_requests(Inputs(spark, data_dir).log_lines())
    weekly = requests.withColumn("epiweek", to_epiweek("log_date"))
    top_titles = heavy_hitters(
        weekly, "epiweek", "title", "views", HEAVY_HITTER_SHARE, HEAVY_HITTER_ERROR
    )
    return top_titles.withColumnsRenamed(
        {"estimate": "view_count", "total": "week_views"}
    )
