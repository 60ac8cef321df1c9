"""Evaluation of each location's digital signals and published estimates against local ILI."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from feverline.functions.selectors import Span
from feverline.operators.correlation import correlate_series
from feverline.operators.feeds import get_latest_records
from feverline.operators.multiple_models import backtest, score, split_summary
from feverline.plans.inputs import Inputs

LOCAL_ILI_FEED = "ilinet"
ESTIMATE_FEEDS = ["nowcast", "stateili", "forecast"]
SIGNAL_FEEDS = ["sensors", "signals", "gft", "ght", "cdc"]
SENSORS = ["lookup", "chatter", "pharmacy"]

SENSOR_TRAIN_WEEKS = Span(last=201552)
SENSOR_TEST_WEEKS = Span(first=201601)
MIN_SENSOR_WEEKS = 20

LOCATION_WEEK = ["location_code", "epiweek"]


def _latest_local_ili(records: DataFrame) -> DataFrame:
    latest_ili = get_latest_records(records.filter(col("feed") == LOCAL_ILI_FEED))
    return latest_ili.select(*LOCATION_WEEK, col("feed_value").alias("ili"))


def stored_nowcast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored nowcasts and forecasts against each location's final ILI values."""
    records = Inputs(spark, data_dir).table("feed_records").drop("signal_name")
    estimates = get_latest_records(records.filter(col("feed").isin(ESTIMATE_FEEDS)))
    joined = estimates.join(_latest_local_ili(records), LOCATION_WEEK).dropna(
        subset=["feed_value", "ili"]
    )
    return score(joined, ["feed", "location_code"], predicted="feed_value")


def sensor_ili_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each digital signal with ILI, per location."""
    records = Inputs(spark, data_dir).table("feed_records").fillna({"signal_name": ""})
    signals = get_latest_records(records.filter(col("feed").isin(SIGNAL_FEEDS)))
    local_ili = _latest_local_ili(records.filter(col("signal_name") == ""))
    joined = signals.join(local_ili, LOCATION_WEEK, "left")
    return correlate_series(
        joined, ["feed", "signal_name", "location_code"], "feed_value"
    )


def sensor_fusion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each location's ILI on its three sensors and evaluate on weeks from 2016 onward."""
    feed, name = col("feed"), col("signal_name")
    is_target = (feed == LOCAL_ILI_FEED) & name.isNull()
    is_sensor = (feed == "sensors") & name.isin(SENSORS)
    records = (
        Inputs(spark, data_dir).table("feed_records").filter(is_target | is_sensor)
    )

    def pivot_value(condition: Column) -> Column:
        return F.max(when(condition, col("feed_value")))

    pivoted = (
        get_latest_records(records)
        .repartition("location_code")
        .groupBy(*LOCATION_WEEK)
        .agg(
            pivot_value(is_target).alias("ili"),
            *(pivot_value(name == s).alias(s) for s in SENSORS),
        )
    )
    design = pivoted.dropna().select(
        *LOCATION_WEEK, "ili", array(*SENSORS).alias("features")
    )
    predictions = backtest(
        design, ["location_code"], SENSOR_TRAIN_WEEKS, SENSOR_TEST_WEEKS
    )
    slopes = {f"{sensor}_slope": col("slopes")[i] for i, sensor in enumerate(SENSORS)}
    return (
        split_summary(
            predictions.withColumns(slopes), ["location_code", "intercept", *slopes]
        )
        .filter((col("n_train") >= MIN_SENSOR_WEEKS) & (col("n_test") > 0))
        .select("location_code", "n_train", "n_test", "intercept", *slopes, "mse", "r2")
    )
