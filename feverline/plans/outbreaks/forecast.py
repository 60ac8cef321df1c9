"""Forecast an outbreak's next case report from article views in each language.

An early outbreak has few reports and many series, so some correlations will be spurious. To guard
against this, each forecast uses only data available on the previous report date, a signal must
exceed the expected maximum score of that many random signals, and each signal is weighted by the
accuracy of its recent forecasts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    datediff,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    ln,
    min_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from feverline.functions.columns import explode_variants
from feverline.functions.statistics import Moments
from feverline.operators.ordering import top_k
from feverline.operators.records import union_by_name
from feverline.plans.inputs import Inputs
from feverline.plans.outbreaks.cases import CASE_SERIES_KEY, case_changes
from feverline.plans.outbreaks.views import (
    VIEW_SERIES_KEY,
    outbreak_views,
    views_before_reports,
)
from feverline.storage.scratch import checkpoint

MIN_REPORTS = 6
ERROR_WINDOW_REPORTS = 8
DAYS_PAST_LAST_REPORT = 7
MAX_CORRELATION = 0.999999
MIN_ERROR = 1e-9

SIGNAL_KEY = [*VIEW_SERIES_KEY, "signal"]


def outbreak_curve(records: DataFrame) -> DataFrame:
    """Return cumulative ``cases``, daily ``growth`` and next-report values per ``report_date``.

    Each location contributes its latest known count once, so duplicate and incomplete reports don't
    cause jumps. For the last report, ``next_date`` is one week later and ``next_cases`` is null.
    """
    series_window = Window.partitionBy(*CASE_SERIES_KEY).orderBy("report_date")
    totals = (
        case_changes(records)
        .withColumn("known", last("case_count", True).over(series_window))
        .groupBy("report_date")
        .agg(F.sum("known").alias("cases"))
    )
    curve = totals.agg(sort_array(collect_list(struct("*"))).alias("curve"))
    current_report = col("now")
    prev_report, next_report = (
        get("curve", col("position") + offset) for offset in (-1, 1)
    )

    def daily_growth(start: Column, end: Column) -> Column:
        days = datediff(end["report_date"], start["report_date"])
        return (end["cases"] - start["cases"]) / days

    default_next_date = date_add(current_report["report_date"], DAYS_PAST_LAST_REPORT)
    return curve.select("curve", posexplode("curve").alias("position", "now")).select(
        "now.*",
        daily_growth(prev_report, current_report).alias("growth"),
        coalesce(next_report["report_date"], default_next_date).alias("next_date"),
        next_report["cases"].alias("next_cases"),
        daily_growth(current_report, next_report).alias("next_growth"),
    )


def growth_forecasts(views: DataFrame, curve: DataFrame) -> DataFrame:
    """Predict the next growth (``guess``) per signal by linear regression on earlier reports.

    Each series yields two signals: its trailing seven-day views (``level``) and their daily change
    since the previous report (``rise``). ``evidence`` is the Fisher z-score of the signal's
    historical correlation.
    """
    weekly_views = views_before_reports(
        views, curve.select("report_date", "next_growth")
    )
    weekly_views = weekly_views.filter(isnotnull("recent_views"))
    window = Window.partitionBy(*VIEW_SERIES_KEY).orderBy("report_date")
    level = col("recent_views")
    days = datediff("report_date", lag("report_date").over(window))
    signals = weekly_views.withColumn(
        "rise", (level - lag(level).over(window)) / days
    ).select(
        *VIEW_SERIES_KEY,
        "report_date",
        "next_growth",
        explode_variants(
            {"signal": "level", "x": level}, {"signal": "rise", "x": col("rise")}
        ),
    )
    history_window = _signal_window().rowsBetween(Window.unboundedPreceding, -1)
    moments = Moments.from_struct("past")
    z_score = atanh(least(moments.r, lit(MAX_CORRELATION))) * sqrt(moments.n - 3)
    return (
        signals.withColumn(
            "past", Moments.of("x", "next_growth", over=history_window).as_struct()
        )
        .filter((moments.n >= MIN_REPORTS) & (moments.r > 0) & isnotnull("x"))
        .select(
            "report_date",
            "next_growth",
            *SIGNAL_KEY,
            z_score.alias("evidence"),
            moments.predict("x").alias("guess"),
        )
    )


def combine_forecasts(forecasts: DataFrame, curve: DataFrame) -> DataFrame:
    """Combine the latest growth with each language's most accurate signal for each report.

    Forecasts are weighted by their inverse recent mean squared error (Bates and Granger, 1969).
    """
    # The maximum of n random z-scores is about sqrt(2 ln n). Double the count because only
    # positively correlated signals remain.
    z_threshold = sqrt(ln(count("*") * 2) * 2).alias("chance")
    trend = curve.select(
        "report_date",
        "next_growth",
        lit("trend").alias("signal"),
        col("growth").alias("guess"),
    )
    error_window = _signal_window().rowsBetween(-ERROR_WINDOW_REPORTS, -1)
    mse = avg(F.pow(col("guess") - col("next_growth"), 2)).over(error_window)
    eligible_forecasts = (
        union_by_name(forecasts, trend)
        .withColumn("weight", 1 / (mse + MIN_ERROR))
        .join(
            broadcast(forecasts.groupBy("report_date").agg(z_threshold)), "report_date"
        )
        .filter("weight IS NOT NULL AND (evidence > chance OR signal = 'trend')")
    )
    order = [-col("weight"), col("article"), col("signal")]
    return (
        top_k(eligible_forecasts, order, 1, "place", ["report_date", "language"])
        .groupBy("report_date")
        .agg(
            expr("sum(guess * weight) / sum(weight)").alias("guess"),
            count("language").alias("n_languages"),
            min_by(concat_ws(":", *SIGNAL_KEY), struct(*order, "language")).alias(
                "best_signal"
            ),
        )
    )


def forecast_cases(views: DataFrame, records: DataFrame) -> DataFrame:
    """Return one-step-ahead forecasts of the case reports, including the upcoming report.

    ``baseline`` extrapolates the latest growth, and ``predicted`` falls back to it when no signal
    qualifies. Cases are cumulative, so neither falls below the last reported count.
    """
    curve = checkpoint(outbreak_curve(records))
    combined = combine_forecasts(checkpoint(growth_forecasts(views, curve)), curve)

    def extrapolate_cases(*growth_cols: str) -> Column:
        daily_growth = greatest(coalesce(*growth_cols), lit(0.0))
        return col("cases") + daily_growth * datediff("next_date", "report_date")

    return curve.join(combined, "report_date", "left").select(
        col("next_date").alias("report_date"),
        col("report_date").alias("forecast_on"),
        col("next_cases").alias("actual"),
        extrapolate_cases("guess", "growth").alias("predicted"),
        extrapolate_cases("growth").alias("baseline"),
        coalesce("n_languages", lit(0)).alias("n_languages"),
        coalesce("best_signal", lit("trend")).alias("best_signal"),
    )


def _signal_window() -> WindowSpec:
    return Window.partitionBy(*SIGNAL_KEY).orderBy("report_date")


def outbreak_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each case report from the previous report and article views in all languages."""
    inputs = Inputs(spark, data_dir)
    return forecast_cases(outbreak_views(inputs), inputs.case_records())
