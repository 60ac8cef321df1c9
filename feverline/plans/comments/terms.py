"""Correlation screening of comment terms against influenza-like illness (ILI)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from feverline.functions.statistics import Moments
from feverline.functions.weeks import to_epiweek
from feverline.operators.joins import align_with_target
from feverline.plans.inputs import Inputs
from feverline.sources.comments import comments_with_valid_time
from feverline.storage.scratch import checkpoint


def comment_term_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the weekly share of comments containing each term with national ILI.

    Terms are lowercased sequences of letters. Only weeks with a comment and an ILI value are used.
    A term's share is 0 in most weeks; those zeros are included analytically, not materialized.
    """
    inputs = Inputs(spark, data_dir)
    comments = comments_with_valid_time(inputs.comments().dropna(subset=["body_text"]))
    comments = comments.select(to_epiweek("day").alias("epiweek"), "body_text")
    words = regexp_extract_all("body_text", lit(r"\p{L}+"), 0)
    # Append an empty sentinel term to every comment so the same scan yields weekly comment totals.
    terms = array_append(array_distinct(transform(words, lower)), "")
    counts = checkpoint(
        align_with_target(comments, inputs.national_ili().dropna(), "inner")
        .select("epiweek", "ili", explode(terms).alias("term"))
        .groupBy("epiweek", "ili", "term")
        .count()
    )
    weeks = counts.filter(col("term") == "")
    totals = weeks.select("epiweek", col("count").alias("total"))
    stats = (
        align_with_target(counts.filter(col("term") != ""), totals)
        .groupBy("term")
        .agg(
            F.sum("count").alias("n_comments"),
            Moments.of(col("count") / col("total"), "ili").as_struct().alias("seen"),
        )
        .withColumn("frame", weeks.agg(Moments.of("ili", "ili").as_struct()).scalar())
    )
    r = Moments.from_struct("seen").zero_filled(Moments.from_struct("frame")).r
    return stats.select(
        "term", "n_comments", col("seen.n").alias("weeks_seen"), r.alias("r")
    )
