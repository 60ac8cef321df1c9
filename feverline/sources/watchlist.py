"""Read the watchlist of articles to analyze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feverline.functions.text import strip_whitespace
from feverline.sources.archive import is_archive, read_archive


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read trimmed, non-empty lines as ``article`` values, deduplicated case-sensitively."""
    if is_archive(path):
        lines = read_archive(spark, path, "watchlist_lines")
    else:
        lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF(
            "raw_line"
        )
    articles = lines.select(strip_whitespace("raw_line").alias("article"))
    return articles.filter(col("article") != "").distinct()
