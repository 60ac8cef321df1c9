"""Read text files as numbered lines."""

import re
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    url_decode,
)

from feverline.operators.joins import broadcast_if_small
from feverline.sources.archive import (
    CSV_FILES,
    file_stream_reader,
    is_archive,
    read_archive,
    read_archive_stream,
)
from feverline.storage.files import Files
from feverline.storage.scratch import checkpoint


def read_lines(
    spark: SparkSession, path: str, table: str, names: str = CSV_FILES
) -> DataFrame:
    """Read ``file_name, line_no, raw_line`` from files matching ``names`` or a ``table`` archive.

    Directories are read recursively, and ``file_name`` is relative to ``path``.

    Lines are numbered within each file split and then offset by the line count of the preceding
    splits, so a large file never goes through a single task. They are checkpointed first, because
    a second scan might split the files differently if executors were added or removed.
    """
    if is_archive(path):
        return read_archive(spark, path, table)
    lines = checkpoint(
        spark.read.text(
            path, lineSep="\n", pathGlobFilter=names, recursiveFileLookup=True
        ).select(
            *_file_name_and_line_columns(spark, path),
            col("_metadata.file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read_order"),
        )
    )
    split_keys = ["file_path", "split_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.max("read_order").alias("last_read"))
        .select(*split_keys, (cumulative_lines - col("last_read")).alias("shift"))
    )
    return lines.join(broadcast_if_small(checkpoint(offsets)), split_keys).select(
        "file_name", (col("read_order") + col("shift")).alias("line_no"), "raw_line"
    )


def read_lines_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream ``file_name, raw_line`` from new CSV files in a directory."""
    if is_archive(path):
        return read_archive_stream(spark, path, table).select("file_name", "raw_line")
    lines = file_stream_reader(spark).text(path, lineSep="\n", pathGlobFilter=CSV_FILES)
    return lines.select(*_file_name_and_line_columns(spark, path))


def _file_name_and_line_columns(spark: SparkSession, root: str) -> list:
    """Return ``file_name``, relative to the wildcard-free base of ``root``, and ``raw_line``."""
    absolute_root = unquote(urlparse(Files(spark, root).qualified(root)).path)
    depth = re.sub(r"/[^/]*[*?\[{].*", "", absolute_root).rstrip("/").count("/")
    prefix_pattern = rf"^[^/]*+(?://[^/]*)?+(?:/[^/]+){{{depth}}}/"
    relative_path = regexp_extract("_metadata.file_path", f"{prefix_pattern}(.+)", 1)
    file_name = coalesce(nullif(relative_path, lit("")), col("_metadata.file_name"))
    # Spark reports URI-encoded file names. Escape literal plus signs so they don't decode to spaces.
    encoded_name = replace(file_name, lit("+"), lit("%2B"))
    return [url_decode(encoded_name).alias("file_name"), col("value").alias("raw_line")]
