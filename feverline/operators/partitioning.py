"""Repartition data by series into partitions of bounded size.

Spark sizes tasks by compressed input bytes. A panel row takes only a few bytes of input, or none if
it comes from gap filling, but hundreds in downstream hash tables and sorts. These helpers size
partitions by row count instead, so more data produces more tasks rather than larger ones.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

ROWS_PER_TASK = 250_000
ROWS_PER_SENDER = 2_500_000
LONG_SERIES_ROWS = 50_000
MAX_LISTED_SERIES = 10_000

_MIN_ROWS_PER_CORE = 10_000


def partition_series(df: DataFrame, by: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by series, sizing partitions for a downstream total of ``n_rows`` rows."""
    n_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_CORE
    )
    # With one partition, Spark drops the partition keys and plans all later steps as a single task.
    return df.repartition(max(ceil(n_rows / ROWS_PER_TASK), n_cores, 2), *by)


def partition_blocks(
    df: DataFrame, block: Column, by: Sequence[str], block_sizes: Mapping[int, int]
) -> DataFrame:
    """Distribute blocks of weeks over balanced partitions and add the partition ID as ``task``.

    ``block_sizes`` holds approximate row counts. Blocks are assigned by cumulative row offset, so
    small blocks share a partition and large ones are hashed by series across several. The broadcast
    offset table has one row per block, so its size is bounded by the number of weeks.
    """
    spark = df.sparkSession
    n_rows = sum(block_sizes.values())
    n_cores = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_CORE)
    n_tasks = max(ceil(n_rows / ROWS_PER_TASK), n_cores, 1)
    blocks, sizes = zip(*sorted(block_sizes.items()))
    starts = list(accumulate(sizes[:-1], initial=0))
    offsets = spark.createDataFrame(
        pa.table({"_block": blocks, "_start": starts, "_size": sizes})
    )
    row_offset = col("_start") + pmod(xxhash64(*by), col("_size"))
    partition_id = coalesce((row_offset * n_tasks / n_rows).cast("int"), lit(0)).alias(
        "task"
    )
    map_side_df = _repartition_for_shuffle(df, xxhash64(*by), n_rows)
    joined_df = map_side_df.join(broadcast(offsets), block == col("_block"), "left")
    return joined_df.select(*df.columns, partition_id).repartitionById(n_tasks, "task")


def partition_raw_series(
    df: DataFrame,
    by: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    n_periods: int = 0,
) -> DataFrame:
    """Repartition raw rows by series so that per-series aggregates and windows need no shuffle.

    Eagerly counts the rows per series by scanning the key columns. ``n_periods`` is the number of
    rows each series will have after gap filling.

    ``pre_aggregate`` is a partial aggregation that preserves the columns. It is applied to skewed
    series before the shuffle so that they don't overload a task. Other series skip it, because it
    would hold a whole input split in memory for little benefit. If there are more than
    ``MAX_LISTED_SERIES`` skewed series, it is applied to all rows.

    A map task that writes to many shuffle partitions buffers all of its rows. An input split too
    large to buffer is read by several tasks, each handling a subset of the series.
    """
    if not by:
        return df
    key, row_count = xxhash64(*by), col("count")
    est_rows = greatest(least(row_count, lit(LONG_SERIES_ROWS)), lit(n_periods))
    skewed_keys_agg = collect_list(when(row_count > LONG_SERIES_ROWS, col("key")))
    counts = df.groupBy(key.alias("key")).count()
    n_rows, skewed_keys = counts.agg(
        F.sum(est_rows), F.slice(skewed_keys_agg, 1, MAX_LISTED_SERIES + 1)
    ).first()
    n_rows = n_rows or 0
    if len(skewed_keys) > MAX_LISTED_SERIES:
        df = pre_aggregate(_repartition_for_shuffle(df, key, n_rows))
    elif skewed_keys:
        keys_df = broadcast(
            df.sparkSession.createDataFrame(pa.table({"_long_key": skewed_keys}))
        )
        skewed_df, regular_df = (
            df.join(keys_df, key == col("_long_key"), how) for how in ("semi", "anti")
        )
        df = _repartition_for_shuffle(regular_df, key, n_rows).unionByName(
            pre_aggregate(skewed_df)
        )
    else:
        df = _repartition_for_shuffle(df, key, n_rows)
    return partition_series(df, by, n_rows)


def _repartition_for_shuffle(df: DataFrame, key: Column, n_rows: int) -> DataFrame:
    """Limit map tasks to about ``ROWS_PER_SENDER`` rows if the shuffle would buffer more.

    The number of scans depends on the size of the largest split, not on the total input size.
    """
    conf = df.sparkSession.sparkContext.getConf()
    bypass_threshold = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if n_rows <= bypass_threshold * ROWS_PER_TASK:
        return df
    max_split_rows = (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    if (n_buckets := ceil((max_split_rows or 0) / ROWS_PER_SENDER)) <= 1:
        return df
    buckets = (df.filter(pmod(key, lit(n_buckets)) == i) for i in range(n_buckets))
    return reduce(lambda left, right: left.unionByName(right), buckets)
