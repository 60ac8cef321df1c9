"""Approximate aggregations whose shuffle size does not grow with cardinality."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, hll_sketch_agg, when, xxhash64

# 2^14 registers give a standard error of about 0.8 percent.
DISTINCT_SKETCH_BITS = 14
ROWS_BETWEEN_TRIMS = 250_000


def distinct_sketch(value: str) -> Column:
    """Build a mergeable HyperLogLog sketch, hashing values first so that empty strings count."""
    return hll_sketch_agg(xxhash64(value), DISTINCT_SKETCH_BITS)


def heavy_hitters(
    df: DataFrame,
    group_col: str,
    item_col: str,
    weight_col: str,
    share: float,
    error: float,
) -> DataFrame:
    """Find items with at least ``share`` of their group's total weight.

    Returns each item's weight as ``estimate`` and the group's exact ``total``. Each task builds a
    weighted Misra-Gries summary with ``1 / error`` counters per group, and the summaries are merged
    by summing (Agarwal et al., Mergeable Summaries, 2012). Estimates never overcount and undercount
    by at most ``error * total``. Every item that reaches ``share`` is returned, and none below
    ``share - error``. Groups are expected to be calendar periods. Columns must be non-null and
    weights non-negative.
    """
    capacity = int(np.ceil(1 / error))
    prune_interval = ROWS_BETWEEN_TRIMS

    def sum_weights(tables: list[pa.Table], keys: list[str]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return groups.aggregate([(weight_col, "sum")]).rename_columns(
            [*keys, weight_col]
        )

    def merge_and_prune(tables: list[pa.Table]) -> pa.Table:
        sums = sum_weights(tables, [group_col, item_col]).sort_by(
            [(group_col, "ascending"), (weight_col, "descending")]
        )
        _, starts, sizes = np.unique(
            sums[group_col], return_index=True, return_counts=True
        )
        weights = sums[weight_col].to_numpy()
        decrements = np.where(
            sizes > capacity, weights.take(starts + capacity, mode="clip"), 0
        )
        remaining = weights - np.repeat(decrements, sizes)
        return sums.set_column(2, weight_col, pa.array(remaining)).filter(remaining > 0)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, totals, n_buffered = [], [], 0
        for batch in batches:
            table = pa.table(batch.columns, names=[group_col, item_col, weight_col])
            totals = [
                sum_weights(
                    [*totals, table.select([group_col, weight_col])], [group_col]
                )
            ]
            buffer = [*buffer, table]
            n_buffered = n_buffered + len(table)
            if n_buffered >= prune_interval:
                buffer, n_buffered = [merge_and_prune(buffer)], 0
        if buffer:
            yield from merge_and_prune(buffer).to_batches()
            null_items = pa.nulls(len(totals[0]), buffer[0][item_col].type)
            yield from totals[0].add_column(1, item_col, null_items).to_batches()

    weighted_df = df.select(group_col, item_col, weight_col)
    summaries = weighted_df.mapInArrow(
        summarise_partition, weighted_df.schema.toNullable()
    )
    sums = summaries.groupBy(group_col, item_col).agg(
        F.sum(weight_col).alias("estimate")
    )
    # The row with a null item holds the group total. Neither side is filtered before the join, so
    # both reuse the same shuffle and the input is scanned once.
    totals = sums.groupBy(group_col).agg(F.max("estimate").alias("total"))
    estimate = when(col(item_col).isNotNull(), col("estimate"))
    return sums.join(broadcast(totals), group_col).filter(
        estimate >= col("total") * (share - error)
    )
