"""Ranking and global ordering without sorting a whole table in a single task.

``order`` is a list of sort columns, all ascending.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from feverline.functions.columns import ColumnOrName, as_column, literal_array
from feverline.storage.scratch import checkpoint

RANKING_DECIMALS = 9

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_IDS_PER_PARTITION = 1 << 33


def ranking_order(score: ColumnOrName, *tiebreakers: ColumnOrName) -> list[Column]:
    """Build sort keys for descending score with nulls last.

    Scores are rounded so that ``tiebreakers``, not floating-point noise, order equal series.
    """
    score = as_column(score)
    return [
        score.isNull(),
        -F.round(score, RANKING_DECIMALS),
        *map(as_column, tiebreakers),
    ]


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Each task keeps only its local top ``k`` per group, so large groups are not shuffled in full.
    """
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
    entry = struct(struct(*order).alias("order"), struct("*").alias("row"))
    top_rows = (
        df.orderBy(*order).limit(k).agg(sort_array(collect_list(entry)).alias("best"))
    )
    numbered = top_rows.select(posexplode("best").alias("position", "entry"))
    return numbered.select("entry.row.*", (col("position") + 1).alias(rank_col))


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number within each group, using a distributed sort.

    Rows are range-partitioned, sorted and checkpointed, then offset by the row counts of the
    preceding partitions. A salt spreads equal rows across partitions; it is assigned after a local
    sort, so it is deterministic across task retries.
    """
    keys = [*by, *order, "salt"]
    partitioned = checkpoint(
        df.sortWithinPartitions(*df.columns)
        .withColumn("salt", monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select(
            *df.columns,
            spark_partition_id().alias("range_no"),
            (monotonically_increasing_id() % _IDS_PER_PARTITION).alias("within"),
        )
    )
    sizes = dict(partitioned.groupBy("range_no").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_number = get(literal_array(offsets, "bigint"), col("range_no")) + col("within")
    numbered = partitioned.withColumn(output_col, row_number)
    if not by:
        return numbered.select(*df.columns, output_col)
    # Including the partition id in the join key avoids skew; the struct makes the join null-safe.
    join_keys = ["group", "range_no"]
    numbered = numbered.withColumn("group", struct(*by))
    group_offsets = (
        numbered.groupBy(*join_keys)
        .agg(F.min(output_col).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("group")))
    )
    group_row_number = (col(output_col) - col("first") + 1).alias(output_col)
    return numbered.join(group_offsets, join_keys).select(*df.columns, group_row_number)


def sort_by_time(
    df: DataFrame, keys: Sequence[str], n: int | None = None, last: bool = False
) -> DataFrame:
    """Sort by ``keys``, optionally keeping only the first ``n`` rows, or the last if ``last``."""
    if n is not None:
        df = df.orderBy(*keys, ascending=not last).limit(n)
    return df.orderBy(*keys)
