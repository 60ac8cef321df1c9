"""Join signals to targets, calendars and other signals."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from feverline.functions.weeks import date_sequence

BROADCAST_BYTES = 32 * 1024 * 1024
SALT_SLICES = 1024
SLICE_ROWS = 50_000
MAX_HOT_KEYS = 10_000

_SAMPLED_PER_SLICE = 100


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its size as JSON is within the broadcast threshold."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise the join shuffles."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``lookup`` if it fits, else use ``salted_join``.

    ``lookup`` is read twice, so it should be cheap to compute.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    return salted_join(df, lookup, on, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per key, salting hot keys to mitigate skew.

    A key with more than ``SLICE_ROWS`` rows is split into salt buckets of about that size by
    hashing ``spread_by``. Only the lookup rows of hot keys are replicated, once per bucket. Hot key
    detection affects only partitioning, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in on))
    if not len(hot_keys := _estimate_hot_keys(df.select(key_hash.alias("_hot_key")))):
        return df.join(lookup, on, how)
    hot_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
    n_salts = nvl("_slices", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_df, key_hash == col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_slices")

    salted = add_salt(df, pmod(xxhash64(*spread_by), n_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def has_hot_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Estimate whether any key has more than ``SLICE_ROWS`` rows."""
    return len(_estimate_hot_keys(df.select(xxhash64(*key).alias("_hot_key")))) > 0


def _estimate_hot_keys(keys: DataFrame) -> pa.Table:
    """Estimate the salt bucket count ``_slices`` of each frequent ``_hot_key`` from a small sample.

    Only the top ``MAX_HOT_KEYS`` are returned; any other has under ``1 / MAX_HOT_KEYS`` of the rows.
    """
    fraction = min(1.0, _SAMPLED_PER_SLICE / SLICE_ROWS)
    n_salts = ceil(count("*") / (fraction * SLICE_ROWS)).alias("_slices")
    hot_df = (
        keys.sample(fraction, seed=0)
        .groupBy("_hot_key")
        .agg(n_salts)
        .filter(col("_slices") > 1)
    )
    return hot_df.orderBy(desc("_slices")).limit(MAX_HOT_KEYS).toArrow()


def with_group_size(df: DataFrame, key: str, spread_by: str, size: str) -> DataFrame:
    """Add the row count of each non-null ``key`` as the column ``size``, salting to handle skew.

    Each group is split into salt buckets by hashing ``spread_by``. Only the per-bucket counts are
    shuffled to a single task, and the totals are joined back on key and salt.
    """
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(SALT_SLICES)))
    group_size = F.sum("count").over(Window.partitionBy(key)).alias(size)
    sizes = salted.groupBy(key, "salt").count().select(key, "salt", group_size)
    return salted.join(sizes, [key, "salt"]).select(*df.columns, size)


def align_with_target(
    panel: DataFrame, target: DataFrame, how: str = "left"
) -> DataFrame:
    """Broadcast-join a target with one row per epiweek, which bounds the broadcast size.

    ``how="left"`` keeps every panel row; ``"inner"`` keeps only the weeks present in the target.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner': {how!r}")
    target_cols = [name for name in target.columns if name != "epiweek"]
    return panel.join(broadcast(target), "epiweek", how).select(
        *panel.columns, *target_cols
    )


def bucket_by_interval(events: DataFrame, time: str, periods: DataFrame) -> DataFrame:
    """Join events to all ``periods`` whose closed interval ``[starts_at, ends_at]`` contains ``time``.

    The intervals are exploded into days to make this an equi-join; a plain range join would compare
    every event with every interval. Unmatched events are dropped.
    """
    start, end = col("starts_at"), col("ends_at")
    days = periods.filter(start <= end).withColumn(
        "interval_day", explode(date_sequence(start.cast("date"), end.cast("date")))
    )
    same_day = col(time).cast("date") == col("interval_day")
    joined = events.join(
        broadcast_if_small(days), same_day & col(time).between(start, end)
    )
    return joined.drop("interval_day")


def diff_sources(
    first: DataFrame,
    second: DataFrame,
    by: Sequence[str],
    first_value: str,
    second_value: str,
) -> DataFrame:
    """Inner-join two panels on series and week, adding ``difference`` as first minus second."""
    joined = first.join(second, [*by, "epiweek"])
    return joined.withColumn("difference", col(first_value) - col(second_value))
