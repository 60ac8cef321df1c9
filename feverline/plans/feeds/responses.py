"""Parsing of saved feed responses, failure reporting and upserts into stored tables."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from feverline.concurrency import run_concurrently
from feverline.functions.selectors import any_of
from feverline.operators.feeds import REVISION_ORDER
from feverline.operators.joins import has_hot_key
from feverline.operators.partitioning import partition_blocks
from feverline.operators.records import latest, union_by_name
from feverline.plans.inputs import Inputs, latest_view_counts
from feverline.sources.archive import read_archive
from feverline.sources.responses import (
    FETCH_ORDER,
    ILI_FEED,
    VIEW_FEED,
    feed_failures,
    parse_envelopes,
    parse_responses,
    read_feed_records,
    read_responses,
    response_records,
)
from feverline.storage.scratch import new_scratch_path, checkpoint
from feverline.storage.tables import WeeklyTable, write_snapshot

VIEW_KEY = ["article", "epiweek"]
ILI_KEY = ["region_code", "epiweek"]
ILI_VALUES = ["issue", "ili", "wili"]


def feed_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of all successful responses, with their position in the response."""
    return read_feed_records(spark, Inputs(spark, data_dir).path("feed_responses"))


def feed_response_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests with their error code and message so they can be retried."""
    return feed_failures(parse_envelopes(Inputs(spark, data_dir).responses()))


def merge_views(
    spark: SparkSession, responses: str, target: str, history: str
) -> DataFrame:
    """Upsert fetched view counts into the target table, which is initialized from ``history``.

    A week's latest complete record replaces the stored count, so nulls never overwrite a value.
    Returns the table with each row's ``outcome``: ``inserted``, ``updated`` or ``unchanged``.
    """
    table = WeeklyTable(spark, f"{target}/views")

    def load_initial_views() -> DataFrame:
        return latest_view_counts(read_archive(spark, history, "weekly_views"))

    _, records = run_concurrently(
        spark,
        lambda: table.start_with(load_initial_views),
        lambda: _read_valid_records(
            spark, responses, target, VIEW_FEED, [*VIEW_KEY, "view_count"]
        ),
    )
    incoming = records.drop("feed", "ili", "wili")

    def resolve(old: Column, new: Column) -> tuple[Column, Column]:
        outcome = when(old.isNull(), "inserted").when(new != old, "updated")
        return coalesce(new, old), outcome

    return _upsert(
        table, incoming, VIEW_KEY, ["view_count"], FETCH_ORDER, resolve, "unchanged"
    )


def merge_ili(
    spark: SparkSession, responses: str, target: str, history: str
) -> DataFrame:
    """Upsert fetched ILI revisions into the target table without overwriting newer issues.

    The table is initialized from ``history``. Returns it with each row's ``outcome``: ``inserted``,
    ``replaced``, ``stale`` or ``untouched``.
    """
    table = WeeklyTable(spark, f"{target}/ili", series="region_code")

    def load_initial_ili() -> DataFrame:
        revisions = read_archive(spark, history, "ili_records")
        return latest(revisions, ILI_KEY, REVISION_ORDER).select(*ILI_KEY, *ILI_VALUES)

    _, records = run_concurrently(
        spark,
        lambda: table.start_with(load_initial_ili),
        lambda: _read_valid_records(
            spark, responses, target, ILI_FEED, [*ILI_KEY, "issue"]
        ),
    )
    incoming = records.drop("feed")
    order = ["issue", *FETCH_ORDER]

    def resolve(old: Column, new: Column) -> tuple[Column, Column]:
        stale = new["issue"] < old["issue"]
        outcome = (
            when(old.isNull(), "inserted").when(stale, "stale").when(~stale, "replaced")
        )
        return when(stale, old).otherwise(coalesce(new, old)), outcome

    return _upsert(table, incoming, ILI_KEY, ILI_VALUES, order, resolve, "untouched")


def _read_valid_records(
    spark: SparkSession, path: str, target: str, feed: str, required_cols: list[str]
) -> DataFrame:
    """Return a feed's valid records, quarantining failed responses and incomplete records."""
    parsed = checkpoint(
        parse_responses(read_responses(spark, path).filter(col("feed") == feed))
    )
    records = response_records(parsed)
    is_incomplete = any_of(isnull(name) for name in required_cols)
    write_snapshot(
        spark,
        f"{target}/set_aside/{feed}",
        failed_responses=feed_failures(parsed),
        incomplete_records=records.filter(is_incomplete),
    )
    return records.filter(~is_incomplete)


def _upsert(
    table: WeeklyTable,
    incoming: DataFrame,
    key: list[str],
    value_cols: list[str],
    order: Sequence[str],
    resolve: Callable[[Column, Column], tuple[Column, Column]],
    default_outcome: str,
) -> DataFrame:
    """Upsert using ``resolve``, which maps a key's old and new values to ``(resolved, outcome)``.

    New values come from the key's latest incoming record by ``order``. Existing and incoming rows
    are shuffled together, directly to the tasks that write their table partitions.
    """
    partition = table.partition_value()
    cluster_cols = table.cluster_by
    is_new = col("is_new")
    row_values = struct(*value_cols)
    old = F.max(when(~is_new, row_values)).alias("old")
    resolved, outcome = resolve(col("old"), when(is_new, row_values))

    def merge_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        updates, sizes = _deduplicate_for_merge(updates, table, key, order)
        sizes.update(dict(existing.groupBy(partition).count().collect()))
        combined = union_by_name(
            updates.withColumn("is_new", lit(True)),
            existing.select(*key, *value_cols, lit(False).alias("is_new")),
        )
        shuffled = partition_blocks(
            combined, partition, cluster_cols, sizes
        ).withColumn("block", partition)
        deduped = latest(shuffled, ["block", *key, "task"], ["is_new", *order], old)
        merged = deduped.withColumn("kept", resolved).select(
            *key, "kept.*", outcome.alias("outcome")
        )
        return merged.sortWithinPartitions(partition, *cluster_cols)

    affected_partitions = table.unclustered().merge(incoming, merge_rows)
    # Partitions not rewritten by this merge still hold the outcomes of an earlier merge.
    is_affected = table.partition_value().isin(affected_partitions)
    current_outcome = (
        when(is_affected, col("outcome")) if affected_partitions else lit(None)
    )
    return table.read().withColumn(
        "outcome", coalesce(current_outcome, lit(default_outcome))
    )


def _deduplicate_for_merge(
    records: DataFrame, table: WeeklyTable, key: list[str], order: Sequence[str]
) -> tuple[DataFrame, Counter]:
    """Return the records to merge and their approximate row count per table partition.

    Deduplicating first costs an extra shuffle, so it is only done when most records are
    superseded or one series is large enough to cause task skew.
    """
    n_keys = approx_count_distinct(xxhash64(*key))
    stats = records.groupBy(table.partition_value()).agg(count("*"), n_keys).collect()
    row_counts = Counter({partition: size for partition, size, _ in stats})
    key_counts = Counter({partition: size for partition, _, size in stats})
    if row_counts.total() > 2 * key_counts.total() or has_hot_key(
        records, table.cluster_by
    ):
        return latest(records, key, order), key_counts
    return records, row_counts


def weekly_views_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge saved responses into the weekly view feed and return it with each row's outcome."""
    inputs = Inputs(spark, data_dir)
    target = new_scratch_path(spark, "views")
    return merge_views(
        spark, inputs.path("feed_responses"), target, inputs.path("weekly_views")
    )


def ili_revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge saved responses into the latest ILI data and return it with each row's outcome."""
    inputs = Inputs(spark, data_dir)
    target = new_scratch_path(spark, "ili")
    return merge_ili(
        spark, inputs.path("feed_responses"), target, inputs.path("ili_records")
    )
