"""Run streaming queries that apply each micro-batch to their target tables exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feverline.operators.records import latest
from feverline.operators.rollups import total
from feverline.storage.tables import StoredTable, empty_dataframe

BatchHandler = Callable[[DataFrame, str], None]


def run_stream(
    stream_df: DataFrame,
    table: StoredTable,
    handler: BatchHandler,
    every: str | None = None,
) -> DataFrame:
    """Call ``handler`` with each new micro-batch and its label, then return the table's rows.

    Stops after processing all available files, unless ``every`` sets a trigger interval such as
    ``"5 minutes"``. The checkpoint is stored in the table's directory so the two stay in sync. An
    interrupted batch is retried with the same rows and label.
    """
    if table.exists() and not table.is_streamed():
        raise ValueError(
            f"{table.path} has no stream progress, so its input would count again"
        )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: handler(df, f"batch-{batch_id}")
        )
        .option("checkpointLocation", table.progress_folder)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        handler(empty_dataframe(table.spark, stream_df.schema), "start")
    return table.read()


def merge_sums(
    table: StoredTable, batch_df: DataFrame, keys: Sequence[str], label: str
) -> None:
    """Add a batch's values to the table's running totals per key, ignoring null values."""
    sums = [total(name).alias(name) for name in batch_df.columns if name not in keys]
    table.merge(
        batch_df, lambda old, new: old.unionByName(new).groupBy(*keys).agg(*sums), label
    )


def upsert_latest(
    table: StoredTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    label: str,
) -> None:
    """Upsert a batch, keeping the latest record per key by ``order``, not by arrival time."""
    table.merge(
        batch_df, lambda old, new: latest(old.unionByName(new), keys, order), label
    )
