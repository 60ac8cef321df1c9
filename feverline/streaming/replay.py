"""Replay archived rows through a streaming job to test it against historical data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_diff, width_bucket, xxhash64

from feverline.sources.archive import ARCHIVE_SUFFIX
from feverline.storage.files import Files
from feverline.storage.scratch import new_scratch_path
from feverline.storage.tables import parse_partition_value

N_DELIVERIES = 3


def assign_delivery_out_of_order(*columns: str) -> Column:
    """Assign rows to deliveries by hashing ``columns``, to simulate frequent late-arriving data."""
    return pmod(xxhash64(*columns), lit(N_DELIVERIES))


def assign_delivery_by_time(df: DataFrame, time_col: str) -> Column:
    """Assign rows to deliveries using equal-width buckets of a ``timestamp_ntz`` column."""
    seconds = timestamp_diff(
        "SECOND", lit("1970-01-01").cast("timestamp_ntz"), col(time_col)
    )
    start, end = df.agg(F.min(seconds), F.max(seconds)).first()
    return width_bucket(seconds, lit(start or 0), lit((end or 0) + 1), N_DELIVERIES)


def replay(
    df: DataFrame, delivery: Column, job: Callable[[str, str], DataFrame]
) -> DataFrame:
    """Feed all rows, unchanged, to a streaming job in batches ordered by ``delivery`` number.

    ``job(landing_folder, target)`` is restarted after each delivery, so it resumes from its
    checkpoint as it would between scheduled runs. Returns the result of the last run.
    """
    folder = new_scratch_path(df.sparkSession, "replay")
    fs = Files(df.sparkSession, folder)
    landing = f"{folder}/landing{ARCHIVE_SUFFIX}"
    target = f"{folder}/target"
    df.withColumn("delivery", delivery).write.parquet(
        f"{folder}/waiting", partitionBy="delivery"
    )
    fs.make_folder(landing)
    staged_paths = fs.glob(f"{folder}/waiting/delivery=*")
    result = None
    for delivery_id in sorted(
        int(parse_partition_value(path)) for path in staged_paths
    ):
        fs.move(
            f"{folder}/waiting/delivery={delivery_id}",
            f"{landing}/delivery-{delivery_id}",
        )
        result = job(landing, target)
    return job(landing, target) if result is None else result
