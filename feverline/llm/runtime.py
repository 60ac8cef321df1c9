"""How the corpus operators meet Spark: shipping their code, batching texts, cutting lineage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct, xxhash64

from feverline.functions.columns import ColumnOrName, as_column
from feverline.llm.texts import SLICE_BYTES, Texts
from feverline.storage.files import Files
from feverline.storage.scratch import new_scratch_path, checkpoint

RecordBatches = Iterable[pa.RecordBatch]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_to = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on every executor, present or future, once per application."""
    if spark.sparkContext in _shipped_to:
        return
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(
        archive, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zipped:
        for module in package.rglob("*.py"):
            zipped.write(module, module.relative_to(package.parent))
    path = f"{new_scratch_path(spark, 'code')}.zip"
    Files(spark, path).create(path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to the shared folder and free the shuffle files that led to them."""
    conf = rows.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A frame reads the setting when it is made, hence the new one.
        return checkpoint(rows.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, before)


def sample_by_hash(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """At most ``size`` rows, the same in every run. Thinning first keeps the final merge small."""
    draw = xxhash64(*columns)
    thinned = rows.filter(draw % (1 + rows.count() // (4 * size)) == 0)
    return thinned.orderBy(draw).limit(size)


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """The text's bytes; none for a null."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def document_key() -> Column:
    """Joins results back to documents even where ids are null or repeat with different texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def per_text(
    text: ColumnOrName,
    compute: Callable[[Texts], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column computed from whole texts, a bounded slice at a time. A null is an empty text."""
    ship_package(SparkSession.active())

    @arrow_udf(result_type)
    def from_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, Texts(batch).slices(slice_bytes))

    return from_texts(to_utf8_bytes(text))


def map_batches(
    rows: DataFrame, function: Callable, schema: str, *arguments
) -> DataFrame:
    """Run ``function(batches, *arguments)`` on each partition. It yields dicts of columns."""
    ship_package(rows.sparkSession)

    def task(batches: RecordBatches) -> RecordBatches:
        return map(pa.record_batch, function(batches, *arguments))

    task.__name__ = function.__name__
    return rows.mapInArrow(task, schema)


def rebatch_by_key(batches: RecordBatches, key: str, size: int) -> RecordBatches:
    """Recut batches sorted by an integer ``key`` to about ``size`` rows, never within a key."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        keys, start = rows[key].to_numpy(), 0
        while start + size < len(keys) and keys[start + size - 1] != keys[-1]:
            end = np.searchsorted(keys, keys[start + size - 1], "right")
            yield rows.slice(start, end - start)
            start = end
        held = [rows.slice(start)]
    yield from filter(len, held)
