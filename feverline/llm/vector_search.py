"""Exact top-k inner product search using a pivot-based distance index.

Each vector is keyed by its nearest pivot ``p`` and its distance ``r`` from it. For a query ``q``,
the triangle inequality gives ``|q - x| >= ||q - p| - r|``. Combined with the vector norms, this
gives an upper bound on the scores in a ring around a pivot; ``q.x <= q.p + |q| r`` gives another.
Each query first probes one promising shard to get a lower bound on its k-th best score. Rings, and
annuli within a shard, are then pruned when their upper bound falls below that threshold.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from feverline.functions.columns import ColumnOrName, as_column
from feverline.llm.runtime import RecordBatches, map_batches, sample_by_hash, settle
from feverline.llm.texts import sizes_to_offsets
from feverline.operators.ordering import top_k

MAX_RINGS = 64
ANNULUS_ROWS = 256
QUERY_BLOCK_SIZE = 1024

_NO_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_LENGTH = 2.0**62


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if that is not a finite 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(as_column(vector), quantize_component)


class Rings(NamedTuple):
    """Groups of vectors, each with a distance range from a pivot and a maximum norm ``longest``."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def score_caps(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score per query and ring, allowing for rounding error."""
        queries = queries.astype(float)
        norm = np.linalg.norm(queries, axis=1, keepdims=True)
        distance = _pairwise_distances(queries, pivots)[:, self.pivot]
        gap = np.maximum(0, np.maximum(self.inner - distance, distance - self.outer))
        distance_bound = (norm**2 + self.longest**2 - gap**2) / 2
        direction_bound = (queries @ pivots.T)[:, self.pivot] + norm * self.outer
        tolerance = 1e-6 * (norm + self.longest + self.outer) ** 2
        return np.minimum(distance_bound, direction_bound) + tolerance


class ShardDirectory(NamedTuple):
    """Pivots, rings and shard offsets. Ring i owns shards ``first_shard[i]:first_shard[i + 1]``."""

    pivots: np.ndarray
    rings: Rings
    first_shard: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """An index of rows with an integer ``vec_id`` and an integer array ``vector``.

    Rows with a null id, vector or component are excluded from both candidates and queries, as are
    vectors with a norm of 2**31 or more, whose scores could overflow. Shorter arrays are
    zero-padded. Duplicate rows are separate candidates, and other columns are ignored.
    """

    shards: DataFrame
    directory: Broadcast

    @classmethod
    def build(
        cls,
        df: DataFrame,
        n_pivots: int = 32,
        shard_rows: int = 4096,
        sample_rows: int = 8192,
    ) -> Self:
        """Index all valid rows, fitting the pivots and ring radii on a sample of ``sample_rows``.

        The directory has at most ``n_pivots * MAX_RINGS`` entries. Each ring is hash-partitioned
        into shards of up to about ``shard_rows`` rows, so duplicate vectors do not cause skew.
        """
        df = settle(_filter_valid_vectors(df))
        n_rows, dim = df.agg(count("*"), F.max(size("vector"))).first()
        sample = sample_by_hash(df, sample_rows, "vec_id", "vector").toArrow()
        sample = _to_matrix(sample["vector"].combine_chunks(), dim or 1).astype(float)
        shard_rows = min(shard_rows, 1 + n_rows // n_pivots)
        n_rings = min(MAX_RINGS, 1 + n_rows // (n_pivots * shard_rows))
        pivots, radii = _fit_pivots(sample, n_pivots, n_rings)

        schema = (
            "vec_id long, row_no long, vector array<long>, ring long, radius double, "
        )
        keyed = settle(
            map_batches(df, _key_rows, schema + "length double", pivots, radii)
        )
        ring_stats = keyed.groupBy("ring").agg(
            F.min("radius"),
            F.max("radius"),
            F.max("length"),
            ceil(count("*") / shard_rows),
        )
        ring, *bounds, n_shards = (
            col.to_numpy() for col in ring_stats.toArrow().sort_by("ring")
        )
        directory = ShardDirectory(
            pivots, Rings(ring // MAX_RINGS, *bounds), sizes_to_offsets(n_shards)
        )

        spark = df.sparkSession
        layout = pa.table(
            {"ring": ring, "first": directory.first_shard[:-1], "shards": n_shards}
        )
        keyed = keyed.join(broadcast(spark.createDataFrame(layout)), "ring")
        shard_id = F.col("first") + pmod(xxhash64("row_no"), F.col("shards"))
        shards = keyed.withColumn("shard", shard_id).groupBy("shard")
        packed = shards.applyInArrow(
            lambda table: _pack_shard(table, pivots), "shard long, members binary"
        )
        return cls(settle(packed), spark.sparkContext.broadcast(directory))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` top matches per query row as ``query_id, rank, vec_id, score``.

        The score is the exact inner product, with ties broken by ascending id. Rows with the
        query's own id are excluded. The result is empty if there are no queries or no candidates.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries = settle(_filter_valid_vectors(queries))
        probe_results = self._scan(
            queries.withColumn("floor", lit(_NO_SCORE)), k, probing=True
        )
        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        queries = queries.join(
            probe_results.groupBy("row_no").agg(kth_score), "row_no", "left"
        )
        queries = queries.withColumn("floor", coalesce("floor", lit(_NO_SCORE)))
        candidates = self._scan(queries, k, probing=False)
        ranked = top_k(
            candidates, [desc("score"), F.col("vec_id")], k, "rank", by=["row_no"]
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _scan(self, queries: DataFrame, k: int, probing: bool) -> DataFrame:
        routed = map_batches(
            queries, _route, "shard long, block binary", self.directory, probing
        )
        schema = "row_no long, query_id long, vec_id long, score long"
        routed = routed.join(self.shards.hint("merge"), "shard")
        return map_batches(routed, _search_shards, schema, k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH))
    return df.withColumn("row_no", monotonically_increasing_id())


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``dim`` components."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_dists = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_dists, 0))


def _fit_pivots(
    sample: np.ndarray, n_pivots: int, n_rings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return approximate k-means centroids and radii splitting the sample into equal-count rings."""
    if not len(sample):
        return np.zeros((1, sample.shape[1])), np.empty(0)
    pivots = sample[:n_pivots]
    for _ in range(8):
        nearest = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == i].mean(axis=0) for i in np.unique(nearest)]
        )
    radii = _pairwise_distances(sample, pivots).min(axis=1)
    return pivots, np.quantile(radii, np.arange(1, n_rings) / n_rings)


def _key_rows(
    batches: RecordBatches, pivots: np.ndarray, radii: np.ndarray
) -> Iterator[dict]:
    for batch in batches:
        points = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        nearest = _pairwise_distances(points, pivots).argmin(axis=1)
        radius = np.linalg.norm(points - pivots[nearest], axis=1)
        yield {name: batch[name] for name in ("vec_id", "row_no", "vector")} | {
            "ring": nearest * MAX_RINGS + np.searchsorted(radii, radius),
            "radius": radius,
            "length": np.linalg.norm(points, axis=1),
        }


def _pack_arrays(vectors: np.ndarray, *extra_arrays: np.ndarray) -> bytes:
    """Serialize the arrays, downcasting ``vectors`` to the narrowest signed type that fits."""
    buffer = io.BytesIO()
    for array in (
        vectors.astype(np.min_scalar_type(-1 - np.abs(vectors).max())),
        *extra_arrays,
    ):
        np.save(buffer, array)
    return buffer.getvalue()


def _unpack_arrays(packed: pa.Scalar) -> Iterator[np.ndarray]:
    buffer = io.BytesIO(payload := packed.as_py())
    while buffer.tell() < len(payload):
        yield np.load(buffer)


def _pack_shard(table: pa.Table, pivots: np.ndarray) -> pa.Table:
    table = table.sort_by("radius")
    vectors = _to_matrix(table["vector"].combine_chunks(), pivots.shape[1])
    columns = (table[name].to_numpy() for name in ("vec_id", "radius", "length"))
    pivot = pivots[table["ring"][0].as_py() // MAX_RINGS]
    return pa.table(
        {
            "shard": table["shard"][:1],
            "members": [_pack_arrays(vectors, *columns, pivot)],
        }
    )


def _route(
    batches: RecordBatches, directory: Broadcast, probing: bool
) -> Iterator[dict]:
    """Route queries to shards in blocks: one shard per query if probing, else all unpruned ones."""
    pivots, rings, first_shard = directory.value
    for batch in batches:
        for offset in range(0, len(batch) if len(rings.pivot) else 0, QUERY_BLOCK_SIZE):
            block = batch.slice(offset, QUERY_BLOCK_SIZE)
            queries = _to_matrix(block["vector"], pivots.shape[1])
            columns = [block[name].to_numpy() for name in ("row_no", "vec_id", "floor")]
            if probing:
                probe_ring = (queries @ pivots.T)[:, rings.pivot].argmax(axis=1)
                ring_mask = probe_ring[:, None] == np.arange(len(rings.pivot))
            else:
                ring_mask = (
                    rings.score_caps(queries, pivots)
                    >= block["floor"].to_numpy()[:, None]
                )
            for ring in np.flatnonzero(ring_mask.any(axis=0)):
                packed = _pack_arrays(
                    *(array[ring_mask[:, ring]] for array in (queries, *columns))
                )
                shards = range(first_shard[ring], first_shard[ring + 1])
                if probing:
                    shards = [shards[block["vec_id"][0].as_py() % len(shards)]]
                yield from ({"shard": [shard], "block": [packed]} for shard in shards)


def _search_shards(batches: RecordBatches, k: int) -> Iterator[dict]:
    for batch in batches:
        for query_block, packed_shard in zip(batch["block"], batch["members"]):
            yield _search_shard(query_block, packed_shard, k)


def _search_shard(query_block: pa.Scalar, packed_shard: pa.Scalar, k: int) -> dict:
    """Return each query's top ``k`` matches in one shard that meet its score threshold."""
    queries, row_nos, query_ids, thresholds = _unpack_arrays(query_block)
    vectors, ids, radii, norms, pivot = _unpack_arrays(packed_shard)
    starts = np.arange(0, len(ids), ANNULUS_ROWS)
    outer_radii, max_norms = (
        np.maximum.reduceat(values, starts) for values in (radii, norms)
    )
    annuli = Rings(np.zeros(len(starts), int), radii[starts], outer_radii, max_norms)
    upper_bounds = annuli.score_caps(queries, pivot[None])

    best = np.empty((3, 0), np.int64)
    for annulus in np.argsort(-upper_bounds.mean(axis=0)):
        if not len(
            active_idx := np.flatnonzero(upper_bounds[:, annulus] >= thresholds)
        ):
            continue
        rows = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
        scores = _inner_products(queries[active_idx], vectors[rows])
        mask = (scores >= thresholds[active_idx, None]) & (
            query_ids[active_idx, None] != ids[rows]
        )
        query_pos, vector_pos = np.nonzero(mask)
        best = np.hstack(
            [best, [active_idx[query_pos], scores[mask], ids[rows][vector_pos]]]
        )
        best = best[:, np.lexsort((best[2], -best[1], best[0]))]
        ranks = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        thresholds[best[0, ranks == k - 1]] = best[1, ranks == k - 1]
        best = best[:, ranks < k]
    idx, score, vec_id = best
    return {
        "row_no": row_nos[idx],
        "query_id": query_ids[idx],
        "vec_id": vec_id,
        "score": score,
    }


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using faster float matmul when no sum can exceed 2**53."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2.0**53:
        return (left @ right.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T
