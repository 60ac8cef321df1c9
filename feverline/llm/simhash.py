"""Near-duplicate detection using SimHash, with pivot-based pruning of candidate pairs.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances
to any pivot differ by at most ``d``. Each task precomputes distances to fixed pivots, prunes pairs
that violate this bound, and computes the exact distance for the remaining candidates.

Fingerprints are bucketed using the pigeonhole principle: when split into ``d + m`` blocks, near
duplicates match on at least ``m`` blocks. Bucket sizes are not capped, so the components are exact.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from feverline.functions.columns import ColumnOrName
from feverline.llm.components import connected_components
from feverline.llm.runtime import (
    RecordBatches,
    document_key,
    map_batches,
    per_text,
    settle,
    rebatch_by_key,
)
from feverline.llm.texts import Texts, join_with_offsets, sizes_to_offsets, run_starts
from feverline.operators.joins import lookup_join, salted_join

BITS = 64
HASH_SEED = 42
PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(24)], np.uint64)
CELL_ROWS = 1024

_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a bigint SimHash, setting each bit found in over half the shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text returns 0.
    """
    return per_text(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    The component ID is the smallest document ID reachable through fingerprints that differ in at
    most ``max_distance`` bits. Null and blank texts share fingerprint 0 and are linked normally.
    Rows with null IDs are also linked, but a component ID is null only if all its IDs are null.
    Duplicate rows are preserved, other columns are ignored, and an empty corpus returns no rows.
    """
    members, representatives = _cluster_documents(docs, shingle_words, max_distance)
    component_id = col("leader.doc_id").alias("component_id")
    grouped = salted_join(members, representatives, ["fingerprint"], spread_by=["key"])
    return grouped.select("key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest ID is kept (nulls last), with ties broken by a hash of the text.
    Among rows with the same ID and text, the choice is arbitrary.
    """
    _, representatives = _cluster_documents(docs, shingle_words, max_distance)
    keys_to_keep = representatives.filter("leads").select(col("leader").alias("key"))
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return the ``connected_components`` of the distinct values in the ``fingerprint`` column.

    Buckets larger than ``cell_rows`` are hash-partitioned into cells that are linked independently.
    This first pass connects most of a large near-duplicate cluster, and pairs within one component
    need no further edges. The second pass therefore compares only the outliers (fingerprints
    outside the bucket's largest component) against the bucket's other cells.
    """
    fingerprint = col("fingerprint")
    masks = _bucket_masks(max_distance, fingerprints.count())
    buckets = (
        xxhash64(lit(i), fingerprint.bitwiseAND(mask)) for i, mask in enumerate(masks)
    )
    entries = fingerprints.select(fingerprint, explode(array(*buckets)).alias("bucket"))
    cell_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / cell_rows).alias("homes")
    )
    skewed_buckets = settle(cell_counts.filter(col("homes") > 1))
    entries = lookup_join(
        entries, skewed_buckets, ["bucket"], spread_by=["fingerprint"], how="left"
    )
    cell_key = xxhash64("bucket", _fingerprint_salt("homes"))
    components = connected_components(_link_cells(entries, cell_key, max_distance))
    if skewed_buckets.isEmpty():
        return components
    skewed_entries = settle(
        _with_component_root(entries.filter(col("homes") > 1), components)
    )
    replicated = _replicate_outliers_to_cells(skewed_entries, cell_rows)
    cross_cell_edges = _link_cells(
        replicated, xxhash64("bucket", "home", "party"), max_distance
    )
    return connected_components(components.union(cross_cell_edges))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's component representative."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    members = settle(docs.select(document_key().alias("key"), fingerprint))
    nulls_last = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    min_keys = settle(
        members.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    min_keys = _with_component_root(min_keys, link_fingerprints(min_keys, max_distance))
    component_min_keys = min_keys.groupBy("root").agg(F.min("first").alias("best"))
    representative_key = col("best.key").alias("leader")
    is_representative = (col("first") == col("best")).alias("leads")
    representatives = salted_join(
        min_keys, component_min_keys, ["root"], spread_by=["fingerprint"]
    )
    return members, representatives.select(
        "fingerprint", representative_key, is_representative
    )


def _with_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    df = df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return df.withColumn("root", coalesce("root", "fingerprint"))


def _fingerprint_salt(count_col: str) -> Column:
    return pmod(xxhash64("fingerprint"), col(count_col))


def _replicate_outliers_to_cells(entries: DataFrame, cell_rows: int) -> DataFrame:
    """Pair each bounded group of outliers (``party``) with each cell (``home``) of its bucket."""
    n_outliers = F.sum("count") - F.max("count")
    bucket_stats = (
        entries.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            ceil(n_outliers / cell_rows).alias("parties"),
        )
    )
    buckets_with_outliers = bucket_stats.filter(col("parties") > 0)
    entries = salted_join(
        entries, buckets_with_outliers, ["bucket"], spread_by=["fingerprint"]
    )

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    cell_members = entries.withColumn("party", explode_salts("parties")).withColumn(
        "home", _fingerprint_salt("homes")
    )
    outliers = entries.filter(col("root") != col("largest")).withColumn(
        "home", explode_salts("homes")
    )
    return cell_members.unionByName(
        outliers.withColumn("party", _fingerprint_salt("parties"))
    )


def _bucket_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return a signed bitmask per block combination, wide enough to limit chance collisions."""
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    n_matching = 2
    while n_matching < 5 and n_fingerprints > 32 * 2 ** (
        BITS * n_matching / (max_distance + n_matching)
    ):
        n_matching += 1
    bits = np.left_shift(1, np.arange(BITS, dtype=np.int64))
    block_masks = [
        int(block.sum()) for block in np.array_split(bits, max_distance + n_matching)
    ]
    return [sum(combination) for combination in combinations(block_masks, n_matching)]


def _link_cells(entries: DataFrame, cell_key: Column, max_distance: int) -> DataFrame:
    cells = entries.select(cell_key.alias("cell"), "fingerprint")
    cells = cells.repartition("cell").sortWithinPartitions("cell")
    return map_batches(cells, _spanning_links, "node long, root long", max_distance)


def _spanning_links(batches: RecordBatches, max_distance: int):
    """Yield an edge from each fingerprint to the smallest one reachable within its cell."""
    for batch in rebatch_by_key(batches, "cell", 16 * CELL_ROWS):
        fingerprints, nodes = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        bits = fingerprints.view(np.uint64)
        pivot_dists = np.bitwise_count(PIVOTS[:, None] ^ bits).astype(np.int8)
        # Sort by cell and first-pivot distance, so a row's candidates all precede its window end.
        sort_keys = (
            np.cumsum(run_starts(batch["cell"].to_numpy())) * 2 * BITS
            + pivot_dists[0, nodes]
        )
        order = np.argsort(sort_keys)
        nodes, sort_keys = nodes[order], sort_keys[order]
        window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        roots = np.arange(len(fingerprints))
        active_rows = np.arange(len(nodes))
        offset = 1
        while len(
            active_rows := active_rows[active_rows + offset < window_ends[active_rows]]
        ):
            pairs = np.stack([nodes[active_rows], nodes[active_rows + offset]])
            pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
            lower_bound = np.abs(
                pivot_dists[:, pairs[0]] - pivot_dists[:, pairs[1]]
            ).max(axis=0)
            pairs = pairs[:, lower_bound <= max_distance]
            distance = np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]])
            roots = _union_pairs(roots, pairs[:, distance <= max_distance])
            offset += 1
        is_non_root = roots != np.arange(len(fingerprints))
        yield {
            "node": fingerprints[is_non_root],
            "root": fingerprints[roots[is_non_root]],
        }


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge ``pairs`` with union-find and return the smallest node in each node's component."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    words = texts.words(lower=True)
    joined, byte_offsets = join_with_offsets(words.values, b" ")
    word_offsets = sizes_to_offsets(words.per_text)
    starts = np.arange(len(words.owners))
    ends = np.minimum(starts + shingle_words, word_offsets[words.owners + 1])
    is_shingle = (ends - starts == shingle_words) | (
        starts == word_offsets[words.owners]
    )
    spans = map(
        slice,
        byte_offsets[:-1][is_shingle].tolist(),
        (byte_offsets[ends[is_shingle]] - 1).tolist(),
    )
    hashes = map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED))
    text_indices = words.owners[is_shingle]
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(text_indices)).view(np.uint8).reshape(-1, 8)
    )
    bit_counts = [
        np.bincount(text_indices * 256 + column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for column in hash_bytes.T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
