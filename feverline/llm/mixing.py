"""Corpus mixing to target weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node splits its budget among its children by weight,
and any excess over a child's capacity is redistributed to its siblings. A shortfall propagates to
the level above only when all siblings are at capacity. Each leaf then samples its documents in
seeded random order, epoch by epoch, until its budget is met.

The implementation uses only DataFrame functions and never sorts document text.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from feverline.functions.columns import explode_variants, literal_array
from feverline.operators.joins import lookup_join
from feverline.storage.scratch import checkpoint

LEAF_COLUMNS = ["domain", "lang", "source"]
OTHER_DOMAIN = "other"

_LEADING_BITS = (7, 14, 21, 64)


@dataclass(frozen=True)
class MixConfig:
    """Mixture weights and token budget.

    Weights are relative among siblings and default to 1; a weight of 0 excludes the node.
    ``domain_of`` maps sources to domains, defaulting to ``OTHER_DOMAIN``. The budget is ``tokens``
    if set, otherwise a ``share`` of the corpus. A document is sampled at most ``max_epochs`` times.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domains: Mapping[str, float] = field(default_factory=dict)
    languages: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [
            *self.domains.values(),
            *self.languages.values(),
            *self.sources.values(),
        ]
        if min(*weights, self.tokens or 0, self.share) < 0 or self.max_epochs < 1:
            raise ValueError(
                "weights and budgets cannot be negative, nor max_epochs below 1"
            )

    def weight(self, level: str) -> Column:
        """Return the weight of the node named in the column ``level``."""
        weights = {
            "domain": self.domains,
            "lang": self.languages,
            "source": self.sources,
        }[level]
        return _lookup_or_default(col(level), weights, "double", 1.0)


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count("text", lit(r"\S+"))


def mix_documents(
    docs: DataFrame, config: MixConfig, token_count: Column | None = None
) -> DataFrame:
    """Sample ``(doc_id, text, lang, source)`` rows, returning one row per sampled document and epoch.

    The output columns are ``document`` (the input row as a struct, to avoid name collisions), the
    leaf key ``domain, lang, source``, ``n_tokens``, a zero-based ``epoch`` and the leaf's
    ``budget``. ``token_count`` gives a document's size and defaults to ``word_count``.

    Documents are never truncated: a leaf includes every document that starts within its budget.
    Rows with the same ID and text tie in the sampling order and are selected together. Documents
    without tokens, including null and empty texts, are never selected. A null language or source
    is treated as ``""``. Null IDs get no special handling, and an empty corpus returns no rows.
    """
    lang, source = (
        coalesce(col(name).cast("string"), lit("")) for name in LEAF_COLUMNS[1:]
    )
    metadata_cols = {
        "domain": _lookup_or_default(source, config.domain_of, "string", OTHER_DOMAIN),
        "lang": lang,
        "source": source,
        "n_tokens": (word_count() if token_count is None else token_count).cast("long"),
        "identity": xxhash64("doc_id", "text"),
    }
    candidates = docs.select(
        explode_variants({"document": struct("*"), **metadata_cols})
    )
    candidates = candidates.filter(col("n_tokens") > 0)
    doc_sizes = checkpoint(
        docs.select(explode_variants(metadata_cols)).filter(col("n_tokens") > 0)
    )
    leaf_totals = doc_sizes.groupBy(*LEAF_COLUMNS).agg(
        F.sum("n_tokens").alias("supply")
    )
    leaves = checkpoint(
        allocate_leaf_budgets(leaf_totals, config).select(
            *LEAF_COLUMNS,
            "budget",
            expr("budget div supply").alias("whole_epochs"),
            (col("budget") % col("supply")).alias("rest"),
        )
    )
    sample_hash = xxhash64("identity", lit(config.seed), "whole_epochs")
    hashed_docs = lookup_join(
        doc_sizes, leaves, LEAF_COLUMNS, spread_by=["identity"]
    ).withColumn("draw", sample_hash)
    leaves = checkpoint(
        leaves.join(_find_sampling_cutoffs(hashed_docs), LEAF_COLUMNS, "left")
    )
    in_partial_epoch = coalesce(sample_hash <= col("last_draw"), lit(False))
    n_epochs = col("whole_epochs") + in_partial_epoch.cast("long")
    epoch = explode(when(n_epochs > 0, sequence(lit(0), n_epochs.cast("int") - 1)))
    candidates = lookup_join(candidates, leaves, LEAF_COLUMNS, spread_by=["identity"])
    return candidates.select(
        "document", *LEAF_COLUMNS, "n_tokens", epoch.alias("epoch"), "budget"
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add an integer ``budget`` to each leaf, given its tokens per epoch in ``supply``.

    The budgets sum to the configured total, capped at the leaves' combined capacity. Leaves with
    a weight of 0 at any level are omitted.
    """
    leaves = checkpoint(leaves.withColumn("root", lit("")))
    total_budget = (
        floor(F.sum("supply") * config.share)
        if config.tokens is None
        else config.tokens
    )
    budgets = leaves.groupBy("root").agg(lit(total_budget).alias("budget"))
    eligible_leaves = leaves.filter(least(*map(config.weight, LEAF_COLUMNS)) > 0)
    parent_keys = ["root"]
    for level in LEAF_COLUMNS:
        capacity = (F.sum("supply") * config.max_epochs).alias("capacity")
        children = eligible_leaves.groupBy(*parent_keys, level).agg(
            F.sum("supply").alias("supply"), capacity
        )
        children = children.withColumn("weight", config.weight(level))
        budgets = _allocate_child_budgets(
            children.join(budgets.select(*parent_keys, "budget"), parent_keys),
            parent_keys,
            level,
        )
        parent_keys = [*parent_keys, level]
    return budgets.select(*LEAF_COLUMNS, "supply", "budget")


def _allocate_child_budgets(
    children: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each child's allocation, using weighted water-filling.

    Children saturate in order of capacity per unit weight. The others receive the maximum tokens
    per unit weight obtained by allocating full capacity to some prefix of that order.
    """
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy(*parent_keys)
    prefix_window = sibling_window.orderBy(capacity / weight, level).rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = prefix_window.orderBy(desc(capacity / weight), desc(level))
    remaining_budget = col("budget") - F.sum(capacity).over(prefix_window) + capacity
    children = children.withColumn(
        "per_weight", remaining_budget / F.sum(weight).over(suffix_window)
    )
    allocation = least(capacity, weight * F.max("per_weight").over(sibling_window))
    children = children.withColumn("part", allocation)
    children = children.withColumn(
        "filled", F.round(F.sum("part").over(prefix_window)).cast("long")
    )
    previous_total = F.max("filled").over(
        prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rounded_allocation = col("filled") - coalesce(previous_total, lit(0))
    return children.withColumn("budget", least(capacity, rounded_allocation))


def _find_sampling_cutoffs(hashed_docs: DataFrame) -> DataFrame:
    """Find each leaf's ``last_draw``: the hash of the last document starting within the ``rest`` budget.

    Token counts are bucketed by the leading bits of the hash, and only the bucket where the budget
    runs out is subdivided. This keeps window partitions small regardless of leaf size.
    """
    for bits in _LEADING_BITS:
        hashed_docs = hashed_docs.withColumn("slot", shiftright("draw", 64 - bits))
        buckets = hashed_docs.groupBy(*LEAF_COLUMNS, "rest", "slot").agg(
            F.sum("n_tokens").alias("size")
        )
        preceding_tokens = F.sum("size").over(
            Window.partitionBy(*LEAF_COLUMNS).orderBy("slot")
        ) - col("size")
        buckets = buckets.withColumn("rest", col("rest") - preceding_tokens)
        cutoffs = checkpoint(
            buckets.filter(col("rest").between(1, col("size"))).drop("size")
        )
        if bits < 64:
            hashed_docs = lookup_join(
                hashed_docs.drop("rest"),
                cutoffs,
                [*LEAF_COLUMNS, "slot"],
                spread_by=["identity"],
            )
    return cutoffs.select(*LEAF_COLUMNS, col("slot").alias("last_draw"))


def _lookup_or_default(
    key: Column, mapping: Mapping, value_type: str, default
) -> Column:
    keys = literal_array(mapping, "string")
    lookup_map = map_from_arrays(keys, literal_array(mapping.values(), value_type))
    return coalesce(try_element_at(lookup_map, key), lit(default))
