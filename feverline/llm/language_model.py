"""Text scoring with a neural language model trained on the whole corpus.

Tokens are words, with A-Z lowercased, plus one end token per text. The most frequent words each get
a dedicated *symbol*; all other words are hashed by suffix into shared symbols. The network predicts
the next symbol. A shared symbol's probability is split among its words by add-one smoothed counts,
with one extra pseudo-count for out-of-vocabulary words. The distribution over all words therefore
sums to 1 even though the network has a fixed size.

The word counts grow with the corpus, so they stay in a DataFrame. Only a bounded *head* of frequent
words is broadcast; each text's remaining *tail* words are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from feverline.llm.log_bilinear import LogBilinear
from feverline.llm.runtime import (
    RecordBatches,
    map_batches,
    per_text,
    settle,
    to_utf8_bytes,
)
from feverline.llm.texts import Texts, to_list_array, sizes_to_offsets, to_struct_array
from feverline.operators.joins import salted_join

END_SYMBOL = 0
NUM_SUFFIX_BUCKETS = 128
MAX_HEAD_WORD_LENGTH = 64

_SLICE_BYTES = 4 << 20
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, score double, others array<binary>"
)


class Tokens(NamedTuple):
    """The tokens of a batch of texts. ``others`` holds the tail words, whose ``head_no`` is -1."""

    trigrams: np.ndarray
    owners: np.ndarray
    head_no: np.ndarray
    others: pa.Array


class HeadVocabulary(NamedTuple):
    """The most frequent tokens with their counts and symbols.

    The first entry is the end token, stored as an empty word. ``masses`` holds, for each symbol,
    the sum of the add-one smoothed counts of all its tokens in the corpus.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    def tokens(self, texts: Texts) -> Tokens:
        """Encode the texts as symbol trigrams. Each text's initial context is two end tokens."""
        words = texts.words(lower=True)
        head_indices = pc.index_in(words.values, self.words).fill_null(-1).to_numpy()
        tail_words = words.values.filter(head_indices < 0)
        head_indices = np.insert(head_indices, np.cumsum(words.per_text), END_SYMBOL)
        trigrams = np.zeros((len(head_indices), 3), np.int32)
        trigrams[:, 2] = self.symbols[head_indices]
        trigrams[head_indices < 0, 2] = _suffix_symbols(tail_words)
        trigrams[1:, 1] = trigrams[:-1, 2]
        trigrams[1:, 0] = trigrams[:-1, 1]
        trigrams[sizes_to_offsets(words.per_text + 1)[:-1], 0] = END_SYMBOL
        return Tokens(
            trigrams,
            np.arange(len(texts)).repeat(words.per_text + 1),
            head_indices,
            tail_words,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Word counts (``n_tokens`` total, ``n_types`` distinct) and a network that predicts symbols."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    head: Broadcast
    network: LogBilinear

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        own_symbols: int = 895,
        head_words: int = 1 << 17,
        passes: int = 3,
        seed: int = 0,
    ) -> Self:
        """Count and train on every token in the ``text`` column. A null text is one end token.

        Texts are split into ``passes`` shards. For each shard, every task continues training from
        the current network, and the resulting parameters are averaged, weighted by token count.
        The network, unlike the counts, therefore depends slightly on how the corpus is
        partitioned. An empty corpus leaves it untrained.
        """
        texts = docs.select(to_utf8_bytes("text").alias("data"))
        partial_counts = map_batches(
            texts, _count_words, "word binary, symbol long, n long"
        )
        vocabulary = settle(
            partial_counts.groupBy("word", "symbol").agg(F.sum("n").alias("n"))
        )
        totals = np.zeros((1 + NUM_SUFFIX_BUCKETS, 2), np.int64)
        for symbol, *counts in (
            vocabulary.groupBy("symbol").agg(F.sum("n"), F.count("*")).collect()
        ):
            totals[symbol] = counts
        head = _build_head_vocabulary(vocabulary, totals, own_symbols, head_words)
        broadcast_head = docs.sparkSession.sparkContext.broadcast(head)
        network = LogBilinear.initial(head.masses / head.masses.sum(), seed)
        for pass_idx in range(passes):
            shard = texts.filter(pmod(xxhash64("data"), lit(passes)) == pass_idx)
            network = _train_and_average(
                shard, broadcast_head, network, [seed, pass_idx]
            )
        return cls(vocabulary, *totals.sum(axis=0).tolist(), broadcast_head, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for each input row.

        ``score`` is the log10 probability of the whole text under this model, and ``base_score``
        under an add-one unigram model. ``n_known`` counts tokens seen in training. A null or empty
        text is one end token. IDs may be null or duplicated, other columns are ignored, and an
        empty corpus returns no rows.
        """
        head = self.head
        network = docs.sparkSession.sparkContext.broadcast(self.network)
        partial_scores = per_text(
            "text",
            lambda texts: _score_texts(texts, head.value, network.value),
            _PARTIAL_SCORE_SCHEMA,
            _SLICE_BYTES,
        )
        scores = docs.select("doc_id", partial_scores.alias("sums")).select(
            "doc_id", "sums.*"
        )
        scores = settle(scores.withColumn("row_no", monotonically_increasing_id()))
        tail_words = scores.select("row_no", explode("others").alias("word"))
        tail_stats = (
            salted_join(
                tail_words,
                self.vocabulary.hint("merge"),
                ["word"],
                spread_by=["row_no"],
            )
            .groupBy("row_no")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(col("n") + 1)).alias("log_rare"),
            )
        )
        scores = (
            scores.drop("others")
            .join(tail_stats, "row_no", "left")
            .fillna(0, ["n_rare", "log_rare"])
        )
        log_total = log10(self.n_tokens + self.n_types + 1)
        base_score = col("log_counts") + col("log_rare") - col("n_tokens") * log_total
        return scores.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("n_rare")).alias("n_known"),
            base_score.alias("base_score"),
            (col("score") + col("log_rare")).alias("score"),
        )


def _slices(batches: RecordBatches) -> Iterator[Texts]:
    for batch in batches:
        yield from Texts(batch["data"]).slices(_SLICE_BYTES)


def _suffix_symbols(words: pa.Array) -> np.ndarray:
    """Hash each word's last two bytes to a symbol from 1 to ``NUM_SUFFIX_BUCKETS``."""
    flat_words = Texts(words)
    last_offsets = flat_words.offsets[1:] - 1
    penultimate_bytes = flat_words.data[
        np.maximum(last_offsets - 1, flat_words.offsets[:-1])
    ].astype(np.int64)
    return (
        1
        + (31 * penultimate_bytes + flat_words.data[last_offsets]) % NUM_SUFFIX_BUCKETS
    )


def _count_words(batches: RecordBatches) -> Iterator[dict]:
    for texts in _slices(batches):
        words, counts = texts.words(lower=True).values.value_counts().flatten()
        yield {
            "word": words.cast(pa.binary()),
            "symbol": _suffix_symbols(words),
            "n": counts,
        }
        yield {"word": [b""], "symbol": [END_SYMBOL], "n": [len(texts)]}


def _build_head_vocabulary(
    vocabulary: DataFrame, totals: np.ndarray, own_symbols: int, head_words: int
) -> HeadVocabulary:
    """Collect the most frequent words and reassign the top ``own_symbols`` to dedicated symbols."""
    candidates = vocabulary.filter(length("word").between(1, MAX_HEAD_WORD_LENGTH))
    top_words = candidates.filter(
        col("n") >= _find_count_threshold(candidates, head_words)
    )
    top_words = top_words.orderBy(desc("n"), "word").limit(head_words).toArrow()
    counts = top_words["n"].to_numpy()
    symbols = top_words["symbol"].to_numpy().copy()
    dedicated_masses = counts[:own_symbols] + 1
    masses = (
        totals.sum(axis=1)
        + 1
        - np.bincount(symbols[: len(dedicated_masses)], dedicated_masses, len(totals))
    )
    symbols[: len(dedicated_masses)] = len(totals) + np.arange(len(dedicated_masses))
    words = pa.chunked_array(
        [[b""], *top_words["word"].chunks], pa.binary()
    ).combine_chunks()
    return HeadVocabulary(
        words.cast(pa.large_binary()),
        np.insert(counts, 0, totals[END_SYMBOL, 0]),
        np.insert(symbols, 0, END_SYMBOL),
        np.concatenate([masses, dedicated_masses]),
    )


def _find_count_threshold(words: DataFrame, top_k: int) -> int:
    """Return a lower bound on the ``top_k`` word counts, so tasks can filter out most other words."""
    cumulative_count = 0
    log2_histogram = words.groupBy(length(F.bin("n")) - 1).count().collect()
    for exponent, count in sorted(log2_histogram, reverse=True):
        if (cumulative_count := cumulative_count + count) >= top_k:
            return 1 << exponent
    return 1


def _train_and_average(
    texts: DataFrame, head: Broadcast, start: LogBilinear, seed: list
) -> LogBilinear:
    schema = "position long, value float, tokens long"
    partition_params = map_batches(texts, _train_locally, schema, head, start, seed)
    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    mean_params = (
        partition_params.groupBy("position")
        .agg(weighted_mean.alias("mean"))
        .toArrow()
        .sort_by("position")
    )
    return (
        LogBilinear(start.noise, mean_params["mean"].to_numpy())
        if len(mean_params)
        else start
    )


def _train_locally(
    batches: RecordBatches, head: Broadcast, start: LogBilinear, seed: list
) -> Iterator[dict]:
    network = LogBilinear(start.noise, start.parameters)
    n_tokens = 0
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    for texts in _slices(batches):
        trigrams = head.value.tokens(texts).trigrams
        network.train(trigrams, rng)
        n_tokens += len(trigrams)
    if n_tokens:
        n_params = len(network.parameters)
        yield {
            "position": np.arange(n_params),
            "value": network.parameters,
            "tokens": [n_tokens] * n_params,
        }


def _score_texts(texts: Texts, head: HeadVocabulary, network: LogBilinear) -> pa.Array:
    """Return each text's partial scores and tail words. Tail words are scored as out-of-vocabulary."""
    tokens = head.tokens(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.owners, values, len(texts))

    counts = np.where(tokens.head_no < 0, 0, head.counts[tokens.head_no])
    log_counts = np.log10(counts + 1)
    symbols = tokens.trigrams[:, 2]
    log_prob_given_symbol = np.where(
        symbols == END_SYMBOL, 0, log_counts - np.log10(head.masses)[symbols]
    )
    return to_struct_array(
        n_tokens=np.bincount(tokens.owners),
        n_known=sum_per_text(counts > 0).astype(np.int64),
        log_counts=sum_per_text(log_counts),
        score=sum_per_text(network.log_probabilities(tokens.trigrams)) / np.log(10)
        + sum_per_text(log_prob_given_symbol),
        others=to_list_array(
            tokens.others.cast(pa.binary()),
            sum_per_text(tokens.head_no < 0).astype(np.int64),
        ),
    )
