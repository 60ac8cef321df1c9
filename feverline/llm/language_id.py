"""Language identification by calibrated logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from feverline.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from feverline.llm.runtime import (
    RecordBatches,
    map_batches,
    per_text,
    settle,
    to_utf8_bytes,
)
from feverline.llm.texts import (
    Texts,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    to_struct_array,
)
from feverline.operators.joins import broadcast_if_small

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3
CALIBRATION_INTERVAL = 5

_NUM_FEATURES = 1 << FEATURE_BITS
_SLICE_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_NGRAM = np.uint32(0xFFFFFFFF)
# A-Z become lower case and all other ASCII but a-z a space, so markup and digits tell nothing.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


class Ngrams(NamedTuple):
    """A sparse matrix of texts by hashed n-grams, row by row."""

    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageClassifier:
    """The learned ``languages``, and a row of ``weights`` for each feature that has any."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def train(
        cls, docs: DataFrame, max_examples: int = 6000, learner: Ftrl = Ftrl()
    ) -> Self:
        """Learn from the rows of ``(text, lang)`` that have a letter and a non-null language.

        Document frequencies come from all of them. The weights and the temperature come from at
        most ``max_examples`` distinct whole texts, about as many per language where there are
        enough, drawn by a hash of the text; every fifth is held back for the temperature.
        """
        usable = docs.filter(_has_letter() & col("lang").isNotNull())
        usable = usable.select(
            to_utf8_bytes(make_valid_utf8("text")).alias("data"), "lang"
        )
        idf = _inverse_document_frequencies(usable)
        sample = _featurize_sample(usable, idf, max_examples)
        languages = sorted(set(sample["lang"].to_pylist()))
        labels = pc.index_in(
            sample["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        features, values = (
            sample[name].combine_chunks() for name in ("features", "values")
        )
        coded = features.flatten().dictionary_encode()
        rows = [
            np.split(flat.to_numpy(), np.cumsum(features.value_lengths().to_numpy()))
            for flat in (coded.indices, values.flatten())
        ]
        fitting, held_back = [], []
        places = 1 + np.arange(len(labels)) - np.searchsorted(labels, labels)
        for place, example in zip(places, map(Example, labels, *rows)):
            (fitting if place % CALIBRATION_INTERVAL else held_back).append(example)

        weights = learner.fit(fitting, len(coded.dictionary), len(languages))
        logits = np.array(
            [one.values @ weights[one.features] for one in held_back], float
        )
        temperature = fit_temperature(
            logits, np.array([one.label for one in held_back])
        )
        used = weights.any(axis=1)
        return cls(
            languages,
            idf,
            coded.dictionary.to_numpy()[used],
            weights[used],
            temperature,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """One row per input row: ``doc_id``, ``lang_pred`` and its probability ``score``.

        Only the text decides, all of it. It is ``und`` with score 0 if it is null or has no letter,
        or if no language was learned; a tie goes to the language that sorts first. Ids may be null
        or repeat, other columns are ignored, and an empty corpus gives no rows.
        """
        guess = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if self.languages:
            model = docs.sparkSession.sparkContext.broadcast(self)
            likeliest = per_text(
                make_valid_utf8("text"),
                lambda texts: model.value.likeliest(texts),
                "lang_pred string, score double",
                _SLICE_BYTES,
            )
            guess = when(_has_letter(), likeliest).otherwise(guess)
        return docs.select("doc_id", guess.alias("guess")).select("doc_id", "guess.*")

    def likeliest(self, texts: Texts) -> pa.Array:
        """The likeliest language of each text in a task, and its probability."""
        ngrams = _tf_idf(texts, self.idf)
        logits = np.empty((len(texts), len(self.languages)))
        dense = np.zeros(_NUM_FEATURES, np.float32)
        for no, weights in enumerate(self.weights.T):
            dense[self.features] = weights
            terms = dense[ngrams.features] * ngrams.values
            logits[:, no] = np.bincount(ngrams.owners, terms, len(texts))
        chances = softmax(logits / self.temperature)
        names = pa.array(self.languages).take(chances.argmax(axis=1))
        return to_struct_array(lang_pred=names, score=chances.max(axis=1))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _count_ngrams(texts: Texts) -> Ngrams:
    folded = texts.data.tobytes().translate(_NORMALIZATION_TABLE).decode()
    characters = np.frombuffer(folded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(texts.array.view(pa.large_string())).to_numpy()
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths)
    cells = np.full((MAX_NGRAM_LENGTH, len(rows)), _NO_NGRAM)
    hashes = np.ones(len(rows) + 1, np.uint32)
    ends = sizes_to_offsets(lengths)[1:]
    for extra, own in enumerate(cells):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + characters[extra:]
        ) * _HASH_MULTIPLIER
        own[: len(hashes)] = rows[: len(hashes)] | hashes >> (32 - FEATURE_BITS)
        for back in range(1, extra + 1):
            own[ends[ends >= back] - back] = _NO_NGRAM
    cells = np.sort(cells, axis=None)
    cells = cells[: np.searchsorted(cells, _NO_NGRAM)]
    starts = np.flatnonzero(run_starts(cells))
    found = cells[starts].astype(np.int64)
    counts = np.diff(starts, append=len(cells))
    return Ngrams(found >> FEATURE_BITS, found & (_NUM_FEATURES - 1), counts)


def _tf_idf(texts: Texts, idf: np.ndarray) -> Ngrams:
    """Rows of unit length, with logarithmic term frequencies."""
    owners, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    lengths = np.sqrt(np.bincount(owners, values * values)).astype(np.float32)
    return Ngrams(owners, features, values / lengths[owners])


def _count_documents(batches: RecordBatches) -> Iterator[dict]:
    """How many of a task's texts hold each feature; one more feature is in all of them."""
    counts = np.zeros(_NUM_FEATURES + 1, np.int64)
    for batch in batches:
        counts[_NUM_FEATURES] += len(batch)
        for texts in Texts(batch["data"]).slices(_SLICE_BYTES):
            np.add.at(counts, _count_ngrams(texts).features, 1)
    yield {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    counted = map_batches(
        texts.select("data"), _count_documents, "feature long, n long"
    )
    totals = counted.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (
        1 + np.log((1 + counts[_NUM_FEATURES]) / (1 + counts[:_NUM_FEATURES]))
    ).astype(np.float32)


def _featurize_sample(texts: DataFrame, idf: np.ndarray, max_examples: int) -> pa.Table:
    """The drawn texts' ``lang``, ``features`` and ``values``, ordered by language and hash."""
    texts = texts.withColumn("draw", shiftrightunsigned(xxhash64("data"), 1))
    draws = settle(texts.select("lang", "draw").distinct())
    # The hashes are uniform, so this is about a text's place within its language.
    place = col("draw") / 2.0**63 * col("count")
    sized = draws.join(broadcast_if_small(draws.groupBy("lang").count()), "lang")
    drawn = (
        sized.filter(place <= 2 * max_examples)
        .orderBy(place, "lang")
        .limit(max_examples)
    )
    shared_idf = texts.sparkSession.sparkContext.broadcast(idf)

    def vectors(some: Texts) -> pa.Array:
        owners, features, values = _tf_idf(some, shared_idf.value)
        sizes = np.bincount(owners, minlength=len(some))
        features = features.astype(np.int32)
        return to_struct_array(
            features=to_list_array(features, sizes), values=to_list_array(values, sizes)
        )

    vector = per_text(
        "data", vectors, "features array<int>, values array<float>", _SLICE_BYTES
    )
    sample = texts.join(broadcast(drawn), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )
    sample = sample.select("lang", "draw", vector.alias("vector"))
    table = sample.select("lang", "draw", "vector.*").toArrow()
    return table.sort_by([("lang", "ascending"), ("draw", "ascending")])
