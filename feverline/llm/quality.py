"""Quality filtering with two fixed rules and a decision list trained on labelled documents."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct, xxhash64

from feverline.functions.columns import ColumnOrName, with_columns_no_pushdown
from feverline.llm.decision_lists import DecisionList
from feverline.llm.runtime import per_text, sample_by_hash
from feverline.llm.texts import Texts, run_starts, to_struct_array

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Byte values included in each character count. UTF-8 continuation bytes are excluded so that each
# code point is counted once.
COUNTED_BYTES = {
    "word_chars": bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(b" \t\n\v\f\r")),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
WORD_COUNTS = ("n_words", "n_distinct_words", "n_repeat_words")
STATISTICS = (*COUNTED_BYTES, *WORD_COUNTS, "n_lines", "n_dup_lines")


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of the counts in ``STATISTICS``, all 0 for a null or empty text.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts the words in trigrams that occur
    more than once in the text. Lines are split on line feeds and blank lines are ignored.
    ``n_dup_lines`` counts the lines that duplicate an earlier line.
    """
    return per_text(
        text, _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def quality_features(statistics: Column) -> dict[str, Column]:
    """Return the features available to learned rules: word count and ratios of the statistics."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "words": statistics["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents with quality 0 in ``labels`` (``doc_id``, ``quality``).

    Training samples at most ``max_examples`` labelled documents by id hash and uses only those that
    pass the fixed rules. Labels containing a null are ignored, and the lowest quality is used when
    an id has several. With no valid labels, the decision list is empty and rejects nothing.
    """
    valid_labels = labels.dropna(subset=["doc_id", "quality"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    sampled_labels = sample_by_hash(doc_labels, max_examples, "doc_id")
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    stats_df = with_columns_no_pushdown(
        labelled_docs, statistics=text_statistics("text")
    )
    features = quality_features(col("statistics"))
    examples = (
        stats_df.filter(~_fails_fixed_rules(col("statistics")))
        .select("bad", *(value.alias(name) for name, value in features.items()))
        .orderBy(xxhash64("bad", *features))
        .limit(max_examples)
        .toArrow()
    )
    columns = {name: examples[name].to_numpy() for name in features}
    return DecisionList.learn(columns, examples["bad"].to_numpy().astype(bool))


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed``, ``rule`` and ``kept`` for each input row.

    A text fails the fixed rules if it has fewer than 50 words (including null and empty texts) or
    over half its words are in repeated trigrams. ``rule`` is the first learned rule that rejects
    it. Ids may be null or duplicated, other columns are ignored, and empty input returns no rows.
    """
    stats_df = docs.select("doc_id", text_statistics("text").alias("statistics"))
    return stats_df.select(
        "doc_id", "statistics.*", *_verdict_columns(col("statistics"), rules)
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to the rows that ``evaluate_quality`` marks as kept, preserving all columns."""
    df = docs.select(struct("*").alias("row"))
    stats_df = with_columns_no_pushdown(df, statistics=text_statistics("row.text"))
    evaluated_df = stats_df.select("row", *_verdict_columns(col("statistics"), rules))
    return evaluated_df.filter("kept").select("row.*")


def _fails_fixed_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _verdict_columns(statistics: Column, rules: DecisionList) -> list[Column]:
    base_failed = _fails_fixed_rules(statistics)
    rule = rules.first_match(quality_features(statistics))
    passed = ~base_failed & rule.isNull()
    return [base_failed.alias("base_failed"), rule.alias("rule"), passed.alias("kept")]


def _compute_statistics(texts: Texts) -> pa.Array:
    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def count_distinct_per_text(
        text_indices: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        pairs = np.sort(text_indices << 32 | codes)
        return count_per_text(pairs[run_starts(pairs)] >> 32)

    byte_arrays = np.split(texts.data, texts.offsets[1:-1])
    histograms = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in byte_arrays]
    )
    words = texts.words()
    word_codes = _dictionary_encode(words.values)
    line_text_indices, line_codes = _encode_nonblank_lines(texts)
    return to_struct_array(
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in COUNTED_BYTES.items()
        },
        n_words=words.per_text,
        n_distinct_words=count_distinct_per_text(words.owners, word_codes),
        n_repeat_words=count_per_text(
            words.owners[_in_repeated_window(words.owners, word_codes)]
        ),
        n_lines=count_per_text(line_text_indices),
        n_dup_lines=count_per_text(line_text_indices)
        - count_distinct_per_text(line_text_indices, line_codes),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _encode_nonblank_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and dictionary code of each non-blank line."""
    lines_per_text = pc.split_pattern(texts.array, b"\n")
    lines = lines_per_text.flatten()
    trimmed = pc.ascii_ltrim_whitespace(lines.view(pa.large_string()))
    is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
    return (
        pc.list_parent_indices(lines_per_text).to_numpy()[is_nonblank],
        _dictionary_encode(lines)[is_nonblank],
    )


def _in_repeated_window(text_indices: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigrams = np.empty((len(starts), 4), np.int32)
    trigrams[:, 3] = text_indices[starts]
    for offset in range(3):
        trigrams[:, offset] = word_codes[starts + offset]
    trigram_codes = _dictionary_encode(
        pa.Array.from_buffers(
            pa.binary(16), len(starts), [None, pa.py_buffer(trigrams)]
        )
    )
    repeat_starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    in_repeat = np.zeros(len(word_codes), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    return in_repeat
