"""Reports that run each corpus operator on a full table with the default parameters.

The data directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
)

from feverline.llm import settings
from feverline.llm.bpe import BytePairEncoding, read_ranks
from feverline.llm.language_id import LanguageClassifier
from feverline.llm.language_model import LanguageModel
from feverline.llm.mixing import LEAF_COLUMNS, mix_documents
from feverline.llm.quality import evaluate_quality, learn_quality_rules
from feverline.llm.repeats import find_repeats
from feverline.llm.simhash import near_duplicate_groups
from feverline.llm.token_files import read_token_files, write_token_files
from feverline.llm.url_filter import HostReputation, evaluate_urls, url_path
from feverline.llm.vector_search import PivotIndex, quantize
from feverline.storage.scratch import new_scratch_path

NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({settings.QUANTIZATION_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {settings.QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= {settings.NUM_NEIGHBOURS}
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, settings.SHINGLE_WORDS, settings.MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vector = quantize("embedding", settings.QUANTIZATION_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % settings.QUERY_SAMPLE_INTERVAL == 0)
    return PivotIndex.build(vectors).search(queries, settings.NUM_NEIGHBOURS)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``output_dir`` and read back each document's position and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = settings.tokenizer_file(settings.TOKENIZER_FILE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, tokenizer_path, settings.END_OF_DOCUMENT)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicated byte count and a digest of the remaining bytes.

    Repeated passages of at least 400 bytes are removed. ``n_word_repeat_bytes`` counts the bytes in
    repeated passages of over 50 words, which are often shorter than 400 bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    repeats = find_repeats(
        docs, settings.MIN_REPEAT_BYTES, min_words=settings.MIN_REPEAT_WORDS
    )
    word_repeat_bytes = aggregate(
        "word_spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        word_repeat_bytes.alias("n_word_repeat_bytes"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each page is allowed by the URL rules, falling back to host reputation.

    A page's URL path ends with its document id. The page is labelled bad if that document is
    labelled as toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    doc_id = regexp_extract(url_path("url"), r"/(\d+)(/|\.\w+)?$", 1).try_cast("long")
    labelled_pages = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    return evaluate_urls(pages, HostReputation.fit(labelled_pages), settings.URL_RULES)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the default target weights, one row per sampled document and epoch."""
    mixed_df = mix_documents(
        read_table(spark, data_dir, "documents"), settings.TRAINING_MIX
    )
    return mixed_df.select(
        "document.doc_id", "epoch", *LEAF_COLUMNS, "n_tokens", "budget"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = LanguageModel.train(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    scores = model.score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    ranks = read_ranks(settings.tokenizer_file(settings.RANKS_FILE, tokenizer_dir))
    round_trip_col = BytePairEncoding(spark, ranks).round_trip("text").alias("coded")
    docs = read_table(spark, data_dir, "documents").select("doc_id", round_trip_col)
    serialized_ids = array_join(col("coded.ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 2/3 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = LanguageClassifier.train(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``of`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
