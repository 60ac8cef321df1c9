"""Convert raw documents to token ids for training: filter, deduplicate, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR WORK_DIR

Each stage is materialized as Parquet, so an interrupted run resumes from the last completed stage.
All stages except the last preserve their input columns, including any extra ones.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, size

from feverline.llm import settings
from feverline.llm.bpe import BytePairEncoding, read_ranks
from feverline.llm.mixing import mix_documents
from feverline.llm.quality import drop_low_quality, learn_quality_rules
from feverline.llm.repeats import remove_repeats
from feverline.llm.reports import read_table
from feverline.llm.simhash import drop_near_duplicates
from feverline.session import start_session
from feverline.storage.scratch import new_scratch_path
from feverline.storage.tables import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the ``labels`` table.

    Null and empty texts are dropped as too short. Rows are evaluated independently of their ids.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id (nulls last) in each group.

    Exact duplicates belong to the same group, as do all texts with no words.
    """
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_DIFFERING_BITS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages, recompute ``n_chars`` and drop texts that become empty.

    A passage must span at least 400 bytes or more than 50 words, which is often fewer bytes. Null
    and empty input texts pass through unchanged. Duplicate rows count as repeats of each other.
    """
    deduped_df = remove_repeats(
        docs, settings.MIN_REPEAT_BYTES, settings.MIN_REPEAT_WORDS
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 90% of the corpus by word count, as close to the target weights as one epoch allows.

    Texts with no words are dropped. A null language or source is treated as a separate group.
    """
    return mix_documents(docs, settings.SINGLE_EPOCH_MIX).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with its BPE ``ids`` and whether they decode back to its text.

    Null text is encoded as an empty string. Only the id, language and source input columns are kept.
    """
    encoding = BytePairEncoding(
        spark, read_ranks(settings.tokenizer_file(settings.RANKS_FILE))
    )
    metadata_cols = ["doc_id", "lang", "source"]
    return docs.select(
        *metadata_cols, "text", encoding.round_trip("text").alias("coded")
    ).select(
        *metadata_cols,
        size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        (col("coded.decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, reusing completed stages in ``work_dir``."""
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("work_dir", help="where each stage's table is stored")
    arguments = parser.parse_args()
    encoded = run(start_session(), arguments.data_dir, arguments.work_dir)
    encoded.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
