"""Test the corpus pipeline on synthetic documents with known data quality issues."""

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, run
from feverline.storage.tables import StoredTable
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    frame,
    random_text,
    split_words,
)

CLEAN_DOCS = {i: random_text(i, 400) for i in range(40)}
PASSAGE = f" {random_text(99, 90)} "
FAULTY_DOCS = {
    100: CLEAN_DOCS[0],
    101: CLEAN_DOCS[1] + " x",
    102: f"{random_text(102, 300)}1{PASSAGE}3{random_text(-202, 300)}",
    103: f"{random_text(103, 300)}2{PASSAGE}4{random_text(-203, 300)}",
    104: "too short",
    **{i: random_text(i, 400).replace(" ", "### ") for i in range(110, 120)},
}
EDGE_CASE_ROWS_KEPT = {
    "quality_rules": 6,
    "simhash_near_dedup": 12,
    "suffix_array_dedup": 11,
    "byte_bpe": len(EDGE_CASE_ROWS),
}


def write_labels(spark, data_dir, labels):
    frame(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_stages_remove_known_defects_and_rerun_reuses_outputs(spark, tmp_path):
    rows = [(*row, "en", "src1") for row in CLEAN_DOCS.items()]
    rows += [(*row, "en", "src12") for row in FAULTY_DOCS.items()]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(
        spark,
        tmp_path,
        [(doc_id, int(doc_id < 100)) for doc_id in [*range(20), *range(110, 116)]],
    )

    encoded = run(spark, str(tmp_path), f"{tmp_path}/work").collect()
    tables = [
        StoredTable(spark, f"{tmp_path}/work/{name}").read() for name, _ in STAGES[:-1]
    ]
    assert all(table.columns == COLUMNS for table in tables)
    filtered, deduplicated, trimmed, mixed = (
        dict(table.select("doc_id", "text").collect()) for table in tables
    )
    assert filtered.keys() == {*CLEAN_DOCS, 100, 101, 102, 103}
    assert deduplicated.keys() == {*CLEAN_DOCS, 102, 103}
    assert trimmed == {
        doc_id: text.replace(PASSAGE, "") for doc_id, text in deduplicated.items()
    }
    assert tables[2].filter("n_chars <> length(text)").isEmpty()
    assert {102, 103} < mixed.keys() and 2 < len(trimmed) - len(mixed) < 6
    assert to_multiset((row.doc_id, row.round_trips) for row in encoded) == to_multiset(
        (doc_id, True) for doc_id in mixed
    )

    files = sorted(tmp_path.rglob("*"))
    assert run(spark, str(tmp_path), f"{tmp_path}/work").count() == len(encoded)
    assert sorted(tmp_path.rglob("*")) == files


def test_removes_repeats_over_fifty_words_even_below_byte_threshold(spark):
    long_passage = random_text(1, 51, "a b c d")
    short_passage = random_text(2, 50, "a b c d")
    texts = [
        f"start{i} {passage} end{i}"
        for i, passage in enumerate([long_passage, short_passage] * 2)
    ]
    result = cut_repeated_passages(spark, corpus(spark, enumerate(texts)), "")
    expected = enumerate(text.replace(long_passage, "") for text in texts)
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(expected)


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, tmp_path, name, stage
):
    write_labels(spark, tmp_path, [])
    result = stage(spark, odd_docs, str(tmp_path))
    if name == "source_mixing":
        token_counts = [len(split_words(row.text)) for row in result.collect()]
        budget = int(0.9 * sum(len(split_words(text)) for _, text in EDGE_CASE_ROWS))
        assert min(token_counts) > 0 and 0 <= sum(token_counts) - budget < max(
            token_counts
        )
    else:
        assert len(result.collect()) == EDGE_CASE_ROWS_KEPT[name]
    assert name == "byte_bpe" or result.columns == COLUMNS + CLASHING_COLUMNS
    assert stage(spark, no_docs, str(tmp_path)).collect() == []
