"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from feverline.llm import reports
from feverline.llm.components import connected_components
from feverline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    frame,
    random_text,
    split_words,
)


def reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [words[pos : pos + 4] for pos in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    ]
    return int("".join(majority_bits) or "0", 2)


def signed(value):
    return value - (value >> 63 << 64)


def reference_components(fingerprints, max_distance=4):
    """Map each fingerprint to its connected component under the Hamming distance threshold."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in groups:
        for right in groups:
            if (left ^ right).bit_count() <= max_distance and groups[
                left
            ] is not groups[right]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_rows(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = reference_components(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def test_report_matches_brute_force_reference(spark, medium_dir, stored_docs):
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_rows(stored_docs)
    ]
    assert len({component_id for *_, component_id in expected}) < len(
        {text for _, text in stored_docs}
    )
    assert to_multiset(reports.near_duplicates(spark, medium_dir)) == to_multiset(
        expected
    )


def test_groups_edge_case_rows(odd_docs):
    expected = [
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in expected_rows(EDGE_CASE_ROWS)
    ]
    assert {(None, 0, -4), (5, 0, -4), (6, 0, -4)} <= set(expected)
    assert to_multiset(near_duplicate_groups(odd_docs)) == to_multiset(expected)


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs).collect()
    expected = [1, 1, None, -4, 7, 8, 9, 10, 11, 12, 13, 2**40]
    assert to_multiset([row.doc_id] for row in deduplicated) == to_multiset(
        [doc_id] for doc_id in expected
    )
    assert all(row[name] == name for row in deduplicated for name in CLASHING_COLUMNS)


def test_treats_small_edit_as_near_duplicate(spark):
    text = random_text(1, 3000)
    edited = text.upper().replace("É", "é") + " x"
    docs = corpus(spark, [(3, text), (2, edited), (4, random_text(2, 3000))])
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [2, 4]


def test_empty_corpus_has_no_groups(no_docs):
    assert (
        near_duplicate_groups(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )


@pytest.mark.parametrize("distance, cell_rows", [(4, 8), (2, 3)])
def test_skewed_buckets_preserve_all_links(spark, distance, cell_rows):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64) | 1 << 63
    bit_flips = (rng.sample(range(34, 64), rng.randint(1, 7)) for _ in range(500))
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    roots = {
        signed(value): min(map(signed, component))
        for value, component in reference_components(fingerprints, distance).items()
    }
    assert 10 < len(set(roots.values())) < len(fingerprints)
    links = link_fingerprints(
        frame(spark, zip(roots), "fingerprint long"), distance, cell_rows
    )
    assert to_multiset(links) == to_multiset(
        link for link in roots.items() if link[0] != link[1]
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    chain = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    links = spark.createDataFrame([*chain, (101, 100)], "node long, root long")
    assert to_multiset(connected_components(links)) == to_multiset(
        [(101, 100), *((node, 0) for node in range(1, 40))]
    )


def test_salted_joins_preserve_all_members_of_large_group(spark, hot_keys):
    text = random_text(1, 400)
    rows = [(i, text) for i in range(20)] + [
        (i, random_text(i, 30)) for i in range(20, 40)
    ]
    rows += [(i, f"{text} {random_text(i, i % 9)}") for i in range(40, 90)]
    expected = [
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in expected_rows(rows)
    ]
    assert to_multiset(near_duplicate_groups(corpus(spark, rows))) == to_multiset(
        expected
    )
