"""Test that operators return the same rows with broadcast joins and salted joins."""

from feverline.llm.language_model import LanguageModel
from feverline.llm.mixing import MixConfig, mix_documents
from feverline.llm.url_filter import HostReputation, evaluate_urls
from tests.llm.corpora import to_multiset, corpus, frame, random_text
from tests.support import assert_rows


def test_salting_skewed_source_preserves_mix(spark, request):
    docs = corpus(
        spark, [(i, random_text(i, 5), "en", f"s{min(i % 6, 3)}") for i in range(90)]
    )

    def collect_mix():
        return to_multiset(
            mix_documents(docs, MixConfig(share=0.9, max_epochs=2)).select(
                "document.doc_id", "epoch"
            )
        )

    broadcast_result = collect_mix()
    request.getfixturevalue("hot_keys")
    assert broadcast_result and collect_mix() == broadcast_result


def test_salting_skewed_host_preserves_verdicts(spark, request):
    # The hostnames are synthetic.
    rows = [(i, f"https://h{min(i % 6, 3)}.test/{i}", i % 6 > 2) for i in range(90)]
    pages = frame(spark, rows, "page_id long, url string, bad boolean")
    reputation = HostReputation.fit(pages)
    broadcast_result = evaluate_urls(pages, reputation).toArrow()
    assert set(broadcast_result["verdict"].to_pylist()) == {"allow", "block"}
    request.getfixturevalue("hot_keys")
    assert_rows(evaluate_urls(pages, reputation), broadcast_result)


def test_salting_skewed_word_outside_head_vocabulary_preserves_scores(spark, request):
    docs = corpus(spark, [(i, f"{random_text(i, 9)} {'long' * 20}") for i in range(60)])
    model = LanguageModel.train(docs, passes=1)
    unsalted_result = model.score(docs).toArrow()
    request.getfixturevalue("hot_keys")
    assert_rows(model.score(docs), unsalted_result)
