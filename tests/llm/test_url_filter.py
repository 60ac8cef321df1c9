"""Tests for URL rules and host reputation, using synthetic hosts."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from feverline.llm import reports
from feverline.llm.settings import URL_RULES
from feverline.llm.url_filter import (
    HostReputation,
    UrlRule,
    beta_lower_bound,
    evaluate_urls,
)
from tests.llm.corpora import (
    to_multiset,
    frame,
    read_stored_rows,
    with_clashing_columns,
)

URL_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/EN/17", "example.org", "/EN/17", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://a.com/de/?to=x://b.org/", "a.com", "/de/", "com/de/", "block"),
    ("x://com/fr/" + "é" * 50_000, "com", "/fr/" + "é" * 50_000, "com/fr/", "allow"),
    ("http://a.org?/es/", "a.org", "", None, "allow"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages(spark, urls):
    return frame(spark, [(None, url) for url in urls], "page_id long, url string")


def make_reputation(spark, host_counts):
    """Fit a reputation model from a mapping of host to (bad, good) page counts."""
    rows = [(None, True), ("http://ignored.com/", None)]
    for host, (n_bad, n_good) in host_counts.items():
        rows += [(f"http://{host}/", i < n_bad) for i in range(n_bad + n_good)]
    return HostReputation.fit(frame(spark, rows, "url string, bad boolean"))


@pytest.fixture(scope="module")
def no_reputation(spark):
    return make_reputation(spark, {})


def test_longest_matching_rule_takes_precedence(spark, no_reputation):
    pages_df = with_clashing_columns(make_pages(spark, [url for url, *_ in URL_CASES]))
    verdicts_df = evaluate_urls(pages_df, no_reputation, URL_RULES)
    assert to_multiset(
        verdicts_df.select("host", "path", "rule", "verdict")
    ) == to_multiset(row[1:] for row in URL_CASES)
    assert evaluate_urls(pages_df.limit(0), no_reputation, URL_RULES).collect() == []


def test_block_rule_takes_precedence_on_tie(spark, no_reputation):
    rules = [UrlRule("allow", "a.com", "/"), UrlRule("block", "com", "/xy")]
    verdicts_df = evaluate_urls(
        make_pages(spark, ["http://a.com/xy"]), no_reputation, rules
    )
    assert verdicts_df.first().verdict == "block"


def test_reputation_is_shared_within_a_domain(spark):
    host_counts = {
        f"{subdomain}.site{i}.co.uk": (1, 19) for i in range(8) for subdomain in "ab"
    }
    host_counts |= {
        "a.spam.co.uk": (30, 1),
        "b.spam.co.uk": (25, 2),
        "unlucky.co.uk": (1, 0),
    }
    expected = {
        "a.spam.co.uk": "block",
        "me@new.spam.co.uk.:8080": "block",
        "unlucky.co.uk": "allow",
        "a.site1.co.uk": "allow",
        "unseen.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    pages_df = make_pages(spark, [f"http://{host}/" for host in expected])
    verdicts_df = evaluate_urls(pages_df, make_reputation(spark, host_counts))
    assert dict(verdicts_df.select("host", "verdict").collect()) == expected


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(30, rng.beta(2, 6, 600)).tolist()
    host_counts = {
        f"h{i}.one.com": (n_bad, 30 - n_bad) for i, n_bad in enumerate(bad_counts)
    }
    assert make_reputation(spark, host_counts).strengths["name"] == pytest.approx(
        8, rel=0.2
    )


@pytest.mark.parametrize(
    "alpha, beta", [(0.6, 9.0), (3.0, 1.5), (30.0, 0.7), (200.0, 300.0)]
)
def test_lower_bound_approximates_beta_quantile(spark, alpha, beta):
    expected = np.quantile(np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05)
    bound = (
        spark.range(1).select(beta_lower_bound(lit(alpha), lit(beta), 0.95)).first()[0]
    )
    assert bound == pytest.approx(expected, abs=0.01)


def test_report_evaluates_every_page_without_python_udfs(spark, medium_dir, capsys):
    verdicts_df = reports.url_verdicts(spark, medium_dir)
    assert to_multiset(verdicts_df.select("page_id")) == to_multiset(
        read_stored_rows(medium_dir, "pages", "page_id")
    )
    assert {row.rule for row in verdicts_df.collect()} == {None, *map(str, URL_RULES)}
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
