"""Filter pages by URL using explicit rules, then host reputation learned from labelled pages.

Bad-page rates use hierarchical beta priors: a host's prior is centred on its registered domain's
estimated rate, the domain's on its suffix's, and the suffix's on the overall rate. Prior strength
at each level is estimated from the data. A host is blocked only if the lower credible bound of its
rate exceeds the threshold, so a single bad page is not enough to block a host, while an unseen
host on a bad domain is still blocked.

Implemented entirely with built-in DataFrame functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from feverline.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_no_pushdown,
)
from feverline.operators.joins import lookup_join
from feverline.storage.scratch import checkpoint

LEVELS = ("suffix", "domain", "name")
# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.kr co.nz co.uk co.za com.au com.br com.cn com.mx gov.uk org.uk".split()
)
# Prior strength as a page pseudo-count: minimum, fallback when it cannot be estimated, maximum.
WEAKEST_PRIOR = 2.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 1000.0


class UrlRule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches ``host`` and ``path``."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: ColumnOrName) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    host = regexp_extract(coalesce(as_column(url), lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(as_column(url), lit("")), "://[^/?#]*([^?#]*)", 1)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's one-sided lower credible bound (Paulson's approximation)."""
    z = NormalDist().inv_cdf(confidence)
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = sqrt(
        greatest((1 - a) ** 2 * b + (1 - b) ** 2 * a - z * z * a * b, lit(0.0))
    )
    root = greatest((1 - a) ** 2 - z * z * a, lit(0.0)) / (
        (1 - a) * (1 - b) + z * spread
    )
    return 1 - beta / (beta + alpha * root**3)


@dataclass(frozen=True)
class HostReputation:
    """Total and bad page counts by suffix, domain and hostname, with per-level prior strengths."""

    counts: dict[str, DataFrame]
    strengths: dict[str, float]
    overall_rate: float
    two_label_suffixes: Sequence[str]

    @classmethod
    def fit(
        cls, labels: DataFrame, two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
    ) -> Self:
        """Fit the model on all ``(url, bad)`` rows, skipping those with a null label or no host."""
        labelled = labels.select(url_host("url").alias("host"), col("bad").cast("long"))
        labelled = labelled.filter(col("bad").isNotNull() & (col("host") != ""))
        hosts = labelled.groupBy("host").agg(
            F.count("*").alias("pages"), F.sum("bad").alias("bad")
        )
        hosts = checkpoint(
            _with_host_levels(hosts, two_label_suffixes).withColumn("all", lit(0))
        )
        agg_exprs = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
        counts, strengths = {}, {}
        for parent_col, level in zip(("all", *LEVELS), LEVELS):
            child_counts = hosts.groupBy(parent_col, level).agg(*agg_exprs)
            counts[level] = child_counts.drop(parent_col)
            strengths[level] = _estimate_prior_strength(child_counts, parent_col)
        n_pages, n_bad = hosts.agg(*agg_exprs).first()
        return cls(
            counts,
            strengths,
            ((n_bad or 0) + 0.5) / ((n_pages or 0) + 1),
            two_label_suffixes,
        )

    def rate(self, hosts: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Return the posterior ``bad_rate`` and ``bad_rate_bound`` per ``host``, even if unseen."""
        scored = _with_host_levels(hosts.select("host"), self.two_label_suffixes)
        scored = scored.withColumn("bad_rate", lit(self.overall_rate))
        for level in LEVELS:
            strength = self.strengths[level]
            scored = scored.join(self.counts[level], level, "left").fillna(
                0, ["pages", "bad"]
            )
            effective_count = strength + col("pages")
            rate = (strength * col("bad_rate") + col("bad")) / effective_count
            scored = scored.withColumns(
                {"bad_rate": rate, "evidence": effective_count}
            ).drop("pages", "bad")
        # A pseudo-count of 0.5 on each side keeps the approximation valid for rates near 0 or 1.
        alpha = col("evidence") * col("bad_rate") + 0.5
        beta = col("evidence") * (1 - col("bad_rate")) + 0.5
        lower_bound = beta_lower_bound(alpha, beta, confidence)
        return scored.select("host", "bad_rate", lower_bound.alias("bad_rate_bound"))


def evaluate_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the host, path, matched rule, verdict and host rates for each ``(page_id, url)`` row.

    The longest matching rule applies, and ``block`` takes precedence on ties. If no rule matches,
    the verdict is ``block`` when the host's rate exceeds ``max_bad_rate`` at the given
    ``confidence``, and ``allow`` otherwise. Null or schemeless URLs get an empty host and path and
    the overall rate. IDs may be null or duplicated, other columns are ignored, and empty input
    returns no rows.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    host_rates = checkpoint(
        reputation.rate(parsed_urls.select("host").distinct(), confidence)
    )

    def build_decision(rule: str | None, verdict: Column | str) -> Column:
        return struct(
            lit(rule).cast("string").alias("rule"), lit(verdict).alias("verdict")
        )

    case_expr = when(lit(False), None)
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
    ):
        case_expr = case_expr.when(
            rule.fits(col("host"), col("path")), build_decision(str(rule), rule.verdict)
        )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    scored = lookup_join(
        parsed_urls, host_rates, ["host"], spread_by=["page_id", "path"]
    )
    scored = scored.withColumn(
        "decision", case_expr.otherwise(build_decision(None, reputation_verdict))
    )
    return scored.select(
        "page_id", "host", "path", "decision.*", "bad_rate", "bad_rate_bound"
    )


def _with_host_levels(hosts: DataFrame, two_label_suffixes: Sequence[str]) -> DataFrame:
    """Add ``name`` (the host without userinfo, port or trailing dot), ``domain`` and ``suffix``."""
    hosts = with_columns_no_pushdown(
        hosts, name=regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    )
    hostname = col("name")
    is_ip_address = hostname.rlike(r"^(\[.*\]|[\d.]+)$")
    has_two_label_suffix = substring_index(hostname, ".", -2).isin(*two_label_suffixes)

    def get_last_labels(count: int) -> Column:
        with_extra_label = substring_index(hostname, ".", -count - 1)
        return when(has_two_label_suffix, with_extra_label).otherwise(
            substring_index(hostname, ".", -count)
        )

    return hosts.select(
        "*",
        when(is_ip_address, concat(lit("/"), hostname))
        .otherwise(get_last_labels(2))
        .alias("domain"),
        when(is_ip_address, "/").otherwise(get_last_labels(1)).alias("suffix"),
    )


def _estimate_prior_strength(child_counts: DataFrame, parent_col: str) -> float:
    """Estimate prior strength from the overdispersion of sibling rates (method of moments)."""
    parent_stats = child_counts.groupBy(parent_col).agg(
        F.sum("pages").alias("family_pages"),
        (F.sum("bad") / F.sum("pages")).alias("rate"),
    )
    n_pages, rate = col("pages"), col("rate")
    expected_variance = rate * (1 - rate) * (1 - n_pages / col("family_pages"))
    excess_variance = F.sum(
        (col("bad") - n_pages * rate) ** 2 / n_pages - expected_variance
    )
    correlation_expr = try_divide(
        excess_variance, F.sum(expected_variance * (n_pages - 1))
    )
    correlation = (
        child_counts.join(parent_stats, parent_col).agg(correlation_expr).first()[0]
    )
    if correlation is None:
        return DEFAULT_PRIOR
    return max(WEAKEST_PRIOR, 1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1)
