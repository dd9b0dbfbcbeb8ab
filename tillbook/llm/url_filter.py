"""Filter pages by explicit URL rules, falling back to host reputation when no rule matches.

Reputation is the share of bad pages under a hierarchical beta-binomial model: a host's prior is its
registered domain's posterior, the domain's prior is its suffix's, and the suffix's is the whole
crawl's. Each level's prior strength is estimated from the data: the more the siblings at a level
differ, the less they shrink towards their parent. Only DataFrame functions are used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sqrt,
    struct,
    translate,
    when,
)

from tillbook.functions.vectors import let
from tillbook.operators.joins import join_lookup, join_stored_lookup
from tillbook.workspace import checkpoint

_LEVELS = ("host", "domain", "suffix", "crawl")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Common second-level labels under country-code TLDs, as in example.co.uk.
_REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")
# Keywords typical of gambling, pharmacy, adult and bulk advertising pages.
SPAM_WORDS = ("bets", "casino", "jackpot", "pills", "porn", "viagra", "xxx")


class UrlRule(NamedTuple):
    """An allow or block rule for a lower-case host and its subdomains, under a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationConfig:
    """Blocking thresholds and prior strength bounds for the host reputation model.

    A host is blocked if, with the given ``confidence``, more than ``max_bad_share`` of its pages
    are bad. Prior strength, in pages, is clamped between ``min_strength`` and ``max_strength``, and
    defaults to the minimum when there are no siblings to compare. ``public_suffixes`` lists
    additional multi-label suffixes.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    min_strength: float = 2.0
    max_strength: float = 200.0
    public_suffixes: tuple[str, ...] = ()


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, _LETTERS.upper(), _LETTERS)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def is_likely_spam(html: Column, spam_words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a heuristic spam label for unreviewed pages, or null if the HTML is null.

    A page is flagged if its visible text has a spam word or more than one run of symbols per 50
    characters. This is a weak signal, so labels are aggregated by host before anything is blocked.
    """
    markup = r"(?s)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)"
    visible = replace(
        regexp_replace(F.lower(html), markup, " "), lit("&amp;"), lit("&")
    )

    def has_spam_signals(text: Column) -> Column:
        is_spam = 50 * regexp_count(text, lit(r"[#*$%&!]{2,}")) > length(text)
        for word in spam_words:
            is_spam |= text.contains(word) & text.rlike(rf"\b{re.escape(word)}\b")
        return is_spam

    return let(visible, has_spam_signals)


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_low`` to pages.

    ``labels`` has a ``url`` and a boolean ``bad`` for labelled pages, which need not appear in
    ``pages``; every row with a non-null label is counted. The longest matching rule applies, with
    block rules winning ties. Hosts without labels fall back to their domain and suffix reputation.

    A null URL, or one without ``://``, has an empty host and path. An empty host is blocked, since
    the page cannot be traced to a site. Duplicate rows get the same verdict.
    """
    parsed_pages = pages.drop(
        "rule", "verdict", "bad_share", "bad_share_low"
    ).withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
    url_labels = labels.select("url", col("bad").cast("boolean"))
    hosts = compute_host_reputation(
        url_labels.unionByName(pages.select("url"), True), config
    )
    host_scores = checkpoint(hosts.select("host", "bad_share", "bad_share_low"))
    is_untrusted = (col("host") == "") | (col("bad_share_low") > config.max_bad_share)
    fallback_verdict = when(is_untrusted, "block").otherwise("allow")
    return (
        join_stored_lookup(parsed_pages, host_scores, ["host"])
        .withColumn("rule", _match_longest_rule(col("host"), col("path"), rules))
        .withColumns(
            {
                "verdict": coalesce("rule.verdict", fallback_verdict),
                "rule": col("rule.name"),
            }
        )
    )


def compute_host_reputation(
    labels: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Compute the posterior share of bad pages for each host in ``labels``.

    Returns ``host``, ``domain``, ``suffix``, the ``labelled`` and ``bad`` page counts, the
    posterior mean ``bad_share`` and its lower bound ``bad_share_low`` (normal approximation).
    """
    counts = labels.groupBy(url_host(col("url")).alias("host")).agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    levels = {
        "host": checkpoint(_with_domain_and_suffix(counts, config.public_suffixes))
    }
    strength = {}
    for child, parent in pairwise(_LEVELS):
        strength[child] = _estimate_prior_strength(levels[child], parent, config)
        levels[parent] = checkpoint(
            _pool_evidence(levels[child], parent, strength[child])
        )

    posterior = levels["crawl"].withColumn(
        "bad_share", expr("(bad + 0.5D) / (labelled + 1)")
    )
    for parent, child in pairwise(reversed(_LEVELS)):
        priors = posterior.select(parent, col("bad_share").alias("prior"))
        alpha = col("bad") + strength[child] * col("prior")
        mean = alpha / (col("labelled") + strength[child])
        posterior = join_lookup(levels[child], priors, [parent]).withColumn(
            "bad_share", mean
        )
    share = col("bad_share")
    stddev = sqrt(share * (1 - share) / (col("labelled") + strength["host"] + 1))
    lower = greatest(share - NormalDist().inv_cdf(config.confidence) * stddev, lit(0.0))
    return posterior.select(
        "host",
        "domain",
        "suffix",
        "labelled",
        "bad",
        "bad_share",
        lower.alias("bad_share_low"),
    )


def _with_domain_and_suffix(
    hosts: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add the registered domain and suffix. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace("host", r"^.*@|\.?(?::[0-9]*)?$", "")
    registry_pattern = rf"(?:{'|'.join(_REGISTRY_LABELS)})\.[a-z]{{2}}"
    suffix_pattern = "|".join(
        [*map(re.escape, public_suffixes), registry_pattern, "[^.]*"]
    )
    domain = regexp_extract(
        hostname, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix_pattern}))$", 1
    )
    is_ip = hostname.rlike(r"^(?:[0-9.]+$|\[)")
    return hosts.withColumns(
        {
            "domain": when(is_ip, hostname).otherwise(domain),
            "suffix": when(is_ip | domain.rlike(r"^(?:[0-9.]+$|\[)"), "").otherwise(
                regexp_extract(domain, rf"(?:^|\.)({suffix_pattern})$", 1)
            ),
            "crawl": length("host") >= 0,
        }
    )


def _estimate_prior_strength(
    children: DataFrame, parent: str, config: ReputationConfig
) -> float:
    """Estimate the beta prior's strength in pages, by the method of moments over sibling groups.

    Variance between siblings comes from sampling noise and from real differences. The excess over
    sampling noise gives the intraclass correlation of a sibling's pages, ``1 / (strength + 1)``.
    """
    group_stats = (
        children.filter("labelled > 0")
        .groupBy(parent)
        .agg(
            (count("*") - 1).alias("freedom"),
            F.sum("labelled").alias("pages"),
            F.sum(F.pow("labelled", 2)).alias("squares"),
            (F.sum("bad") / F.sum("labelled")).alias("share"),
            F.sum(F.pow("bad", 2) / col("labelled")).alias("moment"),
        )
    )
    excess_variance, scale = group_stats.selectExpr(
        "sum(moment - pages * share * share - share * (1 - share) * freedom)",
        "sum(share * (1 - share) * (pages - squares / pages - freedom))",
    ).first()
    if not scale or scale < 1e-9:
        return config.min_strength
    strength = (
        scale / excess_variance - 1 if excess_variance > 0 else config.max_strength
    )
    return min(max(strength, config.min_strength), config.max_strength)


def _pool_evidence(children: DataFrame, parent: str, strength: float) -> DataFrame:
    """Sum discounted counts by parent. Each child contributes at most ``strength + 1`` pages."""
    discount = (strength + 1) / (strength + col("labelled"))
    return children.groupBy(*_LEVELS[_LEVELS.index(parent) :]).agg(
        *[
            F.sum(col(col_name) * discount).alias(col_name)
            for col_name in ("labelled", "bad")
        ]
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
