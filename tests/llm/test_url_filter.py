"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import with_conflicting_columns
from tillbook.llm.queries import URL_RULES
from tillbook.llm.url_filter import (
    ReputationConfig,
    UrlRule,
    filter_urls,
    compute_host_reputation,
    is_likely_spam,
)


@pytest.fixture
def outcomes_of(spark):
    """Return an outcomes factory that takes (bad, good) page counts and adds one unlabelled page per host."""

    def make_outcomes_df(host_counts):
        rows = [
            (f"https://{host}/", outcome)
            for host, (n_bad, n_good) in host_counts.items()
            for outcome in [None, *[True] * n_bad, *[False] * n_good]
        ]
        return spark.createDataFrame(rows, "url string, bad boolean")

    return make_outcomes_df


def test_longest_matching_rule_applies_and_edge_case_urls_get_a_verdict(
    spark, outcomes_of
):
    expected = [
        (
            "HTTP://A.Example.ORG/es/x?q=/#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?to=https://x.com/de/", "example.org", "", None, "allow"),
        ("https://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        ("https://tie.net/", "tie.net", "/", "tie.net/", "block"),
        ("example.com/fr/", "", "", None, "block"),
        (
            f"x://{'a.' * 20_000}com/fr/",
            f"{'a.' * 20_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        *[(None, "", "", None, "block")] * 2,
    ]
    pages_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    pages_df = with_conflicting_columns(pages_df).withColumns(
        {"host": lit(1), "bad": lit("own")}
    )
    rules = [UrlRule("allow", "tie.net"), UrlRule("block", "tie.net"), *URL_RULES]
    verdicts_df = filter_urls(pages_df, outcomes_of({}), rules)
    actual = verdicts_df.select(
        "url", "host", "path", "rule", "verdict", "bad"
    ).collect()
    assert Counter(actual) == Counter((*row, "own") for row in expected)


def test_host_reputation_combines_host_outcomes_with_domain_prior(outcomes_of):
    host_counts = {f"{n}.farm.com": (9, 1) for n in range(8)}
    host_counts |= {f"{n}.fine.com": (1, 9) for n in range(8)}
    host_counts |= {f"site{n}.com": (0, 5) for n in range(8)}
    host_counts |= {
        "new.farm.com": (0, 0),
        "unlucky.fine.com": (2, 0),
        "hacked.fine.com": (3000, 0),
    }
    outcomes_df = outcomes_of(host_counts | {"new.fine.com": (0, 0)})
    rows = filter_urls(outcomes_df.select("url").distinct(), outcomes_df).collect()
    blocked = {row.host for row in rows if row.verdict == "block"}
    assert blocked - {"new.farm.com"} == {
        "hacked.fine.com",
        *[f"{n}.farm.com" for n in range(8)],
    }
    bad_rates = {row.host: row.bad_share for row in rows}
    assert bad_rates["new.fine.com"] < 0.4 < 0.7 < bad_rates["new.farm.com"]


def test_prior_is_fitted_and_shrinkage_outperforms_raw_rates(outcomes_of):
    rng = np.random.default_rng(0)
    true_rates = {
        f"{n}.example.com": rate for n, rate in enumerate(rng.beta(3, 7, 600))
    }
    bad_counts = {
        host: int(rng.binomial(10, rate)) for host, rate in true_rates.items()
    }
    rows = compute_host_reputation(
        outcomes_of({host: (n, 10 - n) for host, n in bad_counts.items()})
    ).collect()
    assert np.allclose(
        [row.bad_share - (row.bad + 3) / 20 for row in rows], 0, atol=0.05
    )
    shrinkage_error = sum((row.bad_share - true_rates[row.host]) ** 2 for row in rows)
    assert shrinkage_error < 0.7 * sum(
        (row.bad / 10 - true_rates[row.host]) ** 2 for row in rows
    )
    assert np.mean([row.bad_share_low <= true_rates[row.host] for row in rows]) > 0.92


def test_extracts_registered_domains_and_public_suffixes(outcomes_of):
    expected = {
        "a.b.example.co.uk": ("example.co.uk", "co.uk"),
        "ada@www.example.com.:8080": ("example.com", "com"),
        "x.ada.pages.test": ("ada.pages.test", "pages.test"),
        "10.0.0.7:80": ("10.0.0.7", ""),
        "localhost": ("localhost", "localhost"),
    }
    outcomes_df = outcomes_of(dict.fromkeys(expected, (0, 0)))
    rows = compute_host_reputation(
        outcomes_df, ReputationConfig(public_suffixes=("pages.test",))
    ).collect()
    assert {row.host: (row.domain, row.suffix) for row in rows} == expected


def test_spam_detection_uses_only_visible_text(spark):
    expected = {
        "<p>Best CASINO here</p>": True,
        "<p>a&amp;&amp;&amp; b### c!!</p>": True,
        '<script>casino("</p>")</script><a href="/casino">Two alphabets.</a>': False,
        "<script>" * 50_000: False,
        "": False,
        None: None,
    }
    pages_df = spark.createDataFrame([[html] for html in expected], "html string")
    assert (
        dict(pages_df.select("html", is_likely_spam(col("html"))).collect()) == expected
    )


def test_empty_input_produces_no_verdicts(outcomes_of):
    assert filter_urls(outcomes_of({}), outcomes_of({})).collect() == []
