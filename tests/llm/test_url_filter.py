"""Tests for URL filtering. All hosts are synthetic."""

import re

import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, sort_null_safe, with_conflicting_columns
from tests.support import collect_dicts, parametrize_query, collect_tuples
from txrisk.llm import queries
from txrisk.llm.queries import URL_RULES
from txrisk.llm.url_filter import HostReputation, UrlRule, beta_quantile, classify_urls

OUTCOMES_SCHEMA = "url string, bad boolean"
PAGES_SCHEMA = "page_id long, url string"


def expected_url_verdict(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return page_id, host, path, rule and rule.name, rule.verdict if rule else "allow"


@parametrize_query(queries.url_verdicts)
def test_query_applies_longest_matching_rule(result, data_dir):
    pages = run_corpus_sql(
        "SELECT page_id, url FROM pages ORDER BY page_id", data_dir
    ).to_pylist()
    for row, page in zip(collect_tuples(result, by="page_id"), pages, strict=True):
        expected = expected_url_verdict(**page)
        assert row[:4] == expected[:4] and row[4] == (
            expected[4] if row[3] else "block" if row[6] > 1 / 3 else "allow"
        )


def test_classifies_edge_case_urls_without_training_data(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "HTTP://A.Example.ORG/es/É?q=/#f",
        "x://example.org/en/12",
        "x://org",
    ]
    urls += [
        "x://notexample.org/es/",
        "x://a.com/de",
        "x://a.com?/de/",
        "x://u@a.org:80/",
    ]
    urls += [
        "x://É.com/de/://b\n",
        "x://[::1]/",
        f"x://{'a.' * 50_000}com/de/{'b' * 100_000}",
    ]
    rows = [*enumerate(urls), (0, None), (None, "x://a.com/fr/")]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    reputation = HostReputation.fit(spark.createDataFrame([], OUTCOMES_SCHEMA))
    verdicts = classify_urls(with_conflicting_columns(pages), reputation, URL_RULES)
    actual = collect_tuples(verdicts, "page_id", "host", "path", "rule", "verdict")
    assert sort_null_safe(actual) == sort_null_safe(
        expected_url_verdict(*row) for row in rows
    )
    assert classify_urls(pages.limit(0), reputation).count() == 0


def test_hosts_with_few_outcomes_shrink_toward_parent_reputation(spark):
    rng = np.random.default_rng(0)
    outcomes = [(None, True), ("x://unsure.com/", None)]
    for domain in range(60):
        domain_rate = rng.beta(1, 4)
        for site, rate in enumerate(
            rng.beta(19 * domain_rate, 19 * (1 - domain_rate), 8)
        ):
            outcomes += [
                (f"x://s{site}.d{domain}.com/", bool(draw < rate))
                for draw in rng.random(25)
            ]
    outcomes += [(f"x://s{site}.spam.co.uk/", True) for site in range(8)] * 20
    outcomes += [("x://reformed.spam.co.uk/", False)] * 200
    outcomes += [("x://unlucky.com/", True), *[("x://bad.com/", True)] * 30]
    reputation = HostReputation.fit(spark.createDataFrame(outcomes, OUTCOMES_SCHEMA))

    expected = {
        "new.spam.co.uk": "block",
        "me@S1.spam.co.uk.:8080": "block",
        "reformed.spam.co.uk": "allow",
    }
    expected |= {
        "other.co.uk": "allow",
        "unlucky.com": "allow",
        "unseen.com": "allow",
        "bad.com": "block",
    }
    pages = spark.createDataFrame(
        [(page_id, f"x://{host}/") for page_id, host in enumerate(expected)],
        PAGES_SCHEMA,
    )
    rows_by_host = dict(
        zip(expected, collect_dicts(classify_urls(pages, reputation), "page_id"))
    )
    assert {host: row["verdict"] for host, row in rows_by_host.items()} == expected
    unseen_rate, unlucky_rate, bad_rate = (
        rows_by_host[f"{name}.com"]["bad_rate"] for name in ("unseen", "unlucky", "bad")
    )
    assert 0.15 < unseen_rate < 0.3 < unlucky_rate < 0.5 < 0.85 < bad_rate
    assert 0.03 < reputation.spreads["site"] < reputation.spreads["domain"] < 0.3


def test_joins_rules_dataframe_and_prefers_block_on_ties(spark, as_if_large):
    tied_rules = [
        UrlRule("allow", "a.net", "/x"),
        UrlRule("block", "net", "/xyz"),
        UrlRule("allow", "b.net"),
        UrlRule("block", "b.net"),
    ]
    blocklist = spark.range(20_000).selectExpr(
        "'block'", "concat('h', id, '.com')", "''"
    )
    rules = spark.createDataFrame(
        tied_rules, "verdict string, host string, path string"
    ).union(blocklist)
    urls = [
        "x://a.net/xyz",
        "x://a.net/xy",
        "x://b.net/",
        "x://www.h19999.com",
        "x://h20000.com/",
    ]
    reputation = HostReputation.fit(spark.createDataFrame([], OUTCOMES_SCHEMA))
    actual = collect_tuples(
        classify_urls(
            spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA),
            reputation,
            rules,
        ),
        by="page_id",
    )
    assert [row[4] for row in actual] == [
        "net/xyz",
        "a.net/x",
        "b.net/",
        "h19999.com",
        None,
    ]
    assert [row[5] for row in actual] == ["block", "allow", "block", "block", "allow"]


def test_posteriors_match_monte_carlo_simulation_of_hierarchy(spark):
    # Registered domain -> host -> (page count, bad page count).
    observed = {
        "a": {"x": (6, 5), "y": (3, 2), "new": (0, 0)},
        "b": {"x": (8, 1), "y": (2, 1)},
        "c": {"new": (0, 0)},
    }
    host_counts = {
        f"{host}.{domain}.com.sg": counts
        for domain, hosts in observed.items()
        for host, counts in hosts.items()
    }
    outcomes = [
        (f"x://{host}/", page < num_bad)
        for host, (num_pages, num_bad) in host_counts.items()
        for page in range(num_pages)
    ]
    reputation = HostReputation.fit(spark.createDataFrame(outcomes, OUTCOMES_SCHEMA))
    rng = np.random.default_rng(2)

    def sample_child_rates(parent_rates, level):
        concentration = 1 / reputation.spreads[level] - 1
        return rng.beta(
            concentration * parent_rates + 1e-9,
            concentration * (1 - parent_rates) + 1e-9,
        )

    suffix_rates = sample_child_rates(np.full(400_000, reputation.bad_rate), "suffix")
    domain_rates = {
        domain: sample_child_rates(suffix_rates, "domain") for domain in observed
    }
    host_rates = [
        sample_child_rates(domain_rates[domain], "site")
        for domain, hosts in observed.items()
        for _ in hosts
    ]
    likelihood = np.prod(
        [
            rate**num_bad * (1 - rate) ** (num_pages - num_bad)
            for rate, (num_pages, num_bad) in zip(host_rates, host_counts.values())
        ],
        0,
    )
    pages = spark.createDataFrame(
        [(page_id, f"x://{host}/") for page_id, host in enumerate(host_counts)],
        PAGES_SCHEMA,
    )
    for row, rate in zip(
        collect_dicts(classify_urls(pages, reputation), "page_id"),
        host_rates,
        strict=True,
    ):
        lower_bound = float(
            np.quantile(rate, 0.05, weights=likelihood, method="inverted_cdf")
        )
        assert (row["bad_rate"], row["bad_bound"]) == pytest.approx(
            (np.average(rate, weights=likelihood), lower_bound), abs=0.02
        )


def test_beta_quantile_matches_empirical_distribution():
    alpha = np.array([0.3, 1, 4, 50, 2e6])
    beta = np.array([2, 1, 0.5, 200, 7e6])
    samples = np.random.default_rng(1).beta(alpha, beta, (400_000, 5))
    for probability in (0.05, 0.5):
        assert (samples < beta_quantile(alpha, beta, probability)).mean(
            axis=0
        ) == pytest.approx([probability] * 5, abs=0.004)
