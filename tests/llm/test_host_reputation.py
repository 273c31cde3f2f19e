"""Tests for URL rules (hand-computed cases) and host reputation shrinkage. All hosts and reviews are synthetic."""

import re
from collections import defaultdict

import numpy as np
import pytest

from lendprint.llm import queries
from lendprint.llm.host_reputation import (
    beta_lower_bound,
    host_reputation,
    classify_urls,
)
from lendprint.llm.url_rules import Rule
from lendprint.session import MAX_GROUP_ROWS
from lendprint.sources.tables import read_table
from tests.llm.support import uses_python_udf
from tests.support import collect_by_key, make_df, collect_rows, settings

REVIEW_SCHEMA = {"url": "string", "is_bad": "boolean"}
RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "a.example.org", "/e"),
    Rule("block", "com", "/de/"),
]


def make_reviews(host, n_bad, n_good=0, n_open=0):
    return [
        (f"http://{host}/page", label)
        for label in [True] * n_bad + [False] * n_good + [None] * n_open
    ]


@pytest.fixture(scope="module")
def reputation(spark):
    rows = [
        row
        for n in range(12)
        for row in make_reviews(f"h{n}.junk.com", 8 + n % 3, 2 - n % 3)
    ]
    rows += [
        row
        for n in range(240)
        for row in make_reviews(f"h{n % 4}.fine{n // 4}.com", n % 3, 10 - n % 3)
    ]
    rows += (
        make_reviews("new.junk.com", 0, n_open=3)
        + make_reviews("unlucky.fine0.com", 1)
        + make_reviews("rogue.fine1.com", 900, 20)
    )
    rows += make_reviews("Me@Shop.Example.co.uk.:8080", 0, 1) + make_reviews(
        "192.0.2.1:80", 0, 1
    )
    rows += [(None, True), ("none", None)]
    with settings(spark, {MAX_GROUP_ROWS: 8}):
        return host_reputation(make_df(spark, rows, REVIEW_SCHEMA))


def test_hosts_map_to_domain_and_suffix(reputation):
    sites = {
        site: tuple(row.values())[1:5]
        for site, row in collect_by_key(reputation, "site").items()
    }
    assert sites["h1.junk.com"] == ("junk.com", "com", 10, 9)
    assert sites["shop.example.co.uk"] == ("example.co.uk", "co.uk", 1, 0)
    assert sites["192.0.2.1"] == ("192.0.2.1", "[address]", 1, 0)
    assert sites[""] == ("", "", 1, 1)


def test_domain_prior_dominates_only_for_hosts_with_few_reviews(spark, reputation):
    expected = {
        "new.junk.com": "block",
        "unlucky.fine0.com": "allow",
        "rogue.fine1.com": "block",
        "h0.fine1.com": "allow",
        "unlisted.net": "allow",
    }
    pages = make_df(
        spark, [(f"https://{host}/x",) for host in expected] * 5, {"url": "string"}
    )
    with settings(spark, {MAX_GROUP_ROWS: 4}):
        classified_df = classify_urls(pages, reputation)
    assert not uses_python_udf(classified_df)
    assert sorted(
        (row["host"], row["verdict"]) for row in collect_rows(classified_df)
    ) == sorted(list(expected.items()) * 5)


def test_single_host_pages_are_not_double_counted(spark):
    (row,) = collect_rows(
        host_reputation(make_df(spark, make_reviews("a.b.c", 3, 1), REVIEW_SCHEMA))
    )
    # The global prior is one pseudo-count with mean 0.5. Its weight decays to 20/22, 200/241 and 4000/5261 by level.
    assert row["bad_rate"] == pytest.approx((3 + 2000 / 5261) / (4 + 4000 / 5261))


def reference_prior_strength(sibling_groups):
    """Estimate the prior strength by matching the expected variance among siblings to the observed variance."""
    excess_variance = max_excess_variance = 0
    for siblings in sibling_groups:
        n, bad = np.array([counts for counts in siblings if counts[0]]).reshape(-1, 2).T
        if len(n) > 1:
            w = n * 21 / (20 + np.maximum(n, 1))
            p = np.average(bad / n, weights=w)
            adjusted_w = w * (1 - w / w.sum())
            excess_variance += (w * (bad / n - p) ** 2).sum() - p * (1 - p) * (
                adjusted_w / n
            ).sum()
            max_excess_variance += p * (1 - p) * (adjusted_w * (1 - 1 / n)).sum()
    return (
        20
        if max_excess_variance < 1e-9
        else (
            np.clip(max_excess_variance / excess_variance - 1, 1, 1000)
            if excess_variance > 0
            else 1000
        )
    )


def reference_posteriors(counts):
    """Return each node's Beta posterior as (alpha + beta, alpha), keyed by its path from the root."""
    if () in counts:
        return {(): counts[()] + [1, 0.5]}
    children = defaultdict(list)
    for key in counts:
        children[key[:-1]].append(key)
    strength = reference_prior_strength(
        [counts[key] for key in keys] for keys in children.values()
    )
    effective_counts = {
        key: node_counts * (strength + 1) / (strength + max(node_counts[0], 1))
        for key, node_counts in counts.items()
    }
    parent_posteriors = reference_posteriors(
        {
            parent: sum(map(effective_counts.get, keys))
            for parent, keys in children.items()
        }
    )
    priors = {
        key: parent_posteriors[key[:-1]] - effective_counts[key] for key in counts
    }
    return {
        key: counts[key] + prior * strength / (strength + prior[0] + 1)
        for key, prior in priors.items()
    }


def test_posteriors_match_recursive_reference_across_domains_and_suffixes(spark):
    rng, counts = np.random.default_rng(2), {}
    for suffix in ("com", "org", "com.sg", "pages.example", "sg"):
        suffix_rate = rng.uniform(0.1, 0.7)
        for domain in (f"d{n}.{suffix}" for n in range(6)):
            rate = rng.beta(4 * suffix_rate, 4 - 4 * suffix_rate)
            for host_index, n in enumerate(rng.integers(0, 12, rng.integers(1, 5))):
                bad = rng.binomial(n, rng.beta(9 * rate + 0.1, 9.1 - 9 * rate))
                counts[suffix, domain, f"h{host_index}.{domain}"] = np.array([n, bad])
    rows = [
        row
        for (*_, site), (n, bad) in counts.items()
        for row in make_reviews(site, bad, n - bad, 1)
    ]
    suffixes = make_df(spark, [("com.sg",), ("pages.example",)], {"rule": "string"})
    actual = collect_by_key(
        host_reputation(make_df(spark, rows, REVIEW_SCHEMA), public_suffixes=suffixes),
        "suffix",
        "domain",
        "site",
    )
    expected = {
        key: alpha / total
        for key, (total, alpha) in reference_posteriors(counts).items()
    }
    assert {key: row["bad_rate"] for key, row in actual.items()} == pytest.approx(
        expected
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.5, 2.0, 9.0, 900.0)
        for beta in (0.01, 0.5, 2.0, 9.0, 900.0)
    ]
    df = make_df(spark, shapes, {"alpha": "double", "beta": "double"})
    for row in collect_rows(
        df.selectExpr("*", f"{beta_lower_bound('alpha', 'beta', 0.95)} AS bound")
    ):
        quantile = np.quantile(
            np.random.default_rng(0).beta(row["alpha"], row["beta"], 100_000), 0.05
        )
        assert row["bound"] < quantile + 0.01 and (
            row["bound"] > quantile - 0.01 or row["beta"] == 0.01
        )


def test_learned_prior_is_nearly_as_accurate_as_true_prior(spark):
    rng = np.random.default_rng(1)
    rates = rng.beta(3, 7, 500)
    sizes = rng.integers(1, 16, 500)
    n_bad = rng.binomial(sizes, rates)
    rows = [
        row
        for n in range(500)
        for row in make_reviews(f"h{n}.example.com", n_bad[n], sizes[n] - n_bad[n])
    ]
    sites = collect_by_key(host_reputation(make_df(spark, rows, REVIEW_SCHEMA)), "site")
    hosts = [sites[f"h{n}.example.com"] for n in range(500)]
    means, bounds = (
        np.array([host[name] for host in hosts])
        for name in ("bad_rate", "bad_rate_low")
    )
    estimates = means, (n_bad + 3) / (sizes + 10), n_bad / sizes
    learned_mse, oracle_mse, raw_mse = (
        ((estimate - rates) ** 2).mean() for estimate in estimates
    )
    assert (
        learned_mse < 1.05 * oracle_mse < raw_mse / 2
        and 0.93 < (rates > bounds).mean() < 0.99
    )


def test_longest_matching_rule_applies_regardless_of_extra_columns(spark, reputation):
    expected = {
        "HTTP://WWW.Example.ORG/es/a?x=/de/#y": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/x://y/\n": ("É.com", "/de/x://y/\n", "com/de/", "block"),
        "http://h1.junk.com:81/"
        + "x" * 100_000: ("h1.junk.com:81", "/" + "x" * 100_000, None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    schema = {
        "url": "string",
        **dict.fromkeys(["site", "given", "_salt", "Host"], "int"),
    }
    rows = collect_by_key(
        classify_urls(
            make_df(spark, [(url, 1, 2, None, 4) for url in expected], schema),
            reputation,
            RULES,
        ),
        "url",
    )
    assert {url: tuple(row.values())[1:8] for url, row in rows.items()} == {
        url: (1, 2, None, *classification) for url, classification in expected.items()
    }


def test_handles_empty_and_unlabelled_input(spark):
    empty_df = make_df(spark, [], REVIEW_SCHEMA)
    unreviewed_df = make_df(spark, make_reviews("a.org", 0, n_open=2), REVIEW_SCHEMA)
    assert collect_rows(classify_urls(empty_df, host_reputation(empty_df), RULES)) == []
    rows = collect_rows(classify_urls(unreviewed_df, host_reputation(unreviewed_df)))
    assert [(row["verdict"], row["bad_rate"]) for row in rows] == [("allow", 0.5)] * 2


def test_query_applies_rules_first_then_blocks_only_spam_hosts_by_reputation(
    spark, data_root
):
    rows = collect_by_key(queries.url_verdicts(spark, f"{data_root}/sf0.1"), "page_id")
    urls = dict(
        read_table(spark, f"{data_root}/sf0.1", "pages")
        .select("page_id", "url")
        .collect()
    )
    rules = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert rows.keys() == urls.keys()
    for page_id, url in urls.items():
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        rule = max(
            (rule for rule in rules if f".{rule}" in f".{host}{path}"),
            key=len,
            default=None,
        )
        verdict = rules.get(
            rule,
            "block" if re.search("adult|casino|bets|pills|spam", host) else "allow",
        )
        assert tuple(rows[page_id].values())[1:5] == (host, path, rule, verdict)
