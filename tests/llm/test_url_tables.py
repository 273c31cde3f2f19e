"""Tests for URL rule and public suffix tables against brute-force matching. All hosts and rules are synthetic."""

import random

import pytest

from lendprint.llm.domains import read_public_suffixes, with_domains
from lendprint.llm.host_reputation import classify_urls
from lendprint.llm.url_rules import Rule, read_rules
from lendprint.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tests.llm.support import physical_plan, uses_python_udf
from tests.support import collect_by_key, make_df, collect_rows, settings

URL_SCHEMA = {"url": "string"}
SALTED_JOIN_SETTINGS = {
    MAX_BROADCAST_ROWS: 2,
    MAX_GROUP_ROWS: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def no_reputation(spark):
    return make_df(
        spark, [], {"site": "string", "bad_rate": "double", "bad_rate_low": "double"}
    )


def domains(spark, sites, public_suffixes=None):
    rows = collect_rows(
        with_domains(
            make_df(spark, [(site,) for site in sites], {"site": "string"}),
            public_suffixes,
        )
    )
    return {row["site"]: (row["domain"], row["suffix"]) for row in rows}


@pytest.mark.parametrize("limits", [{}, SALTED_JOIN_SETTINGS])
def test_suffix_lists_with_wildcards_and_exceptions(spark, tmp_path, limits):
    (tmp_path / "list").write_text(
        "// comment\n\nsg\nCOM.sg remark\n*.ck\n!www.ck\njp\n*.kobe.jp\n!city.kobe.jp\n"
    )
    expected = {
        "a.school.com.sg": ("school.com.sg", "com.sg"),
        "school.sg": ("school.sg", "sg"),
        "com.sg": ("com.sg", "com.sg"),
        "a.b.test.ck": ("b.test.ck", "test.ck"),
        "a.www.ck": ("www.ck", "ck"),
        "kobe.jp": ("kobe.jp", "jp"),
        "a.b.c.kobe.jp": ("b.c.kobe.jp", "c.kobe.jp"),
        "a.city.kobe.jp": ("city.kobe.jp", "kobe.jp"),
        "a.b.unlisted": ("b.unlisted", "unlisted"),
        "": ("", ""),
    }
    with settings(spark, limits):
        assert (
            domains(
                spark, expected, read_public_suffixes(spark, str(tmp_path / "list"))
            )
            == expected
        )


def test_generic_labels_under_country_tlds_are_suffixes_by_default(spark):
    expected = {
        "a.school.com.sg": ("school.com.sg", "com.sg"),
        "a.com.example": ("com.example", "example"),
    }
    assert domains(spark, expected) == expected


@pytest.mark.parametrize("limits", [{}, SALTED_JOIN_SETTINGS])
def test_rule_joins_match_brute_force(spark, no_reputation, limits):
    rng = random.Random(1)

    def make_host_and_path(size):
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, size))), "".join(
            rng.choices("/x", k=size)
        )

    rule_specs = zip([0, 2, 3, 4] * 9, map(make_host_and_path, [3] * 36))
    rules = [
        Rule(rng.choice(["allow", "block"]), host, f"/{path}"[:length])
        for length, (host, path) in rule_specs
    ]
    urls = [
        (f"http://{host}/{path}",)
        for host, path in (make_host_and_path(rng.randint(1, 5)) for _ in range(600))
    ]
    with settings(spark, limits):
        rows = collect_rows(
            classify_urls(make_df(spark, urls, URL_SCHEMA), no_reputation, rules)
        )
    assert len(rows) == 600
    for row in rows:
        host_rules = [
            rule for rule in rules if f".{row['host']}".endswith(f".{rule.host}")
        ]
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if row["path"].startswith(rule.path)
        ]
        expected = min(
            matches,
            key=lambda rule: (-len(rule[0]), rule[1] == "allow", rule[0]),
            default=(None, "allow"),
        )
        assert (row["rule"], row["verdict"]) == expected


def test_large_blocklist_does_not_inflate_query_plan(spark, tmp_path, no_reputation):
    entries = "".join(
        f"h{n}.example.com\nshop.example.org/item/{n}/\n" for n in range(0, 100_000, 2)
    )
    (tmp_path / "list").write_text(
        f"# list\n0.0.0.0 Ads.example.net # remark\n*.wild.net\n192.0.2.1 # too\n{entries}"
    )
    expected = {
        "http://www.h500.example.com": "h500.example.com",
        "http://h501.example.com/": None,
        "http://shop.example.org/item/98/x": "shop.example.org/item/98/",
        "http://shop.example.org/item/987/": None,
        "http://ads.example.net/x": "ads.example.net",
        "http://a.wild.net/": "wild.net",
        "http://192.0.2.1/": "192.0.2.1",
    }
    urls_df = make_df(spark, [(url,) for url in expected], URL_SCHEMA)
    classified_df = classify_urls(
        urls_df, no_reputation, read_rules(spark, str(tmp_path / "list"))
    )
    assert not uses_python_udf(classified_df)
    assert len(physical_plan(classified_df)) < 2 * len(
        physical_plan(classify_urls(urls_df, no_reputation))
    )
    assert {
        url: row["rule"] for url, row in collect_by_key(classified_df, "url").items()
    } == expected


def test_rejects_rule_with_invalid_verdict(spark, no_reputation):
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(
            make_df(spark, [], URL_SCHEMA),
            no_reputation,
            [Rule("maybe", "example.org")],
        )
