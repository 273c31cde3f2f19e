"""Parse URLs and resolve each host's public suffix and registered domain in pure Spark SQL.

Hosts are looked up with an equi-join on each of their few suffixes, so lookup table size has little effect on cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lendprint.functions.sql import literal, matches
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.skew import HeavyKeys, skew_join
from lendprint.scratch import materialize
from lendprint.session import MAX_BROADCAST_ROWS

# Common second-level labels under country-code TLDs. Used as a fallback when no public suffix list is provided.
GENERIC_SECOND_LEVELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
    "sch",
)

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"


def url_host(url: str) -> str:
    """Return SQL for the ASCII-lowercased text from the first ``://`` to the path, query or fragment ('' if absent)."""
    return ascii_lower(f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)', 1)")


def url_path(url: str) -> str:
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*([^?#]*)', 1)"


def normalize_host(host: str) -> str:
    """Return SQL that strips the user info, port and trailing dot from a host."""
    return f"regexp_replace(substring_index({host}, '@', -1), {literal(r'[.]?(:[0-9]*)?\z')}, '')"


def label_count(host: str) -> str:
    return f"(length({host}) - length(replace({host}, '.', '')) + 1)"


def explode_host_suffixes(df: DataFrame, host: str, max_labels: int) -> DataFrame:
    """Return one row per host suffix of up to ``max_labels`` labels, adding ``ending`` and its ``n_labels``."""
    exploded_df = with_columns(
        df,
        {"n_labels": f"explode(sequence(1, least({label_count(host)}, {max_labels})))"},
    )
    return with_columns(
        exploded_df, {"ending": f"substring_index({host}, '.', -n_labels)"}
    )


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    n_entries: int,
    join_keys: Sequence[str],
    salt_expr: str,
) -> DataFrame:
    """Inner join a lookup table of at most ``n_entries`` rows. Handles skew, as half the rows may have a key like 'com'."""
    if n_entries <= MAX_BROADCAST_ROWS.of(df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys))
    return skew_join(
        df, lookup_df, join_keys, HeavyKeys.find(df, join_keys), salt_expr, "inner"
    )


def read_public_suffixes(spark: SparkSession, path: str) -> DataFrame:
    """Read a Public Suffix List file into a ``rule`` column with values such as 'co.uk', '*.ck' or '!www.ck'."""
    rules = spark.read.text(path).selectExpr(
        f"regexp_extract(value, {literal(r'^\s*(\S*)')}, 1) AS rule"
    )
    return rules.filter("rule != '' AND NOT startswith(rule, '//')")


def with_domains(
    sites: DataFrame, public_suffixes: DataFrame | None = None
) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` of each distinct ``site``. Scans ``sites`` twice.

    Exception rules take precedence, then the longest matching rule, with the last label as the default. Labels are
    compared verbatim, so internationalized suffixes should also be listed in Punycode. A site that is itself a public
    suffix is its own domain. The same applies to IP addresses, which all share the suffix '[address]'.
    """
    if public_suffixes is None:
        is_generic = matches(
            "site", rf"(?s)(.*\.)?({'|'.join(GENERIC_SECOND_LEVELS)})\.[a-z]{{2}}"
        )
        suffix_lengths = with_columns(
            sites, {"suffix_labels": f"IF({is_generic}, 2, 1)"}
        )
    else:
        suffix_lengths = sites.join(
            _match_suffix_lengths(sites, public_suffixes), "site", "left"
        ).fillna({"suffix_labels": 1})
    is_ip_address = matches("site", r"(?s)(.*\.)?[0-9]+|.*\]")
    domain_exprs = {
        "domain": f"IF({is_ip_address}, site, substring_index(site, '.', -1 - suffix_labels))",
        "suffix": f"IF({is_ip_address}, '[address]', substring_index(site, '.', -suffix_labels))",
    }
    return project(suffix_lengths, sites.columns, domain_exprs)


def _match_suffix_lengths(sites: DataFrame, public_suffixes: DataFrame) -> DataFrame:
    """Return ``(site, suffix_labels)`` for sites that match at least one rule."""
    rule_exprs = {
        "ending": ascii_lower(f"regexp_replace(rule, {literal(r'^(!|\*\.)')}, '')"),
        "further_labels": "CASE WHEN startswith(rule, '!') THEN -1 WHEN startswith(rule, '*.') THEN 1 ELSE 0 END",
    }
    rules = materialize(
        project(public_suffixes, [], rule_exprs).filter("ending != ''").distinct(),
        "public_suffixes",
    )
    n_rules, max_labels = rules.selectExpr(
        "count(1)", f"nvl(max({label_count('ending')}), 1)"
    ).first()
    candidates = join_lookup_table(
        explode_host_suffixes(sites.select("site"), "site", max_labels),
        rules,
        n_rules,
        ["ending"],
        "site",
    )
    matched_rules = candidates.filter(
        f"n_labels + further_labels <= {label_count('site')}"
    )
    suffix_length_expr = "max_by(n_labels + further_labels, struct(further_labels < 0, n_labels + further_labels))"
    return aggregate(matched_rules, ["site"], {"suffix_labels": suffix_length_expr})
