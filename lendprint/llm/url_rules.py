"""URL allowlist and blocklist matching in pure Spark SQL, scaling to millions of rules.

Two equi-joins avoid comparing each URL with every rule. The first joins on host suffix to look up the lengths of that
host's rule paths. The second joins on the URL's path prefix of each length to find the one rule that can match it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendprint.functions.sql import literal
from lendprint.llm.domains import (
    ascii_lower,
    label_count,
    join_lookup_table,
    explode_host_suffixes,
)
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import materialize

_RULE_SCHEMA = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
# Captures a host and optional path, skipping any leading IP address (hosts file format), scheme or wildcard.
_RULE_LINE_PATTERN = (
    r"^\s*(?:[0-9.:]+\s+(?=[^\s#]))?(?:\w+://)?(?:\*?\.)?([^\s/#]*)([^\s#]*)"
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def read_rules(spark: SparkSession, path: str, verdict: str = "block") -> DataFrame:
    """Read rules from text files with one host and optional path per line. A '#' starts a comment."""
    host, path_prefix = (
        f"regexp_extract(value, {literal(_RULE_LINE_PATTERN)}, {group})"
        for group in (1, 2)
    )
    rules = project(
        spark.read.text(path),
        [],
        {"verdict": literal(verdict), "host": host, "path": path_prefix},
    )
    return rules.filter("host != ''")


class RuleTable:
    """A lookup table materialized from ``Rule`` objects or an equivalent DataFrame. A null path matches every path."""

    def __init__(self, spark: SparkSession, rules: Sequence[Rule] | DataFrame):
        if not isinstance(rules, DataFrame):
            rules = spark.createDataFrame(
                pa.Table.from_pylist(list(map(vars, rules)), _RULE_SCHEMA)
            )
        keys = [f"{ascii_lower('host')} AS ending", "nvl(path, '') AS beginning"]
        is_valid = "nvl(verdict IN ('allow', 'block') AND host != '', false)"
        deduplicated = aggregate(
            rules,
            keys,
            {"verdict": "max(verdict)", "is_sound": f"bool_and({is_valid})"},
        )
        self._rules = materialize(deduplicated, "url_rules")
        summary_exprs = (
            "count(1)",
            f"nvl(max({label_count('ending')}), 1)",
            "nvl(max(length(beginning)), 0)",
            "min(is_sound)",
        )
        self._n_rules, self._max_labels, self.max_path_length, all_valid = (
            self._rules.selectExpr(*summary_exprs).first()
        )
        if all_valid is False:
            raise ValueError("A rule needs a host and the verdict allow or block")

    def decisions(self, url_prefixes: DataFrame) -> DataFrame:
        """Given distinct host and path prefix pairs, return ``(host, stem, rule, verdict)`` for those matching a rule.

        The longest matching rule takes precedence. Ties are broken by block over allow, then by code point order.
        """
        lengths = aggregate(
            self._rules, ["ending"], {"lengths": "collect_set(length(beginning))"}
        )
        host_suffixes = explode_host_suffixes(
            url_prefixes.select("host", "stem"), "host", self._max_labels
        )
        host_matches = join_lookup_table(
            host_suffixes, lengths, self._n_rules, ["ending"], "host, stem"
        )
        path_prefixes = "explode(transform(filter(lengths, n -> n <= length(stem)), n -> left(stem, n)))"
        candidates = project(
            host_matches, ["host", "stem", "ending"], {"beginning": path_prefixes}
        )
        matches = join_lookup_table(
            candidates,
            self._rules,
            self._n_rules,
            ["ending", "beginning"],
            "host, stem",
        )
        matched_rules = with_columns(matches, {"rule": "ending || beginning"})
        best_match = {
            "first": "min(struct(-length(rule), verdict = 'allow', rule, verdict))"
        }
        return aggregate(matched_rules, ["host", "stem"], best_match).select(
            "host", "stem", "first.rule", "first.verdict"
        )
