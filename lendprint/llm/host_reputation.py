"""Filter URLs using explicit rules and empirical Bayes host reputation, in pure Spark SQL.

Labels are sparse: few pages per host are reviewed, and most hosts have none. Each host's bad-page rate therefore gets a
beta prior centered on its registered domain's rate. Domains likewise shrink toward their public suffix, and suffixes
toward the whole crawl. Prior strength is estimated from the variance between siblings. Only per-host counts are
shuffled to fit the model.
"""

import re
from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lendprint.functions.sql import quoted
from lendprint.llm.domains import normalize_host, url_host, url_path, with_domains
from lendprint.llm.tasks import column, pack_row, unpack_row
from lendprint.llm.url_rules import Rule, RuleTable
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.skew import SALT_BY_PARTITION_ID, HeavyKeys, skew_join
from lendprint.scratch import materialize, materialize_result

# Prior strength as a pseudo-count of reviewed pages. The default applies when there are no siblings to compare.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 20.0

# Hierarchy levels from leaf to root. All hosts share a single crawl node above the suffixes.
_LEVELS = ("site", "domain", "suffix", "crawl")


def mentions_any(content_col: str, terms: Sequence[str]) -> Column:
    """Check whether a page contains a case-insensitive, whole-word match for any term. Null content yields null.

    This is a proxy label for a review. Individual labels are noisy, which host-level shrinkage compensates for.
    """
    return column(content_col).rlike(
        rf"(?iu)\b(?:{'|'.join(map(re.escape, terms)) or '(?!)'})\b"
    )


def beta_lower_bound(alpha: str, beta: str, confidence: float) -> str:
    """Return SQL for the lower bound that a beta variable exceeds with probability ``confidence``.

    Uses the Paulson (1942) approximation: the variable's odds are a ratio of two gamma variables, whose cube roots are
    nearly normal. This fails for very small ``beta``, so it is clamped to a minimum, which can only lower the bound.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    z = f"{NormalDist().inv_cdf(confidence)}D"
    shapes = (f"greatest({alpha}, 0.1D)", f"greatest({beta}, 0.25D)")
    mean_a, mean_b = (f"(cbrt({shape}) * (1 - 1 / (9 * {shape})))" for shape in shapes)
    var_a, var_b = (f"(1 / (9 * cbrt({shape})))" for shape in shapes)
    margin = f"(pow({mean_a}, 2) - {z} * {z} * {var_a})"
    cbrt_odds = f"{margin} / ({mean_a} * {mean_b} + {z} * sqrt({margin} * {var_b} + pow({mean_b}, 2) * {var_a}))"
    return f"IF({mean_a} > {z} * sqrt({var_a}), 1 / (1 + pow({cbrt_odds}, -3)), 0D)"


def host_reputation(
    pages: DataFrame,
    url_col: str = "url",
    bad_col: str = "is_bad",
    confidence: float = 0.95,
    public_suffixes: DataFrame | None = None,
) -> DataFrame:
    """Estimate the bad-page rate of each ``site``, including sites with no labeled pages.

    A site is a host without user info, port or trailing dot. ``bad_col`` is true or false for reviewed pages and null
    otherwise; duplicate rows are counted separately. The result has one row per site, with ``site``, ``domain``,
    ``suffix``, ``n_labelled``, ``n_bad``, the posterior mean ``bad_rate``, and its lower bound ``bad_rate_low`` at the
    given ``confidence``. With no labels at all, the rate is 0.5. URLs without a host are grouped under the site ''.
    ``public_suffixes`` is a table of any size, as returned by ``read_public_suffixes``.
    """
    site = expr(normalize_host(url_host(quoted(url_col))))
    labels = pages.select(site, column(bad_col).cast("boolean")).toDF("site", "bad")
    counts = aggregate(
        labels, ["site"], {"n_labelled": "count(bad)", "n_bad": "count_if(bad)"}
    )
    sites = with_columns(
        counts, {"crawl": "0", "n": "double(n_labelled)", "bad": "double(n_bad)"}
    )

    def estimate_rates() -> DataFrame:
        site_counts = sites if public_suffixes is None else materialize(sites, "sites")
        level_dfs = [
            materialize(with_domains(site_counts, public_suffixes), "site_counts")
        ]
        strengths = []
        for level in range(1, len(_LEVELS)):
            strengths.append(_estimate_prior_strength(level_dfs[-1], _LEVELS[level]))
            level_dfs.append(
                materialize(
                    _pool_counts(level_dfs[-1], _LEVELS[level:], strengths[-1]),
                    "pooled_counts",
                )
            )
        posteriors = with_columns(
            level_dfs.pop(), {"alpha": "bad + 0.5", "total": "n + 1"}
        )
        for (child_col, parent_col), level_df, strength in reversed(
            list(zip(pairwise(_LEVELS), level_dfs, strengths))
        ):
            parent_df = project(
                posteriors,
                [parent_col],
                {"parent_alpha": "alpha", "parent_total": "total"},
            )
            posteriors = _add_posterior(
                skew_join(
                    level_df,
                    parent_df,
                    [parent_col],
                    HeavyKeys.find(level_df, [parent_col]),
                    child_col,
                ),
                strength,
            )
        rate_exprs = {
            "bad_rate": "alpha / total",
            "bad_rate_low": beta_lower_bound("alpha", "(total - alpha)", confidence),
        }
        return project(
            posteriors, ["site", "domain", "suffix", "n_labelled", "n_bad"], rate_exprs
        )

    return materialize_result(pages.sparkSession, estimate_rates, "host_reputation")


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    url_col: str = "url",
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``bad_rate`` and ``bad_rate_low``.

    ``rules`` may be a table of any size, as ``read_rules`` gives it. The longest rule that fits decides, and of equally
    long ones a block. Without a rule, a URL is blocked if the lower bound of its site in ``reputation`` exceeds
    ``max_bad_rate``, and allowed if the site is not listed. A null URL, or one without ``://``, has an empty host and
    path. Every row is kept; columns of the added names are replaced.

    Each host is judged once for each beginning of a path that the rules can tell apart, and the pages meet one join.
    """
    rule_table = RuleTable(pages.sparkSession, rules)
    url = f"string({quoted(url_col)})"
    parsed_pages = pack_row(
        pages, {"host": expr(url_host(url)), "path": expr(url_path(url))}
    )
    keyed_pages = with_columns(
        parsed_pages, {"stem": f"left(path, {rule_table.max_path_length})"}
    )
    join_keys = ["host", "stem"]

    def compute_verdicts() -> DataFrame:
        page_counts = aggregate(keyed_pages, join_keys, {"n_pages": "count(1)"})
        url_prefixes = materialize(
            with_columns(page_counts, {"site": normalize_host("host")}), "url_places"
        )
        rule_matches = url_prefixes.join(
            rule_table.decisions(url_prefixes), join_keys, "left"
        )
        scored_df = skew_join(
            rule_matches,
            reputation,
            ["site"],
            HeavyKeys.find(url_prefixes, ["site"]),
            "host, stem",
        )
        verdict_expr = f"coalesce(verdict, IF(bad_rate_low > {float(max_bad_rate)}D, 'block', 'allow'))"
        return project(
            scored_df,
            [*join_keys, "n_pages", "rule", "bad_rate", "bad_rate_low"],
            {"verdict": verdict_expr},
        )

    verdicts = materialize_result(pages.sparkSession, compute_verdicts, "url_verdicts")
    joined_df = skew_join(
        keyed_pages,
        verdicts,
        join_keys,
        HeavyKeys.find(verdicts, join_keys, weight="n_pages"),
        SALT_BY_PARTITION_ID,
    )
    return unpack_row(
        joined_df,
        {
            name: name
            for name in ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")
        },
    )


def _weight(strength: float) -> str:
    """Return SQL for a page's weight in the parent estimate. A child's pages are correlated, so their total is capped."""
    return f"(({strength}D + 1) / ({strength}D + greatest(n, 1)))"


def _estimate_prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate the prior's concentration (alpha + beta) from binomial overdispersion among siblings (Kleinman, 1973)."""
    weighted_df = with_columns(
        children.filter("n > 0"),
        {"w": f"n * {_weight(DEFAULT_STRENGTH)}", "rate": "bad / n"},
    )
    moment_aggs = {
        "siblings": "count(1)",
        "p": "sum(w * rate) / sum(w)",
        "scatter": "sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w)",
        "noise": "sum(w / n) - sum(w * w / n) / sum(w)",
        "utmost": "sum(w) - sum(w * w) / sum(w)",
    }
    parent_moments = aggregate(weighted_df, [parent_col], moment_aggs).filter(
        "siblings > 1"
    )
    totals = parent_moments.selectExpr(
        "sum(scatter - p * (1 - p) * noise)", "sum(p * (1 - p) * (utmost - noise))"
    )
    excess_variance, max_excess_variance = totals.first()
    if max_excess_variance is None or max_excess_variance < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(max_excess_variance / excess_variance - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess_variance > 0
        else MAX_STRENGTH
    )


def _pool_counts(
    children: DataFrame, ancestor_cols: Sequence[str], strength: float
) -> DataFrame:
    return aggregate(
        children,
        ancestor_cols,
        {name: f"sum({name} * {_weight(strength)})" for name in ("n", "bad")},
    )


def _add_posterior(children: DataFrame, strength: float) -> DataFrame:
    """Add each child's posterior parameters, ``alpha`` and ``total`` (alpha + beta).

    The prior is the parent's posterior with the child's own pages excluded to avoid double counting. The less evidence
    remains for the parent, the weaker the prior.
    """
    leave_one_out_total = f"(parent_total - n * {_weight(strength)})"
    prior_scale = f"{strength}D / ({strength}D + {leave_one_out_total} + 1)"
    alpha = f"bad + {prior_scale} * (parent_alpha - bad * {_weight(strength)})"
    return with_columns(
        children,
        {"alpha": alpha, "total": f"n + {prior_scale} * {leave_one_out_total}"},
    )
