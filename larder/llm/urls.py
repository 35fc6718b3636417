"""Filter pages by hand-written URL rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical empirical Bayes estimate. A host's bad-page rate has a beta prior from
the rest of its registered domain, the domain's from the rest of its public suffix, and the suffix's
from all other pages. Dispersion among siblings is estimated from the data at each level. As a
result, one bad page does not block a host, and a new host is scored from related hosts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import constant_array
from larder.operators.joins import lookup_join
from larder.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Common public suffixes that have more than one label.
LONG_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "org.au",
    "co.nz",
    "co.jp",
    "co.kr",
    "co.in",
    "co.za",
    "com.ar",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
)

# Lower and upper bounds on dispersion among siblings, as the intraclass correlation of their pages.
_DISPERSION_BOUNDS = (0.001, 0.5)

# The prior dispersion, and its weight as a pseudo-count of pages.
_PRIOR_DISPERSION = 0.1
_PRIOR_PAGE_COUNT = 10


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationSettings:
    """Host reputation settings.

    A host is blocked if its bad-page rate exceeds ``max_bad_share`` at the given ``credibility``.
    """

    max_bad_share: float = 0.4
    credibility: float = 0.95
    long_suffixes: Sequence[str] = LONG_SUFFIXES


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    ascii_uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, ascii_uppercase, ascii_uppercase.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Assign a ``verdict`` to each row of ``page_id``, ``url`` and ``bad`` (null if unlabelled).

    The longest matching ``rule`` applies, with ties broken by rule order. If none matches, the page
    is blocked when the ``lower_bound`` on its host's ``bad_share`` exceeds the threshold.

    A URL that is null or has no ``://`` has an empty ``host`` and ``path``, and all such pages are
    treated as one host. Duplicate rows each get a verdict, but a URL counts toward reputation only
    once. Without labels, only rules can block a page. Empty input returns no rows.
    """
    parsed = materialize(
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
            F.xxhash64("url").alias("page"),
            "bad",
        )
    )
    hosts = materialize(compute_host_reputation(parsed, settings))
    with_reputation = lookup_join(parsed, hosts, ["host"], row_key="page_id")
    host_verdict = F.when(
        F.col("lower_bound") > settings.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    return with_reputation.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", host_verdict).alias("verdict"),
        "domain",
        "bad_share",
        "lower_bound",
    )


def compute_host_reputation(
    pages: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Return each ``host`` with its ``domain``, posterior mean ``bad_share`` and ``lower_bound``.

    ``pages`` has a ``host``, a key ``page`` and the label ``bad``. A page is bad if any of its rows
    is labelled bad. The bound is Wilson's approximation of the beta quantile.
    """
    labelled_page = F.when(F.col("bad").isNotNull(), F.col("page"))
    outcomes = pages.groupBy("host", labelled_page).agg(F.max("bad").alias("bad"))
    counts = outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("k")
    )
    hosts = materialize(_with_domain_and_suffix(counts, settings.long_suffixes))

    def sum_counts(children: DataFrame, *group_cols: str) -> DataFrame:
        return children.groupBy(*group_cols).agg(
            F.sum("n").alias("n"), F.sum("k").alias("k")
        )

    domains = materialize(sum_counts(hosts, "domain", "suffix"))
    suffixes = sum_counts(domains, "suffix").withColumn("root", F.lit(""))
    uniform_prior = {"mean": F.lit(0.5), "strength": F.lit(2.0)}
    root = sum_counts(suffixes, "root").withColumns(uniform_prior)
    suffixes = _with_prior(suffixes, root, ["root"], "suffix")
    domains = _with_prior(domains, suffixes, ["suffix"], "domain")
    hosts = _with_prior(hosts, domains, ["domain", "suffix"], "host")

    effective_n = F.col("n") + F.col("strength")
    bad_rate = (F.col("k") + F.col("strength") * F.col("mean")) / effective_n
    z2_over_n = NormalDist().inv_cdf(settings.credibility) ** 2 / (effective_n + 1)
    margin = F.sqrt(z2_over_n * bad_rate * (1 - bad_rate) + z2_over_n * z2_over_n / 4)
    bound = (bad_rate + z2_over_n / 2 - margin) / (1 + z2_over_n)
    return hosts.select(
        "host", "domain", bad_rate.alias("bad_share"), bound.alias("lower_bound")
    )


def _with_domain_and_suffix(
    hosts: DataFrame, long_suffixes: Sequence[str]
) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix``. An IP address is its own domain."""
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?$", ""
    )
    is_ip_address = F.col("name").rlike(r"^[0-9.]*$|^\[")

    def last_labels(n_labels: int) -> Column:
        return F.substring_index("name", ".", -n_labels)

    suffix, domain = last_labels(1), last_labels(2)
    for n_labels in sorted(
        {long_suffix.count(".") + 1 for long_suffix in long_suffixes}
    ):
        is_long_suffix = last_labels(n_labels).isin(list(long_suffixes))
        suffix = F.when(is_long_suffix, last_labels(n_labels)).otherwise(suffix)
        domain = F.when(is_long_suffix, last_labels(n_labels + 1)).otherwise(domain)
    return hosts.withColumn("name", hostname).select(
        *hosts.columns,
        F.when(is_ip_address, F.col("name")).otherwise(domain).alias("domain"),
        F.when(is_ip_address, "").otherwise(suffix).alias("suffix"),
    )


def _with_prior(
    children: DataFrame, parents: DataFrame, join_keys: list[str], child_key: str
) -> DataFrame:
    """Add the prior ``mean`` and ``strength`` to each child row of ``k`` bad pages out of ``n``.

    The prior is the parent's posterior, excluding the child's own pages to avoid double counting,
    widened by the dispersion among the children at this level.
    """
    parent_stats = parents.select(
        *join_keys, F.struct("n", "k", "mean", "strength").alias("parent")
    )
    parent = F.col("parent")
    effective_n = parent["strength"] + parent["n"] - F.col("n")
    mean = (
        parent["strength"] * parent["mean"] + parent["k"] - F.col("k")
    ) / effective_n
    priors = materialize(
        lookup_join(children, parent_stats, join_keys, row_key=child_key).select(
            *children.columns,
            mean.alias("mean"),
            (1 / (effective_n + 1)).alias("doubt"),
        )
    )
    variance = F.col("doubt") + (1 - F.col("doubt")) * _estimate_dispersion(priors)
    return priors.withColumn("strength", 1 / variance - 1).drop("doubt")


def _estimate_dispersion(children: DataFrame) -> float:
    """Estimate the beta-binomial intraclass correlation by the method of moments.

    It measures the variance in the children's counts that is explained neither by sampling noise
    nor by uncertainty about the mean (``doubt``).
    """
    n, k, mean, uncertainty = map(F.col, ("n", "k", "mean", "doubt"))
    excess = (k - n * mean) ** 2 / n - mean * (1 - mean) * (1 + (n - 1) * uncertainty)
    max_excess = mean * (1 - mean) * (n - 1) * (1 - uncertainty)
    observed, maximum = (
        children.filter("n > 1").agg(F.sum(excess), F.sum(max_excess)).first()
    )
    prior_weight = _PRIOR_PAGE_COUNT / 4
    estimate = ((observed or 0) + prior_weight * _PRIOR_DISPERSION) / (
        (maximum or 0) + prior_weight
    )
    lower, upper = _DISPERSION_BOUNDS
    return min(max(estimate, lower), upper)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null."""
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK) or not re.fullmatch(
            "[^A-Z/?#]+", rule.host
        ):
            raise ValueError(
                f"{rule} needs the verdict allow or block, and a lower-case host"
            )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fields = ",".join(f"{field}:string" for field in Rule._fields)
    rules_array = constant_array(map(Rule._asdict, sorted_rules), f"struct<{fields}>")

    def is_match(rule: Column) -> Column:
        is_subdomain = F.col("host").endswith(F.concat(F.lit("."), rule["host"]))
        return ((F.col("host") == rule["host"]) | is_subdomain) & F.col(
            "path"
        ).startswith(rule["path"])

    def format_match(rule: Column) -> Column:
        rule_text = F.concat(rule["host"], rule["path"])
        return F.struct(rule_text.alias("rule"), rule["verdict"].alias("verdict"))

    return F.get(F.transform(F.filter(rules_array, is_match), format_match), 0)
