"""URL filtering by explicit rules, falling back to the host's empirical-Bayes reputation when none matches.

Each host's bad-page rate is modelled as a beta distribution centred on the rate of its registered
domain. Domains are likewise centred on their suffix, and suffixes on the global rate. The overdispersion
at each level is estimated from the labelled pages. A host with few labels is therefore shrunk towards
the rate of related hosts, while one with many is scored mostly on its own pages.
"""

from __future__ import annotations

import json
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from txrisk.functions.numbers import total
from txrisk.functions.structs import alias_columns
from txrisk.operators.joins import fits_broadcast, skew_aware_join
from txrisk.session import materialize, materialize_with_metrics, create_single_row_df

# Hosting services that give each user a domain. Pass the Public Suffix List as a DataFrame for full coverage.
PUBLIC_SUFFIXES = ("blogspot.com", "github.io")
# Common second-level labels under country-code TLDs, as in ``co.uk`` and ``com.sg``.
_COUNTRY_SUFFIX_PATTERN = r"(\A|\.)(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}\z"
HOST_LEVELS = ("site", "domain", "suffix")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_USERINFO_AND_PORT_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*+)?\z"
_IP_ADDRESS_PATTERN = r"\A(\[.*|[0-9.]*+)\z"
# Intraclass correlation of pages within a child: its bounds, and a prior with its weight as a sibling pseudo-count.
_LEAST_SPREAD, _MOST_SPREAD = 0.001, 0.9
_GUESSED_SPREAD, _GUESSED_SIBLINGS = 0.05, 4


class UrlRule(NamedTuple):
    """An allow or block ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class _HostSuffixTable:
    """A lookup table keyed by host suffix (the ``ending`` column), with at most ``deepest`` labels per suffix."""

    rows: DataFrame
    deepest: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> _HostSuffixTable:
        max_row_bytes = F.max(octet_length(concat_ws("", *df.columns)))
        row_count, row_bytes, max_depth = df.agg(
            count("*"), max_row_bytes, F.max(_count_host_labels("ending"))
        ).first()
        return cls(df, max_depth or 1, fits_broadcast(df, row_count, row_bytes or 0))

    def join(
        self, left: DataFrame, right: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        """Join ``left`` to ``right``, which is derived from this table, using a broadcast or skew-aware join."""
        return (
            left.join(broadcast(right), on, how)
            if self.is_small
            else skew_aware_join(materialize(left), right, on, how)
        )


@dataclass(frozen=True)
class HostReputation:
    """The global ``bad_rate``, plus counts (``evidence``) and overdispersion (``spreads``) for each of ``HOST_LEVELS``.

    The counts are ``pages`` and ``bad`` pages. Above the site level they are effective sample sizes: pages
    of one child are correlated, so many of them say little more about its siblings than a few do.
    """

    bad_rate: float
    evidence: dict[str, DataFrame]
    spreads: dict[str, float]
    suffixes: _HostSuffixTable

    @classmethod
    def fit(
        cls,
        outcomes_df: DataFrame,
        suffixes: DataFrame | Collection[str] = PUBLIC_SUFFIXES,
    ) -> HostReputation:
        """Fit the model on the ``url`` and ``bad`` columns, ignoring rows with no host or a null outcome.

        Duplicate rows each count. ``suffixes`` holds the multi-label public suffixes, as a collection or a
        DataFrame with a ``suffix`` column.
        """
        if not isinstance(suffixes, DataFrame):
            suffixes = _create_literal_df(
                outcomes_df,
                [{"suffix": suffix} for suffix in suffixes],
                "suffix: string",
            )
        suffixes = _HostSuffixTable.of(
            materialize(suffixes.select(col("suffix").alias("ending")).distinct())
        )
        host_counts = outcomes_df.where(isnotnull("bad")).groupBy(
            parse_host_and_path(col("url"))[0].alias("host")
        )
        host_counts = host_counts.agg(
            count("*").alias("pages"), count_if("bad").alias("bad")
        ).where("host != ''")
        sum_exprs = alias_columns(pages=total("pages"), bad=total("bad"))
        children_df = materialize(
            _with_host_hierarchy(host_counts, suffixes)
            .groupBy(*HOST_LEVELS)
            .agg(*sum_exprs)
        )
        evidence, overdispersion = {}, {}
        for parent_index, level in enumerate(HOST_LEVELS, 1):
            evidence[level], overdispersion[level] = (
                children_df,
                _estimate_overdispersion(children_df, HOST_LEVELS[parent_index:]),
            )
            weight = _inverse_variance_inflation(col("pages"), overdispersion[level])
            weighted_df = children_df.withColumns(
                {name: weight * col(name) for name in ("pages", "bad")}
            )
            children_df, totals = materialize_with_metrics(
                weighted_df.groupBy(*HOST_LEVELS[parent_index:]).agg(*sum_exprs),
                pages=total("pages"),
                bad=total("bad"),
            )
        return cls(
            (totals["bad"] + 0.5) / (totals["pages"] + 2),
            evidence,
            overdispersion,
            suffixes,
        )

    def posteriors(self, hosts_df: DataFrame) -> DataFrame:
        """Return the posterior ``alpha`` and ``beta`` of each distinct ``host``'s bad rate, including unseen hosts.

        Working down from the suffix, each level excludes the host's own branch from its evidence, so no page
        is counted twice, and passes down a beta prior matching the mean and variance it predicts for a child.
        """
        hosts_df = _with_host_hierarchy(hosts_df, self.suffixes)
        for level in HOST_LEVELS:
            evidence_df = self.evidence[level].select(
                level, struct("pages", "bad").alias(f"of_{level}")
            )
            hosts_df = skew_aware_join(
                materialize(hosts_df), evidence_df, [level], "left"
            )

        def get_count(level: str, name: str) -> Column:
            return coalesce(col(f"of_{level}")[name], lit(0))

        mean, dispersion = col("mean"), col("doubt")
        hosts_df = hosts_df.withColumns({"mean": lit(self.bad_rate), "doubt": lit(0.0)})
        for level, child_level in reversed(
            list(zip(HOST_LEVELS, (None, *HOST_LEVELS)))
        ):
            pages = get_count(level, "pages")
            bad = get_count(level, "bad")
            if child_level:
                weight = _inverse_variance_inflation(
                    get_count(child_level, "pages"), self.spreads[child_level]
                )
                pages = pages - weight * get_count(child_level, "pages")
                bad = bad - weight * get_count(child_level, "bad")
            prior_strength = (
                1 / (self.spreads[level] + (1 - self.spreads[level]) * dispersion) - 1
            )
            posterior_strength = prior_strength + pages
            hosts_df = hosts_df.withColumns(
                {
                    "mean": (prior_strength * mean + bad) / posterior_strength,
                    "doubt": 1 / (posterior_strength + 1),
                }
            )
        return hosts_df.select(
            "host",
            *alias_columns(
                alpha=mean * (1 / dispersion - 1),
                beta=(1 - mean) * (1 / dispersion - 1),
            ),
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and path after the first ``://``. Both are empty if it is missing."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def classify_urls(
    pages_df: DataFrame,
    reputation: HostReputation,
    rules: DataFrame | Sequence[UrlRule] = (),
    max_bad_rate: float = 1 / 3,
    confidence: float = 0.95,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_bound``.
    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when
    ``bad_bound``, the lower credible bound of its host's bad rate at the given ``confidence``, exceeds
    ``max_bad_rate``. A null or hostless URL is treated as an unknown host, and long URLs are not truncated.
    Duplicate rows are preserved, other columns are dropped, and empty input yields no rows.

    ``rules`` are applied with a join, so they may be a DataFrame of any size with the fields of :class:`UrlRule`.
    """
    if not isinstance(rules, DataFrame):
        rules = _create_literal_df(
            pages_df,
            [rule._asdict() for rule in rules],
            "verdict: string, host: string, path: string",
        )
    urls_df = pages_df.select(
        "page_id",
        "url",
        *alias_columns(**dict(zip(("host", "path"), parse_host_and_path(col("url"))))),
    )
    hosts_df = materialize(urls_df.groupBy("host").count())

    @arrow_udf("double")
    def compute_lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    alpha, beta = col("alpha"), col("beta")
    host_scores_df = reputation.posteriors(hosts_df).select(
        "host",
        *alias_columns(
            bad_rate=alpha / (alpha + beta), bad_bound=compute_lower_bound(alpha, beta)
        ),
    )
    reputation_verdict = when(col("bad_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    rules = _HostSuffixTable.of(
        rules.selectExpr("host AS ending", "path AS stem", "verdict")
    )
    host_scores_df = materialize(
        host_scores_df.join(_get_rule_lookup_keys(hosts_df, rules), "host", "left")
    )
    matched_df = _with_matching_rule(
        skew_aware_join(urls_df, host_scores_df, ["host"], sizes=hosts_df), rules
    )
    verdict = coalesce("decision.verdict", reputation_verdict).alias("verdict")
    return matched_df.select(
        *urls_df.columns, "decision.rule", verdict, "bad_rate", "bad_bound"
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate the beta quantile by integrating the log-odds density on a grid that is finest at its mode."""
    alpha = alpha[:, None]
    beta = beta[:, None]
    grid = np.linspace(-4, 4, 257)
    scale = np.sqrt(1 / alpha + 1 / beta + 1 / alpha**2 + 1 / beta**2)
    edges = np.log(alpha / beta) + scale * np.sinh(grid)
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    mass = (
        np.exp(log_density - log_density.max(axis=1, keepdims=True))
        * np.diff(np.sinh(grid))
        + np.finfo(float).eps
    )
    bin_fractions = np.clip(
        (probability * mass.sum(axis=1, keepdims=True) - mass.cumsum(axis=1)) / mass
        + 1,
        0,
        1,
    )
    return np.exp(
        -np.logaddexp(0, -edges[:, 0] - (bin_fractions * np.diff(edges)).sum(axis=1))
    )


def _create_literal_df(
    reference_df: DataFrame, rows: list[dict], schema: str
) -> DataFrame:
    return create_single_row_df(
        reference_df.sparkSession,
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")),
    )


def _count_host_labels(col_name: str) -> Column:
    return size(split(col_name, "[.]"))


def _get_rule_lookup_keys(hosts_df: DataFrame, rules: _HostSuffixTable) -> DataFrame:
    """Return each distinct host's lookup keys as ``shapes``: the (suffix, path length) pairs that have rules."""
    depths_df = hosts_df.select(
        "host",
        explode(
            sequence(lit(1), least(_count_host_labels("host"), lit(rules.deepest)))
        ),
    )
    suffixes_df = depths_df.selectExpr(
        "host", "substring_index(host, '.', -col) AS ending"
    )
    path_lengths_df = rules.rows.selectExpr(
        "ending", "length(stem) AS length"
    ).distinct()
    lookup_keys = collect_list(struct("ending", "length")).alias("shapes")
    return (
        rules.join(suffixes_df, path_lengths_df, ["ending"], "inner")
        .groupBy("host")
        .agg(lookup_keys)
    )


def _with_matching_rule(urls_df: DataFrame, rules: _HostSuffixTable) -> DataFrame:
    """Replace each URL's lookup keys (``shapes``) with its highest-priority matching rule (``decision``)."""
    columns = urls_df.drop("shapes").columns
    rule_name = concat("ending", "stem")
    lookups_df = urls_df.select(
        *columns, posexplode_outer("shapes").alias("place", "shape")
    )
    lookups_df = lookups_df.selectExpr(
        *columns,
        "nvl(place, 0) AS place",
        "shape.ending",
        "left(path, shape.length) AS stem",
    )
    priority = struct(
        length(rule_name), col("verdict") == "block", rule_name.alias("rule"), "verdict"
    )
    matched_df = rules.join(
        lookups_df, rules.rows.distinct(), ["ending", "stem"], "left"
    )
    # One lookup key can match several rules, so count duplicate input rows per verdict to avoid overcounting.
    matched_df = matched_df.groupBy(*columns, "verdict").agg(
        count_if(col("place") == 0).alias("rows"),
        F.max(when(isnotnull("verdict"), priority)).alias("decision"),
    )
    matched_df = matched_df.groupBy(*columns).agg(
        *alias_columns(rows=F.max("rows"), decision=F.max("decision"))
    )
    return matched_df.withColumn("rows", explode(sequence(lit(1), "rows")))


def _with_host_hierarchy(hosts_df: DataFrame, suffixes: _HostSuffixTable) -> DataFrame:
    """Add the ``site`` (the host without userinfo or port), its registered ``domain`` and its public ``suffix``."""
    site = col("site")
    suffix_depth = col("labels")

    def get_site_suffix(num_labels: Column) -> Column:
        return call_function("substring_index", site, lit("."), -num_labels)

    hosts_df = hosts_df.withColumn(
        "site", regexp_replace("host", _USERINFO_AND_PORT_PATTERN, "")
    )
    hosts_df = hosts_df.withColumn(
        "labels", when(site.rlike(_COUNTRY_SUFFIX_PATTERN), 2).otherwise(1)
    )
    public_suffixes_df = suffixes.rows.withColumn(
        "listed", _count_host_labels("ending")
    )
    for depth in range(2, suffixes.deepest + 1):
        hosts_df = suffixes.join(
            hosts_df.withColumn("ending", get_site_suffix(lit(depth))),
            public_suffixes_df,
            ["ending"],
            "left",
        )
        hosts_df = hosts_df.withColumn("labels", greatest(suffix_depth, "listed")).drop(
            "ending", "listed"
        )
    is_ip_address = site.rlike(_IP_ADDRESS_PATTERN)
    domain = when(is_ip_address, site).otherwise(get_site_suffix(suffix_depth + 1))
    return hosts_df.withColumns(
        {
            "domain": domain,
            "suffix": when(is_ip_address, "").otherwise(get_site_suffix(suffix_depth)),
        }
    )


def _inverse_variance_inflation(pages: Column, overdispersion: float) -> Column:
    """Return the weight of a child's page in its parent's counts: the inverse beta-binomial variance inflation."""
    return 1 / (1 + (pages - 1) * overdispersion)


def _estimate_overdispersion(
    children_df: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the beta-binomial correlation from the excess variance among siblings (method of moments)."""
    pages = F.sum("pages")
    bad = F.sum("bad")
    degrees_of_freedom = count("*") - 1
    variance = bad / pages * (1 - bad / pages)
    parent_stats_df = children_df.groupBy(*parent_cols).agg(
        (
            F.sum(col("bad") ** 2 / col("pages"))
            - bad**2 / pages
            - variance * degrees_of_freedom
        ).alias("excess"),
        (
            variance * (pages - F.sum(col("pages") ** 2) / pages - degrees_of_freedom)
        ).alias("possible"),
        when(variance > 0, degrees_of_freedom).alias("siblings"),
    )
    excess, max_excess, num_siblings = parent_stats_df.agg(
        total("excess"), total("possible"), total("siblings")
    ).first()
    if max_excess <= 1:
        return _GUESSED_SPREAD
    estimate = min(max(excess / max_excess, _LEAST_SPREAD), _MOST_SPREAD)
    return (num_siblings * estimate + _GUESSED_SIBLINGS * _GUESSED_SPREAD) / (
        num_siblings + _GUESSED_SIBLINGS
    )
