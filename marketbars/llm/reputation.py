"""Estimate each host's bad-page rate from a few labelled pages using hierarchical empirical Bayes.

A host's rate has a beta prior centred on the rate of its registered domain, whose prior is centred on the rate
of its suffix, and so on up to the whole crawl. The prior strength at each level is estimated from the variance
of that level's rates. Hosts with few labels are therefore shrunk towards related hosts, while hosts with many
labels are scored mainly on their own data.

Counts are first aggregated bottom-up, with each node discounted to its effective sample size so that one large
host cannot dominate its domain. Priors are then propagated top-down, leaving out each node's own counts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.sources.workspace import stage

# Second-level labels commonly used for registrations under country-code TLDs, as in co.uk and com.br.
SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gov", "net", "org")

_HIERARCHY_LEVELS = ["crawl", "suffix", "domain", "site"]
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1_000.0
_GRID_STEPS = 256


def split_host(host: Column, suffixes: Sequence[str] = ()) -> dict[str, Column]:
    """Split a host into ``site`` (without userinfo, port or trailing dot), registered ``domain`` and ``suffix``.

    ``suffixes`` lists additional public suffixes. An IP address is treated as its own domain.
    """
    site = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    suffix_patterns = [
        *map(re.escape, suffixes),
        rf"(?:{'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}",
        "[^.]*",
    ]
    pattern = rf"(?:^|\.)([^.]+\.({'|'.join(suffix_patterns)}))\z"
    is_domain_name = ~site.rlike(r"^\[|^[0-9.]+\z") & site.rlike(pattern)
    return {
        "suffix": F.when(is_domain_name, F.regexp_extract(site, pattern, 2)).otherwise(
            ""
        ),
        "domain": F.when(is_domain_name, F.regexp_extract(site, pattern, 1)).otherwise(
            site
        ),
        "site": site,
    }


def compute_host_reputation(
    counts: DataFrame, confidence: float = 0.9, suffixes: Sequence[str] = ()
) -> DataFrame:
    """Return ``host, domain, suffix, bad_rate, bad_rate_bound`` for each input row of ``host, labelled, bad``.

    ``bad_rate`` is the posterior mean. ``bad_rate_bound`` is a lower credible bound that the rate exceeds with
    posterior probability ``confidence``. A host without labels falls back to its prior.
    """
    if not 0 < confidence < 1:
        raise ValueError("The confidence must lie in (0, 1)")
    parsed_df = counts.select("host", "labelled", "bad").withColumns(
        split_host(F.col("host"), suffixes)
    )
    hosts = stage(parsed_df.withColumn("crawl", F.lit("")), "hosts")
    sites = _with_priors(
        _aggregate_outcomes(hosts, _HIERARCHY_LEVELS, F.lit(1.0)), _HIERARCHY_LEVELS
    )
    posterior_strength = F.col("labelled") + F.col("strength")
    posterior_mean = (
        F.col("bad") + F.col("strength") * F.col("prior_mean")
    ) / posterior_strength

    @F.arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    bound = lower_bound(
        posterior_mean * posterior_strength, (1 - posterior_mean) * posterior_strength
    )
    joined_df = hosts.drop("labelled", "bad").join(sites, _HIERARCHY_LEVELS)
    return joined_df.select(
        "host",
        "domain",
        "suffix",
        posterior_mean.alias("bad_rate"),
        bound.alias("bad_rate_bound"),
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate the beta quantile to about three decimal places.

    Integrates the log-odds density on a grid whose spacing grows with distance from the mode.
    """
    alpha = np.maximum(alpha, 1e-6)[:, None]
    beta = np.maximum(beta, 1e-6)[:, None]
    approx_std = np.sqrt(1 / alpha + 1 / beta)
    grid_scale = np.minimum(approx_std, 1)
    steps = np.arcsinh(10 * (approx_std + approx_std**2) / grid_scale) * np.linspace(
        -1, 1, _GRID_STEPS + 1
    )
    edges = np.log((alpha + 0.5) / (beta + 0.5)) + grid_scale * np.sinh(steps)
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = -alpha * np.logaddexp(0, -midpoints) - beta * np.logaddexp(
        0, midpoints
    )
    mass = (
        np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(edges)
        + np.finfo(float).eps
    )
    remaining_mass = probability * mass.sum(axis=1, keepdims=True) - (
        np.cumsum(mass, axis=1) - mass
    )
    log_odds = edges[:, 0] + (
        np.clip(remaining_mass / mass, 0, 1) * np.diff(edges)
    ).sum(axis=1)
    return np.exp(-np.logaddexp(0, -log_odds))


def _aggregate_outcomes(
    names: DataFrame, keys: list[str], discount: Column
) -> DataFrame:
    totals = [
        F.sum(F.col(count_col) * discount).alias(count_col)
        for count_col in ("labelled", "bad")
    ]
    return stage(names.groupBy(*keys).agg(*totals), "outcomes")


def _with_priors(names: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``prior_mean`` and ``strength`` from the parent's posterior, widened by the variance at this level."""
    parent_keys = keys[:-1]
    if not parent_keys:
        return names.withColumns(
            {"prior_mean": F.lit(0.5), "strength": F.lit(_WEAKEST_PRIOR)}
        )
    level_strength = _estimate_prior_strength(names, parent_keys)
    discount = (level_strength + 1) / (level_strength + F.col("labelled"))
    parents = _with_priors(
        _aggregate_outcomes(names, parent_keys, discount), parent_keys
    ).select(*parent_keys, F.struct("*").alias("parent"))
    parent_alpha = (
        F.col("parent.bad")
        - F.col("bad") * discount
        + F.col("parent.strength") * F.col("parent.prior_mean")
    )
    parent_strength = (
        F.col("parent.labelled")
        - F.col("labelled") * discount
        + F.col("parent.strength")
    )
    prior = {
        "prior_mean": parent_alpha / parent_strength,
        "strength": parent_strength
        * level_strength
        / (parent_strength + level_strength + 1),
    }
    return names.join(parents, parent_keys).withColumns(prior).drop("parent")


def _estimate_prior_strength(names: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the beta-binomial alpha + beta from between- and within-sibling variance (one-way ANOVA)."""
    n, bad = F.col("labelled"), F.col("bad")
    terms = {
        "free_between": F.count("*") - 1,
        "free_within": F.sum(n - 1),
        "between": F.sum(bad * bad / n) - F.sum(bad) ** 2 / F.sum(n),
        "within": F.sum(bad - bad * bad / n),
        "size": F.sum(n) - F.sum(n * n) / F.sum(n),
    }
    per_parent = (
        names.filter(n > 0)
        .groupBy(*parent_keys)
        .agg(*[term.alias(name) for name, term in terms.items()])
    )
    dof_between, dof_within, ss_between, ss_within, effective_size = per_parent.agg(
        *map(F.sum, terms)
    ).first()
    if not dof_between or dof_within < 1:
        return _WEAKEST_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if var_between > 0
        else _STRONGEST_PRIOR
    )
