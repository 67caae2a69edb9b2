"""Filter pages by URL rules and host reputation.

A host's true rate of bad pages is unknown, and few of its pages are labelled. The rate is therefore given a
beta prior centred on the estimate from the *other* hosts in its registered domain. Likewise, a domain's prior
comes from its suffix, and a suffix's prior from all pages. The prior strength at each level is
estimated from the variance between its members (empirical Bayes, using the method of moments).
A host is blocked only if the lower credible bound of its posterior rate exceeds the threshold.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.llm.corpus import make_arrow_udf
from gatelens.llm.suffixes import default_suffix_rules, with_suffix_and_domain
from gatelens.operators.lookups import join_side
from gatelens.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_LEVELS = ("suffix", "domain", "host")
# Prior strengths, as page pseudo-counts. The estimate is regularized towards _USUAL with the weight of one page pair.
_WEAKEST, _USUAL, _STRONGEST = 1.0, 10.0, 1000.0
_GRID = np.sinh(np.linspace(-4, 4, 801)) / 2


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def beta_quantiles(
    alphas: np.ndarray, betas: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta distribution quantiles by integrating the densities in log-odds space, where they are smooth."""
    alphas, betas = alphas[:, None], betas[:, None]
    logits = np.log(alphas / betas) + _GRID * np.sqrt(
        (1 + 1 / alphas) / alphas + (1 + 1 / betas) / betas
    )
    log_density = alphas * logits - (alphas + betas) * np.logaddexp(0, logits)
    density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    cdf = np.pad(
        np.cumsum((density[:, 1:] + density[:, :-1]) * np.diff(logits), axis=1),
        ((0, 0), (1, 0)),
    )
    cdf /= cdf[:, -1:]
    rows = np.arange(len(logits))
    bin_idx = (cdf < probability).sum(axis=1) - 1
    fraction = (probability - cdf[rows, bin_idx]) / (
        cdf[rows, bin_idx + 1] - cdf[rows, bin_idx]
    )
    return np.exp(
        -np.logaddexp(
            0,
            -logits[rows, bin_idx]
            - fraction * (logits[rows, bin_idx + 1] - logits[rows, bin_idx]),
        )
    )


@dataclass(frozen=True)
class UrlFilter:
    """Allows or blocks each page by the longest match in a short list of ``rules``, falling back to host reputation.

    A host is blocked if its rate of bad pages exceeds ``max_bad_rate`` with probability ``credibility``.
    Block rules win ties between rules of equal length. ``suffix_rules`` is a public suffix table in the format
    described in :mod:`gatelens.llm.suffixes`, and defaults to common suffixes. Empty input produces empty output.
    """

    rules: Sequence[Rule] = ()
    max_bad_rate: float = 0.3
    credibility: float = 0.95
    suffix_rules: DataFrame | None = None

    def __post_init__(self):
        if not 0 < self.credibility < 1 or any(
            rule.verdict not in (ALLOW, BLOCK) for rule in self.rules
        ):
            raise ValueError(
                "credibility must lie between 0 and 1, and rules must allow or block"
            )

    def judge(self, pages: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Classify each row of ``pages`` (``page_id``, ``url``) using labelled ``outcomes`` (``url``, boolean ``bad``).

        Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's :meth:`reputation` columns.
        Pages without a host are grouped under the empty string. Null outcomes are ignored, and duplicates all count.
        """
        parsed = (
            pages.select("page_id", "url")
            .withColumns(host_and_path(F.col("url")))
            .drop("url")
        )
        hosts = self.reputation(pages, outcomes)
        rule = self._fitting_rule()
        reputation_verdict = F.when(
            F.col("lower_bound") > self.max_bad_rate, BLOCK
        ).otherwise(ALLOW)
        verdict = F.coalesce(rule["verdict"], reputation_verdict).alias("verdict")
        joined = join_side(parsed, hosts, ["host"], spread_by="page_id")
        return joined.select(
            "page_id",
            "host",
            "path",
            rule["name"].alias("rule"),
            verdict,
            *hosts.columns[1:],
        )

    def reputation(self, pages: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Return the ``domain``, counts, posterior mean ``bad_rate`` and ``lower_bound`` of each host in either input.

        A host with no labelled pages falls back to its prior. With no outcomes at all, every rate is ``max_bad_rate``.
        """
        all_urls = outcomes.select("url", "bad").union(
            pages.select("url", F.lit(None).cast("boolean"))
        )
        counts = F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad")
        with scratch_scope() as retain:
            hosts = all_urls.groupBy(
                host_and_path(F.col("url"))["host"].alias("host")
            ).agg(*counts)
            suffix_rules = (
                default_suffix_rules(pages.sparkSession)
                if self.suffix_rules is None
                else self.suffix_rules
            )
            hosts = materialize(
                with_suffix_and_domain(materialize(hosts), suffix_rules).withColumn(
                    "root", F.lit("")
                )
            )
            nodes = materialize(
                _totals(hosts, "root").withColumns(
                    _posterior(F.lit(self.max_bad_rate), _WEAKEST)
                )
            )
            for parent_key, level_key in zip(("root", *_LEVELS), _LEVELS):
                nodes = _shrink_to_parent(
                    _totals(hosts, parent_key, level_key), nodes, parent_key, level_key
                )
            alpha, beta = F.col("alpha"), F.col("beta")
            lower_bound = make_arrow_udf(
                partial(_lower_bounds, credibility=self.credibility), "double"
            )(alpha, beta)
            rates = (alpha / (alpha + beta)).alias("bad_rate"), lower_bound.alias(
                "lower_bound"
            )
            return retain(nodes.select("host", "domain", "n_labelled", "n_bad", *rates))

    def _fitting_rule(self) -> Column:
        best_match = F.lit(None).cast("struct<name: string, verdict: string>")
        for rule in sorted(
            self.rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK),
        ):
            is_match = F.concat(F.lit("."), "host").endswith(
                f".{rule.host.lower()}"
            ) & F.col("path").startswith(rule.path)
            rule_struct = F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            )
            best_match = F.when(is_match, rule_struct).otherwise(best_match)
        return best_match


def _totals(hosts: DataFrame, *keys: str) -> DataFrame:
    return hosts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]
    )


def _posterior(prior_rate: Column, strength: float) -> dict[str, Column]:
    n_bad = F.col("n_bad")
    return {
        "alpha": strength * prior_rate + n_bad,
        "beta": strength * (1 - prior_rate) + (F.col("n_labelled") - n_bad),
    }


def _shrink_to_parent(
    nodes: DataFrame, parents: DataFrame, parent_key: str, level_key: str
) -> DataFrame:
    """Compute the posteriors for one level, subtracting each node's pages from its parent to avoid double counting."""
    nodes = join_side(
        nodes,
        parents.select(parent_key, "alpha", "beta"),
        [parent_key],
        spread_by=level_key,
    )
    n_labelled = F.col("n_labelled").cast("double")
    n_bad = F.col("n_bad")
    leave_one_out_alpha = F.greatest(F.col("alpha") - n_bad, F.lit(1e-6))
    leave_one_out_beta = F.greatest(F.col("beta") - (n_labelled - n_bad), F.lit(1e-6))
    prior_rate = leave_one_out_alpha / (leave_one_out_alpha + leave_one_out_beta)

    # In a beta-binomial model with prior strength s, the correlation between two pages of a node is 1 / (s + 1).
    variance = prior_rate * (1 - prior_rate)
    excess_variance = F.sum(
        (n_bad - n_labelled * prior_rate) ** 2 / n_labelled - variance
    )
    observed_excess, max_excess = (
        nodes.filter(n_labelled > 1)
        .agg(excess_variance, F.sum((n_labelled - 1) * variance))
        .first()
    )
    correlation = ((observed_excess or 0) + 0.25 / (_USUAL + 1)) / (
        (max_excess or 0) + 0.25
    )
    strength = max(1 / max(correlation, 1 / (_STRONGEST + 1)) - 1, _WEAKEST)
    return materialize(nodes.withColumns(_posterior(prior_rate, strength)))


def _lower_bounds(alphas: pa.Array, betas: pa.Array, credibility: float) -> pa.Array:
    blocks = np.array_split(
        np.stack([alphas.to_numpy(), betas.to_numpy()]), len(alphas) // 256 + 1, axis=1
    )
    return pa.array(
        np.concatenate([beta_quantiles(*block, 1 - credibility) for block in blocks])
    )
