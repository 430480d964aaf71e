"""URL filtering by host reputation, with empirical Bayes shrinkage.

Bad page rates follow a hierarchical beta-binomial model: a host's prior is centred on its registered domain's rate,
a domain's on its suffix's, and a suffix's on the global rate. Each level's prior strength is estimated from the data.
Hosts with few labelled pages are shrunk towards their parent's rate, while hosts with many stay close to their own.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    when,
    zeroifnull,
)

from paysieve.llm import urls
from paysieve.llm.columns import count_characters, let
from paysieve.llm.rows import join_lookup
from paysieve.operators.skew import salted_join
from paysieve.sources.workspace import ScratchSpace, materialize

_LEVELS = ("web", "suffix", "domain", "host")

# Prior strength as a pseudo-count of pages. The default applies when no node has a sibling to estimate it from.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1_000.0
_DEFAULT_STRENGTH = 10.0

_GRID_CELLS = 200

# Words that are typical of gambling, pharmacy and loan spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "viagra",
)


@dataclass(frozen=True)
class UrlPolicy:
    """Block hosts whose bad page rate exceeds `max_bad_rate` with the given `confidence`. `rules` take precedence."""

    rules: Sequence[urls.UrlRule] = ()
    max_bad_rate: float = 0.5
    confidence: float = 0.95
    public_suffixes: Sequence[str] = urls.PUBLIC_SUFFIXES


def is_low_quality_page(html: Column) -> Column:
    """Return a heuristic label for crawls that have no reviewed pages, or null if `html` is null.

    A page is flagged if its visible text has under 100 characters, is over 10% symbols, or contains a spam word.
    Individual labels are noisy, so they are aggregated by host.
    """

    def is_low_quality_text(text: Column) -> Column:
        symbol_count = count_characters(text, "[#*$%|!]")
        has_spam_word = lower(text).rlike(rf"\b(?:{'|'.join(SPAM_WORDS)})\b")
        return (length(text) < 100) | (10 * symbol_count > length(text)) | has_spam_word

    markup_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)"
    return let(
        regexp_replace(html, f"(?:{markup_pattern})++", " "), is_low_quality_text
    )


def compute_host_reputation(
    labelled_pages: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Compute each host's posterior bad page rate from pages with a `url` and a `bad` label (null if unknown).

    Returns the `host`, its `domain` and `suffix`, its `labelled` and `bad` page counts, the posterior mean `bad_rate`,
    and `bad_rate_bound`, the lower credible bound at the policy's confidence level.
    """
    counts = labelled_pages.groupBy(urls.extract_host(col("url")).alias("host"))
    counts = counts.agg(count("bad").alias("labelled"), count_if("bad").alias("bad"))
    domain, suffix = urls.extract_domain_and_suffix(col("host"), policy.public_suffixes)
    nodes = counts.withColumns({"domain": domain, "suffix": suffix, "web": lit(True)})

    with ScratchSpace() as scratch:
        # Bottom-up pass: roll up discounted counts, so that no single host dominates its domain.
        levels = []
        for depth in reversed(range(1, len(_LEVELS))):
            nodes, node_count = scratch.store_counted(nodes)
            strength = _estimate_prior_strength(nodes, _LEVELS[:depth])
            levels.append((depth, nodes, node_count, strength))
            discounted_sums = [
                F.sum(col(name) * _correlation_discount(strength)).alias(name)
                for name in ("labelled", "bad")
            ]
            nodes = nodes.groupBy(*_LEVELS[:depth]).agg(*discounted_sums)

        # Top-down pass: centre each node's prior on its parent's leave-one-out posterior mean.
        posteriors = nodes.select(
            "web",
            (col("bad") + 0.5).alias("alpha"),
            (col("labelled") + 1).alias("weight"),
        )
        for depth, nodes, node_count, strength in reversed(levels):
            own_bad, own_labelled = (
                col(name) * _correlation_discount(strength)
                for name in ("bad", "labelled")
            )
            parent_weight = col("weight") - own_labelled
            prior_mean = (col("alpha") - own_bad) / parent_weight
            # The prior variance combines the variance between siblings with the uncertainty in their mean.
            prior_weight = strength * parent_weight / (strength + parent_weight + 1)
            parents = posteriors.select(*_LEVELS[:depth], "alpha", "weight")
            joined = salted_join(
                nodes, parents, _LEVELS[:depth], _LEVELS[depth], row_count=node_count
            )
            posteriors = joined.withColumns(
                {
                    "alpha": prior_weight * prior_mean + col("bad"),
                    "weight": prior_weight + col("labelled"),
                }
            )

        lower_bound = beta_quantile(
            col("alpha"), col("weight") - col("alpha"), 1 - policy.confidence
        )
        rates = {
            "bad_rate": F.round(col("alpha") / col("weight"), 6),
            "bad_rate_bound": F.round(lower_bound, 6),
        }
        return materialize(
            posteriors.withColumns(rates).select(
                "host", "domain", "suffix", "labelled", "bad", *rates
            )
        )


def judge_urls(
    pages: DataFrame, is_bad: Column, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Allow or block every page (`page_id`, `url`), given the nullable label `is_bad`.

    Returns one row per row of `pages`: `page_id`, `host`, `path`, the matching `rule` or null, the `verdict`, and the
    host's `bad_rate` and `bad_rate_bound`. URLs that are null or have no `://` are grouped under the empty host.
    Duplicate rows are each counted. If all labels are null, every page not blocked by a rule is allowed.
    """
    hosts = compute_host_reputation(
        pages.select("url", is_bad.alias("bad")), policy
    ).select("host", "bad_rate", "bad_rate_bound")
    lookup_bytes = hosts.agg(zeroifnull(F.sum(octet_length("host") + 64))).first()[0]
    url_parts = pages.select(
        "page_id",
        urls.extract_host(col("url")).alias("host"),
        urls.extract_path(col("url")).alias("path"),
    )
    rule = urls.matching_rule(col("host"), col("path"), policy.rules)
    reputation_verdict = when(
        col("bad_rate_bound") > policy.max_bad_rate, "block"
    ).otherwise("allow")
    return join_lookup(url_parts, hosts, lookup_bytes, ["host"], "page_id").select(
        *url_parts.columns,
        rule["name"].alias("rule"),
        coalesce(rule.verdict, reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Return the quantile (inverse CDF) of a beta distribution at `probability`.

    The density of the log-odds is unimodal for any parameters. It is integrated on a grid that is finest at the mode.
    """

    @arrow_udf("double")
    def quantile(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        a, b = (
            np.maximum(shape.to_numpy(), 1e-9)[:, None] for shape in (alphas, betas)
        )
        approx_std = np.sqrt(1 / a + 1 / b)
        scale = np.minimum(approx_std, 1)
        half_range = 8 * approx_std + 15 / np.minimum(a, b)
        edges = np.log(a / b) + scale * np.sinh(
            np.arcsinh(half_range / scale) * np.linspace(-1, 1, _GRID_CELLS + 1)
        )
        midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
        widths = np.diff(edges)
        log_density = a * midpoints - (a + b) * np.logaddexp(0, midpoints)
        masses = widths * np.exp(log_density - log_density.max(axis=1, keepdims=True))
        excess_mass = masses.cumsum(axis=1) - probability * masses.sum(
            axis=1, keepdims=True
        )
        cell = np.arange(len(a)), (excess_mass >= 0).argmax(axis=1)
        log_odds = edges[:, 1:][cell] - widths[cell] * excess_mass[cell] / masses[cell]
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return quantile(alpha, beta)


def _estimate_prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the strength of a level's beta prior, as a pseudo-count of pages, by the method of moments.

    Uses ANOVA within each parent to estimate the intraclass correlation between pages of the same node.
    """
    labelled = col("labelled").cast("double")
    bad = col("bad").cast("double")
    by_parent = nodes.filter(labelled > 0).groupBy(*parent_keys)
    by_parent = by_parent.agg(
        (F.sum(bad**2 / labelled) - F.sum(bad) ** 2 / F.sum(labelled)).alias("between"),
        (count("*") - 1).alias("between_degrees"),
        F.sum(bad - bad**2 / labelled).alias("within"),
        F.sum(labelled - 1).alias("within_degrees"),
        (F.sum(labelled) - F.sum(labelled**2) / F.sum(labelled)).alias("pages"),
    )
    totals = by_parent.agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in by_parent.columns[len(parent_keys) :]
        ]
    ).first()
    if totals.between_degrees < 1 or totals.within_degrees < 1:
        return _DEFAULT_STRENGTH
    within_var = totals.within / totals.within_degrees
    between_var = (totals.between - totals.between_degrees * within_var) / totals.pages
    return (
        min(max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH)
        if between_var > 0
        else _MAX_STRENGTH
    )


def _correlation_discount(strength: float) -> Column:
    """Return each page's weight in the parent's counts, discounted because pages of the same node are correlated."""
    return (strength + 1) / (strength + col("labelled"))
