"""Empirical Bayes host reputation scoring using only DataFrame operations.

The model is hierarchical: a host's bad-page rate has a beta prior centered on its registered
domain's rate, a domain's on its suffix's, and a suffix's on the global rate. A bottom-up pass
estimates each level's prior strength from the variance between siblings and pools their counts.
A top-down pass then uses each level's posterior mean as the prior mean of the level below.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.operators.salting import salted_join
from flowguard.sources.storage import materialize

# Prior strength as a pseudo-count of pages. The default applies when no siblings can be compared.
MIN_PRIOR_STRENGTH = 1.0
MAX_PRIOR_STRENGTH = 200.0
DEFAULT_PRIOR_STRENGTH = 10.0

LEVELS = ("suffix", "domain", "host")


def compute_host_posteriors(hosts: DataFrame) -> DataFrame:
    """Add `alpha` and `beta`, the posterior parameters of each host's bad-page rate.

    `hosts` must be materialized and have one row per `host`, with its `domain`, `suffix`, number
    of `labelled` pages (possibly 0) and number of `bad` pages among them.
    """
    levels, counts = [], hosts
    for depth in reversed(range(len(LEVELS))):
        parent_keys = list(LEVELS[:depth])
        strength = estimate_prior_strength(counts, parent_keys)
        levels.append((counts, parent_keys, strength))
        counts = _pool_child_counts(counts, parent_keys, strength)
        counts = materialize(counts) if parent_keys else counts

    num_labelled, num_bad = counts.fillna(0).first()
    global_rate = (num_bad + 0.5) / (num_labelled + 1)
    posteriors = None
    for counts, parent_keys, strength in reversed(levels):
        if parent_keys:
            priors = posteriors.select(*parent_keys, posterior_mean().alias("prior"))
            counts = salted_join(
                counts, priors, parent_keys, scatter_by=[LEVELS[len(parent_keys)]]
            )
        else:
            counts = counts.withColumn("prior", F.lit(global_rate))
        posteriors = counts.withColumns(
            {
                "alpha": strength * F.col("prior") + F.col("bad"),
                "beta": strength * (1 - F.col("prior"))
                + F.col("labelled")
                - F.col("bad"),
            }
        ).drop("prior")
    return posteriors


def estimate_prior_strength(counts: DataFrame, parent_keys: list[str]) -> float:
    """Estimate prior strength from sibling overdispersion using Kleinman's method of moments.

    A child's weight saturates with its page count, so one large host cannot dominate the estimate.
    """
    num_pages = F.col("labelled")
    bad_rate = F.col("bad") / F.col("labelled")
    weight = num_pages / (num_pages + DEFAULT_PRIOR_STRENGTH)
    total_weight = F.sum(weight)
    sibling_stats = (
        counts.filter(num_pages > 0)
        .groupBy(*parent_keys)
        .agg(
            F.count("*").alias("children"),
            (F.sum(weight * bad_rate) / total_weight).alias("share"),
            (
                F.sum(weight * bad_rate**2)
                - F.sum(weight * bad_rate) ** 2 / total_weight
            ).alias("scatter"),
            (
                F.sum(weight / num_pages) - F.sum(weight**2 / num_pages) / total_weight
            ).alias("noise"),
            (total_weight - F.sum(weight**2) / total_weight).alias("reach"),
        )
        .filter(F.col("children") > 1)
        .withColumn("variance", F.expr("share * (1 - share)"))
    )
    excess_var, max_excess_var = sibling_stats.agg(
        F.expr("sum(scatter - variance * noise)"),
        F.expr("sum(variance * (reach - noise))"),
    ).first()
    if max_excess_var is None or max_excess_var < 1e-9:
        return DEFAULT_PRIOR_STRENGTH
    return (
        min(
            max(max_excess_var / excess_var - 1, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH
        )
        if excess_var > 0
        else MAX_PRIOR_STRENGTH
    )


def posterior_mean() -> Column:
    return F.expr("alpha / (alpha + beta)")


def posterior_lower_bound(confidence: float) -> Column:
    """Return the one-sided lower credible bound on the bad-page rate at level `confidence`.

    Uses Abramowitz and Stegun 26.5.22, or the limiting gamma distribution (26.4.17) for hosts with
    very few good pages. If a parameter is too small for either, the bound is underestimated.
    """
    z = NormalDist().inv_cdf(confidence)
    alpha = F.col("alpha")
    beta = F.greatest("beta", F.lit(0.3))

    lam = (z * z - 3) / 6
    a = 1 / (2 * alpha - 1)
    b = 1 / (2 * beta - 1)
    h = 2 / (a + b)
    w = z * F.sqrt(h + lam) / h - (b - a) * (lam + 5 / 6 - 2 / (3 * h))
    gamma_quantile = beta * (1 - 1 / (9 * beta) + z / F.sqrt(9 * beta)) ** 3
    return (
        F.when(alpha < 1, 0.0)
        .when(beta < 2, F.exp(-gamma_quantile / (alpha + (beta - 1) / 2)))
        .otherwise(alpha / (alpha + beta * F.exp(2 * w)))
    )


def _pool_child_counts(
    counts: DataFrame, parent_keys: list[str], strength: float
) -> DataFrame:
    """Sum counts per parent, discounted so each child contributes at most `strength` pages."""
    discount = strength / (F.col("labelled") + strength)
    return counts.groupBy(*parent_keys).agg(
        *(F.sum(F.col(name) * discount).alias(name) for name in ("labelled", "bad"))
    )
