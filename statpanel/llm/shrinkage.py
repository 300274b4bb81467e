"""Empirical-Bayes rates: groups with few rows borrow from the groups above them.

A group's failures are taken as beta-binomial. Its prior has the rate of the
group above as mean, and as weight a number of pseudo-rows that follows from
how much sibling groups really differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1e6
RATIO = 3.0


def counts(rows: DataFrame, by: list[str], failed: str = "failed", total: str = "total") -> DataFrame:
    """Sums of failed and total rows per group."""
    return rows.groupBy(*by).agg(F.sum(failed).alias("failed"), F.sum(total).alias("total"))


def prior_weight(groups: DataFrame, within: list[str]) -> float:
    """Pseudo-rows of the prior of ``groups`` (with ``failed`` and ``total``) within their parents.

    The spread of the rates beyond binomial noise, by the method of moments.
    Equal rates give the greatest weight, widely different ones the least.
    """
    k, n = F.col("failed").cast("double"), F.col("total").cast("double")
    parents = groups.where("total > 0").groupBy(*within).agg(
        F.count(F.lit(1)).alias("size"), F.sum(k).alias("k"), F.sum(n).alias("n"),
        F.sum(k * k / n).alias("k2"), F.sum(n * n).alias("n2"),
    )
    row = parents.agg(
        F.sum("k"), F.sum("n"), F.sum(F.col("k2") - F.col("k") * F.col("k") / F.col("n")),
        F.sum(F.col("size") - 1), F.sum(F.col("n") - F.col("n2") / F.col("n")),
    ).first()
    if not row[1] or not row[4]:
        return LEAST_WEIGHT
    rate = row[0] / row[1]
    noise = rate * (1 - rate)
    spread = (row[2] - row[3] * noise) / row[4]
    return min(MOST_WEIGHT, max(LEAST_WEIGHT, noise / spread - 1)) if spread > 0 else MOST_WEIGHT


def shrunk(prior: Column, weight: float) -> Column:
    """Posterior mean of a group's rate."""
    return (F.col("failed") + prior * weight) / (F.col("total") + weight)


def rate_limit(overall: float, ratio: float = RATIO) -> float:
    """The rate above which a group is bad: ``ratio`` times that of all rows, or a half if that is less."""
    return min(0.5, ratio * overall)


def lower_bound(mean: Column, weight: float, deviations: float) -> Column:
    """The posterior mean less some standard deviations of the beta posterior."""
    spread = F.sqrt(mean * (1 - mean) / (F.col("total") + weight + 1))
    return F.greatest(F.lit(0.0), mean - deviations * spread)
