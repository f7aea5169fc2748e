"""Beta-binomial priors for shares of good outcomes in nested groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1e6


def prior_strength(counts: DataFrame, parent: str) -> float:
    """Strength of the beta prior around ``parent`` (a column of expected shares), in rows,
    from groups of ``n`` rows with ``good`` good ones (method of moments): the more their
    shares scatter beyond chance, the weaker."""
    m, n = F.col(parent), F.col("n")
    sums = counts.where("n > 1").agg(
        F.sum(F.pow(F.col("good") - n * m, 2) - n * m * (1 - m)).alias("beyond"), F.sum(n * (n - 1) * m * (1 - m)).alias("most")).first()
    if not sums.most or sums.beyond <= 0:
        return MOST_STRENGTH
    return min(max(sums.most / sums.beyond - 1, LEAST_STRENGTH), MOST_STRENGTH)


def shrunk(parent: str, strength: float) -> Column:
    """Posterior share of a group with ``good`` of ``n`` rows."""
    return (F.col("good") + strength * F.col(parent)) / (F.col("n") + strength)


def overall_share(counts: DataFrame) -> float:
    total = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    return ((total.good or 0) + 1) / ((total.n or 0) + 2)
