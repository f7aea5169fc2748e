"""Beta-binomial shrinkage in plain Python, one group after the other."""

from __future__ import annotations


def overall(groups):
    return (sum(good for _, good in groups) + 1) / (sum(n for n, _ in groups) + 2)


def strength(groups):
    """Of the prior, from groups (n, good, share expected by the parent)."""
    beyond = most = 0.0
    for n, good, share in groups:
        if n > 1:
            beyond += (good - n * share) ** 2 - n * share * (1 - share)
            most += n * (n - 1) * share * (1 - share)
    return min(max(most / beyond - 1, 1.0), 1e6) if most and beyond > 0 else 1e6
