"""Test KS statistics computed by bin refinement, and exact p-values, against their definitions."""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from riskloom.operators.kernels import exact_ks_tail


def reference_scaled_ks(sample_a, sample_b):
    pooled = np.concatenate([sample_a, sample_b])
    cum_counts_a, cum_counts_b = (
        np.searchsorted(np.sort(sample), pooled, "right")
        for sample in (sample_a, sample_b)
    )
    return np.abs(cum_counts_a * len(sample_b) - cum_counts_b * len(sample_a)).max()


@pytest.mark.parametrize(("n", "m"), [(1, 1), (1, 7), (3, 3), (6, 4), (5, 9)])
def test_exact_ks_tail_matches_enumeration_of_all_orderings(n, m):
    orderings = combinations(range(n + m), n)
    statistic_counts = Counter(
        max(map(abs, accumulate(m if k in positions else -n for k in range(n + m))))
        for positions in orderings
    )
    for threshold in range(n * m + 1):
        expected = (
            sum(
                count
                for statistic, count in statistic_counts.items()
                if statistic >= threshold
            )
            / statistic_counts.total()
        )
        assert exact_ks_tail(n, m, threshold) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("lead", [100, 300, 2_500])
def test_exact_ks_tail_retains_precision_for_large_samples(lead):
    # For equal sample sizes, the reflection principle gives the number of lattice paths.
    n = 10_000
    path_count = 2 * sum(
        (-1) ** (k - 1) * math.comb(2 * n, n - k * lead)
        for k in range(1, n // lead + 1)
    )
    assert exact_ks_tail(n, n, lead * n) == pytest.approx(
        float(Fraction(path_count, math.comb(2 * n, n))), rel=1e-10, abs=0
    )
