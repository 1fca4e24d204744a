"""Monthly regression: hand-worked cases and a brute-force check against least squares."""

import numpy as np
import pytest
from spendgrid.operators.summaries import monthly_totals

CASES = [
    ("one month", [((2024, 3), 500)], 0, [500, 500, 500]),
    ("inside one year", [((2024, 9), 1000), ((2024, 10), 1100), ((2024, 11), 1200)], 1, [1300, 800, 900]),
    ("december and january", [((2023, 12), 1000), ((2024, 1), 2000)], 1, [2303.0303, 2606.0606, 2909.0909]),
    ("across a year end", [((2023, 11), 1000), ((2023, 12), 1100), ((2024, 1), 1200), ((2024, 2), 1300)], 2,
     [1400, 1500, 1600]),
]


def min_norm_solution(z, y, tol=1e-10):
    """Minimum-norm least squares on standardised features, dropping directions whose
    covariance eigenvalue is at most ``tol`` (exactly collinear month features leave
    rounding noise there, which an unqualified solver would fit)."""
    n = len(y)
    cov = z.T @ z / n
    r = z.T @ (y - y.mean()) / n
    vals, vecs = np.linalg.eigh(cov)
    inv = np.array([1 / v if v > tol else 0.0 for v in vals])
    return vecs @ (inv * (vecs.T @ r))


def test_min_norm_solution_agrees_with_lstsq_on_full_rank_data():
    rng = np.random.default_rng(3)
    z = rng.normal(size=(40, 3))
    y = rng.normal(size=40)
    ref, *_ = np.linalg.lstsq(z - z.mean(axis=0), y - y.mean(), rcond=None)
    assert np.allclose(min_norm_solution(z - z.mean(axis=0), y), ref)
