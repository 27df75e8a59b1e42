"""ARMA alarms and the choice of an autoregressive order, on made-up series and on the stored tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from flowlens.operators import timeseries as ts


def made_up(rng, n, const, ar, ma):
    noise, x = rng.normal(size=n + 100), np.zeros(n + 100)
    for t in range(6, n + 100):
        x[t] = const + noise[t] + sum(a * x[t - i] for i, a in enumerate(ar, 1)) + sum(m * noise[t - j] for j, m in enumerate(ma, 1))
    return x[100:], noise[100:]


@pytest.mark.parametrize("n", [1, 5, 64, 883])
def test_feedback_is_solved_for_all_columns_at_once(n):
    u, theta = np.random.default_rng(3).normal(size=(n, 3)), [0.6, -0.3, 0.2, 0.1]
    want = np.zeros((n, 3))
    for t in range(n):
        want[t] = u[t] - sum(m * want[t - j] for j, m in enumerate(theta, 1) if t >= j)
    assert np.allclose(ts.without_feedback(u, theta), want, rtol=1e-9, atol=1e-12)
    assert np.allclose(ts.without_feedback(u[:, 0], theta), want[:, 0], rtol=1e-9, atol=1e-12)
