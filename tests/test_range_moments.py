import datetime as dt

import numpy as np
import pytest

from tickwright.operators.range_moments import range_moments


def test_ranges_match_direct_sums_beside_an_extreme_element():
    draw = np.random.default_rng(1)
    x = draw.normal(size=77)
    x[40] = 1e12
    weight = (draw.random(77) < 0.9).astype(float)
    first, last = (a.ravel() for a in np.meshgrid(np.arange(77), np.arange(77)))
    first, last = first[first <= last], last[first <= last]
    n, mean, m2 = range_moments(weight, x * weight, np.zeros(77), first, last)
    for i, (a, b) in enumerate(zip(first, last)):
        own = x[a : b + 1][weight[a : b + 1] > 0]
        assert n[i] == len(own)
        if len(own):
            assert mean[i] == pytest.approx(own.mean(), rel=1e-9, abs=1e-12)
            assert m2[i] == pytest.approx(len(own) * own.var(), rel=1e-9, abs=1e-12)
