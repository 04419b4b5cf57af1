"""Sequences, revenue shifts and column rules against exhaustive search on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from itertools import combinations

import pytest
from strata.operators.segments import best_starts


def exhaustive(values):
    n = len(values)
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:], strict=False)]
    penalty = 3 * (sum(steps) / len(steps) / 2 if steps else 0) * math.log(n)
    cuts = []
    for k in range(n):
        for inner in combinations(range(1, n), k):
            starts = [0, *inner]
            parts = [values[a:b] for a, b in zip(starts, [*inner, n], strict=True)]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts)
            cuts.append((cost, len(starts), starts))
    least = min(c[0] for c in cuts)
    return min((c for c in cuts if c[0] <= least * (1 + 1e-9)), key=lambda c: c[1:])[2]


def test_segments_equal_exhaustive_search():
    r = random.Random(4)
    series = [[5.0], [0.0, 0.0], [1.0, 2.0], [3.0] * 8, [0, 0, 0, 9, 9, 9, 0, 0, 0], [1, 1, 1, 1, 50, 50, 50, 50, 50]]
    series += [[r.choice([0, 10, 100]) + r.random() for _ in range(r.randrange(2, 11))] for _ in range(60)]
    series += [[float(r.randrange(3)) for _ in range(r.randrange(2, 11))] for _ in range(60)]
    for values in series:
        assert best_starts(values) == exhaustive(values), values
