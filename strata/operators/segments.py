"""Lasting shifts in a series: its best cut into segments of constant level."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark import cloudpickle

# These functions run inside tasks: they travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Total costs that differ by less than this share of their size are equal.
EQUAL = 1e-9


def segment_costs(values: Sequence[float]) -> list[list[float]]:
    """``[i][k]``: the squared differences from their mean of the ``k + 1`` values from i on."""
    costs = []
    for start in range(len(values)):
        mean = total = 0.0
        row = []
        for count, value in enumerate(values[start:], 1):
            off = value - mean
            mean += off / count
            total += off * (value - mean)
            row.append(total)
        costs.append(row)
    return costs


def best_starts(values: Sequence[float]) -> list[int]:
    """Where the segments start that cost least in total.

    A segment costs the squared differences from its mean and ``3 v ln(n)``, where v is half
    the mean squared step between neighbours. Of equal cuts the one with fewer segments
    wins, then that whose second segment starts first, then the third, and so on."""
    n = len(values)
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:], strict=False)]
    penalty = 3 * sum(steps) / (2 * len(steps)) * math.log(n) if steps else 0.0
    costs = segment_costs(values)
    least = [0.0] * (n + 1)
    for i in reversed(range(n)):
        least[i] = min(cost + penalty + least[i + k + 1] for k, cost in enumerate(costs[i]))
    slack = EQUAL * least[0]
    # (cost, segments, starts) of the values from i on; the slack is that of the whole series.
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])] * (n + 1)
    for i in reversed(range(n)):
        cuts = [(cost + penalty + best[i + k + 1][0], best[i + k + 1][1] + 1, best[i + k + 1][2]) for k, cost in enumerate(costs[i])]
        bound = min(c[0] for c in cuts) + slack
        cost, segments, starts = min((c for c in cuts if c[0] <= bound), key=lambda c: c[1:])
        best[i] = cost, segments, [i, *starts]
    return best[0][2]
