"""Two-sided tail probabilities for test statistics.

Evaluated on the driver for a handful of coefficients, after every pass over
the data has finished.  The Student t probability is an incomplete beta function,
computed from its small side, so tiny probabilities keep their digits.
"""

from __future__ import annotations

import math


def normal_two_sided(t: float | None) -> float | None:
    """P(|Z| >= |t|) for a standard normal Z."""
    if t is None or math.isnan(t):
        return None
    return math.erfc(abs(t) / math.sqrt(2.0))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction of the incomplete beta function, for x below (a + 1) / (a + b + 2)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 / ((1.0 - (a + b) * x / (a + 1.0)) or tiny)
    total = d
    for m in range(1, 10_000):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            d = 1.0 / ((1.0 + term * d) or tiny)
            c = (1.0 + term / c) or tiny
            total *= c * d
        if abs(c * d - 1.0) < 1e-15:
            break
    return total


def student_t_two_sided(t: float | None, df: int) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` (a positive integer) degrees of freedom."""
    if t is None or math.isnan(t) or df < 1:
        return None
    if t == 0:
        return 1.0
    if math.isinf(t):
        return 0.0
    a, b, x, rest = df / 2.0, 0.5, df / (df + t * t), t * t / (df + t * t)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) - a * math.log1p(t * t / df) + b * math.log(rest))
    if x < (a + 1.0) / (a + b + 2.0):
        return min(1.0, front * _beta_fraction(a, b, x) / a)
    return max(0.0, 1.0 - front * _beta_fraction(b, a, rest) / b)
