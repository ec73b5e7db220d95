"""Tail probabilities for the test statistics reported in regression summaries."""

from __future__ import annotations

import math

_CONTINUED_FRACTION_DEPTH = 400


def student_t_two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of ``t`` under a Student's t distribution with ``dof`` degrees of freedom."""
    t_squared = t * t
    if math.isinf(t_squared):
        return 0.0
    return _regularised_incomplete_beta(
        dof / (dof + t_squared), t_squared / (dof + t_squared), dof / 2, 0.5
    )


def _regularised_incomplete_beta(
    x: float, complement: float, a: float, b: float
) -> float:
    """Evaluate I_x(a, b) using its continued fraction (DLMF 8.17.22).

    ``complement`` is 1 - x, passed separately to avoid rounding error in the subtraction.
    """
    if x == 0:
        return 0.0
    if x > (a + 1) / (a + b + 2) and complement <= (b + 1) / (a + b + 2):
        return 1 - _regularised_incomplete_beta(complement, x, b, a)
    tail = 1.0
    for depth in range(_CONTINUED_FRACTION_DEPTH, 0, -1):
        m, is_odd = divmod(depth, 2)
        numerator = -(a + m) * (a + b + m) if is_odd else m * (b - m)
        tail = 1 + numerator * x / ((a + depth - 1) * (a + depth)) / tail
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(complement) - log_beta) / (a * tail)
