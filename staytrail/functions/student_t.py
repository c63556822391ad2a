"""Tail probabilities of Student's t distribution, for converting a small number of t-statistics to p-values."""

import math

# A probability below this is reported as 0.
_NEGLIGIBLE = 1e-300


def two_sided_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value of ``t``, using the regularised incomplete beta function I(x; dof/2, 1/2)."""
    ratio = t * t / dof
    if ratio == 0:
        return 1.0
    half_dof = dof / 2
    x = 1 / (1 + ratio)
    complement = ratio / (1 + ratio)
    factor = math.exp(
        _log_gamma_half_step(half_dof)
        - half_dof * math.log1p(ratio)
        + math.log(complement / math.pi) / 2
    )
    if x < (half_dof + 1) / (half_dof + 2.5):
        p_value = factor / half_dof / _beta_continued_fraction(half_dof, 0.5, x)
    else:
        p_value = 1 - 2 * factor / _beta_continued_fraction(0.5, half_dof, complement)
    return p_value if p_value >= _NEGLIGIBLE else 0.0


def _log_gamma_half_step(a: float) -> float:
    """Compute log(Gamma(a + 1/2) / Gamma(a)), using a series for large ``a`` to avoid catastrophic cancellation."""
    if a < 1000:
        return math.lgamma(a + 0.5) - math.lgamma(a)
    return math.log(a) / 2 - 1 / (8 * a) + 1 / (192 * a**3)


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 500) -> float:
    """Evaluate the continued fraction 1 + d1 / (1 + d2 / ...) bottom-up (Abramowitz and Stegun, formula 26.5.8)."""
    value = 1.0
    for m in range(depth, -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        value = 1 + odd_term / (1 + even_term / value)
    return value
