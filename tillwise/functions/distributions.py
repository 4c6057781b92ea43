"""Tail probabilities of the normal, Student t and F distributions.

Test statistics are aggregated on Spark into one row; these helpers turn that row's
statistic into a p-value on the driver. They use the regularised incomplete beta
function, evaluated by its continued fraction (modified Lentz method).
"""

from __future__ import annotations

import math


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def _finite(*xs: float | None) -> bool:
    return all(v is not None and math.isfinite(v) for v in xs)


def normal_upper(z: float | None) -> float | None:
    """P(Z > z) for a standard normal Z."""
    if z is None or math.isnan(z):
        return None
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def t_upper(t: float | None, df: float | None) -> float | None:
    """P(T > t) for Student t with `df` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or not df or df <= 0 or math.isnan(df):
        return None
    if math.isinf(t):
        return 0.0 if t > 0 else 1.0
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t > 0 else 1.0 - tail


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| > |t|)."""
    if not _finite(t, df) or df <= 0:
        return None
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper(f: float | None, d1: float | None, d2: float | None) -> float | None:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if not _finite(f, d1, d2) or d1 <= 0 or d2 <= 0:
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
