"""Distribution functions as native column expressions (no Python in the row path)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function Φ(x), accurate to double precision.

    Hart's rational approximation in the form published by West (2005), "Better
    approximations to cumulative normal functions".
    """
    z = F.abs(x)
    e = F.exp(-z * z / 2.0)
    num = F.lit(3.52624965998911e-02)
    for c in (0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871,
              221.213596169931, 220.206867912376):
        num = num * z + c
    den = F.lit(8.83883476483184e-02)
    for c in (1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674,
              637.333633378831, 793.826512519948, 440.413735824752):
        den = den * z + c
    cont = z + 0.65
    for c in (4.0, 3.0, 2.0, 1.0):
        cont = z + c / cont
    tail = F.when(z > 37.0, F.lit(0.0)).when(z < 7.07106781186547, e * num / den).otherwise(
        e / cont / 2.506628274631)
    return F.when(x > 0, 1.0 - tail).otherwise(tail)


def normal_cdf_py(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def normal_ppf_py(p: float) -> float:
    """Inverse standard normal distribution function (Acklam's algorithm refined by Halley)."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    a = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
    b = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01)
    c = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
    d = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00)
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    elif p > 1 - lo:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    else:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
            (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    e = normal_cdf_py(x) - p
    u = e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x - u / (1 + x * u / 2)


def kolmogorov_pvalue(d: float, n: int, terms: int = 100) -> float:
    """Two-sided p-value of a Kolmogorov-Smirnov distance for sample size n.

    Asymptotic Kolmogorov distribution evaluated at (√n + 0.12 + 0.11/√n)·d (Stephens'
    small-sample correction), clipped to [0, 1].
    """
    if n <= 0 or d is None:
        return None
    sn = math.sqrt(n)
    lam = (sn + 0.12 + 0.11 / sn) * d
    if lam < 1e-3:
        return 1.0
    s = sum(2 * (-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam) for j in range(1, terms + 1))
    return min(1.0, max(0.0, s))


def with_normal_ppf(df, p: str, out: str):
    """Add column ``out`` = Φ⁻¹(``p``) to ``df``.

    Acklam's rational approximation followed by one Halley step against ``normal_cdf``
    (double precision). The two stages are separate projections so each expression refers
    to the previous stage's column instead of repeating it.
    """
    a = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
    b = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01)
    c = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
    d = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00)

    def poly(coeffs, x):
        res = F.lit(coeffs[0])
        for k in coeffs[1:]:
            res = res * x + k
        return res

    pc = F.col(p)
    staged = df.withColumns({
        "_q_lo": F.sqrt(-2.0 * F.log(pc)),
        "_q_hi": F.sqrt(-2.0 * F.log(1.0 - pc)),
        "_q": pc - 0.5,
    }).withColumn("_r", F.col("_q") * F.col("_q"))
    ql, qh, q, r = F.col("_q_lo"), F.col("_q_hi"), F.col("_q"), F.col("_r")
    staged = staged.withColumn("_x0", F.when(pc < 0.02425, poly(c, ql) / (poly(d, ql) * ql + 1.0))
                               .when(pc > 1 - 0.02425, -poly(c, qh) / (poly(d, qh) * qh + 1.0))
                               .otherwise(poly(a, r) * q / (poly(b, r) * r + 1.0)))
    x0 = F.col("_x0")
    staged = staged.withColumn("_cdf", normal_cdf(x0))
    staged = staged.withColumn("_u", (F.col("_cdf") - pc) * math.sqrt(2 * math.pi) * F.exp(x0 * x0 / 2.0))
    u = F.col("_u")
    return staged.withColumn(out, x0 - u / (1.0 + x0 * u / 2.0)).drop(
        "_q_lo", "_q_hi", "_q", "_r", "_x0", "_cdf", "_u")


def shapiro_wilk_pvalue(w: float | None, n: int) -> float | None:
    """Royston's (1992, 1995) normalising approximation of the Shapiro-Wilk p-value."""
    if w is None or n < 3:
        return None
    if n == 3:
        return max(0.0, min(1.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))))
    if w >= 1.0:
        return 1.0
    lw = math.log(1.0 - w)
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        if lw >= gamma:
            return 0.0
        mu = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        z = (-math.log(gamma - lw) - mu) / sigma
    else:
        ln = math.log(n)
        mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
        sigma = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
        z = (lw - mu) / sigma
    return 1.0 - normal_cdf_py(z)
