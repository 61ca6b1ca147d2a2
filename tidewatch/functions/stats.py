"""Distribution tails as Column expressions, evaluated on aggregated rows only."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def ks_asymptotic_pvalue(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Two-sided Kolmogorov p-value from distance ``d`` and sample sizes ``n``, ``m``.

    lambda = d * sqrt(n m / (n + m)); p = 2 * sum_{k=1..terms} (-1)^(k-1) exp(-2 k^2 lambda^2),
    1 when lambda < 0.2, clipped to [0, 1].
    """
    n = n.cast("double")
    m = m.cast("double")
    lam = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, 1.0).otherwise(-1.0)
        * F.exp(-2.0 * k * k * lam * lam),
    )
    p = F.when(lam < 0.2, F.lit(1.0)).otherwise(2.0 * series)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def chi2_upper_tail(chi2: Column, dof: Column) -> Column:
    """P(X >= chi2) for a chi-square variable with ``dof`` degrees of freedom.

    Uses the regularised upper incomplete gamma function Q(dof/2, chi2/2)
    from commons-math3, which ships with Spark; it runs once per
    aggregated (group, feature) row, never per event.
    """
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof.cast("double") / 2.0),
        (chi2.cast("double") / 2.0),
    ).cast("double")
    return F.when(chi2 <= 0, F.lit(1.0)).otherwise(q)


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """A uniform number in [0, 1) determined by the seed and the row's key.

    Built from xxhash64 of the key, so the value does not depend on how the
    table is partitioned or ordered, unlike ``rand()``.
    """
    h = F.xxhash64(F.lit(int(seed)), *keys)
    # Keep 53 bits of the hash and scale to [0, 1).
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def seeded_normal(seed: int, mean: float, sd: float, *keys: Column) -> Column:
    """A normal draw via Box-Muller from two seeded uniforms of the row's key."""
    u1 = seeded_uniform(seed, F.lit("n1"), *keys)
    u2 = seeded_uniform(seed, F.lit("n2"), *keys)
    z = F.sqrt(-2.0 * F.log(1.0 - u1)) * F.cos(2.0 * 3.141592653589793 * u2)
    return F.lit(mean) + F.lit(sd) * z


def ks_exact_pvalue_numpy(d: float, n: int, m: int) -> float:
    """Exact two-sided P(D >= d) for samples of sizes n and m without ties.

    Counts the monotone lattice paths from (0, 0) to (n, m) that stay
    strictly inside the band |i/n - j/m| < d, row by row: inside the band
    the cells of a row form one interval, so each row is a cumulative sum
    of the previous row over that interval. Rows are rescaled to stay in
    floating range and the scale is carried as a logarithm. Accurate to
    about 1e-15 absolute (smaller p-values come out as 0).
    """
    if n <= 0 or m <= 0:
        return 1.0
    # A lattice point is inside when |i m - j n| < d n m; with integer
    # |i m - j n| that is |i m - j n| < ceil(d n m), up to float error in d.
    dnm = d * n * m
    c = math.ceil(dnm - 1e-9 * max(1.0, dnm))
    if c <= 0:
        return 1.0
    row = np.zeros(m + 1)
    log_scale = 0.0
    j = np.arange(m + 1)
    for i in range(n + 1):
        inside = np.abs(i * m - j * n) < c
        if i == 0:
            row = np.where(inside, 1.0, 0.0)
            # Cells after a blocked cell cannot be reached along row 0.
            blocked = np.cumsum(~inside) > 0
            row[blocked] = 0.0
        else:
            row = np.where(inside, row, 0.0)
            lo = int(np.argmax(inside)) if inside.any() else m + 1
            hi = m + 1 - int(np.argmax(inside[::-1])) if inside.any() else 0
            new = np.zeros(m + 1)
            new[lo:hi] = np.cumsum(row[lo:hi])
            row = new
        top = row.max()
        if top <= 0:
            return 1.0
        row /= top
        log_scale += math.log(top)
    log_inside = math.log(row[m]) + log_scale if row[m] > 0 else -math.inf
    log_total = math.lgamma(n + m + 1) - math.lgamma(n + 1) - math.lgamma(m + 1)
    p = 1.0 - math.exp(log_inside - log_total)
    return min(1.0, max(0.0, p))


#: Above this distance in steps of 1/n, the series is as good as the matrix (an error of about 1/n^2).
_MATRIX_STEPS = 250


def _kolmogorov_matrix(d: float, n: int) -> float:
    """P(D < d) for n draws, by powers of the transition matrix of Marsaglia, Tsang and Wang (2003)."""
    k = int(n * d) + 1
    size, h = 2 * k - 1, k - n * d
    steps = np.arange(size)[:, None] - np.arange(size)[None, :] + 1
    log_fact = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, size + 1)))))
    inverse = np.where(steps >= 0, np.exp(-log_fact[np.maximum(steps, 0)]), 0.0)
    edge = h ** np.arange(1, size + 1) * np.exp(-log_fact[1:])
    inverse[:, 0] -= edge
    inverse[-1, :] -= edge[::-1]
    if h > 0.5:
        inverse[-1, 0] += (2 * h - 1) ** size * np.exp(-log_fact[size])
    result, power, log_scale, power_scale, left = np.eye(size), inverse, 0.0, 0.0, n
    while left:
        if left & 1:
            result, log_scale = result @ power, log_scale + power_scale
        power, power_scale, left = power @ power, 2 * power_scale, left >> 1
        for_power, for_result = np.abs(power).max(), np.abs(result).max()
        power, power_scale = power / for_power, power_scale + math.log(for_power)
        result, log_scale = result / for_result, log_scale + math.log(for_result)
    inside = result[k - 1, k - 1]
    return math.exp(math.log(inside) + log_scale + math.lgamma(n + 1) - n * math.log(n)) if inside > 0 else 0.0


def _kolmogorov_series(d: float, n: int) -> float:
    """P(D < d) for many draws, by the expansion of Pelz and Good (1976) in powers of 1 / sqrt(n)."""
    z = d * math.sqrt(n)
    z2, whole = z * z, np.arange(-30, 31)
    a, b = (math.pi * (whole + 0.5)) ** 2, (math.pi * whole) ** 2
    at, of = np.exp(-a / (2 * z2)), np.exp(-b / (2 * z2))
    root = math.sqrt(math.pi / 2)
    terms = (
        root / z * at.sum(),
        root / (6 * z ** 4) * ((a - z2) * at).sum(),
        root / (72 * z ** 7) * ((6 * z ** 6 + 2 * z ** 4 + a * (2 * z ** 4 - 5 * z2) + a ** 2 * (1 - 2 * z2)) * at).sum()
        - root / (36 * z ** 3) * (b * of).sum(),
        root / (6480 * z ** 10) * ((a ** 3 * (5 - 30 * z2) + a ** 2 * (212 * z ** 4 - 60 * z2) + a * (135 * z ** 4 - 96 * z ** 6)
                                    - 30 * z ** 6 - 90 * z ** 8) * at).sum()
        + root / (108 * z ** 6) * ((3 * b * z2 - b ** 2) * of).sum())
    return sum(term / n ** (power / 2) for power, term in enumerate(terms))


def kolmogorov_pvalue(d: float, n: int) -> float:
    """P(D >= d) for the largest distance D between n independent draws and their own continuous distribution.

    Exact for the finite n up to about 1e-9. Values below 1e-10 may be given as 0.
    """
    if n * d <= 0.5:
        return 1.0
    if d >= 1 or n * d * d > 12:
        return 0.0
    if n * d * d > 4:  # twice the one-sided tail, as both sides at once are negligible here
        return 2 * math.exp(-(6 * n * d + 1) ** 2 / (18 * n)) if n > 1_000_000 else min(1.0, 2 * _one_sided_tail(d, n))
    inside = _kolmogorov_matrix(d, n) if n * d < _MATRIX_STEPS else _kolmogorov_series(d, n)
    return min(1.0, max(0.0, 1 - inside))


def _one_sided_tail(d: float, n: int) -> float:
    """P(D+ >= d) for n draws, by Smirnov's sum."""
    j = np.arange(int(n * (1 - d)) + 1, dtype=float)
    log_factorial = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, n + 1)))))
    some = j.astype(int)
    rest = np.maximum(1 - d - j / n, 0)
    with np.errstate(divide="ignore"):
        terms = log_factorial[n] - log_factorial[some] - log_factorial[n - some] + (n - j) * np.log(rest) + (j - 1) * np.log(d + j / n)
    return float(d * np.exp(terms).sum())


EXACT_KS_LIMIT = 10_000


def ks_exact_pvalue(d: Column, n: Column, m: Column, limit: int = EXACT_KS_LIMIT) -> Column:
    """Two-sided KS p-value for the finite sample sizes, on aggregated rows (one per group).

    Up to ``limit`` values in each sample it counts the ways to divide them; beyond, it is that of
    n m / (n + m) draws against their own distribution.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def exact(ds: pd.Series, ns: pd.Series, ms: pd.Series) -> pd.Series:
        out = []
        for dv, nv, mv in zip(ds, ns, ms):
            if pd.isna(dv):
                out.append(None)
            elif max(int(nv), int(mv)) > limit and min(int(nv), int(mv)) > 0:
                out.append(kolmogorov_pvalue(float(dv), max(1, round(int(nv) * int(mv) / (int(nv) + int(mv))))))
            else:
                out.append(ks_exact_pvalue_numpy(float(dv), int(nv), int(mv)))
        return pd.Series(out, dtype="float64")

    return exact(d, n.cast("long"), m.cast("long"))


def ks_pvalue(d: Column, n: Column, m: Column, method: str = "asymptotic") -> Column:
    """KS p-value by ``method``: 'asymptotic', or 'exact' (also 'auto') for the sizes at hand (see ``ks_exact_pvalue``)."""
    if method == "asymptotic":
        return ks_asymptotic_pvalue(d, n, m)
    if method in ("exact", "auto"):
        return ks_exact_pvalue(d, n, m)
    raise ValueError(f"unknown KS p-value method: {method}")
