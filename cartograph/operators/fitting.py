"""Maximum-likelihood fits of the load generator's models.

Spark reduces the data to sufficient statistics (count, sum and sum of
squares of prices; counts per hour or minute value); the two-parameter
likelihood is then maximised on those few numbers with Nelder-Mead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _phi(z: float) -> float:
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def nelder_mead(f, start: tuple[float, float], step: tuple[float, float], iterations: int = 2000,
                tolerance: float = 1e-12) -> tuple[float, float]:
    """Minimise ``f`` over two parameters."""
    pts = [list(start), [start[0] + step[0], start[1]], [start[0], start[1] + step[1]]]
    vals = [f(*p) for p in pts]
    for _ in range(iterations):
        order = sorted(range(3), key=lambda i: vals[i])
        pts, vals = [pts[i] for i in order], [vals[i] for i in order]
        if abs(vals[2] - vals[0]) <= tolerance * (abs(vals[0]) + tolerance):
            break
        centroid = [(pts[0][j] + pts[1][j]) / 2 for j in range(2)]
        reflect = [centroid[j] + (centroid[j] - pts[2][j]) for j in range(2)]
        fr = f(*reflect)
        if fr < vals[0]:
            expand = [centroid[j] + 2 * (centroid[j] - pts[2][j]) for j in range(2)]
            fe = f(*expand)
            pts[2], vals[2] = (expand, fe) if fe < fr else (reflect, fr)
        elif fr < vals[1]:
            pts[2], vals[2] = reflect, fr
        else:
            contract = [centroid[j] + 0.5 * (pts[2][j] - centroid[j]) for j in range(2)]
            fc = f(*contract)
            if fc < vals[2]:
                pts[2], vals[2] = contract, fc
            else:
                for i in (1, 2):
                    pts[i] = [pts[0][j] + 0.5 * (pts[i][j] - pts[0][j]) for j in range(2)]
                    vals[i] = f(*pts[i])
    best = min(range(3), key=lambda i: vals[i])
    return pts[best][0], pts[best][1]


def fit_truncated_normal(n: int, s1: float, s2: float, low: float, high: float) -> tuple[float, float]:
    """mu and sigma maximising the likelihood of n values (sum s1, sum of squares s2) on [low, high]."""
    mean = s1 / n
    var = max(s2 / n - mean * mean, 1e-12)

    def nll(mu: float, sigma: float) -> float:
        if sigma <= 0:
            return math.inf
        mass = _phi((high - mu) / sigma) - _phi((low - mu) / sigma)
        if mass <= 0:
            return math.inf
        sq = s2 - 2 * mu * s1 + n * mu * mu
        return n * math.log(sigma) + sq / (2 * sigma * sigma) + n * math.log(mass)

    sd = math.sqrt(var)
    mu, sigma = nelder_mead(nll, (mean, sd), (sd / 4, sd / 4))
    return nelder_mead(nll, (mu, sigma), (sd / 100, sd / 100))


def fit_floored_normal(counts: dict[int, int], upper: int) -> tuple[float, float]:
    """mu, sigma maximising sum c_h log(F(h+1) - F(h)) - n log(F(upper) - F(0))."""
    n = sum(counts.values())
    mean = sum((h + 0.5) * c for h, c in counts.items()) / n
    var = max(sum(((h + 0.5) - mean) ** 2 * c for h, c in counts.items()) / n, 1e-6)

    def nll(mu: float, sigma: float) -> float:
        if sigma <= 0:
            return math.inf
        total = 0.0
        for h, c in counts.items():
            p = _phi((h + 1 - mu) / sigma) - _phi((h - mu) / sigma)
            if p <= 0:
                return math.inf
            total -= c * math.log(p)
        mass = _phi((upper - mu) / sigma) - _phi((0 - mu) / sigma)
        return total + n * math.log(mass) if mass > 0 else math.inf

    sd = math.sqrt(var)
    mu, sigma = nelder_mead(nll, (mean, sd), (sd / 4, sd / 4))
    return nelder_mead(nll, (mu, sigma), (sd / 100, sd / 100))


def price_statistics(prices: DataFrame, column: str, low: float, high: float) -> tuple[int, float, float]:
    """Count, sum and sum of squares of in-range prices, reduced by Spark."""
    p = F.col(column)
    inside = prices.where(p.between(low, high)).select(p.cast("double").alias("x"))
    row = inside.agg(F.count("x"), F.sum("x"), F.sum(F.col("x") * F.col("x"))).first()
    return int(row[0]), float(row[1] or 0.0), float(row[2] or 0.0)


def value_counts(counted: DataFrame, column: str) -> dict[int, int]:
    """Counts per value of a small-domain integer column (hours, minutes), from rows that carry a ``count``."""
    return {int(r[0]): int(r[1]) for r in counted.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("count")).collect()}
