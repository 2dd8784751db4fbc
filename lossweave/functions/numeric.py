"""Probability functions as Spark Column expressions.

Everything here compiles into whole-stage code: densities, the standard normal distribution
function, and reproducible normal noise keyed by row identity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_LOG_TWO_PI = 0.5 * math.log(2.0 * math.pi)
_SQRT_HALF = math.sqrt(0.5)

# Chebyshev coefficients of the complementary error function approximation
# erfc(x) ~ t * exp(-x^2 + P(t)), t = 1 / (1 + x / 2), fractional error below 1.2e-7 for x >= 0
# (Press et al., Numerical Recipes, section 6.2), constant term first.
ERFC_COEFFS = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)


def _erfc_nonneg(x: Column) -> Column:
    """erfc(x) for x >= 0."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    poly = F.lit(ERFC_COEFFS[-1])
    for coeff in reversed(ERFC_COEFFS[:-1]):
        poly = F.lit(coeff) + t * poly
    return t * F.exp(-x * x + poly)


def erfc(x: Column) -> Column:
    """Complementary error function; relative error below 1.2e-7 everywhere.

    Uses erfc(-x) = 2 - erfc(x) in the branch-free form 1 + sign(x) (erfc(|x|) - 1), so the
    polynomial appears once in the generated code.  Products of many distribution functions
    then stay small enough for the JVM to compile the generated method.
    """
    return F.lit(1.0) + F.signum(x) * (_erfc_nonneg(F.abs(x)) - F.lit(1.0))


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function Phi(z)."""
    return F.lit(0.5) * erfc(-z * F.lit(_SQRT_HALF))


def normal_sf(z: Column) -> Column:
    """Upper tail 1 - Phi(z), accurate far into the tail."""
    return F.lit(0.5) * erfc(z * F.lit(_SQRT_HALF))


def normal_log_density(x: Column, mu: Column, sigma: Column) -> Column:
    """ln Normal(x; mu, sigma) with sigma a standard deviation."""
    z = (x - mu) / sigma
    return F.lit(-HALF_LOG_TWO_PI) - F.log(sigma) - F.lit(0.5) * z * z


def inv_gamma_log_density(v: Column, shape: float, scale: float) -> Column:
    """ln InvGamma(v; a, b) = a ln b - ln Gamma(a) - (a + 1) ln v - b / v."""
    const = shape * math.log(scale) - math.lgamma(shape)
    return F.lit(const) - F.lit(shape + 1.0) * F.log(v) - F.lit(scale) / v


def log_normal_density_sum(values: Column, mean: float, sd: float) -> Column:
    """Sum over an array column of ln Normal(x; mean, sd)."""
    const = -HALF_LOG_TWO_PI - math.log(sd)
    return F.aggregate(
        values, F.lit(0.0),
        lambda acc, x: acc + F.lit(const) - F.lit(0.5) * ((x - F.lit(mean)) / F.lit(sd)) ** 2,
    )


def keyed_normal(seed: int, stream: str, *keys: Column | str) -> Column:
    """A standard normal value that depends only on (seed, stream, keys).

    Two 64-bit hashes of the key give two uniforms of 53 bits, as many as a double holds, and the
    Box-Muller transform turns them into a normal: tails reach beyond eight deviations.
    Unlike ``randn``, the value does not depend on partitioning or
    row order, so a task re-run after a lost executor reproduces it exactly, and two columns
    computed from the same key agree bit for bit.  Each operator uses its own ``stream`` so
    their noise is independent.
    """
    first = F.xxhash64(F.lit(int(seed)), F.lit(stream), *[F.col(k) if isinstance(k, str) else k
                                                            for k in keys])
    u1, u2 = ((F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(2.0**53)
              for h in (first, F.xxhash64(first)))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
