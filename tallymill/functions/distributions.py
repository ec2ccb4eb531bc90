"""Normal and log-normal distributions as column expressions, since Spark has no built-in error function."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, log, try_divide, when

# Hart's (1968) rational approximation of the normal tail, highest power first. Absolute error is below 1e-15.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_UNDERFLOW_THRESHOLD = 40.0


def normal_cdf(x: Column | float, mean: Column, std: Column) -> Column:
    """Return P(X <= x), or null if ``std`` is zero."""
    return standard_normal_cdf(try_divide(x - mean, std))


def normal_survival(x: Column | float, mean: Column, std: Column) -> Column:
    """Return P(X > x), avoiding the catastrophic cancellation in ``1 - CDF``."""
    return standard_normal_cdf(try_divide(mean - x, std))


def normal_quantile(p: float, mean: Column, std: Column) -> Column:
    """Return the inverse CDF at ``p``, or null if ``std`` is zero."""
    return when(std > 0, mean + std * NormalDist().inv_cdf(p))


def standard_normal_cdf(z: Column) -> Column:
    """Return P(Z <= z) for a standard normal Z."""
    abs_z = least(F.abs(z), lit(_TAIL_UNDERFLOW_THRESHOLD))
    tail = (
        exp(-abs_z * abs_z / 2)
        * _polynomial(_TAIL_NUMERATOR, abs_z)
        / _polynomial(_TAIL_DENOMINATOR, abs_z)
    )
    return F.abs((z > 0).cast("double") - tail)


def lognormal_cdf(
    x: Column, shape: Column | float, loc: Column | float, scale: Column | float
) -> Column:
    """Return P(X <= x), where ln(X - loc) is normal with mean ln(scale) and standard deviation ``shape``."""
    return when(x <= loc, 0.0).otherwise(
        standard_normal_cdf(log((x - loc) / scale) / shape)
    )


def lognormal_density(
    x: Column, shape: Column | float, loc: Column | float, scale: Column | float
) -> Column:
    """Return the log-normal PDF, parameterized as in :func:`lognormal_cdf`."""
    z = log((x - loc) / scale) / shape
    return when(x <= loc, 0.0).otherwise(
        exp(-z * z / 2) / ((x - loc) * shape * math.sqrt(math.tau))
    )


def _polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )
