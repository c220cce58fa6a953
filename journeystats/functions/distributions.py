"""Tail probabilities as Spark columns.

Spark SQL has no distribution functions, but it ships Apache Commons Math,
whose special functions are called through ``try_reflect``. The p-values so
stay lazy, run on the executors and give null (not an error) for undefined
input such as a null statistic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _col(c: Column | str | float | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def chi2_upper_tail(x: Column | str, df: Column | str | int) -> Column:
    """P(X >= x) for a chi-square variable with ``df`` degrees of freedom."""
    x, df = _col(x), _col(df)
    return F.when(df > 0, _call(_GAMMA, "regularizedGammaQ", df / 2.0, x / 2.0))


def f_upper_tail(f: Column | str, d1: Column | str | int, d2: Column | str | int) -> Column:
    """P(X >= f) for an F variable with (``d1``, ``d2``) degrees of freedom."""
    f, d1, d2 = _col(f), _col(d1), _col(d2)
    return F.when(
        (d1 > 0) & (d2 > 0),
        _call(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0),
    )


def student_t_two_sided(t: Column | str, df: Column | str | int) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = _col(t), _col(df)
    return F.when(df > 0, _call(_BETA, "regularizedBeta", df / (df + t * t), df / 2.0, F.lit(0.5)))


def normal_two_sided(z: Column | str) -> Column:
    """P(|Z| >= |z|) for a standard normal variable."""
    z = _col(z)
    return _call(_ERF, "erfc", F.abs(z) / math.sqrt(2.0))


def log_gamma(x: Column | str) -> Column:
    """ln Gamma(x) for x > 0, for the Poisson log-likelihood of fractional responses.

    Stirling's series at x + 8, taken back by the recurrence: plain arithmetic, since it is needed for every row.
    """
    x = _col(x).cast("double")
    z = x + 8.0
    series = F.lit(0.0)
    for divisor in (1188.0, -1680.0, 1260.0, -360.0, 12.0):  # of the terms in 1/z^9, 1/z^7, ..., 1/z
        series = series / (z * z) + 1.0 / divisor
    steps = sum((F.log(x + float(i)) for i in range(1, 8)), F.log(x))
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2.0 * math.pi) + series / z - steps
