"""Distribution tails for significance tests, computed by the maths library that Spark ships.

They are applied to already aggregated rows (one per experiment or offer bucket), never
to raw events. A statistic that is NULL or NaN has no p-value.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _special(function: str, *arguments: Column) -> Column:
    """A static function of org.apache.commons.math3.special, called in the executors' JVM."""
    name, method = function.split(".")
    values = [a.cast("double") for a in arguments]
    known = F.lit(True)
    for value in values:
        known = known & value.isNotNull() & ~F.isnan(value)
    call = F.reflect(F.lit(f"org.apache.commons.math3.special.{name}"), F.lit(method), *values)
    return F.when(known, call.cast("double"))


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def normal_p_value(z: Column | str) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return _special("Erf.erfc", F.abs(_column(z)) / F.sqrt(F.lit(2.0)))


def t_p_value(t: Column | str, df: Column | str) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    t, df = _column(t), _column(df)
    return _special("Beta.regularizedBeta", df / (df + t * t), df / 2, F.lit(0.5))


def chi_square_p_value(x: Column | str, dof: Column | str) -> Column:
    """P(X >= x) for chi-square with ``dof`` degrees of freedom."""
    return _special("Gamma.regularizedGammaQ", _column(dof) / 2, _column(x) / 2)
