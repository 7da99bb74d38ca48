"""Statistical column expressions that stay inside the JVM.

Spark has no Student t distribution and its ``corr`` raises on a constant
column under ANSI mode, so these helpers build the needed statistics from
built-in aggregates and the regularized incomplete beta function shipped
with Spark (Apache Commons Math).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96


def round_exact(col: Column, digits: int = 2) -> Column:
    """Round by the exact binary value of the double, ties to even.

    ``F.round`` rounds the shortest decimal text half up (2.675 gives 2.68);
    the study rounds the true binary value (2.675 is 2.67499.. and gives
    2.67; the exact tie 0.125 gives 0.12).  ``format_number`` with a plain
    pattern does exactly that.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    text = F.call_function("format_number", col, F.lit(pattern))
    return F.when(col.isNull() | F.isnan(col), F.lit(None).cast("double")) \
        .otherwise(text.cast("double"))


def fixed_decimals(col: Column, digits: int = 3) -> Column:
    """Text of a double with exactly ``digits`` decimals (exact binary value)."""
    return F.call_function("format_number", col, F.lit("0." + "0" * digits))


def clamp(col: Column, lo: float, hi: float) -> Column:
    """Limit to [lo, hi], keeping NULL (``greatest`` alone skips NULLs)."""
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def finite_or_null(col: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(col.isNull() | F.isnan(col)
                  | (F.abs(col) == F.lit(float("inf"))),
                  F.lit(None).cast("double")).otherwise(col)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student t tail probability, fractional degrees of freedom.

    p = I_x(df/2, 1/2) with x = df / (df + t^2), the regularized incomplete
    beta function evaluated in the JVM.
    """
    x = (df / (df + t * t)).cast("double")
    beta = F.reflect(F.lit("org.apache.commons.math3.special.Beta"),
                     F.lit("regularizedBeta"), x,
                     (df / 2.0).cast("double"), F.lit(0.5)).cast("double")
    bad = t.isNull() | df.isNull() | F.isnan(t) | F.isnan(df) | (df <= 0)
    return F.when(bad, F.lit(None).cast("double")).otherwise(clamp(beta, 0.0, 1.0))


def _pair_mask(x: Column, y: Column) -> tuple[Column, Column]:
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over complete pairs; NULL for fewer than 2 pairs or a constant side."""
    xm, ym = _pair_mask(x, y)
    r = F.try_divide(F.covar_samp(xm, ym),
                     F.stddev_samp(xm) * F.stddev_samp(ym))
    return clamp(r, -1.0, 1.0)


def pair_count(x: Column, y: Column) -> Column:
    """Number of rows where both columns are non-null."""
    return F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))


def share(cond: Column, among: Column | None = None) -> Column:
    """Share of rows meeting ``cond`` among rows where ``among`` holds."""
    base = F.lit(True) if among is None else among
    return F.avg(F.when(base, cond.cast("int")))


def one_sample_t(mean: Column, sd: Column, n: Column) -> Column:
    """t = mean / (sd / sqrt(n)); NULL when n < 2 or sd = 0."""
    return F.when((n >= 2) & (sd > 0), mean / (sd / F.sqrt(n.cast("double"))))


def wilson_bounds(p: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Wilson score interval of a proportion; NULL when n = 0 or p is NULL."""
    nd = n.cast("double")
    ok = p.isNotNull() & n.isNotNull() & (n > 0)
    centre = p + z * z / (2 * nd)
    half = z * F.sqrt(p * (1 - p) / nd + z * z / (4 * nd * nd))
    denom = 1 + z * z / nd
    return (F.when(ok, (centre - half) / denom),
            F.when(ok, (centre + half) / denom))



def t_two_sided_p_sql(t: str, df: str, steps: int = 4000) -> str:
    """DuckDB expression of the two-sided Student t tail for SQL statements.

    With s = sqrt(df) tan(theta) the tail integral is the integral of
    cos(theta)^(df - 1) from atan(|t| / sqrt(df)) to pi/2, evaluated by
    Simpson's rule over ``steps`` intervals in a correlated subquery.
    """
    lo = f"atan(abs({t}) / sqrt({df}))"
    h = f"((pi() / 2 - {lo}) / {steps})"
    weight = f"CASE WHEN i = 0 OR i = {steps} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    return (f"(SELECT CASE WHEN {t} IS NULL OR {df} IS NULL OR {df} <= 0 THEN NULL ELSE "
            f"2 * exp(lgamma(({df} + 1) / 2) - lgamma({df} / 2)) / sqrt(pi()) * {h} / 3 * "
            f"sum({weight} * pow(greatest(cos(least({lo} + i * {h}, pi() / 2)), 0), {df} - 1)) "
            f"END FROM range(0, {steps} + 1) r(i))")
