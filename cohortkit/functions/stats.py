"""Statistical column expressions evaluated inside the JVM.

Spark SQL has no Student t distribution, but Spark ships Apache Commons Math,
whose regularized incomplete beta function gives the t tail:

    P(T_df > t) = I_x(df/2, 1/2) / 2        for t > 0, with x = df / (df + t^2)
    P(T_df > t) = 1 - I_x(df/2, 1/2) / 2    for t <= 0

``try_reflect`` calls it per row without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA_CLASS = "org.apache.commons.math3.special.Beta"
_ERF_CLASS = "org.apache.commons.math3.special.Erf"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return F.try_reflect(
        F.lit(_BETA_CLASS), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")


def student_t_upper_tail(t: Column, df: Column) -> Column:
    """P(T_df > t) for Student's t with ``df`` degrees of freedom (may be fractional)."""
    x = df / (df + t * t)
    half = regularized_beta(x, df / F.lit(2.0), F.lit(0.5)) / F.lit(2.0)
    return F.when(t.isNull() | df.isNull(), F.lit(None).cast("double")) \
        .when(t > 0, half).otherwise(F.lit(1.0) - half)


def welch_columns(n_t: Column, mean_t: Column, var_t: Column,
                  n_c: Column, mean_c: Column, var_c: Column,
                  alpha: float = 0.05) -> dict[str, Column]:
    """Welch's unequal-variance t statistic, its degrees of freedom and the
    one-sided p-value for the alternative "target mean > control mean".

    All four results are null when an arm has fewer than two values or both
    variances are zero.
    """
    a = var_t / n_t
    b = var_c / n_c
    defined = (n_t >= 2) & (n_c >= 2) & ((a + b) > 0)
    t = F.when(defined, (mean_t - mean_c) / F.sqrt(a + b))
    df = F.when(defined, (a + b) * (a + b)
                / (a * a / (n_t - F.lit(1)) + b * b / (n_c - F.lit(1))))
    p = F.when(defined, student_t_upper_tail(t, df))
    return {"t": t, "df": df, "p_value": p, "significant": p < F.lit(alpha)}


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z; precise far out in the tail."""
    erfc = F.try_reflect(F.lit(_ERF_CLASS), F.lit("erfc"), z.cast("double") / F.lit(2.0 ** 0.5)).cast("double")
    return F.when(z.isNotNull(), erfc / F.lit(2.0))
