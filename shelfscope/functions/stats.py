"""Two-sample statistics as column expressions over aggregated rows.

The facts are first reduced to ``(n, mean, sample variance)`` per group and
arm; every statistic is then a column of that small aggregate. Distribution
functions come from Apache Commons Math, which ships with Spark, through
``try_reflect`` (NULL in, NULL out).
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL, TREATMENT = "CONTROL", "TREATMENT"


def _d(x: Column) -> Column:
    return x.cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)
    ).cast("double")


def erf(x: Column) -> Column:
    return F.try_reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erf"), _d(x)).cast("double")


def normal_cdf(x: Column) -> Column:
    return F.lit(0.5) * (F.lit(1.0) + erf(x / F.lit(math.sqrt(2.0))))


def normal_quantile(p: float) -> float:
    return NormalDist().inv_cdf(p)


def student_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail of Student's t with real-valued degrees of freedom."""
    x = F.try_divide(df, df + t * t)
    return regularized_beta(x, df / F.lit(2.0), F.lit(0.5))


def arm_moments(
    df: DataFrame,
    by: list[str],
    value: str,
    arm: str = "variant",
    treatment: str = TREATMENT,
    control: str = CONTROL,
) -> DataFrame:
    """Per group: count, mean and sample variance of ``value`` in each arm, in one pass."""
    aggs = []
    for tag, label in (("t", treatment), ("c", control)):
        v = F.when(F.col(arm) == F.lit(label), F.col(value).cast("double"))
        aggs += [F.count(v).alias(f"n_{tag}"), F.avg(v).alias(f"m_{tag}"), F.var_samp(v).alias(f"v_{tag}")]
    return df.groupBy(*by).agg(*aggs)


def welch(nt="n_t", nc="n_c", mt="m_t", mc="m_c", vt="v_t", vc="v_c") -> dict[str, Column]:
    """Welch's unequal-variance t-test, treatment minus control.

    Returns diff, lift_pct, se, t_stat, df, p_value, ci_low, ci_high (normal
    1.96 interval) and cohens_d (pooled as the plain mean of the two variances).
    Anything that needs two values per arm is NULL when an arm has fewer.
    """
    n_t, n_c, m_t, m_c, v_t, v_c = (F.col(x) for x in (nt, nc, mt, mc, vt, vc))
    ok = (n_t >= 2) & (n_c >= 2)
    a = F.try_divide(v_t, _d(n_t))
    b = F.try_divide(v_c, _d(n_c))
    se = F.when(ok, F.sqrt(a + b))
    diff = m_t - m_c
    t = F.try_divide(diff, se)
    dof = F.try_divide(
        F.pow(se, 4), F.try_divide(a * a, _d(n_t - 1)) + F.try_divide(b * b, _d(n_c - 1))
    )
    p = F.when(t.isNotNull() & dof.isNotNull(), student_two_sided_p(t, dof))
    d = F.when(ok, F.try_divide(diff, F.sqrt((v_t + v_c) / F.lit(2.0))))
    return {
        "diff": diff,
        "lift_pct": F.lit(100.0) * F.try_divide(diff, m_c),
        "se": se,
        "t_stat": t,
        "df": dof,
        "p_value": p,
        "ci_low": diff - F.lit(1.96) * se,
        "ci_high": diff + F.lit(1.96) * se,
        "cohens_d": d,
    }


def welch_table(moments: DataFrame, by: list[str]) -> DataFrame:
    """The standard effect table from :func:`arm_moments` output."""
    w = welch()
    return moments.select(
        *by,
        F.col("n_c").alias("n_control"),
        F.col("n_t").alias("n_treatment"),
        F.col("m_c").alias("mean_control"),
        F.col("m_t").alias("mean_treatment"),
        w["diff"].alias("diff"),
        w["lift_pct"].alias("lift_pct"),
        w["t_stat"].alias("t_stat"),
        w["df"].alias("df"),
        w["p_value"].alias("p_value"),
        w["ci_low"].alias("ci_low"),
        w["ci_high"].alias("ci_high"),
        w["cohens_d"].alias("cohens_d"),
    )
