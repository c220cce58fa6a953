"""Regression on categorical factors: treatment coding, logit and Poisson models.

With factor covariates a model depends on the data only through per-cell
sufficient statistics (counts and response sums per combination of levels).
Spark aggregates the rows to those cells. The fits then run on that table:
closed form for the one-factor logit, iteratively reweighted least squares for
Poisson, exactly as maximum likelihood on the raw rows would give.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journeystats.functions.distributions import chi2_upper_tail, log_gamma, normal_two_sided
from journeystats.operators.factor_cells import Cells, equations, fitted, solve

Z95 = 1.959964  # two-sided 95% normal quantile used for all Wald bounds


def treatment_dummies(df: DataFrame, key: str, factors: Mapping[str, str]) -> DataFrame:
    """Long treatment-coded indicators: one row per (key, term) for every non-baseline level.

    ``factors`` maps each factor column to its baseline level. Terms are
    ``factor=LEVEL``; value is 1.0 for the row's level, 0.0 for the others and
    null when the row's factor is null. The levels are found within the same plan.
    """
    parts = []
    for factor, baseline in factors.items():
        level = F.col(factor).cast("string")
        others = df.where(level != baseline).select(level.alias("_level")).distinct()
        listed = df.select(key, level.alias("_own")).withColumn("_levels", others.agg(F.sort_array(F.collect_list("_level"))).scalar())
        terms = F.transform("_levels", lambda x: F.struct(
            F.concat(F.lit(f"{factor}="), x).alias("term"), (F.col("_own") == x).cast("double").alias("value")))
        parts.append(listed.select(key, F.explode(terms).alias("_t")).select(key, "_t.term", "_t.value"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- logit on one factor


def logit_cells(df: DataFrame, factor: str, outcome: str) -> DataFrame:
    """Per level: a = rows with outcome 1, b = rows with outcome 0."""
    return df.groupBy(factor).agg(
        F.sum(F.when(F.col(outcome) == 1, 1).otherwise(0)).cast("long").alias("a"),
        F.sum(F.when(F.col(outcome) == 0, 1).otherwise(0)).cast("long").alias("b"),
    )


def logit_one_factor(cells: DataFrame, factor: str, baseline: str) -> DataFrame:
    """Maximum-likelihood logit of the outcome on treatment dummies of one factor.

    The fit has a closed form in the cell counts: intercept ln(a0/b0), a level's
    term ln(a/b) - ln(a0/b0), standard errors sqrt(sum of 1/count). Rows:
    ``term`` (intercept, then each other level), estimate, std_error, z,
    two-sided p_value, odds_ratio and 95% Wald bounds. A zero count makes the
    row null.
    """
    everything = Window.partitionBy(F.lit(0))
    is_base = F.col(factor) == F.lit(baseline)
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    t = cells.select(
        factor, a.alias("_a"), b.alias("_b"),
        F.max(F.when(is_base, a)).over(everything).alias("_a0"),
        F.max(F.when(is_base, b)).over(everything).alias("_b0"),
    ).where(F.col("_a0").isNotNull())
    ok0 = (F.col("_a0") > 0) & (F.col("_b0") > 0)
    ok = ok0 & (F.col("_a") > 0) & (F.col("_b") > 0)
    base_est = F.log(F.col("_a0") / F.col("_b0"))
    base_se = F.sqrt(1.0 / F.col("_a0") + 1.0 / F.col("_b0"))
    is_base = F.col(factor) == F.lit(baseline)
    estimate = F.when(is_base & ok0, base_est).when(~is_base & ok, F.log(F.col("_a") / F.col("_b")) - base_est)
    se = F.when(is_base & ok0, base_se).when(~is_base & ok, F.sqrt(base_se * base_se + 1.0 / F.col("_a") + 1.0 / F.col("_b")))
    z = estimate / se
    out = t.select(
        F.when(is_base, F.lit("intercept")).otherwise(F.col(factor)).alias("term"),
        estimate.alias("estimate"),
        se.alias("std_error"),
        z.alias("z"),
        normal_two_sided(z).alias("p_value"),
        F.exp(estimate).alias("odds_ratio"),
        F.exp(estimate - Z95 * se).alias("ci_lower"),
        F.exp(estimate + Z95 * se).alias("ci_upper"),
    )
    return out


def logit_fit_statistics(cells: DataFrame) -> DataFrame:
    """Observations, df, log-likelihood, deviance, null deviance and Pearson chi-square of the one-factor logit.

    With p = a/(a + b) per level the fitted model is saturated in the levels,
    so every statistic is a sum over cells (0 ln 0 = 0).
    """
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    m = a + b
    p = a / m

    def xlogy(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log(y)).otherwise(F.lit(0.0))

    kept = cells.where(m > 0)
    s = kept.agg(
        F.sum(m).alias("n"),
        F.count(F.lit(1)).alias("k"),
        F.sum(xlogy(a, p) + xlogy(b, 1.0 - p)).alias("ll"),
        F.sum(a).alias("A"),
        # (y - p)^2 / (p (1 - p)) summed over a level's rows is m when 0 < p < 1
        F.sum(F.when((p > 0) & (p < 1), m).otherwise(F.lit(0.0))).alias("pearson"),
    )
    rate = F.col("A") / F.col("n")
    null_ll = xlogy(F.col("A"), rate) + xlogy(F.col("n") - F.col("A"), 1.0 - rate)
    return s.where(F.col("n") > 0).select(
        F.col("n").cast("long").alias("n_obs"),
        (F.col("k") - 1).cast("long").alias("df_model"),
        (F.col("n") - F.col("k")).cast("long").alias("df_resid"),
        F.col("ll").alias("log_likelihood"),
        (-2.0 * F.col("ll")).alias("deviance"),
        (-2.0 * null_ll).alias("null_deviance"),
        F.col("pearson").alias("pearson_chi2"),
    )


# ---------------------------------------------------------------- Poisson


def poisson_cells(df: DataFrame, response: str, factors: Sequence[str]) -> DataFrame:
    """Per combination of factor levels: rows, response sum and the per-row terms the fit statistics need."""
    y = F.col("_y_")
    # Reflection is not allowed inside an aggregate, so ln Gamma(y + 1) is a column first.
    rows = df.select(*factors, F.col(response).cast("double").alias("_y_")).withColumn("_lg_", log_gamma(F.col("_y_") + 1.0))
    return rows.groupBy(*factors).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        F.sum(y).alias("_y"),
        F.sum(y * y).alias("_y2"),
        F.sum(F.when(y > 0, y * F.log(y)).otherwise(F.lit(0.0))).alias("_ylogy"),
        F.sum("_lg_").alias("_lgamma"),
    )


def glm_fit(df: DataFrame, response: str, baselines: Mapping[str, str], family: str = "poisson") -> dict:
    """Generalized linear model of ``response`` on treatment dummies of factor columns.

    ``baselines`` maps each factor to its baseline level; rows with a null
    factor or a null/NaN response must already be removed. ``family`` is
    ``"poisson"`` (log link; fractional responses allowed) or ``"binomial"``
    (logit link; 0/1 response). Dispersion is 1 and the covariance is the
    inverse information.

    A term without a single finite maximum-likelihood value is null: its level has only responses of 0 (or, for
    binomial, only 1), or always occurs together with others, or the baseline does. Rows whose fitted mean tends
    to such a limit are left out; all other terms keep the values that they tend to.

    Returns a dict of term names, estimates, standard errors, rows of each term's level and fit statistics.
    """
    if family not in ("poisson", "binomial"):
        raise ValueError("family must be 'poisson' or 'binomial'")
    cells = Cells(poisson_cells(df, response, list(baselines)), baselines)
    size = len(cells.terms)
    result = {"terms": cells.terms, "estimates": dict.fromkeys(cells.terms, (None, None)), "stats": None}
    total, rows = cells.sums(lambda c: [c["_y"].sum(), c["_n"].sum()]) or (0.0, 0.0)
    result["rows"] = dict(zip(cells.terms, [int(rows), *cells.rows_of], strict=True))
    if not total or (family == "binomial" and total == rows):
        return result
    overall = total / rows
    gone: list[np.ndarray] = []  # steps in which some cells' means went on towards a limit

    def mean_of(eta: np.ndarray) -> np.ndarray:
        return np.exp(eta) if family == "poisson" else 1.0 / (1.0 + np.exp(-eta))

    def leaving(c: pd.DataFrame, design: np.ndarray, change: np.ndarray) -> np.ndarray:
        """Cells without a finite fit move by one whole unit in every step, for ever."""
        moved, y = fitted(design, change), c["_y"].to_numpy()
        return ((y == 0) & (moved < -0.5)) | ((family == "binomial") & (y == c["_n"].to_numpy()) & (moved > 0.5))

    def kept(c: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        design = cells.design(c)
        stay = ~np.any([leaving(c, design, g) for g in gone], axis=0) if gone else np.ones(len(c), bool)
        return c[stay], design[stay]

    def step(c: pd.DataFrame, terms: np.ndarray | None, change: np.ndarray | None) -> list:
        c, design = kept(c)
        n, mean = c["_n"].to_numpy(), (c["_y"] / c["_n"]).to_numpy()
        eta = fitted(design, terms) if terms is not None else None
        mu = mean_of(eta) if terms is not None else (mean + overall) / 2
        if eta is None:
            eta = np.log(mu) if family == "poisson" else np.log(mu / (1 - mu))
        weight = mu if family == "poisson" else mu * (1 - mu)
        out = leaving(c, design, change) if change is not None else np.zeros(len(c), bool)
        unsteady = (np.abs(fitted(design, change)) > 1e-7) & ~out if change is not None else ~out
        return [*equations(design, size, n * weight, eta + (mean - mu) / weight), int(unsteady.sum()), int(out.sum())]

    terms = change = None
    for _ in range(200):  # each step about squares the error, so the one after a steady step is exact
        left, right, unsteady, leaves = cells.sums(lambda c, t=terms, d=change: step(c, t, d))
        if not unsteady and leaves:
            gone.append(change)
            change = None
            continue
        new, inverse, known = solve(left, right)
        if not unsteady:
            break
        terms, change = new, new - (terms if terms is not None else 0.0)
    else:
        raise RuntimeError("the model has not converged")
    for j, term in enumerate(cells.terms):
        if known[j] and left[j, j] > 0:
            result["estimates"][term] = (float(new[j]), math.sqrt(inverse[j, j]))

    n, total = cells.sums(lambda c: [x[k].sum() for x in [kept(c)[0]] for k in ("_n", "_y")])
    overall = total / n

    def statistics(c: pd.DataFrame) -> list:
        c, design = kept(c)
        m, y, y2 = (c[k].to_numpy() for k in ("_n", "_y", "_y2"))
        mu = mean_of(fitted(design, new))
        if family == "poisson":
            fit = y * np.log(mu)
            return [
                (fit - m * mu - c["_lgamma"]).sum(), (y * np.log(overall) - m * overall - c["_lgamma"]).sum(),
                2.0 * (c["_ylogy"] - fit - y + m * mu).sum(), ((y2 - 2.0 * mu * y + m * mu * mu) / mu).sum(),
            ]

        def loglik(p):
            return (np.where(y > 0, y * np.log(p), 0.0) + np.where(m > y, (m - y) * np.log(1 - p), 0.0)).sum()
        return [loglik(mu), loglik(np.full(len(c), overall)), -2.0 * loglik(mu), ((y2 - 2.0 * mu * y + m * mu * mu) / (mu * (1 - mu))).sum()]

    rank = round(float(np.trace(inverse @ left)))
    names = ("log_likelihood", "null_log_likelihood", "deviance", "pearson_chi2")
    result["stats"] = {"n_obs": int(n), "df_model": rank - 1, "df_resid": int(n) - rank} | dict(zip(names, map(float, cells.sums(statistics)), strict=True))
    return result


def poisson_fit(df: DataFrame, response: str, baselines: Mapping[str, str]) -> dict:
    """Poisson regression, log link, of ``response`` (fractional values allowed) on factor dummies.

    See :func:`glm_fit`.
    """
    return glm_fit(df, response, baselines, "poisson")


def coefficient_table(spark: SparkSession, fit: dict, ratio: str = "rate_ratio") -> DataFrame:
    """Rows of the level, estimate, standard error, z, two-sided p, exponentiated estimate and 95% Wald bounds per term."""
    base = spark.createDataFrame([(t, fit["rows"][t], *fit["estimates"][t]) for t in fit["terms"]],
                                 "term string, n bigint, estimate double, std_error double")
    z = F.col("estimate") / F.col("std_error")
    return base.select(
        "term", "n", "estimate", "std_error", z.alias("z"), normal_two_sided(z).alias("p_value"),
        F.exp("estimate").alias(ratio),
        F.exp(F.col("estimate") - Z95 * F.col("std_error")).alias("ci_lower"),
        F.exp(F.col("estimate") + Z95 * F.col("std_error")).alias("ci_upper"),
    )


def poisson_fit_statistics(spark: SparkSession, fit: dict) -> DataFrame:
    """Log-likelihoods, pseudo R-squared, likelihood-ratio test, deviance and Pearson chi-square."""
    s = fit["stats"]
    schema = ("n_obs bigint, df_model bigint, df_resid bigint, log_likelihood double, null_log_likelihood double, "
              "deviance double, pearson_chi2 double")
    if s is None:
        base = spark.createDataFrame([], schema)
    else:
        base = spark.createDataFrame([(s["n_obs"], s["df_model"], s["df_resid"], s["log_likelihood"],
                                       s["null_log_likelihood"], s["deviance"], s["pearson_chi2"])], schema)
    llr = 2.0 * (F.col("log_likelihood") - F.col("null_log_likelihood"))
    return base.select(
        "n_obs", "df_model", "df_resid", "log_likelihood", "null_log_likelihood",
        (1.0 - F.try_divide(F.col("log_likelihood"), F.col("null_log_likelihood"))).alias("pseudo_r2"),
        llr.alias("llr"),
        chi2_upper_tail(llr, F.col("df_model")).alias("llr_p_value"),
        "deviance", "pearson_chi2",
    )
