"""Survival analysis of right-censored durations as Spark jobs.

Input is a subject table with a duration column (whole time units), a 0/1
event column and optional segment columns, such as the output of
:func:`journeystats.operators.clickstream.duration_table`.

Every estimator first aggregates the subjects to one row per (segment, time)
in Spark. Windows then run over that aggregate, whose size is bounded by the
number of distinct times (days) and never by the number of subjects. The
log-rank test and the Cox model work on the same aggregate: one row per group and
day reaches the driver, however many subjects and events there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journeystats.functions.distributions import chi2_upper_tail, normal_two_sided
from journeystats.operators.ordering import SpreadRows
from journeystats.sources import cut_lineage

Z95 = 1.959964  # two-sided 95% normal quantile used for all Wald bounds


def _segment_window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def event_table(subjects: DataFrame, duration: str = "time", event: str = "transaction", by: Sequence[str] = ()) -> DataFrame:
    """Kaplan-Meier event table: one row per (segment, distinct time), plus time 0.

    Columns: the segment columns, ``time``, ``removed`` (subjects with that
    time), ``observed`` (events), ``censored``, ``entrance`` (all subjects at 0,
    else 0) and ``at_risk`` (subjects whose time is at least that time, so those
    censored at t are still at risk at t).
    """
    by = list(by)
    cells = subjects.groupBy(*by, F.col(duration).cast("long").alias("time")).agg(
        F.count(F.lit(1)).alias("removed"),
        F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).cast("long").alias("observed"),
    )
    # Every cell brings an empty one for time 0. A second pass over the cells would compute the subjects again.
    none = F.lit(0).cast("long")
    own, zero = F.struct("time", "removed", "observed"), F.struct(none.alias("time"), none.alias("removed"), none.alias("observed"))
    table = cells.select(*by, F.inline(F.array(own, zero))).groupBy(*by, "time").agg(
        F.sum("removed").cast("long").alias("removed"), F.sum("observed").cast("long").alias("observed")
    )
    w = _segment_window(by)
    at_risk = F.sum("removed").over(w.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0))
    table = table.withColumn("at_risk", at_risk.cast("long"))
    return table.select(
        *by,
        "time",
        "removed",
        "observed",
        (F.col("removed") - F.col("observed")).alias("censored"),
        F.when(F.col("time") == 0, F.col("at_risk")).otherwise(F.lit(0)).cast("long").alias("entrance"),
        "at_risk",
    )


def kaplan_meier(subjects: DataFrame, duration: str = "time", event: str = "transaction", by: Sequence[str] = (),
                 confidence: bool = False) -> DataFrame:
    """Kaplan-Meier curve per segment: S(t) = product over t_i <= t of (1 - d_i / n_i).

    Events at time 0 already lower the curve at 0. With ``confidence=True`` the
    95% log-log Greenwood band is added as ``ci_lower`` and ``ci_upper``
    (both equal S where S is 0 or 1, or where the variance is undefined).
    """
    by = list(by)
    table = event_table(subjects, duration, event, by)
    running = _segment_window(by).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    factor = 1.0 - F.col("observed") / F.col("at_risk")
    curve = table.withColumn("survival", F.product(factor).over(running))
    if confidence:
        term = F.try_divide(F.col("observed").cast("double"),
                            (F.col("at_risk") * (F.col("at_risk") - F.col("observed"))).cast("double"))
        curve = curve.withColumn("_greenwood", F.sum(term).over(running))
        s = F.col("survival")
        w = F.lit(Z95) * F.sqrt(F.col("_greenwood")) / F.abs(F.log(s))
        degenerate = (s <= 0) | (s >= 1) | F.col("_greenwood").isNull()
        curve = curve.withColumn("ci_lower", F.when(degenerate, s).otherwise(F.pow(s, F.exp(w)))).withColumn(
            "ci_upper", F.when(degenerate, s).otherwise(F.pow(s, F.exp(-w)))
        ).drop("_greenwood")
    return curve


def fine_kaplan_meier(subjects: DataFrame, duration: str, event: str, by: Sequence[str]) -> DataFrame:
    """As :func:`kaplan_meier` with its band, for times so fine that a segment may have millions of them.

    Times are sorted over all tasks, and no task handles a whole segment. Segments must not be null.
    """
    by = list(by)
    died = F.sum(F.when(F.col(event) == 1, 1).otherwise(0))
    cells = cut_lineage(subjects.groupBy(*by, F.col(duration).cast("long").alias("time")).agg(F.count("*").alias("removed"), died.alias("observed")))
    none = F.lit(0).cast("long")
    starts = cells.groupBy(*by).agg(F.min("time").alias("first")).where("first > 0").select(*by, none.alias("time"), none.alias("removed"), none.alias("observed"))
    spread = SpreadRows(cells.unionByName(starts), by, "time")
    removed = spread.running(spread.rows, {"gone": (F.sum, F.col("removed"), 0)})
    rows = removed.withColumn("at_risk", F.col("gone_all") - F.col("gone") + F.col("removed"))
    d, n = F.col("observed").cast("double"), F.col("at_risk").cast("double")
    # A time whose subjects all have the event makes the variance infinite from then on.
    variance = F.when(d > 0, F.when(n > d, d / (n * (n - d))).otherwise(F.lit(float("inf")))).otherwise(0.0)
    rows = spread.running(rows, {"survival": (F.product, 1.0 - d / n, 1.0), "variance": (F.sum, variance, 0.0)})
    s = F.col("survival")
    w = F.lit(Z95) * F.sqrt("variance") / F.abs(F.log(s))
    bounded = (s > 0) & (s < 1) & (F.col("variance") < float("inf"))
    return rows.select(
        *by, "time", "at_risk", "observed", (F.col("removed") - F.col("observed")).alias("censored"), "survival",
        F.when(bounded, F.pow(s, F.exp(w))).otherwise(s).alias("ci_lower"), F.when(bounded, F.pow(s, F.exp(-w))).otherwise(s).alias("ci_upper"),
    )


def survival_at(curve: DataFrame, horizons: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """The curve's value at each horizon: the survival of the largest curve time <= horizon."""
    spark = curve.sparkSession
    h = spark.createDataFrame([(int(x),) for x in horizons], "horizon bigint")
    # A handful of horizons: broadcasting them keeps the curve where it is.
    joined = curve.join(F.broadcast(h), F.col("time") <= F.col("horizon"))
    return joined.groupBy(*by, "horizon").agg(F.max_by("survival", "time").alias("survival"))


def logrank_test(subjects: DataFrame, group: str = "device", duration: str = "time", event: str = "transaction",
                 alpha: float = 0.05) -> DataFrame:
    """Multi-group log-rank test of equal survival curves.

    Subjects with a null group are dropped. Spark counts removals and events per
    group and time; the score vector U and its covariance V follow from those counts.

    Output: one row ``statistic double, df bigint, p_value double, reject boolean``.
    """
    spark = subjects.sparkSession
    t, x, n, d = time_cells(subjects.where(F.col(group).isNotNull()), [group], duration, event)
    levels, g = np.unique(x[:, 0].astype(str), return_inverse=True)
    k = len(levels)
    if k <= 1:
        return _test_row(spark, 0.0, 0, alpha, p_value=1.0)
    times, at = np.unique(t, return_inverse=True)
    removed, events = np.zeros((len(times), k)), np.zeros((len(times), k))
    np.add.at(removed, (at, g), n)
    np.add.at(events, (at, g), d)
    risk = np.cumsum(removed[::-1], axis=0)[::-1]
    total, dead = risk.sum(axis=1), events.sum(axis=1)
    share = risk / total[:, None]
    u = (events - dead[:, None] * share).sum(axis=0)
    factor = np.where(total > 1, dead * (total - dead) / np.maximum(total - 1, 1), 0.0)
    v = np.diag(factor @ share) - (share * factor[:, None]).T @ share
    u1, v1 = u[: k - 1], v[: k - 1, : k - 1]
    return _test_row(spark, float(u1 @ np.linalg.pinv(v1) @ u1), k - 1, alpha)


def _test_row(spark: SparkSession, statistic: float, df: int, alpha: float, p_value: float | None = None) -> DataFrame:
    base = spark.createDataFrame([(float(statistic), int(df))], "statistic double, df bigint")
    p = F.lit(p_value).cast("double") if p_value is not None else chi2_upper_tail("statistic", "df")
    return base.withColumn("p_value", p).withColumn("reject", F.col("p_value") < F.lit(alpha))


# ---------------------------------------------------------------- Cox regression


def time_cells(subjects: DataFrame, keys: Sequence[str], duration: str = "time", event: str = "transaction") -> tuple[np.ndarray, ...]:
    """Times, ``keys``, subjects and events of every (time, keys) cell; subjects with a null among them are left out.

    The number of cells is bounded by the days observed and the groups compared.
    """
    complete = subjects.dropna(subset=[duration, *keys])
    cells = complete.groupBy(F.col(duration).cast("long").alias("_t"), *[F.col(c).alias(f"_x{i}") for i, c in enumerate(keys)]).agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.count_if(F.col(event) == 1).cast("double").alias("_d")).toPandas()
    x = cells[[f"_x{i}" for i in range(len(keys))]].to_numpy()
    return cells["_t"].to_numpy(np.int64), x, cells["_n"].to_numpy(), cells["_d"].to_numpy()


def _efron_sums(top: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of log v, 1/v and 1/v^2 over the ``count`` values v = top, top - 1, ..., element by element.

    The 16 smallest values are summed one by one, the others by the asymptotic series of
    the log-gamma function and its derivatives, so a day costs the same for any number of events.
    """
    low, few = top - count, np.minimum(count, 16)
    v = low[:, None] + np.arange(1, 17)
    used = np.arange(1, 17) <= few[:, None]
    sums = [np.where(used, f(v), 0.0).sum(axis=1) for f in (np.log, lambda v: 1 / v, lambda v: 1 / v**2)]
    more = np.flatnonzero(count > 16)
    a, b, m = top[more], (low + few)[more], (count - few)[more]
    ratio = np.log1p(m / b)
    sums[0][more] += (b + 0.5) * ratio + m * np.log(a) - m + (1 / a - 1 / b) / 12 - (a**-3.0 - b**-3.0) / 360 + (a**-5.0 - b**-5.0) / 1260
    sums[1][more] += ratio + (1 / a - 1 / b) / 2 - (a**-2.0 - b**-2.0) / 12 + (a**-4.0 - b**-4.0) / 120 - (a**-6.0 - b**-6.0) / 252
    sums[2][more] += m / (a * b) - (b**-2.0 - a**-2.0) / 2 + (b**-3.0 - a**-3.0) / 6 - (b**-5.0 - a**-5.0) / 30 + (b**-7.0 - a**-7.0) / 42
    return tuple(sums)


def _comparable(t: np.ndarray, x: np.ndarray, d: np.ndarray) -> np.ndarray:
    """The cells whose groups have a finite hazard ratio to the baseline group (all indicators 0, or else the first).

    Two groups have one if each has an event while the other is still at risk, directly or
    by way of further groups. Covariates that are not indicators of single groups are not judged.
    """
    groups, g = np.unique(x, axis=0, return_inverse=True)
    g = g.ravel()
    if not (len(groups) <= 2 and x.shape[1] == 1 or ((groups != 0).sum(axis=0) <= 1).all() and ((groups != 0).sum(axis=1) <= 1).all()):
        return np.ones(len(t), dtype=bool)
    first, last = np.full(len(groups), np.inf), np.full(len(groups), -np.inf)
    np.minimum.at(first, g[d > 0], t[d > 0])
    np.maximum.at(last, g, t)
    base = int(np.flatnonzero((groups == 0).all(axis=1))[0]) if (groups == 0).all(axis=1).any() else 0
    onward = back = np.arange(len(groups)) == base
    for _ in groups:  # at most one new group a step
        onward = onward | (last >= first[onward].min())
        back = back | (first <= last[back].max())
    return (onward & back)[g]


def efron_terms(d, se, sx, s_, s1, s2, e_, e1, e2) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, gradient and Hessian from sums at each time with events.

    ``d`` events have linear predictors that add up to ``se`` and covariates to ``sx``. ``s`` and ``e`` are sums over the
    risk set and over the events: of the weights, with the covariates and with their products.
    """
    # Efron: the l-th of d denominators is s - (l/d) e, l = 0..d-1, that is e/d times (d s/e - l).
    logs, inverse, squares = _efron_sums(d * s_ / e_, d)
    inverse, squares = inverse * d / e_, squares * (d / e_) ** 2
    loglik = se.sum() - (logs + d * np.log(e_ / d)).sum()
    mean = e1 / e_[:, None]  # each ratio of sums is the event set's mean and a rest over the denominator
    rest = s1 - s_[:, None] * mean
    grad = sx.sum(axis=0) - (d[:, None] * mean + inverse[:, None] * rest).sum(axis=0)
    mean2 = e2 / e_[:, None, None]
    cross = np.einsum("i,ij,ik->jk", inverse, mean, rest)
    hess = np.einsum("i,ij,ik->jk", d, mean, mean) + cross + cross.T + np.einsum("i,ij,ik->jk", squares, rest, rest)
    hess -= (d[:, None, None] * mean2 + inverse[:, None, None] * (s2 - s_[:, None, None] * mean2)).sum(axis=0)
    return loglik, grad, hess


class _EfronProblem:
    """Efron partial likelihood over (time, pattern) cells."""

    def __init__(self, t: np.ndarray, x: np.ndarray, n: np.ndarray, d: np.ndarray):
        order = np.argsort(-t, kind="stable")
        self.t, self.x, self.n, self.d = t[order], x[order], n[order], d[order]
        self.times, start = np.unique(-self.t, return_index=True)
        self.times = -self.times
        # cells sorted by descending time; group boundaries per distinct time
        self.bounds = np.append(start, len(self.t))
        per_time_d = np.add.reduceat(self.d, start) if len(start) else np.zeros(0)
        self.event_times = per_time_d > 0
        self.d_t = per_time_d

    def evaluate(self, beta: np.ndarray):
        eta = self.x @ beta
        w = np.exp(eta)
        start = self.bounds[:-1]
        # per-time sums over the cells of that time (all removed) and over its events
        r0 = np.add.reduceat(self.n * w, start)
        r1 = np.add.reduceat((self.n * w)[:, None] * self.x, start, axis=0)
        r2 = np.add.reduceat((self.n * w)[:, None, None] * self.x[:, :, None] * self.x[:, None, :], start, axis=0)
        e0 = np.add.reduceat(self.d * w, start)
        e1 = np.add.reduceat((self.d * w)[:, None] * self.x, start, axis=0)
        e2 = np.add.reduceat((self.d * w)[:, None, None] * self.x[:, :, None] * self.x[:, None, :], start, axis=0)
        sx = np.add.reduceat(self.d[:, None] * self.x, start, axis=0)
        se = np.add.reduceat(self.d * eta, start)
        # risk sets: cumulative over descending time
        s0, s1, s2 = np.cumsum(r0), np.cumsum(r1, axis=0), np.cumsum(r2, axis=0)
        idx = np.nonzero(self.event_times)[0]
        return efron_terms(*(v[idx] for v in (self.d_t, se, sx, s0, s1, s2, e0, e1, e2)))


def _newton(problem: _EfronProblem, p: int, max_iter: int = 200, tol: float = 1e-10):
    beta = np.zeros(p)
    loglik, grad, hess = problem.evaluate(beta)
    converged = False
    for _ in range(max_iter):
        try:
            step = np.linalg.solve(-hess, grad)
        except np.linalg.LinAlgError:
            break
        scale = 1.0
        while True:
            cand = beta + scale * step
            new_ll, new_g, new_h = problem.evaluate(cand)
            if np.isfinite(new_ll) and new_ll >= loglik - 1e-12:
                break
            scale /= 2.0
            if scale < 1e-8:
                break
        if scale < 1e-8:
            break
        beta, loglik, grad, hess = cand, new_ll, new_g, new_h
        if np.max(np.abs(scale * step)) < tol or np.max(np.abs(grad)) < tol:
            converged = True
            break
    return beta, loglik, hess, converged


def cox_fit(subjects: DataFrame, covariates: Sequence[str], duration: str = "time", event: str = "transaction") -> dict:
    """Unpenalized Cox proportional-hazards fit with Efron's tie handling; see :func:`cox_fit_cells`."""
    t, x, n, d = time_cells(subjects, covariates, duration, event)
    return cox_fit_cells(t, x.astype(float), n, d)


def cox_fit_cells(t: np.ndarray, x: np.ndarray, n: np.ndarray, d: np.ndarray) -> dict:
    """Cox fit from the subjects ``n`` and events ``d`` of every (time, covariates) cell.

    Newton's method with step halving runs from 0 on covariates centred at their
    subject mean, which leaves the coefficients unchanged. Returns ``coef`` and
    ``se`` (None for terms without a finite maximum), ``mean`` (covariate means),
    ``converged`` and ``cells``.

    The subjects of a group without a finite hazard ratio weigh nothing in the other
    terms at that limit, so they are left out of the other terms' fit.
    """
    p = x.shape[1]
    coef, se, converged = [None] * p, [None] * p, False
    mean = (n[:, None] * x).sum(axis=0) / max(n.sum(), 1.0)
    keep = _comparable(t, x, d) if len(t) and p else np.zeros(len(t), dtype=bool)
    active = [j for j in range(p) if keep.any() and np.ptp(x[keep, j]) > 0]
    if active and d[keep].sum() > 0:
        xa, na = x[keep][:, active], n[keep]
        problem = _EfronProblem(t[keep], xa - (na[:, None] * xa).sum(axis=0) / na.sum(), na, d[keep])
        beta, _, hess, converged = _newton(problem, len(active))
        if converged and np.linalg.matrix_rank(hess) == len(active):
            for j, b, v in zip(active, beta, np.diag(np.linalg.inv(-hess))):
                coef[j], se[j] = float(b), math.sqrt(v)
    return {"coef": coef, "se": se, "mean": [float(m) for m in mean], "converged": converged, "cells": (t, x, n, d)}


def cox_summary(spark: SparkSession, names: Sequence[str], coefs: Sequence, ses: Sequence, name_col: str = "term") -> DataFrame:
    """Hazard ratio, z, two-sided p and 95% bounds for fitted coefficients."""
    base = spark.createDataFrame([(str(nm), c, s) for nm, c, s in zip(names, coefs, ses)],
                                 f"{name_col} string, coef double, std_error double")
    z = F.col("coef") / F.col("std_error")
    return base.select(
        name_col,
        "coef",
        F.exp("coef").alias("hazard_ratio"),
        "std_error",
        z.alias("z"),
        normal_two_sided(z).alias("p_value"),
        F.exp(F.col("coef") - Z95 * F.col("std_error")).alias("hr_lower"),
        F.exp(F.col("coef") + Z95 * F.col("std_error")).alias("hr_upper"),
    )


def breslow_baseline(fit: dict) -> tuple[np.ndarray, np.ndarray]:
    """Breslow cumulative baseline hazard H0 at every distinct time, on centred covariates."""
    t, x, n, d = fit["cells"]
    beta = np.array([c if c is not None else 0.0 for c in fit["coef"]])
    xbar = np.array(fit["mean"])
    w = n * np.exp((x - xbar) @ beta) if len(t) else np.zeros(0)
    times = np.unique(t)
    idx = np.searchsorted(times, t)
    removed_w = np.bincount(idx, weights=w, minlength=len(times))
    events = np.bincount(idx, weights=d, minlength=len(times))
    risk = np.cumsum(removed_w[::-1])[::-1]
    hazard = np.where(events > 0, events / np.where(risk > 0, risk, 1.0), 0.0)
    return times, np.cumsum(hazard)
