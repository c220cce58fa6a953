"""Cox models on covariates of any kind, with all subjects in Spark.

Each Newton step is two jobs. The subjects' times are cut into ranges. The first job sums up the weights of every range,
which gives each range what is still at risk after it. The second sums up each time and then works through a range's times
from the last to the first. The driver sees a few numbers for each range and the equations of the step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeystats.operators.factor_cells import solve
from journeystats.operators.survival import efron_terms
from journeystats.sources import cut_lineage


class _Subjects:
    """Subjects with standardized covariates ``x0``, ``x1``, ... by time range, and the sums that a step needs."""

    def __init__(self, rows: DataFrame, p: int, ranges: int):
        self.p = p
        self.pairs = [(j, k) for j in range(p) for k in range(j, p)]
        borders = sorted(set(rows.agg(F.percentile_approx("t", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []))
        place = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b < F.col("t"))) if borders else F.lit(0)
        self.rows = cut_lineage(rows.withColumn("range", place))

    def __getstate__(self) -> dict:
        """What tasks need: the shape of the sums, not the subjects."""
        return {"p": self.p, "pairs": self.pairs}

    def _products(self, weight, name: str) -> list:
        x = [F.col(f"x{j}") for j in range(self.p)]
        return [F.sum(v).alias(f"{name}{i}") for i, v in enumerate([weight, *[weight * v for v in x], *[weight * x[j] * x[k] for j, k in self.pairs]])]

    def _split(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        square = np.zeros((len(sums), self.p, self.p))
        for i, (j, k) in enumerate(self.pairs, 1 + self.p):
            square[:, j, k] = square[:, k, j] = sums[:, i]
        return sums[:, 0], sums[:, 1:1 + self.p], square

    def evaluate(self, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log partial likelihood with Efron's ties, its gradient and its Hessian."""
        eta = sum((F.col(f"x{j}") * float(b) for j, b in enumerate(beta)), F.lit(0.0))
        rows, size = self.rows.withColumn("eta", eta), 1 + self.p + len(self.pairs)
        later, after = np.zeros(size), {}
        for r in sorted(rows.groupBy("range").agg(*self._products(F.exp("eta"), "r")).collect(), key=lambda r: -r[0]):
            after[r[0]] = later
            later = later + np.array(r[1:])
        died = F.when(F.col("event"), F.exp("eta"))
        names = [f"{kind}{i}" for kind in "re" for i in range(size)]
        times = rows.groupBy("range", "t").agg(
            F.count_if("event").cast("double").alias("d"), F.sum(F.when(F.col("event"), F.col("eta"))).alias("se"),
            *[F.sum(F.when(F.col("event"), F.col(f"x{j}"))).alias(f"s{j}") for j in range(self.p)],
            *self._products(F.exp("eta"), "r"), *self._products(died, "e"),
        )

        def terms(times: pd.DataFrame) -> pd.DataFrame:
            times = times.sort_values("t", ascending=False)
            sums = times[names].to_numpy(float)
            risk = after[times["range"].iat[0]] + np.cumsum(sums[:, :size], axis=0)
            dead = times["d"].to_numpy() > 0
            loglik, grad, hess = efron_terms(
                times["d"].to_numpy()[dead], times["se"].to_numpy()[dead], times[[f"s{j}" for j in range(self.p)]].to_numpy()[dead],
                *self._split(risk[dead]), *self._split(sums[dead, size:]),
            )
            return pd.DataFrame({"v": [np.concatenate(([loglik], grad, hess.ravel()))]})

        total = sum(np.array(r.v) for r in times.groupBy("range").applyInPandas(terms, "v array<double>").toLocalIterator())
        return total[0], total[1:1 + self.p], total[1 + self.p:].reshape(self.p, self.p)


def cox_fit_rows(subjects: DataFrame, covariates: Sequence[str], duration: str = "time", event: str = "transaction", ranges: int = 32) -> dict:
    """Unpenalized Cox fit with Efron's ties, for covariates that may differ between all subjects.

    Subjects with a null or NaN among time and covariates are left out. Returns ``coef`` and ``se``, None for terms without
    a single finite value at the maximum: constant or dependent covariates, and those that grow without end, such as the
    indicator of a group without events. The other terms keep the values that they tend to.
    """
    p = len(covariates)
    x = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(f"x{j}") for j, c in enumerate(covariates)]
    rows = subjects.select(F.col(duration).alias("t"), (F.col(event) == 1).alias("event"), *x).dropna(subset=["t", *[f"x{j}" for j in range(p)]])
    rows = cut_lineage(rows.withColumn("event", F.coalesce("event", F.lit(False))))
    found = rows.agg(F.count_if("event"), *[f(f"x{j}") for j in range(p) for f in (F.avg, F.stddev_pop)]).first()
    coef, se = [None] * p, [None] * p
    varied = [j for j in range(p) if found[0] and found[2 + 2 * j] > 0]
    if not varied:
        return {"coef": coef, "se": se}
    spread = np.array([found[2 + 2 * j] for j in varied])
    problem = _Subjects(rows.select("t", "event", *[((F.col(f"x{j}") - found[1 + 2 * j]) / found[2 + 2 * j]).alias(f"x{i}") for i, j in enumerate(varied)]), len(varied), ranges)
    beta = np.zeros(len(varied))
    loglik, grad, hess = problem.evaluate(beta)
    for _ in range(200):
        step, inverse, known = solve(-hess, grad)
        if abs(grad @ step) <= 1e-16 * max(1.0, found[0]):
            break
        while True:
            after = problem.evaluate(beta + step)
            if np.isfinite(after[0]) and after[0] >= loglik - 1e-9 * abs(loglik):
                break
            step = step / 2
            if np.abs(step).max() < 1e-12:
                return {"coef": coef, "se": se}
        beta, (loglik, grad, hess) = beta + step, after
    for i, j in enumerate(varied):
        endless = abs(step[i]) * spread[i] > 0.1 or abs(step[i]) > 0.1  # a finite term hardly moves any more
        if known[i] and not endless:
            coef[j], se[j] = float(beta[i] / spread[i]), float(np.sqrt(inverse[i, i]) / spread[i])
    return {"coef": coef, "se": se}
