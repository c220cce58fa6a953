"""Models of several factors against NumPy on the raw rows, with levels that cannot be told apart."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from journeystats.operators import factor_cells
from journeystats.operators import inference as inf
from journeystats.operators import regression as rg


@pytest.fixture(params=["cells on the driver", "cells in Spark"])
def anywhere(request, monkeypatch):
    if request.param == "cells in Spark":
        monkeypatch.setattr(factor_cells, "CELLS_IN_DRIVER", 2)


def table(spark, rows):
    return spark.createDataFrame(rows, "a string, b string, y double")


def made_up(n=300, seed=2):
    rng = random.Random(seed)
    return [(a, b, round(rng.expovariate(0.1) * (1 + "xyz".index(a)), 3)) for a, b in ((rng.choice("xyz"), rng.choice("pqrs")) for _ in range(n))]


def dummies(rows, *columns):
    found = [np.ones(len(rows))]
    for c in columns:
        found += [np.array([r[c] == level for r in rows], float) for level in sorted({r[c] for r in rows})[1:]]
    return np.stack(found, 1)


def rss(x, y):
    return ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()


def test_two_factor_anova(spark, anywhere):
    rows = made_up()
    y, both = np.array([r[2] for r in rows]) , dummies(rows, 0, 1)
    extra = [(None, "p", 1.0), ("x", None, 1.0), ("x", "p", None), ("x", "p", math.nan)]
    found = {r.source: r for r in inf.anova_factors(table(spark, rows + extra), "y", ["a", "b"]).collect()}
    residual = rss(both, y)
    for factor, other, df in (("a", 1, 2), ("b", 0, 3)):
        r, sum_sq = found[factor], rss(dummies(rows, other), y) - residual
        assert (r.sum_sq, r.df, r.F) == pytest.approx((sum_sq, df, sum_sq / df / (residual / (300 - 6))))
        assert 0 <= r.p_value <= 1
    assert (found["Residual"].sum_sq, found["Residual"].df, found["Residual"].F) == (pytest.approx(residual), 294, None)


def test_two_factor_anova_of_a_textbook_table(spark):
    """Yates' oats without blocks: with equal numbers in all cells each factor's share is that of its means."""
    rows = [(a, b, float(y)) for a, b, ys in (("x", "p", (10, 12)), ("x", "q", (14, 16)), ("y", "p", (20, 22)), ("y", "q", (24, 26))) for y in ys]
    found = {r.source: (r.sum_sq, r.df, r.F) for r in inf.anova_factors(table(spark, rows), "y", ["a", "b"]).collect()}
    assert found["a"] == pytest.approx((200.0, 1, 125.0)) and found["b"] == pytest.approx((32.0, 1, 20.0))
    assert found["Residual"][:2] == pytest.approx((8.0, 5))


def test_anova_without_differences_or_rows(spark):
    one = {r.source: r for r in inf.anova_factors(table(spark, [("x", "p", 1.0), ("x", "q", 3.0), ("x", "q", 4.0)]), "y", ["a", "b"]).collect()}
    assert (one["a"].sum_sq, one["a"].df, one["a"].mean_sq, one["a"].F, one["a"].p_value) == (0.0, 0, None, None, None)
    assert one["b"].df == 1 and one["b"].F is not None
    assert inf.anova_factors(table(spark, []), "y", ["a", "b"]).collect() == []


def test_least_squares_on_two_factors(spark, anywhere):
    rows = made_up()
    x, y = dummies(rows, 0, 1), np.array([r[2] for r in rows])
    terms, error = np.linalg.solve(x.T @ x, x.T @ y), np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss(x, y) / (300 - 6))
    found = {r.term: (r.estimate, r.std_error) for r in inf.ols_factors(table(spark, rows), "y", {"a": "x", "b": "p"}).collect()}
    names = ["intercept", "a=y", "a=z", "b=q", "b=r", "b=s"]
    assert [found[n] for n in names] == [pytest.approx(v) for v in zip(terms, error, strict=True)]


def test_poisson_on_two_factors(spark, anywhere):
    rows = made_up()
    x, y = dummies(rows, 0, 1), np.array([r[2] for r in rows])
    terms = np.array([math.log(y.mean()), 0, 0, 0, 0, 0])
    for _ in range(60):
        mu = np.exp(x @ terms)
        terms = terms + np.linalg.solve((x.T * mu) @ x, x.T @ (y - mu))
    error = np.sqrt(np.diag(np.linalg.inv((x.T * np.exp(x @ terms)) @ x)))
    fit = rg.poisson_fit(table(spark, rows), "y", {"a": "x", "b": "p"})
    assert [fit["estimates"][n] for n in ["intercept", "a=y", "a=z", "b=q", "b=r", "b=s"]] == [pytest.approx(v, rel=1e-7, abs=1e-8) for v in zip(terms, error, strict=True)]
    assert fit["stats"]["df_resid"] == 294


def test_levels_that_always_occur_together(spark, anywhere):
    """Level z occurs only with s, and s only with z: their terms cannot be told apart, all others can."""
    rows = [r for r in made_up() if r[0] != "z" and r[1] != "s"]
    alone = rg.poisson_fit(table(spark, rows), "y", {"a": "x", "b": "p"})
    fit = rg.poisson_fit(table(spark, [*rows, ("z", "s", 5.0), ("z", "s", 7.0)]), "y", {"a": "x", "b": "p"})
    assert fit["estimates"]["a=z"] == fit["estimates"]["b=s"] == (None, None)
    for term, values in alone["estimates"].items():
        assert fit["estimates"][term] == pytest.approx(values)
    found = {r.term: r.estimate for r in inf.ols_factors(table(spark, [*rows, ("z", "s", 5.0)]), "y", {"a": "x", "b": "p"}).collect()}
    assert found["a=z"] is None and found["b=s"] is None and found["a=y"] is not None


def test_baseline_without_responses(spark, anywhere):
    """Nothing is sold at the baseline of a: its own terms have no finite value, b's keep those of the other rows."""
    rows = made_up()
    fit = rg.poisson_fit(table(spark, [(a, b, 0.0 if a == "x" else y) for a, b, y in rows]), "y", {"a": "x", "b": "p"})
    rest = rg.poisson_fit(table(spark, [r for r in rows if r[0] != "x"]), "y", {"a": "y", "b": "p"})
    assert [fit["estimates"][t] for t in ("intercept", "a=y", "a=z")] == [(None, None)] * 3
    assert [fit["estimates"][f"b={x}"] for x in "qrs"] == [pytest.approx(rest["estimates"][f"b={x}"]) for x in "qrs"]
    missing = rg.poisson_fit(table(spark, [r for r in rows if r[0] != "x"]), "y", {"a": "x", "b": "p"})
    assert missing["estimates"]["a=y"] == (None, None) and missing["estimates"]["b=q"] == pytest.approx(rest["estimates"]["b=q"])


def test_separation_across_two_factors(spark):
    """No level has only zeros, but y's rows with p have, and they alone tie {x, p} to {y, q}."""
    rows = [("x", "p", 3.0), ("x", "p", 5.0), ("y", "q", 8.0), ("y", "q", 6.0), ("y", "p", 0.0)]
    fit = rg.poisson_fit(table(spark, rows), "y", {"a": "x", "b": "p"})
    assert fit["estimates"]["intercept"] == pytest.approx((math.log(4), 1 / math.sqrt(8)))
    assert fit["estimates"]["a=y"] == fit["estimates"]["b=q"] == (None, None)


def test_all_responses_zero_or_no_rows(spark):
    fit = rg.poisson_fit(table(spark, [("x", "p", 0.0), ("y", "q", 0.0)]), "y", {"a": "x", "b": "p"})
    assert set(fit["estimates"].values()) == {(None, None)}
    assert rg.poisson_fit(table(spark, []), "y", {"a": "x", "b": "p"})["estimates"] == {"intercept": (None, None)}


def test_more_levels_than_the_driver_takes_cells(spark, monkeypatch):
    monkeypatch.setattr(factor_cells, "CELLS_IN_DRIVER", 50)
    rows = [(f"a{i % 400:03}", "pq"[i // 400 % 2], 1.0 + i % 400) for i in range(1600)]
    fit = rg.poisson_fit(table(spark, rows), "y", {"a": "a000", "b": "p"})
    assert len(fit["terms"]) == 401 and fit["estimates"]["a=a399"][0] == pytest.approx(math.log(400))
