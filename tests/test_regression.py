"""Logit and Poisson models against closed forms and Dobson's example."""

from __future__ import annotations

import math

import pytest

from journeystats.functions import log_gamma
from journeystats.operators import regression as rg


def _cells(spark):
    return spark.createDataFrame([("0_original", 30, 70), ("A", 20, 80), ("B", 40, 60)], "Views string, a bigint, b bigint")


def test_logit_one_factor(spark):
    rows = {r["term"]: r for r in rg.logit_one_factor(_cells(spark), "Views", "0_original").collect()}
    expected = {"intercept": (-0.847298, 0.218218, 0.428571, 0.279432, 0.657311),
                "A": (-0.538997, 0.331842, 0.583333, 0.304405, 1.117844),
                "B": (0.441833, 0.298807, 1.555556, 0.866045, 2.794027)}
    for term, (est, se, ratio, lo, hi) in expected.items():
        r = rows[term]
        assert (r["estimate"], r["std_error"], r["odds_ratio"], r["ci_lower"], r["ci_upper"]) == pytest.approx(
            (est, se, ratio, lo, hi), abs=1e-6)
        assert r["p_value"] == pytest.approx(math.erfc(abs(r["z"]) / math.sqrt(2)), rel=1e-9)


def test_logit_fit_statistics(spark):
    r = rg.logit_fit_statistics(_cells(spark)).first()
    assert r["deviance"] == pytest.approx(356.855679, abs=1e-5)
    assert (r["n_obs"], r["df_model"], r["df_resid"]) == (300, 2, 297)


def test_logit_zero_count_is_null(spark):
    cells = spark.createDataFrame([("o", 3, 5), ("z", 0, 4)], "Views string, a bigint, b bigint")
    rows = {r["term"]: r for r in rg.logit_one_factor(cells, "Views", "o").collect()}
    assert rows["z"]["estimate"] is None and rows["intercept"]["estimate"] == pytest.approx(math.log(3 / 5))


def test_poisson_dobson(spark):
    counts = [18, 17, 15, 20, 10, 20, 25, 13, 12]
    rows = [(str(i % 3 + 1), str(i // 3 + 1), float(c)) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "outcome string, treatment string, y double")
    fit = rg.poisson_fit(df, "y", {"outcome": "1", "treatment": "1"})
    est = fit["estimates"]
    assert est["intercept"] == pytest.approx((3.044522, 0.170899), abs=1e-6)
    assert est["outcome=2"] == pytest.approx((-0.454255, 0.202171), abs=1e-6)
    assert est["outcome=3"] == pytest.approx((-0.292987, 0.192742), abs=1e-6)
    assert est["treatment=2"] == pytest.approx((0.0, 0.2), abs=1e-6)
    assert fit["stats"]["deviance"] == pytest.approx(5.129141, abs=1e-6)
    assert fit["stats"]["log_likelihood"] == pytest.approx(-23.380659, abs=1e-6)
    table = rg.poisson_fit_statistics(spark, fit).first()
    assert table["df_resid"] == 4 and table["llr"] >= 0


def test_poisson_fractional_and_all_zero_level(spark):
    rows = [("a", 1.5), ("a", 2.5), ("a", 0.0), ("b", 4.25), ("b", 5.75), ("z", 0.0), ("z", 0.0)]
    df = spark.createDataFrame(rows, "g string, y double")
    fit = rg.poisson_fit(df, "y", {"g": "a"})
    assert fit["estimates"]["intercept"] == pytest.approx((0.287682, 0.5), abs=1e-6)
    assert fit["estimates"]["g=b"] == pytest.approx((1.321756, 0.591608), abs=1e-6)
    assert fit["estimates"]["g=z"] == (None, None)


def test_treatment_dummies(spark):
    df = spark.createDataFrame([("t1", "desktop"), ("t2", "mobile"), ("t3", None)], "id string, d string")
    got = sorted(tuple(r) for r in rg.treatment_dummies(df, "id", {"d": "desktop"}).collect())
    assert got == [("t1", "d=mobile", 0.0), ("t2", "d=mobile", 1.0), ("t3", "d=mobile", None)]


def test_binomial_glm_matches_closed_form_and_raw_rows(spark):
    import numpy as np

    rows = []
    for variant, yes, no in (("0_original", 30, 70), ("A", 20, 80), ("B", 40, 60)):
        rows += [(variant, "m" if i % 3 else "d", 1.0) for i in range(yes)]
        rows += [(variant, "d" if i % 4 else "m", 0.0) for i in range(no)]
    df = spark.createDataFrame(rows, "v string, dev string, y double")
    one = rg.glm_fit(df, "y", {"v": "0_original"}, family="binomial")
    assert one["estimates"]["intercept"] == pytest.approx((-0.847298, 0.218218), abs=1e-6)
    assert one["estimates"]["v=B"] == pytest.approx((0.441833, 0.298807), abs=1e-6)
    assert one["stats"]["deviance"] == pytest.approx(356.855679, abs=1e-5)
    two = rg.glm_fit(df, "y", {"v": "0_original", "dev": "d"}, family="binomial")
    x = np.array([[1.0, r[0] == "A", r[0] == "B", r[1] == "m"] for r in rows], dtype=float)
    y = np.array([r[2] for r in rows])
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ beta))
    cov = np.linalg.inv((x.T * (p * (1 - p))) @ x)
    for j, term in enumerate(["intercept", "v=A", "v=B", "dev=m"]):
        assert two["estimates"][term][0] == pytest.approx(beta[j], abs=1e-8)
        assert two["estimates"][term][1] == pytest.approx(math.sqrt(cov[j, j]), rel=1e-8)


def test_binomial_level_with_all_successes_is_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("a", 1.0), ("z", 1.0), ("z", 1.0)], "g string, y double")
    fit = rg.glm_fit(df, "y", {"g": "a"}, family="binomial")
    assert fit["estimates"]["g=z"] == (None, None)
    assert fit["estimates"]["intercept"][0] == pytest.approx(math.log(2.0))


def test_log_gamma_matches_the_standard_library(spark):
    values = [1e-3, 0.5, 1.0, 1.5, 2.0, 3.25, 20.99, 1e3, 123456.78, 1e9]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", log_gamma("x").alias("got")).collect()
    for r in rows:
        assert r["got"] == pytest.approx(math.lgamma(r["x"]), rel=1e-12, abs=1e-12)
