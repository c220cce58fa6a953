"""Contingency, correlation, ANOVA, OLS and box summaries against textbook values."""

from __future__ import annotations

import numpy as np
import pytest

from journeystats.operators import inference as inf
from journeystats.operators import regression as rg

# Plant weights (Dobson, 1983).
PLANTS = {
    "ctrl": "4.17 5.58 5.18 6.11 4.50 4.61 5.17 4.53 5.33 5.14",
    "trt1": "4.81 4.17 4.41 3.59 5.87 3.83 6.03 4.89 4.32 4.69",
    "trt2": "6.31 5.12 5.54 5.50 5.37 5.29 4.92 6.15 5.80 5.26",
}


def _plants(spark):
    rows = [(g, float(v)) for g, vals in PLANTS.items() for v in vals.split()]
    rows += [(None, 1.0), ("ctrl", None), ("trt1", float("nan"))]
    return spark.createDataFrame(rows, "group string, weight double")


def _ab(spark):
    rows = []
    for variant, yes, no in (("0_original", 30, 70), ("A", 20, 80), ("B", 40, 60)):
        rows += [(variant, "oui")] * yes + [(variant, "non")] * no
    return spark.createDataFrame(rows, "Views string, Conversions string")


def test_anova(spark):
    rows = {r["source"]: r for r in inf.anova_oneway(_plants(spark), "weight", "group").collect()}
    assert rows["group"]["sum_sq"] == pytest.approx(3.76634, abs=1e-5)
    assert rows["Residual"]["sum_sq"] == pytest.approx(10.49209, abs=1e-5)
    assert (rows["group"]["df"], rows["Residual"]["df"]) == (2, 27)
    assert rows["group"]["F"] == pytest.approx(4.846088, abs=1e-5)
    assert rows["group"]["p_value"] == pytest.approx(0.015910, abs=1e-6)
    assert rows["Residual"]["F"] is None


def test_ols_one_factor(spark):
    rows = {r["term"]: r for r in inf.ols_one_factor(_plants(spark), "weight", "group").collect()}
    assert rows["intercept"]["estimate"] == pytest.approx(5.032, abs=1e-9)
    assert rows["trt1"]["estimate"] == pytest.approx(4.661 - 5.032, abs=1e-9)
    s2 = 10.49209 / 27
    assert rows["trt2"]["std_error"] == pytest.approx((s2 * 0.2) ** 0.5, abs=1e-5)


def test_box_summary(spark):
    rows = {r["group"]: r for r in inf.box_summary(_plants(spark), "weight", "group").collect()}
    t = rows["trt1"]
    assert (t["q1"], t["median"], t["q3"]) == pytest.approx((4.2075, 4.55, 4.87), abs=1e-9)
    assert (t["whisker_low"], t["whisker_high"]) == (3.59, 4.89)
    assert t["outliers"] == [5.87, 6.03] and t["n"] == 10
    approx = {r["group"]: r for r in inf.approx_quartiles(_plants(spark), "weight", "group").collect()}
    assert approx["trt1"]["q1"] <= approx["trt1"]["median"] <= approx["trt1"]["q3"]


def test_crosstab_and_chi_square(spark):
    cells = inf.crosstab(_ab(spark), "Views", "Conversions")
    assert cells.count() == 6
    r = inf.chi_square_test(cells, "Views", "Conversions").first()
    assert r["statistic"] == pytest.approx(9.523810, abs=1e-6)
    assert r["df"] == 2 and r["p_value"] == pytest.approx(0.008549, abs=1e-6)
    two = inf.crosstab(_ab(spark).where("Views != 'B'"), "Views", "Conversions")
    y = inf.chi_square_test(two, "Views", "Conversions").first()
    assert y["statistic"] == pytest.approx(2.16, abs=1e-9) and y["p_value"] == pytest.approx(0.141645, abs=1e-6)


def test_crosstab_fills_empty_cells(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "x"), ("a", None)], "r string, c string")
    got = sorted(tuple(r) for r in inf.crosstab(df, "r", "c").collect())
    assert got == [("a", "x", 1), ("a", "y", 0), ("b", "x", 0), ("b", "y", 1)]


def test_chi_square_two_outcomes_matches(spark):
    cells = rg.logit_cells(_ab(spark).selectExpr("Views", "case Conversions when 'oui' then 1 else 0 end as y"),
                           "Views", "y")
    r = inf.chi_square_two_outcomes(cells).first()
    assert r["chi_square"] == pytest.approx(9.523810, abs=1e-6) and r["chi_df"] == 2


def test_correlation_matrix(spark):
    df = spark.createDataFrame([(1.0, 11.0, 5.0), (2.0, 13.0, 5.0), (3.0, 12.0, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r["x"], r["y"]): r for r in inf.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")]["r"] == pytest.approx(0.5) and got[("a", "b")]["n"] == 3
    assert got[("b", "a")]["r"] == got[("a", "b")]["r"]
    assert got[("a", "a")]["r"] == 1.0 and got[("c", "c")]["r"] is None and got[("a", "c")]["r"] is None


def test_exact_quantiles_with_heavy_ties(spark):
    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in np.where(rng.random(3000) < 0.6, 1.0, rng.integers(0, 50, 3000))]
    rows += [("cold", float(v)) for v in rng.normal(size=7)] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r for r in inf.exact_quantiles(df, "v", "g", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for g in ("hot", "cold", "one"):
        vals = np.array([v for k, v in rows if k == g])
        want = np.percentile(vals, [0, 25, 50, 90, 100])
        assert [got[g][f"q{i}"] for i in range(5)] == pytest.approx(list(want), abs=1e-12)
        assert got[g]["n"] == len(vals)
