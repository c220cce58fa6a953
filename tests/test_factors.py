"""MCA, standardization, PCA and k-means against hand-worked and NumPy values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from journeystats.operators import factors as fa
from journeystats.operators.spectral import Local, leading_axes

MCA_ROWS = "axp axp ayp ayq bxq byq bzq bzp".split()


def _mca_df(spark):
    return spark.createDataFrame([(i, w[0], w[1], w[2]) for i, w in enumerate(MCA_ROWS)], "id int, u string, v string, w string")


def test_mca_eigenvalues_and_coordinates(spark):
    df = _mca_df(spark)
    model = fa.fit_mca(df, ["u", "v", "w"])
    assert len(model.eigenvalues) == 4
    assert model.eigenvalues == pytest.approx([0.596225, 0.403775, 0.262892, 0.070442], abs=1e-6)
    assert model.total_inertia == pytest.approx(4 / 3)
    table = {r["axis"]: r for r in fa.mca_eigen_table(model, spark).collect()}
    assert table[1]["share"] == pytest.approx(0.596225 / (4 / 3), abs=1e-6)
    coords = fa.mca_coordinates(df, model).orderBy("id").collect()
    first = np.array([r["coords"][0] for r in coords])
    expected = np.array([-0.971688, -0.971688, -0.727671, -0.150321, 0.394338, 0.638355, 1.183013, 0.605662])
    sign = np.sign(first[0]) * np.sign(expected[0])
    assert first * sign == pytest.approx(expected, abs=1e-6)
    all_coords = np.array([r["coords"] for r in coords])
    assert all_coords.var(axis=0) == pytest.approx(model.eigenvalues, abs=1e-9)


def test_mca_matches_indicator_svd(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(40):
        v = str(rng.choice(["x", "y", "z", "missing"]))
        rows.append((i, str(rng.choice(["a", "b"])), None if v == "missing" else v, str(rng.choice(["p", "q"]))))
    df = spark.createDataFrame(rows, "id int, u string, v string, w string")
    model = fa.fit_mca(df, ["u", "v", "w"])
    # NumPy version: correspondence analysis of the full indicator matrix.
    levels = [sorted({r[k] for r in rows}, key=lambda x: (x is not None, x or "")) for k in (1, 2, 3)]
    z = np.array([[1.0 if r[k + 1] == lv else 0.0 for k in range(3) for lv in levels[k]] for r in rows])
    p = z / z.sum()
    rmass, cmass = p.sum(axis=1), p.sum(axis=0)
    s = (p - np.outer(rmass, cmass)) / np.sqrt(np.outer(rmass, cmass))
    sv = np.linalg.svd(s, compute_uv=False) ** 2
    k = len(model.eigenvalues)
    assert model.eigenvalues == pytest.approx(sv[:k], abs=1e-9)


def test_leading_axes_with_equal_eigenvalues():
    """More levels than the search block is wide, and more equal eigenvalues than are asked for."""
    rng = np.random.default_rng(11)
    turn = np.linalg.qr(rng.normal(size=(400, 400)))[0]
    values = np.concatenate(([0.9, 0.7, 0.7], np.full(60, 0.25), rng.uniform(0, 0.2, 337)))
    matrix = turn * values @ turn.T
    found, vectors = leading_axes(Local(lambda x: matrix @ x, 400, 30), 10)
    vectors = vectors[:, :10]
    assert found == pytest.approx(np.sort(values)[::-1][:10], abs=1e-9)
    assert matrix @ vectors == pytest.approx(vectors * found, abs=1e-8)
    assert vectors.T @ vectors == pytest.approx(np.eye(10), abs=1e-9)


def test_axes_of_counts_that_stay_in_spark(spark, monkeypatch):
    """The same axes as in one task, from counts and vectors in several strips."""
    monkeypatch.setattr(fa, "STRIP", 16)
    df = spark.range(600).select(
        "id", F.concat(F.lit("p"), F.col("id") % 30).alias("product"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("c"), F.col("id") % 5)).alias("category"),
        F.when(F.xxhash64("id") % 3 == 0, "mobile").otherwise("desktop").alias("device"))
    columns = ["product", "category", "device"]
    near, far = fa.fit_mca(df, columns, 4), fa.fit_mca(df, columns, 4, pairs_in_task=0)
    assert far.n_levels == near.n_levels == 38
    assert far.eigenvalues == pytest.approx(near.eigenvalues, abs=1e-10)
    a, b = ({r.id: r.coords for r in fa.mca_coordinates(df, model).collect()} for model in (near, far))
    # Four axes have equal eigenvalues, so only the lengths of the rows' vectors are fixed.
    assert [np.linalg.norm(a[i]) for i in range(600)] == pytest.approx([np.linalg.norm(b[i]) for i in range(600)], abs=1e-6)


def test_mca_of_a_large_catalogue(spark):
    """6000 products, each in one of 20 categories, and the device."""
    df = spark.range(18000).select(
        F.concat(F.lit("p"), F.col("id") % 6000).alias("product"), F.concat(F.lit("c"), F.col("id") % 20).alias("category"),
        F.when(F.xxhash64("id") % 3 == 0, "mobile").otherwise("desktop").alias("device"))
    model = fa.fit_mca(df, ["product", "category", "device"], 30)
    assert model.n_levels == 6022 and len(model.eigenvalues) == 30
    # 19 contrasts between categories are shared in full by two of the three variables.
    assert (model.eigenvalues[:19] >= 2 / 3 - 1e-9).all() and model.eigenvalues[19] < 0.6
    # What tells products of one category apart is seen in one variable only.
    assert model.eigenvalues[20:] == pytest.approx(np.full(10, 1 / 3), abs=1e-9)
    coords = fa.mca_coordinates(df, model)
    first, last = coords.agg(F.var_pop(F.col("coords")[0]), F.var_pop(F.col("coords")[29])).first()
    assert (first, last) == pytest.approx((model.eigenvalues[0], model.eigenvalues[29]), abs=1e-8)


def test_unseen_level_contributes_zero(spark):
    model = fa.fit_mca(_mca_df(spark), ["u", "v", "w"])
    new = spark.createDataFrame([(0, "a", "NEW", "p")], "id int, u string, v string, w string")
    got = fa.mca_coordinates(new, model).first()["coords"]
    load = {(r.variable, r.level): np.array(r.load) for r in model.loadings().collect()}
    want = load[0, "a"] + load[2, "p"]
    assert got == pytest.approx(list(want), abs=1e-12)


def test_standardize_and_pca(spark):
    df = spark.createDataFrame([(1.0, 11.0, 2.0), (2.0, 13.0, 2.0), (3.0, 12.0, 2.0), (None, 1.0, 2.0)],
                               "a double, b double, c double")
    z = fa.standardize(df, ["a", "b", "c"], ["za", "zb", "zc"]).collect()
    assert sorted(r["za"] for r in z if r["za"] is not None) == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert all(r["zc"] == 0.0 for r in z)
    model = fa.fit_pca(df.select("a", "b"), ["a", "b"])
    assert model.eigenvalues == pytest.approx([1.5, 0.5])
    table = [r["percent"] for r in fa.pca_eigen_table(model, spark).orderBy("axis").collect()]
    assert table == pytest.approx([75.0, 25.0])
    scores = fa.pca_scores(df.select("a", "b"), model).collect()
    s1 = np.array([r["score_1"] for r in scores])
    assert s1.var() == pytest.approx(1.5)


def test_constant_measure_has_no_variance(spark):
    df = spark.range(1000).selectExpr("cast(id as double) as a", "cast(id * id as double) as b", "19.99D as c")
    model = fa.fit_pca(df, ["a", "b", "c"])
    assert model.sds[2] == 0.0 and model.eigenvalues.sum() == pytest.approx(2.0)
