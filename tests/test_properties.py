"""Properties that must hold for any input: monotone curves, variance decomposition, partition invariance."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from journeystats.operators import inference as inf
from journeystats.operators import survival as sv

subjects = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 1), st.sampled_from(["a", "b", "c"])), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=subjects, parts=st.integers(1, 5))
def test_kaplan_meier_is_monotone_and_partition_invariant(spark, rows, parts):
    df = spark.createDataFrame(rows, "time bigint, transaction int, device string")
    one = sv.kaplan_meier(df, by=["device"]).collect()
    many = sv.kaplan_meier(df.repartition(parts), by=["device"]).collect()
    assert Counter(tuple(r) for r in one) == Counter(tuple(r) for r in many)
    for g in {r["device"] for r in one}:
        curve = sorted((r for r in one if r["device"] == g), key=lambda r: r["time"])
        surv = [r["survival"] for r in curve]
        assert all(0.0 <= s <= 1.0 for s in surv)
        assert all(a >= b for a, b in zip(surv, surv[1:]))
        assert curve[0]["time"] == 0 and curve[0]["at_risk"] == sum(1 for r in rows if r[2] == g)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.floats(-1e3, 1e3)), min_size=3, max_size=60))
def test_anova_sums_of_squares_add_up(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["source"]: r for r in inf.anova_oneway(df, "v", "g").collect()}
    values = np.array([v for _, v in rows])
    total = float(((values - values.mean()) ** 2).sum())
    assert out["g"]["sum_sq"] + out["Residual"]["sum_sq"] == pytest.approx(total, rel=1e-9, abs=1e-6)
    assert out["g"]["df"] + out["Residual"]["df"] == len(rows) - 1


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["p", "q"]), st.sampled_from(["oui", "non", "OUI"])), min_size=1,
                     max_size=40))
def test_crosstab_counts_every_kept_row(spark, rows):
    df = spark.createDataFrame(rows, "Views string, Conversions string")
    cells = inf.crosstab(df, "Views", "Conversions").collect()
    assert sum(r["n"] for r in cells) == len(rows)
    assert len(cells) == len({r[0] for r in rows}) * len({r[1] for r in rows})
    r = inf.chi_square_test(inf.crosstab(df, "Views", "Conversions"), "Views", "Conversions").first()
    assert r["statistic"] >= 0 and (r["p_value"] is None or 0.0 <= r["p_value"] <= 1.0)
