"""Kaplan-Meier, log-rank and Cox on the leukaemia remission data (Freireich et al., 1963)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from journeystats.operators import survival as sv

# Remission weeks; "+" marks a censored time. x=0 is the treated group.
TREATED = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+"
CONTROL = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23"


def _subjects(spark):
    rows = []
    for x, text in ((0, TREATED), (1, CONTROL)):
        for i, tok in enumerate(text.split()):
            rows.append((f"{x}-{i}", int(tok.rstrip("+")), 0 if tok.endswith("+") else 1, str(x), x))
    return spark.createDataFrame(rows, "fullvisitorid string, time bigint, transaction int, device string, x int")


def test_kaplan_meier_and_band(spark):
    s = _subjects(spark).where("x = 0")
    curve = {r["time"]: r for r in sv.kaplan_meier(s, confidence=True).collect()}
    expected = {6: (21, 3, 0.857143, 0.619718, 0.951552), 7: (17, 1, 0.806723, 0.563147, 0.922809),
                10: (15, 1, 0.752941, 0.503200, 0.889362), 13: (12, 1, 0.690196, 0.431610, 0.849066),
                16: (11, 1, 0.627451, 0.367511, 0.804912), 22: (7, 1, 0.537815, 0.267779, 0.746791),
                23: (6, 1, 0.448179, 0.188052, 0.680143)}
    for t, (n, d, surv, lo, hi) in expected.items():
        r = curve[t]
        assert (r["at_risk"], r["observed"]) == (n, d)
        assert r["survival"] == pytest.approx(surv, abs=1e-6)
        assert r["ci_lower"] == pytest.approx(lo, abs=1e-6)
        assert r["ci_upper"] == pytest.approx(hi, abs=1e-6)
    assert curve[0]["survival"] == 1.0 and curve[0]["at_risk"] == 21
    pred = {r["horizon"]: r["survival"] for r in sv.survival_at(sv.kaplan_meier(s), [0, 11, 100]).collect()}
    assert pred[11] == pytest.approx(0.752941, abs=1e-6) and pred[0] == 1.0


def test_curve_reaches_zero_and_event_table(spark):
    s = _subjects(spark)
    by = sv.kaplan_meier(s, by=["device"]).where("device = '1'").orderBy("time").collect()
    assert by[-1]["time"] == 23 and by[-1]["survival"] == 0.0
    surv = [r["survival"] for r in by]
    assert all(a >= b for a, b in zip(surv, surv[1:]))
    table = sv.event_table(s).orderBy("time").collect()
    assert table[0]["time"] == 0 and table[0]["at_risk"] == 42 and table[0]["entrance"] == 42
    for a, b in zip(table, table[1:]):
        assert b["at_risk"] == a["at_risk"] - a["removed"]


def test_event_table_of_odd_rows(spark):
    rows = [(None, 3, 1), (None, None, 0), ("a", 0, 1), ("a", 0, None), ("a", 0, 1), ("b", 2, 0)]
    subjects = spark.createDataFrame(rows, "device string, time bigint, transaction int")
    found = sv.event_table(subjects, by=["device"]).select("device", "time", "removed", "observed", "entrance", "at_risk")
    assert {tuple(r) for r in found.collect()} == {
        (None, 0, 0, 0, 1, 1), (None, 3, 1, 1, 0, 1), (None, None, 1, 0, 0, 2),
        ("a", 0, 3, 2, 3, 3), ("b", 0, 0, 0, 1, 1), ("b", 2, 1, 0, 0, 1),
    }
    assert sv.event_table(subjects.where("device = 'c'")).isEmpty()


def test_subjects_are_computed_once(spark):
    plan = sv.kaplan_meier(_subjects(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1


def test_logrank(spark):
    r = sv.logrank_test(_subjects(spark), group="device").first()
    assert r["statistic"] == pytest.approx(16.792941, abs=1e-5)
    assert r["df"] == 1 and r["p_value"] == pytest.approx(4.1688e-05, rel=1e-3) and r["reject"]


def test_logrank_one_group(spark):
    r = sv.logrank_test(_subjects(spark).where("x = 0"), group="device").first()
    assert (r["statistic"], r["df"], r["p_value"]) == (0.0, 0, 1.0)


def test_cox_efron_and_breslow_baseline(spark):
    s = _subjects(spark)
    fit = sv.cox_fit(s, ["x"])
    assert fit["coef"][0] == pytest.approx(1.572125, abs=1e-5)
    assert fit["se"][0] == pytest.approx(0.412397, abs=1e-5)
    assert math.exp(fit["coef"][0]) == pytest.approx(4.816874, abs=1e-4)
    times, h0 = sv.breslow_baseline(fit)
    h10 = h0[list(times).index(10)]
    assert h10 == pytest.approx(0.463511, abs=1e-5)
    xbar = fit["mean"][0]
    for x, expected in ((0, 0.809619), (1, 0.361575)):
        assert math.exp(-h10 * math.exp((x - xbar) * fit["coef"][0])) == pytest.approx(expected, abs=1e-5)


def test_cox_same_result_for_one_two_coding(spark):
    s = _subjects(spark).selectExpr("time", "transaction", "x + 1 as x")
    assert sv.cox_fit(s, ["x"])["coef"][0] == pytest.approx(1.572125, abs=1e-5)


def test_cox_no_events_in_group_is_null(spark):
    s = _subjects(spark).selectExpr("time", "case when x = 1 then 0 else transaction end as transaction", "x")
    fit = sv.cox_fit(s, ["x"])
    assert fit["coef"][0] is None and fit["se"][0] is None


def test_cox_separated_groups_are_null(spark):
    # every event of group 1 comes after group 0 has left, so its hazard ratio has no finite estimate
    rows = [(t, 1, 0.0) for t in (1, 2, 3)] + [(t, 1, 1.0) for t in (5, 6, 7)]
    fit = sv.cox_fit(spark.createDataFrame(rows, "time bigint, transaction int, x double"), ["x"])
    assert fit["coef"] == [None] and fit["se"] == [None]


def test_efron_sums_match_single_terms():
    top, count = np.array([5.0, 40.5, 3000.25, 2e6]), np.array([5.0, 17.0, 3000.0, 1e5])
    for got, f in zip(sv._efron_sums(top, count), (np.log, lambda v: 1 / v, lambda v: 1 / v**2)):
        expected = [f(t - np.arange(c)).sum() for t, c in zip(top, count)]
        assert got == pytest.approx(expected, rel=1e-11)
