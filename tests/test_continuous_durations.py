"""Hazard models on amounts and curves of very fine times, against NumPy on the raw rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from journeystats.operators import survival as sv
from journeystats.operators.continuous_hazards import cox_fit_rows
from journeystats.plans import orders as od
from tests.conftest import hit, session, sessions_df


def brute_cox(t, x, d):
    """Newton's method on the Efron partial likelihood, one event time after another."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        w, grad, info = np.exp(x @ beta), np.zeros(len(beta)), np.zeros((len(beta), len(beta)))
        for at in np.unique(t[d == 1]):
            risk, tied = t >= at, (t == at) & (d == 1)
            for done in range(tied.sum()):
                v = w * (risk - done / tied.sum() * tied)
                mean = v @ x / v.sum()
                grad -= mean
                info += (x.T * v) @ x / v.sum() - np.outer(mean, mean)
            grad += x[tied].sum(axis=0)
        beta = beta + np.linalg.solve(info, grad)
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


@pytest.fixture(scope="module")
def subjects():
    rng = random.Random(4)
    rows = []
    for _ in range(400):
        amount, tablet = round(rng.expovariate(0.01), 2), float(rng.random() < 0.3)
        time = int(rng.expovariate(0.02 * math.exp(0.004 * amount - 0.7 * tablet)))
        rows.append((min(time, 60), int(time < 60 and rng.random() < 0.8), amount, tablet, 7.0, 2 * amount))
    return rows


SUBJECTS = "time int, transaction int, amount double, tablet double, same double, twice double"


@pytest.mark.parametrize("ranges", [1, 5])
def test_hazards_on_an_amount_match_brute_force(spark, subjects, ranges):
    df = spark.createDataFrame([*subjects, (None, 1, 1.0, 1.0, 7.0, 1.0), (3, 1, None, 0.0, 7.0, 1.0), (3, 1, math.nan, 0.0, 7.0, 1.0)], SUBJECTS)
    data = np.array(subjects)
    beta, error = brute_cox(data[:, 0], data[:, 2:4], data[:, 1])
    fit = cox_fit_rows(df, ["amount", "tablet", "same"], ranges=ranges)
    assert fit["coef"][:2] == pytest.approx(list(beta), rel=1e-7) and fit["se"][:2] == pytest.approx(list(error), rel=1e-7)
    assert fit["coef"][2] is None and fit["se"][2] is None


def test_terms_without_a_finite_value(spark, subjects):
    """Nobody in the made-up group has an event; twice the amount cannot be told from the amount."""
    rows = [(*r, 0.0) for r in subjects] + [(50, 0, 100.0, 0.0, 7.0, 200.0, 1.0)] * 20
    df = spark.createDataFrame(rows, SUBJECTS + ", silent double")
    fit = cox_fit_rows(df, ["amount", "tablet", "silent"], ranges=3)
    data = np.array(subjects)
    assert fit["coef"][2] is None
    assert fit["coef"][:2] == pytest.approx(list(brute_cox(data[:, 0], data[:, 2:4], data[:, 1])[0]), rel=1e-4)
    double = cox_fit_rows(df, ["amount", "twice", "tablet"], ranges=3)["coef"]
    assert double[:2] == [None, None] and double[2] is not None
    assert cox_fit_rows(df.limit(0), ["amount"]) == {"coef": [None], "se": [None]}


def test_fine_curves_match_the_day_curves(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), rng.randrange(1 if i % 9 else 0, 3000), int(rng.random() < 0.4)) for i in range(3000)] + [("c", 5, 1), ("c", 0, 0), ("d", 4, 1)]
    df = spark.createDataFrame(rows, "device string, time int, event int")
    fine = {(r.device, r.time): tuple(r)[2:] for r in sv.fine_kaplan_meier(df, "time", "event", ["device"]).collect()}
    known = sv.kaplan_meier(df, "time", "event", ["device"], confidence=True)
    known = {(r.device, r.time): (r.at_risk, r.observed, r.censored, r.survival, r.ci_lower, r.ci_upper) for r in known.collect()}
    assert fine.keys() == known.keys()
    for key, values in known.items():
        assert fine[key] == pytest.approx(values, rel=1e-9), key


def test_no_task_handles_a_whole_segment(spark):
    """Windows over the times of a segment are also parted by the sorted rows' partitions."""
    df = spark.range(1000).selectExpr("'a' as device", "id as time", "1 as event")
    plan = sv.fine_kaplan_meier(df, "time", "event", ["device"])._jdf.queryExecution().optimizedPlan().toString()
    over_times = [line for line in plan.splitlines() if "Window [" in line and "time#" in line.split("],")[-1]]
    assert over_times and all("_pid" in line for line in over_times)


def test_first_orders(spark):
    def order(*ids, revenue=10_000_000):
        return [hit(i, t, revenue) for i, t in enumerate(ids)]

    rows = [
        session("a", "20230101", "tablet", order("t1", "t2")), session("a", "20230101", "mobile", order("t1", revenue=30_000_000)),
        session("a", "20230105", "desktop", order("t1")),  # the first order once more
        session("a", "20230109", "desktop", order("t3")), session("b", "20230102", "desktop", order("t4", revenue=None)),
        session("b", "20230112", "mobile"), session("b", "not a date", "mobile", order("t5")), session("c", "20230101"),
    ]
    found = {tuple(r) for r in od.first_orders(sessions_df(spark, rows + rows[:2])).collect()}
    assert found == {("a", 8, 1, 40.0, "mobile"), ("b", 10, 0, 0.0, "desktop")}


def test_jobs_on_the_bundled_sessions(spark, data_dir):
    base = str(data_dir / "sf0.001")
    visits = defaultdict(lambda: [[], [], []])
    for r in od.sessions(spark, base).select("fullvisitorid", "visitId", "device.deviceCategory", "hits.time", "hits.transaction.transactionId").collect():
        seen = visits[r.fullvisitorid, r.visitId]
        seen[0].append(r.deviceCategory)
        seen[1] += [t for t in r.time or [] if t is not None]
        seen[2] += [t for t, order in zip(r.time or [], r.transactionId or [], strict=True) if order is not None and t is not None]
    ends = [(min(device), min(bought) if bought else max(times), bool(bought)) for device, times, bought in visits.values() if times]
    found = od.visit_purchase_timing(spark, base).collect()
    assert {(r.device, r.time_ms) for r in found} == {(d, t) for d, t, _ in ends} | {(d, 0) for d, _, _ in ends}
    for r in found[::50]:
        assert r.at_risk == sum(d == r.device and t >= r.time_ms for d, t, _ in ends)
        assert r.observed == sum((d, t, b) == (r.device, r.time_ms, True) for d, t, b in ends)
    model = od.repeat_order_model(spark, base).collect()
    assert [r.term for r in model] == ["amount", "mobile", "tablet"]
    drivers = {r.term: r.n for r in od.order_value_drivers(spark, base).collect()}
    assert drivers["intercept"] > max(n for term, n in drivers.items() if term != "intercept")
