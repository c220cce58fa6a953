"""Jobs without expected-result SQL, checked on the bundled tables against brute-force NumPy versions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from journeystats.plans import ab_testing, countries, segmentation, sessions, survival_study, transactions

FOLDERS = ["sf0.01", "odd"]


def _subjects(spark, base):
    rows = sessions.conversion_durations(spark, base).collect()
    return [(r["time"], r["transaction"], r["device"]) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_logrank_brute_force(spark, data_dir, folder):
    base = str(data_dir / folder)
    subj = [s for s in _subjects(spark, base) if s[2] is not None]
    groups = sorted({s[2] for s in subj})
    t = np.array([s[0] for s in subj])
    e = np.array([s[1] for s in subj])
    g = np.array([groups.index(s[2]) for s in subj])
    k = len(groups)
    u, v = np.zeros(k), np.zeros((k, k))
    for time in np.unique(t):
        risk = t >= time
        n = risk.sum()
        d = ((t == time) & (e == 1)).sum()
        ng = np.array([(risk & (g == j)).sum() for j in range(k)])
        dg = np.array([((t == time) & (e == 1) & (g == j)).sum() for j in range(k)])
        u += dg - d * ng / n
        if n > 1:
            v += d * (n - d) / (n - 1) * (np.diag(ng / n) - np.outer(ng / n, ng / n))
    stat = float(u[:-1] @ np.linalg.pinv(v[:-1, :-1]) @ u[:-1])
    got = survival_study.device_logrank(spark, base).first()
    assert got["statistic"] == pytest.approx(stat, rel=1e-9, abs=1e-9)
    assert got["df"] == k - 1


def _efron_loglik(t, e, x, beta):
    ll = 0.0
    for time in np.unique(t[e == 1]):
        risk = t >= time
        ev = (t == time) & (e == 1)
        d = ev.sum()
        r0, e0 = np.exp(x[risk] * beta).sum(), np.exp(x[ev] * beta).sum()
        ll += (x[ev] * beta).sum() - sum(math.log(r0 - l / d * e0) for l in range(d))
    return ll


@pytest.mark.parametrize("folder", FOLDERS)
def test_cox_one_vs_rest_is_the_maximum(spark, data_dir, folder):
    base = str(data_dir / folder)
    subj = _subjects(spark, base)
    t = np.array([s[0] for s in subj], dtype=float)
    e = np.array([s[1] for s in subj])
    for r in survival_study.cox_one_vs_rest(spark, base).collect():
        x = np.array([1.0 if s[2] == r["device"] else 0.0 for s in subj])
        if r["coef"] is None:
            assert e[x == 1].sum() == 0 or e[x == 0].sum() == 0
            continue
        b, h = r["coef"], 1e-4
        lo, mid, hi = (_efron_loglik(t, e, x, b + dh) for dh in (-h, 0.0, h))
        assert mid >= lo - 1e-9 and mid >= hi - 1e-9
        info = -(hi - 2 * mid + lo) / (h * h)
        assert r["std_error"] == pytest.approx(1 / math.sqrt(info), rel=1e-3)


@pytest.mark.parametrize("folder", FOLDERS)
def test_poisson_matches_raw_row_irls(spark, data_dir, folder):
    base = str(data_dir / folder)
    rows = [r for r in transactions.transactions(spark, base).collect()
            if r["deviceCategory"] is not None and r["continent"] is not None and r["CA"] is not None
            and not math.isnan(r["CA"])]
    report = {r["term"]: r for r in transactions.revenue_poisson_report(spark, base).collect()}
    active = [t for t, r in report.items() if t != "intercept" and r["estimate"] is not None]
    dropped = {t for t, r in report.items() if r["estimate"] is None}
    keep = [r for r in rows if f"deviceCategory={r['deviceCategory']}" not in dropped
            and f"continent={r['continent']}" not in dropped]
    x = np.array([[1.0] + [1.0 if t in (f"deviceCategory={r['deviceCategory']}", f"continent={r['continent']}") else 0.0
                           for t in active] for r in keep])
    y = np.array([r["CA"] for r in keep])
    beta = np.zeros(x.shape[1])
    beta[0] = math.log(y.mean())
    for _ in range(100):
        mu = np.exp(x @ beta)
        step = np.linalg.solve((x.T * mu) @ x, x.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    cov = np.linalg.inv((x.T * np.exp(x @ beta)) @ x)
    for j, term in enumerate(["intercept"] + active):
        assert report[term]["estimate"] == pytest.approx(beta[j], abs=1e-7)
        assert report[term]["std_error"] == pytest.approx(math.sqrt(cov[j, j]), rel=1e-6)
    fit = transactions.revenue_poisson_fit(spark, base).first()
    mu = np.exp(x @ beta)
    assert fit["pearson_chi2"] == pytest.approx(float(((y - mu) ** 2 / mu).sum()), rel=1e-8)
    assert fit["n_obs"] == len(keep)


def test_mca_and_pca_on_purchase_features(spark, data_dir):
    base = str(data_dir / "sf0.01")
    feats = segmentation.purchase_features(spark, base).collect()
    cats = segmentation.CATEGORICALS
    levels = [sorted({r[c] for r in feats}, key=lambda v: (v is not None, v or "")) for c in cats]
    z = np.array([[1.0 if r[c] == lv else 0.0 for c, lvls in zip(cats, levels) for lv in lvls] for r in feats])
    p = z / z.sum()
    rm, cm = p.sum(axis=1), p.sum(axis=0)
    sv = np.linalg.svd((p - np.outer(rm, cm)) / np.sqrt(np.outer(rm, cm)), compute_uv=False) ** 2
    eig = [r["eigenvalue"] for r in segmentation.mca_eigenvalues(spark, base).orderBy("axis").collect()]
    assert eig == pytest.approx(list(sv[: len(eig)]), abs=1e-9)
    kept = [r["eigenvalue"] for r in segmentation.mca_kept_axes(spark, base).collect()]
    assert all(v > 1 / 7 for v in kept)
    m = np.array([[r[c] for c in segmentation.MEASURES] for r in feats
                  if all(r[c] is not None for c in segmentation.MEASURES)], dtype=float)
    corr = np.corrcoef(m, rowvar=False)
    want = np.sort(np.linalg.eigvalsh(corr))[::-1]
    got = [r["eigenvalue"] for r in segmentation.pca_eigenvalues(spark, base).orderBy("axis").collect()]
    assert got == pytest.approx(list(want), abs=1e-9)
    scores = np.array([[r["score_1"], r["score_2"], r["score_3"]] for r in segmentation.pca_scores(spark, base).collect()])
    assert scores.var(axis=0) == pytest.approx(list(want), abs=1e-9)


def test_mca_coordinates_variance_is_eigenvalue(spark, data_dir):
    base = str(data_dir / "odd")
    rows = segmentation.mca_coordinates(spark, base).collect()
    eig = [r["eigenvalue"] for r in segmentation.mca_eigenvalues(spark, base).orderBy("axis").collect()]
    coords = np.array([r["coords"] for r in rows])
    assert coords.var(axis=0) == pytest.approx(eig, abs=1e-8)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_jobs_within_bounds(spark, data_dir, folder):
    base = str(data_dir / folder)
    exact = {r["country"]: r["visitors"] for r in countries.country_summary(spark, base).collect()}
    approx = {r["country"]: r["visitors"] for r in countries.country_visitors_approx(spark, base).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] + 1 for c in exact)
    box = {(r["measure"], r["deviceCategory"]): r for r in transactions.box_summary(spark, base).collect()}
    for r in transactions.box_summary_approx(spark, base).collect():
        b = box[(r["measure"], r["deviceCategory"])]
        assert r["n"] == b["n"] and r["q1"] <= r["median"] <= r["q3"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ranked_purchases_and_ab_report(spark, data_dir, folder):
    base = str(data_dir / folder)
    ranked = segmentation.purchases_by_revenue(spark, base).collect()
    feats = segmentation.purchase_features(spark, base).collect()
    assert Counter(tuple(r)[1:] for r in ranked) == Counter(tuple(r) for r in feats)
    ordered = sorted(ranked, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, len(ranked) + 1))
    assert all(a["CA"] >= b["CA"] for a, b in zip(ordered, ordered[1:]))
    report = {r["term"]: r for r in ab_testing.ab_test_report(spark, base).collect()}
    sig = {r["test"]: r for r in ab_testing.ab_significance(spark, base).collect()}
    assert sig["chi_square"]["p_value"] == report["intercept"]["chi_p"]
    for term, r in report.items():
        if term != "intercept" and r["p_value"] is not None:
            assert sig[term]["reject"] == (r["p_value"] < 0.05)


def test_mca_level_coordinates_carry_the_inertia(spark, data_dir):
    base = str(data_dir / "sf0.01")
    levels = segmentation.mca_level_coordinates(spark, base).collect()
    eig = [r["eigenvalue"] for r in segmentation.mca_eigenvalues(spark, base).orderBy("axis").collect()]
    mass = np.array([r["mass"] for r in levels])
    coords = np.array([r["coords"] for r in levels])
    assert mass.sum() == pytest.approx(1.0)
    assert (mass[:, None] * coords ** 2).sum(axis=0) == pytest.approx(eig[: coords.shape[1]], rel=1e-9)
    for var in segmentation.CATEGORICALS:
        sel = np.array([r["variable"] == var for r in levels])
        assert (mass[sel][:, None] * coords[sel]).sum(axis=0) == pytest.approx(0.0, abs=1e-9)


def test_cox_predict_survival_brute_force(spark, data_dir):
    base = str(data_dir / "sf0.01")
    subj = sorted(_subjects_with_ids(spark, base), key=lambda s: (s[0], s[3] is not None, s[3] or ""))
    t = np.array([s[1] for s in subj], dtype=float)
    e = np.array([s[2] for s in subj])
    x = np.array([1.0 if s[3] == "tablet" else 0.0 for s in subj])
    beta = {r["device"]: r["coef"] for r in survival_study.cox_one_vs_rest(spark, base).collect()}["tablet"]
    assert beta is not None
    w = np.exp((x - x.mean()) * beta)
    times = np.unique(t)
    h0 = np.cumsum([((t == tt) & (e == 1)).sum() / w[t >= tt].sum() for tt in times])
    got = survival_study.cox_predict_survival(spark, base).collect()
    assert len(got) == 5 * len(times)
    for r in got:
        s = subj[r["subject_rank"] - 1]
        assert (r["fullvisitorid"], r["device"]) == (s[0], s[3])
        xs = 1.0 if s[3] == "tablet" else 0.0
        want = math.exp(-h0[list(times).index(r["time"])] * math.exp((xs - x.mean()) * beta))
        assert r["survival"] == pytest.approx(want, rel=1e-9)
    for rank in range(1, 6):
        curve = [r["survival"] for r in sorted((r for r in got if r["subject_rank"] == rank), key=lambda r: r["time"])]
        assert all(a >= b - 1e-15 for a, b in zip(curve, curve[1:]))


def _subjects_with_ids(spark, base):
    return [(r["fullvisitorid"], r["time"], r["transaction"], r["device"])
            for r in sessions.conversion_durations(spark, base).collect()]


def _efron_loglik_vec(t, e, x, beta):
    eta = x @ beta
    ll = 0.0
    for time in np.unique(t[e == 1]):
        risk = t >= time
        ev = (t == time) & (e == 1)
        d = ev.sum()
        r0, e0 = np.exp(eta[risk]).sum(), np.exp(eta[ev]).sum()
        ll += eta[ev].sum() - sum(math.log(r0 - l / d * e0) for l in range(d))
    return ll


def test_cox_device_dummies_is_the_maximum(spark, data_dir):
    base = str(data_dir / "sf0.01")
    subj = [s for s in _subjects(spark, base) if s[2] is not None]
    rows = {r["term"]: r for r in survival_study.cox_device_dummies(spark, base).collect()}
    terms = sorted(rows)
    t = np.array([s[0] for s in subj], dtype=float)
    e = np.array([s[1] for s in subj])
    x = np.array([[1.0 if s[2] == term else 0.0 for term in terms] for s in subj])
    beta = np.array([rows[term]["coef"] for term in terms])
    h = 1e-5
    for j in range(len(terms)):
        step = np.zeros(len(terms))
        step[j] = h
        grad = (_efron_loglik_vec(t, e, x, beta + step) - _efron_loglik_vec(t, e, x, beta - step)) / (2 * h)
        assert abs(grad) < 1e-3


def test_cluster_labels_are_the_nearest_fitted_centres(spark, data_dir):
    base = str(data_dir / "sf0.01")
    centres = {}
    for r in segmentation.kmeans_fit(spark, base).collect():
        centres.setdefault(r["k"], {})[r["cluster"]] = np.array(r["center"])
    cols = segmentation.CATEGORICALS + segmentation.MEASURES + ["ID_Transaction"]
    vectors = {tuple(r[c] for c in cols): r["mixed"] for r in segmentation.mixed_features(spark, base).collect()}
    labelled = segmentation.kmeans_assign(spark, base).collect()
    assert len(labelled) == len(segmentation.purchase_features(spark, base).collect())
    checked = 0
    for r in labelled:
        x = vectors[tuple(r[c] for c in cols)]
        for k in segmentation.CLUSTER_COUNTS:
            if x is None or any(v is None for v in x):
                assert r[f"cluster_{k}"] is None
                continue
            c = np.array([centres[k][i] for i in range(k)])
            assert r[f"cluster_{k}"] == int(np.argmin(((c - np.array(x)) ** 2).sum(axis=1)))
            checked += 1
    assert checked > 0
