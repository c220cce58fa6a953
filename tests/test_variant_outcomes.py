"""Outcomes of the page versions against plain loops over the rows, and the profile of CSV files."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from journeystats.plans import variant_outcomes as vo
from journeystats.plans.ab_testing import VARIANTS
from journeystats.sources import read_exposures, read_sessions, read_transactions, table_path
from journeystats.sources.profile import profile_csv


def _day(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def shown(spark, data_dir):
    """Per visitor the exposures to a known version: (microseconds, id, UTC date, version)."""
    rows = read_exposures(spark, table_path(f"{data_dir}/sf0.001", "ab_exposures")).where(F.col("Views").isin(VARIANTS))
    found = defaultdict(set)
    for r in rows.select("fullvisitorid", F.unix_micros("exposed_at").alias("at"), "exposure_id", "Views").collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r["at"] // 86_400_000_000)
        found[r["fullvisitorid"]].add((r["at"], r["exposure_id"], day, r["Views"]))
    return found


def test_revenue_report(spark, data_dir, shown):
    base = f"{data_dir}/sf0.001"
    orders = {r["ID_Transaction"]: r for r in read_transactions(spark, table_path(base, "shop_transactions")).collect()}
    amounts = defaultdict(list)
    for r in orders.values():
        day = _day(r["date"])
        before = [x for x in shown.get(r["fullvisitorid"], ()) if day and x[2] <= day]
        if before and r["CA"] is not None and not math.isnan(r["CA"]):
            amounts[max(before)[3]].append(r["CA"])
    got = {r["term"]: r for r in vo.variant_revenue_report(spark, base).collect()}
    assert amounts and set(got) == {"intercept" if v == "original" else v for v in amounts}
    control = amounts["original"]
    for variant, values in amounts.items():
        r = got["intercept" if variant == "original" else variant]
        assert (r["n"], r["mean_ca"]) == (len(values), pytest.approx(sum(values) / len(values)))
        if control and variant != "original":
            assert r["rate_ratio"] == pytest.approx(r["mean_ca"] / (sum(control) / len(control)))
            assert r["std_error"] == pytest.approx(math.sqrt(1 / sum(values) + 1 / sum(control)))


def test_time_from_first_exposure(spark, data_dir, shown):
    base = f"{data_dir}/sf0.001"
    visits = read_sessions(spark, table_path(base, "ga_sessions"))
    bought = F.exists("hits", lambda h: h["transaction"]["transactionId"].isNotNull())
    days = defaultdict(list)
    for r in visits.select("fullvisitorid", "date", F.coalesce(bought, F.lit(False)).alias("bought")).collect():
        if _day(r["date"]):
            days[r["fullvisitorid"]].append((_day(r["date"]), r["bought"]))
    want = {}
    for visitor, seen in shown.items():
        at, _, start, _ = min(seen)
        variant = min(x[3] for x in seen if x[0] == at)
        purchases = [d for d, b in days[visitor] if b and d >= start]
        end = min(purchases) if purchases else max([start, *(d for d, _ in days[visitor])])
        want[visitor] = (variant, (end - start).days, int(bool(purchases)))
    got = vo.exposed_subjects(read_exposures(spark, table_path(base, "ab_exposures")), visits).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {k: v for k, v in want.items() if k is not None}
    curve = vo.variant_conversion_speed(spark, base).collect()
    assert sum(r["observed"] + r["censored"] for r in curve) == len(got)


def test_csv_profile(spark, tmp_path):
    """The file is made up for the test: line breaks and quotes inside fields, huge and odd numbers."""
    (tmp_path / "a.csv").write_text(
        'whole,huge,real,text,none,mixed\n'
        '1,9223372036854775808,1.5,"a, ""b""\nc",,1\n'
        '-2,1,2e3,"  ",,\n'
        ',3,,x,"",1d\n', encoding="utf-8")
    got = {r["column"]: (r["position"], r["type"], r["n_rows"], r["n_missing"], r["mean"]) for r in profile_csv(spark, str(tmp_path)).collect()}
    assert got == {
        "whole": (1, "bigint", 3, 1, -0.5), "huge": (2, "double", 3, 0, pytest.approx((2.0**63 + 4) / 3)), "real": (3, "double", 3, 1, 1000.75),
        "text": (4, "string", 3, 0, None), "none": (5, "string", 3, 3, None), "mixed": (6, "string", 3, 1, None),
    }
