"""Duration tables and purchase features on hand-worked sessions."""

from __future__ import annotations

import tempfile
from collections import Counter

from journeystats.operators import clickstream as cs
from journeystats.plans.countries import summarize_countries
from journeystats.plans.sessions import CONVERSION_DURATIONS_SPARK_SQL
from journeystats.sources import sql_table
from tests.conftest import hit, product, session, sessions_df


def buy(tid):
    return [hit(1), hit(2, tid=tid, revenue=10_000_000)]


def _worked_sessions(spark):
    rows = [
        session("v1", "20170101", "mobile", [hit(1)]),
        session("v1", "20170105", "desktop", buy("T1"), visit_id=2),
        session("v1", "20170120", "tablet", buy("T2"), visit_id=3),
        session("v1", "20170201", "mobile", [hit(1)], visit_id=4),
        session("v2", "20170110", "mobile", None),
        session("v3", "20161231", "desktop", [hit(1)]),
        session("v3", "20170102", "desktop", [hit(1)], visit_id=2),
        session("v3", "20170102", "mobile", [hit(1)], visit_id=3),
        session("v4", "20170101", "desktop", buy("T3")),
        session("v4", "20170111", "mobile", [], visit_id=2),
        session("v4", "20170111", "tablet", [hit(1)], visit_id=3),
        # a malformed date is ignored, and an exact repeat changes nothing
        session("v4", "20170230", "tablet", buy("T9"), visit_id=4),
        session("v1", "20170101", "mobile", [hit(1)]),
    ]
    return sessions_df(spark, rows)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_conversion_table_keeps_every_device_pair(spark):
    got = _rows(cs.duration_table(_worked_sessions(spark), end="first"))
    assert got == Counter({
        ("v1", 4, 1, "desktop"): 1,
        ("v2", 0, 0, "mobile"): 1,
        ("v3", 2, 0, "desktop"): 1,
        ("v3", 2, 0, "mobile"): 1,
        ("v4", 0, 1, "desktop"): 2,
    })


def test_conversion_table_one_device(spark):
    got = _rows(cs.duration_table(_worked_sessions(spark), end="first", ties="one"))
    assert got == Counter({("v1", 4, 1, "desktop"): 1, ("v2", 0, 0, "mobile"): 1, ("v3", 2, 0, "desktop"): 1,
                           ("v4", 0, 1, "desktop"): 1})


def test_retention_and_repeat_retention(spark):
    s = _worked_sessions(spark)
    ret = _rows(cs.duration_table(s, end="last"))
    assert ret[("v1", 19, 1, "tablet")] == 1 and ret[("v4", 0, 1, "desktop")] == 2
    rep = _rows(cs.duration_table(s, end="last", min_transactions=2))
    assert rep == Counter({("v1", 19, 1, "tablet"): 1, ("v2", 0, 0, "mobile"): 1, ("v3", 2, 0, "desktop"): 1,
                           ("v3", 2, 0, "mobile"): 1, ("v4", 10, 0, "mobile"): 1, ("v4", 10, 0, "tablet"): 1})


def test_prefixed_ids(spark):
    got = cs.duration_table(_worked_sessions(spark), id_prefix="ID").select("fullvisitorid").distinct().collect()
    assert sorted(r[0] for r in got) == ["IDv1", "IDv2", "IDv3", "IDv4"]


def test_spans_and_devices(spark):
    s = _worked_sessions(spark)
    span = {r["fullvisitorid"]: r for r in cs.visit_span(s).collect()}
    assert str(span["v1"]["first_visit"]) == "2017-01-01" and span["v1"]["sessions"] == 5
    assert span["v4"]["sessions"] == 3
    ps = {r["fullvisitorid"]: r["transactions"] for r in cs.purchase_span(s).collect()}
    assert ps == {"v1": 2, "v4": 1}
    last = sorted((r[0], r[2]) for r in cs.last_visit_devices(s).collect())
    assert ("v4", "mobile") in last and ("v4", "tablet") in last and ("v3", "desktop") in last
    assert len(cs.malformed_dates(s).collect()) == 1


def test_purchase_features_worked_case(spark):
    hits = [
        hit(1, products=[product("Mug", "Drinkware"), product("Cup", "Drinkware")]),
        hit(2, tid="T1", revenue=30_000_000, products=[product("Mug", "Drinkware"), product("Cap", "Apparel")]),
        hit(3, tid="T1", revenue=None, products=[product("Mug", "Drinkware")]),
        hit(4, tid="T2", revenue=5_000_000),
    ]
    df = cs.purchase_features(sessions_df(spark, [session("v", "20170101", hits=hits)]))
    got = Counter((r["ID_Transaction"], r["Product"], r["Totals_Product_Visits"], r["Totals_Product_Category_Visits"],
                   r["CA"]) for r in df.collect())
    assert got == Counter({("T1", "Mug", 3, 4, 30.0): 1, ("T1", "Cap", 1, 1, 30.0): 1, ("T1", "Mug", 3, 4, 0.0): 1})
    assert df.columns == cs.FEATURE_COLUMNS


def test_flattening_and_quality(spark):
    rows = [
        session("a", "20170101", hits=[hit(1), hit(2, tid="T", revenue=2_500_000)]),
        session("a", "20170101", hits=[hit(1), hit(2, tid="T", revenue=2_500_000)]),
        session("b", "2017-01-02", hits=None, visits=None),
        session("c", "20170103", hits=[], suffix="20170105"),
    ]
    s = sessions_df(spark, rows)
    assert cs.session_hits(s).count() == 4
    assert [r["revenue"] for r in cs.purchase_hits(s).collect()] == [2.5, 2.5]
    q = cs.session_quality(s).first().asDict()
    assert q == {"n_rows": 4, "n_distinct": 3, "n_malformed_dates": 1, "n_late": 1, "n_restated": 0,
                 "n_null_hits": 1, "n_empty_hits": 1, "n_null_visits": 1}


def test_rank_by_revenue_is_dense(spark):
    hits = [hit(i, tid=f"T{i % 3}", revenue=(i % 4) * 1_000_000, products=[product(f"P{i}", "C")]) for i in range(1, 40)]
    feats = cs.purchase_features(sessions_df(spark, [session("v", "20170101", hits=hits)])).repartition(5)
    ranked = cs.rank_by_revenue(feats).collect()
    pos = sorted(r["position"] for r in ranked)
    assert pos == list(range(1, len(ranked) + 1))
    by_pos = sorted(ranked, key=lambda r: r["position"])
    cas = [r["CA"] for r in by_pos]
    assert cas == sorted(cas, reverse=True)


def test_quality_report_tells_null_from_empty_hits(spark):
    rows = [session("1", "20230301", hits=None), session("1", "20230301", hits=[])]
    report = cs.session_quality(sessions_df(spark, rows)).first()
    assert (report["n_distinct"], report["n_null_hits"], report["n_empty_hits"]) == (2, 1, 1)


def test_sales_without_a_country_are_kept(spark):
    sale = [hit(1, "T1", 5_000_000, [product("A", "B", qty=2)])]
    row = summarize_countries(sessions_df(spark, [session("1", "20230301", hits=sale, country=None)])).first()
    assert (row["country"], row["visitors"], row["products_baught"], row["CA"]) == (None, 1, 2, 5.0)


def test_sessions_are_read_once_by_the_sql_statement(spark):
    df = sessions_df(spark, [session("a", "20230101", None, [hit(1, "t1")]), session("a", "20230105", "mobile"), session("a", "20230105", "tablet"), session("b", "bad")])
    found = sql_table(spark, CONVERSION_DURATIONS_SPARK_SQL, {"sessions": df})
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, cs.duration_table(df).collect())) == Counter([("a", 0, 1, "mobile"), ("a", 0, 1, "tablet")])
    folder = tempfile.mkdtemp(prefix="once-")
    df.write.parquet(f"{folder}/s")
    found = sql_table(spark, CONVERSION_DURATIONS_SPARK_SQL, {"sessions": spark.read.parquet(f"{folder}/s")})
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_visit_totals_leave_out_visitors_who_never_bought(spark):
    seen = [hit(1, None, None, [product("p", "c")])]
    df = sessions_df(spark, [session("a", "20230101", hits=[hit(1, "t1", 5, [product("p", "c")])]), session("a", "20230102", hits=seen), session("b", "20230102", hits=seen)])
    totals = cs.bought_totals(df)
    assert [tuple(r) for r in totals.collect()] == [("a", "p", "c", 2, 2)]
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and plan.index("LeftSemi") > plan.index("Aggregate")
