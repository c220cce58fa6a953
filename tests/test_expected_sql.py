"""Every job with expected-result SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from journeystats.plans import ab_testing, countries, segmentation, sessions, survival_study, transactions
from journeystats.plans.sql import expected_sql
from journeystats.streaming import exposures as exposure_stream
from journeystats.streaming import sessions as session_stream

MODULES = [sessions, survival_study, segmentation, transactions, countries, ab_testing, exposure_stream, session_stream]
TABLES = ["ga_sessions", "ab_exposures", "shop_transactions", "country_stats"]
SQL = expected_sql()


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.8g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, data_dir, folder, name):
    base = str(data_dir / folder)
    df = job(name)(spark, base)
    cols, expected = duck_rows(base, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
