"""CSV round trip and the streaming jobs' restart guarantees."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from journeystats.operators import clickstream as cs
from journeystats.sources import current_version, overwrite_table, read_csv, read_sessions, write_csv_folder
from journeystats.streaming import exposures as es
from journeystats.streaming import sessions as ss
from journeystats.streaming.state import with_rocksdb
from tests.conftest import hit, session, sessions_df


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with commas, quotes, padding, empty text, nulls and non-ASCII characters.
    rows = [("a,b", 'say "hi"', " padded ", 1, 2.5), ("", None, "Zürich — ö", None, None), ("x\ny", "tab\there", "", 3, -0.0)]
    schema = "s1 string, s2 string, s3 string, n bigint, v double"
    df = spark.createDataFrame(rows, schema)
    out = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv_folder(df.limit(1), out)
    write_csv_folder(df, out)  # a later version replaces the earlier one
    back = read_csv(spark, current_version(spark, out), schema=schema)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


def _shards(spark, folder):
    """Write made-up session shards, one file per day, with a repeat and a late, restated copy."""
    buy = [hit(1), hit(2, tid="T1", revenue=1_000_000)]
    rows = [
        session("v1", "20230301", "mobile", [hit(1)], suffix="20230301"),
        session("v1", "20230305", "desktop", buy, suffix="20230305", visit_id=2),
        session("v1", "20230305", "desktop", buy, suffix="20230307", visit_id=2),
        session("v2", "20230302", "tablet", None, suffix="20230302"),
        session("v2", "20230302", "tablet", None, suffix="20230302"),
        session("v3", "2023-03-04", "tablet", buy, suffix="20230304"),
        session("v3", "20230303", "desktop", [hit(1)], suffix="20230303"),
        session("v3", "20230306", "mobile", [hit(1)], suffix="20230306"),
        session("v3", "20230306", "tablet", [hit(1)], suffix="20230306", visit_id=3),
    ]
    df = sessions_df(spark, rows)
    for suffix in sorted({r[5] for r in rows}):
        df.where(F.col("table_suffix") == suffix).coalesce(1).write.parquet(f"{folder}/ga_sessions_{suffix}.parquet")
    return read_sessions(spark, f"{folder}/ga_sessions*")


def test_session_stream_restart_matches_batch(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    batch = cs.duration_table(_shards(spark, folder))
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{folder}/ga_sessions*"
    ss.update_durations(spark, source, f"{work}/ck", f"{work}/t", files_per_batch=2, max_batches=2)
    ss.compact_durations(spark, f"{work}/t")
    ss.update_durations(spark, source, f"{work}/ck", f"{work}/t", files_per_batch=2)
    ss.update_durations(spark, source, f"{work}/ck", f"{work}/t", files_per_batch=2)
    ss.compact_durations(spark, f"{work}/t")
    ss.compact_durations(spark, f"{work}/t")
    assert Counter(map(tuple, ss.read_durations(spark, f"{work}/t").collect())) == Counter(map(tuple, batch.collect()))


def test_new_batch_writes_only_its_own_visitors(spark):
    folder, work = tempfile.mkdtemp(prefix="shards-"), tempfile.mkdtemp(prefix="stream-")

    def arrive(number, rows):
        sessions_df(spark, rows).write.parquet(f"{folder}/ga_sessions_{number}.parquet")
        ss.update_durations(spark, f"{folder}/ga_sessions*", f"{work}/ck", f"{work}/t")
        parts = spark.read.schema(ss.SUBJECT + ", part STRING").parquet(f"{work}/t")
        return {r.fullvisitorid for r in parts.where(F.col("part").startswith(f"batch-{number}-")).collect()}

    bought = [hit(1, "t1", 5)]
    first = [session("a", "20230105"), session("a", "20230105", "tablet"), session("b", "20230101"), session("c", "bad date")]
    assert arrive(0, first) == {"a", "b"}
    assert arrive(1, [session("b", "20230111", "mobile", bought), session("a", "20230105")]) == {"b"}  # the row of a is a repeat
    ss.compact_durations(spark, f"{work}/t")
    assert arrive(2, [session("b", "20230103", "tablet", bought), session("b", "20221231", None)]) == {"b"}  # late rows
    found = Counter(map(tuple, ss.read_durations(spark, f"{work}/t").collect()))
    assert found == Counter([("a", 0, 0, "desktop"), ("a", 0, 0, "tablet"), ("b", 3, 1, "tablet")])


def test_purchase_without_device_takes_those_of_the_last_visit(spark):
    folder, work = tempfile.mkdtemp(prefix="shards-"), tempfile.mkdtemp(prefix="stream-")
    rows = [session("a", "20230101", None, [hit(1, "t1", 5)]), session("a", "20230104", "mobile"), session("a", "20230104", "tablet")]
    sessions_df(spark, rows).write.parquet(f"{folder}/ga_sessions_0.parquet")
    ss.update_durations(spark, f"{folder}/ga_sessions*", f"{work}/ck", f"{work}/t")
    assert Counter(map(tuple, ss.read_durations(spark, f"{work}/t").collect())) == Counter([("a", 0, 1, "mobile"), ("a", 0, 1, "tablet")])


def test_visitors_are_updated_without_python(spark, capsys):
    days = spark.createDataFrame([("a", 3, "mobile", False), ("a", 5, "tablet", True)], "fullvisitorid string, day int, device string, bought boolean")
    subjects = ss.visitor_subjects(days.dropDuplicates())
    assert [tuple(r) for r in subjects.collect()] == [("a", 2, 1, ["tablet"])]
    subjects.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and not any(step in plan for step in ("Python", "Pandas", "Arrow"))


def test_only_the_days_of_a_visitor_are_shuffled(spark, capsys):
    ss.visitor_subjects(spark.createDataFrame([("a", 3, "mobile", False)], "fullvisitorid string, day int, device string, bought boolean")).explain()
    plan = capsys.readouterr().out
    assert "partial_collect_list" in plan and "partial_min" not in plan and "partial_max" not in plan


def test_table_of_one_batch_is_read_without_a_shuffle(spark, capsys):
    folder, work = tempfile.mkdtemp(prefix="shards-"), tempfile.mkdtemp(prefix="stream-")
    bought = [hit(1, "t1", 5)]
    rows = [session(None, "20230101", None), session(None, "20230103", "mobile", bought), session(None, "20230103", "mobile", bought),
            session("a", "20230102", None), session("a", "20230102", "tablet"), session("b", None)]
    sessions_df(spark, rows).write.parquet(f"{folder}/ga_sessions_0.parquet")
    ss.update_durations(spark, f"{folder}/ga_sessions*", f"{work}/ck", f"{work}/t")
    found = ss.read_durations(spark, f"{work}/t")
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert Counter(map(tuple, found.collect())) == Counter([(None, 2, 1, "mobile"), ("a", 0, 0, None), ("a", 0, 0, "tablet")])
    # A later batch makes the earlier rows of its visitors outdated.
    sessions_df(spark, [session("a", "20230107", "desktop")]).write.parquet(f"{folder}/ga_sessions_1.parquet")
    ss.update_durations(spark, f"{folder}/ga_sessions*", f"{work}/ck", f"{work}/t")
    assert Counter(map(tuple, ss.read_durations(spark, f"{work}/t").collect())) == Counter([(None, 2, 1, "mobile"), ("a", 5, 0, "desktop")])


def test_stream_uses_the_partition_count_of_its_session(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "3")
    assert with_rocksdb(own).conf.get("spark.sql.shuffle.partitions") == "3"


def test_exposure_stream_restart_counts_each_id_once(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    rows = [
        (1, "v1", "original", "oui"), (2, "v2", "original", "non"), (3, "v3", "page_a", "oui"),
        (1, "v1", "original", "oui"), (4, "v4", "Page_A", "oui"), (5, "v5", "page_b", "OUI"),
        (6, "v6", "page_b", "non"), (3, "v3", "page_a", "oui"), (7, "v7", None, "non"),
    ]
    df = spark.createDataFrame(
        [(i, v, view, conv) for i, v, view, conv in rows], "exposure_id bigint, fullvisitorid string, Views string, Conversions string"
    ).select("exposure_id", "fullvisitorid", F.current_timestamp().alias("exposed_at"),
             F.current_timestamp().alias("logged_at"), "Views", "Conversions")
    for part in range(3):
        df.where(F.col("exposure_id") % 3 == part).write.parquet(f"{folder}/ab_exposures_{part}.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{folder}/ab_exposures*"
    es.update_variant_counts(spark, source, f"{work}/ck", f"{work}/t", files_per_batch=1, max_batches=1)
    es.update_variant_counts(spark, source, f"{work}/ck", f"{work}/t", files_per_batch=1)
    got = {r["Views"]: (r["exposures"], r["conversions"]) for r in es.read_variant_counts(spark, f"{work}/t").collect()}
    assert got == {"original": (2, 1), "page_a": (1, 1), "page_b": (1, 0)}


def test_other_files_in_a_target_folder_are_left_alone(spark):
    folder = tempfile.mkdtemp(prefix="foreign-")
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("made up for the test")
    write_csv_folder(spark.createDataFrame([(1,)], "n int"), folder)
    with open(f"{folder}/notes.txt") as f:
        assert f.read() == "made up for the test"


def test_failed_write_leaves_the_table_and_the_next_one_succeeds(spark):
    folder = tempfile.mkdtemp(prefix="versions-")
    overwrite_table(spark.range(3), folder)
    with pytest.raises(Exception, match="made up"):
        overwrite_table(spark.range(5).selectExpr("if(id > 3, raise_error('made up failure'), id) as id"), folder)
    assert spark.read.parquet(current_version(spark, folder)).count() == 3
    overwrite_table(spark.range(7), folder)
    assert spark.read.parquet(current_version(spark, folder)).count() == 7
