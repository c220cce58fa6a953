"""Stored segments: a later session labels new lines by the stored model, and the published table is replaced as a whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from journeystats.sources import publish_table, work_dir
from tests.conftest import hit, product, session

LABELS = ["cluster_3", "cluster_4"]


def orders(first, last, day):
    """Made-up purchases in three price ranges that differ in their device, too."""
    rows = []
    for i in range(first, last):
        band = i % 3
        items = [product(f"p{i % 5}", f"c{band}", 1), product("shared", "c0", 1)]
        rows.append(session(f"v{i}", day, ["desktop", "mobile", "tablet"][band], [hit(1, f"t{i}", (10 ** (band + 1) + i % 2) * 1_000_000, items)]))
    return rows


def test_name_moves_only_after_a_complete_write(spark):
    path = work_dir(spark, "moving")
    publish_table(spark.range(3), "moving_name", path)
    reader = spark.table("moving_name")
    publish_table(spark.table("moving_name").select((F.col("id") + 10).alias("id")), "moving_name", path)
    with pytest.raises(Exception, match="no such row"):
        publish_table(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("no such row")).cast("long")).otherwise(F.col("id")).alias("id")), "moving_name", path)
    assert sorted(r.id for r in reader.collect()) == [0, 1, 2]  # a query that has begun keeps its version
    assert sorted(r.id for r in spark.table("moving_name").collect()) == [10, 11, 12]
