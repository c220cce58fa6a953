"""Keep the time-to-first-purchase table current as session shards arrive.

The stream's state holds each visitor's different days, with the device and whether something was bought. Rows that
it already holds go no further, so repeats and restated copies change nothing. New ones update the days of their own
visitors, whose rows of the table are then written anew, in whatever order the shards come. All of this is Spark's own
streaming deduplication and aggregation: a visitor costs no call into Python.

Each micro-batch appends the changed visitors in a new folder, named by batch and attempt; nothing is ever
overwritten. For each visitor the newest batch counts. A batch replayed after a restart writes the same rows
again. Once the batches since the last snapshot are as large as it, all are folded into a new one, so that a row is
rewritten only when the table has doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeystats.functions.dates import parse_yyyymmdd
from journeystats.operators.clickstream import VISITOR
from journeystats.sources import SESSIONS_SCHEMA, source_key, table_path, work_dir
from journeystats.streaming.state import with_rocksdb

SUBJECT = f"{VISITOR} STRING, time BIGINT, transaction INT, devices ARRAY<STRING>"  # one device for each row of the visitor


def visitor_subjects(days: DataFrame) -> DataFrame:
    """One subject per visitor from the visitor's different ``day``, ``device`` and ``bought``."""
    # Only the days are shuffled and kept as state; the three dates follow from them.
    held = days.groupBy(VISITOR).agg(F.collect_list(F.struct("day", "device", "bought")).alias("days")).select(
        VISITOR, "days", F.array_min("days.day").alias("first"), F.array_max("days.day").alias("last"),
        F.array_min(F.transform("days", lambda d: F.when(d["bought"], d["day"]))).alias("purchase"),
    )

    def devices(those):
        return F.array_distinct(F.transform(F.filter("days", those), lambda d: d["device"]))

    on_last = devices(lambda d: d["day"] == F.col("last"))
    on_purchase = devices(lambda d: d["bought"] & (d["day"] == F.col("purchase")))
    # A buyer has a row for each pair of devices of both days.
    pairs = F.flatten(F.transform(on_last, lambda last: F.transform(on_purchase, lambda bought: F.coalesce(bought, last))))
    event = F.col("purchase").isNotNull()
    return held.select(
        VISITOR, (F.coalesce("purchase", "last") - F.col("first")).cast("long").alias("time"), event.cast("int").alias("transaction"),
        F.when(event, pairs).otherwise(on_last).alias("devices"),
    )


def update_durations(spark: SparkSession, source: str, checkpoint: str, table: str,
                     files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Consume the new session files under ``source`` into the subjects at ``table``.

    Runs until all available files are processed (or ``max_batches`` batches
    complete, which stops the query as an interruption would). The state is kept in RocksDB, outside the
    executors' heaps.
    """
    reader = with_rocksdb(spark).readStream.schema(SESSIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    day = F.unix_date(parse_yyyymmdd("date"))
    bought = F.coalesce(F.exists("hits.transaction.transactionId", lambda t: t.isNotNull()), F.lit(False))
    days = reader.parquet(source).select(VISITOR, day.alias("day"), F.col("device.deviceCategory").alias("device"), bought.alias("bought")).where("day is not null")
    subjects = visitor_subjects(days.dropDuplicates())
    done = {"n": 0}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{table}/part=batch-{batch_id}-{uuid.uuid4().hex}")
        done["n"] += 1

    query = (subjects.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if max_batches is None:
        query.awaitTermination()
        return
    while query.isActive and done["n"] < max_batches:
        query.awaitTermination(0.2)
    query.stop()


def _live(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the newest snapshot and of all later batches, with ``kind`` and batch number ``n``."""
    # Folders are named part=<kind>-<batch number>-<attempt id>.
    name = F.split("part", "-")
    rows = spark.read.schema(SUBJECT + ", part STRING").parquet(table).withColumns({"kind": name[0], "n": name[1].cast("long")})
    newest = rows.where("kind = 'snapshot'").agg(F.max(F.struct("n", "part"))).first()[0]
    if newest is None:
        return rows
    return rows.where((F.col("part") == newest.part) | ((F.col("kind") == "batch") & (F.col("n") > newest.n)))


def _subjects(live: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("time", "transaction", "devices"), "n")
    return live.groupBy(VISITOR).agg(newest.alias("s")).select(VISITOR, "s.*")


def read_durations(spark: SparkSession, table: str) -> DataFrame:
    """The durations table as of the last batch."""
    live = _live(spark, table)
    once = live.select("part").distinct().count() == 1  # a single part holds each visitor once
    return (live if once else _subjects(live)).select(VISITOR, "time", "transaction", F.explode("devices").alias("device"))


def compact_durations(spark: SparkSession, table: str) -> None:
    """Fold all rows into a new snapshot if those written since the last one are as many as it holds."""
    live = _live(spark, table)
    parts = live.groupBy("kind", "n", "part").count().collect()
    if len(parts) < 2:  # a single part holds each visitor once
        return
    written = sum(p["count"] for p in parts if p.kind == "batch")
    if written >= sum(p["count"] for p in parts if p.kind == "snapshot"):
        _subjects(live).write.mode("errorifexists").parquet(f"{table}/part=snapshot-{max(p.n for p in parts)}-{uuid.uuid4().hex}")


def conversion_durations_stream(spark: SparkSession, base: str, checkpoint: str | None = None, table: str | None = None) -> DataFrame:
    """The time-to-first-purchase table, maintained incrementally from the session shards under ``base``."""
    source = table_path(base, "ga_sessions")
    key = source_key(source)
    checkpoint = checkpoint or work_dir(spark, "streams", "visitor-day-lists", key, "checkpoint")
    table = table or work_dir(spark, "streams", "visitor-day-lists", key, "table")
    update_durations(spark, source, checkpoint, table)
    compact_durations(spark, table)
    return read_durations(spark, table)
