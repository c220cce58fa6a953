"""Running conversion counts per variant as exposure records stream in.

Usable records (known variant, label exactly ``oui`` or ``non``) are
de-duplicated on ``exposure_id`` across the whole stream, however late a
re-delivery arrives, then counted per variant. The counts are a streaming
aggregation in complete mode; each micro-batch writes the complete counts as
a new version (a folder named by batch id and attempt id, never overwritten)
and readers take the newest batch. A batch replayed after a restart writes an
identical version. The checkpoint holds the source progress, the seen ids and
the counts, so a restart neither loses nor repeats a record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeystats.functions.recode import binary_recode
from journeystats.plans.ab_testing import NO, VARIANTS, YES
from journeystats.sources import EXPOSURES_SCHEMA, source_key, table_path, work_dir
from journeystats.streaming.state import with_rocksdb


def update_variant_counts(spark: SparkSession, source: str, checkpoint: str, table: str,
                          files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Consume new exposure files under ``source`` into the counts table at ``table``."""
    reader = with_rocksdb(spark).readStream.schema(EXPOSURES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records = reader.parquet(source)
    usable = records.where(F.col("Views").isin(VARIANTS) & F.col("Conversions").isin(YES, NO))
    counts = (usable.select("exposure_id", "Views", binary_recode("Conversions", YES, NO).alias("y"))
              .dropDuplicates(["exposure_id"])
              .groupBy("Views").agg(F.count(F.lit(1)).alias("exposures"), F.sum("y").cast("long").alias("conversions")))
    done = {"n": 0}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{table}/batch={batch_id}/attempt={uuid.uuid4().hex}")
        done["n"] += 1

    query = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if max_batches is None:
        query.awaitTermination()
        return
    while query.isActive and done["n"] < max_batches:
        query.awaitTermination(0.2)
    query.stop()


def read_variant_counts(spark: SparkSession, table: str) -> DataFrame:
    """The newest counts with the conversion rate."""
    versions = spark.read.schema("Views STRING, exposures BIGINT, conversions BIGINT, batch BIGINT, attempt STRING") \
        .parquet(table)
    newest = versions.agg(F.max("batch").alias("batch"))
    latest = versions.join(newest, "batch")
    # Attempts of one batch hold the same rows; keep the first.
    first = latest.agg(F.min("attempt").alias("attempt"))
    counts = latest.join(first, "attempt")
    return counts.select("Views", "exposures", "conversions",
                         (F.col("conversions") / F.col("exposures")).alias("rate"))


def variant_counts_stream(spark: SparkSession, base: str, checkpoint: str | None = None,
                          table: str | None = None) -> DataFrame:
    """Exposures, conversions and rate per variant, maintained incrementally from the log under ``base``."""
    source = table_path(base, "ab_exposures")
    key = source_key(source)
    checkpoint = checkpoint or work_dir(spark, "streams", "variant_counts", key, "checkpoint")
    table = table or work_dir(spark, "streams", "variant_counts", key, "table")
    update_variant_counts(spark, source, checkpoint, table)
    return read_variant_counts(spark, table)
