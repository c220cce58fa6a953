"""Shared helpers of the corpus jobs: scratch tables, row keys and applying keep decisions."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeystats.sources import work_dir

#: White space and words as these jobs define them: the six ASCII white-space characters, and runs of anything else.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and return a DataFrame reading it.

    This cuts the lineage, so a lost executor costs a read and not a recomputation,
    and it gives the planner the table's true size, so it broadcasts only what is small.
    """
    path = work_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """A 128-bit key of a row's id and text that is never null; only repeated rows share it."""
    return F.unhex(F.md5(F.concat_ws("\x1f", F.coalesce(F.col(id_col).cast("string"), F.lit("null")), F.col(text_col))))


def mark_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the boolean columns of ``keys``, found by its ``row_key`` (see :func:`row_key`), to ``docs``; false for rows it does not name.

    No text leaves its task. Only keys are joined, with each row's place in its Parquet file. The marks then go
    to every task as bitmaps of one bit a row. So ``docs`` must be a table as read, each row being one row of a file;
    a DataFrame that does not come from Parquet files is written first.
    """
    marks = [c for c in keys.columns if c != "row_key"]
    number = F.col("_metadata.row_index") + 1  # Spark's bitmaps count from 1
    place = [F.col("_metadata.file_path").alias("__file"), F.bitmap_bucket_number(number).alias("__bucket"), F.bitmap_bit_position(number).alias("__bit")]
    try:
        rows = docs.select(*place, row_key(id_col, text_col).alias("row_key"))
    except AnalysisException:
        return mark_rows(materialize(docs, "documents"), keys, id_col, text_col)
    bitmaps = materialize(
        rows.join(keys, "row_key").groupBy("__file", "__bucket").agg(*(F.bitmap_construct_agg(F.when(F.col(m), F.col("__bit"))).alias(m) for m in marks)),
        "row-marks",
    )

    def is_set(bitmap):
        byte = F.conv(F.hex(F.substring(bitmap, (F.col("__bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.coalesce(F.getbit(byte, (F.col("__bit") % 8).cast("int")) == 1, F.lit(False))

    placed = docs.select(*docs.columns, *place).join(F.broadcast(bitmaps), ["__file", "__bucket"], "left")
    return placed.select(*docs.columns, *(is_set(F.col(m)).alias(m) for m in marks))


def apply_decisions(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` (see :func:`mark_rows`) that ``decisions`` keeps.

    ``decisions`` has ``row_key`` (see :func:`row_key`) and a boolean ``kept`` for each
    row it judges; rows it does not name stay. Where a row is repeated exactly and only
    some copies are kept, one copy stays.
    """
    changed = materialize(
        decisions.groupBy("row_key").agg(F.count_if("kept").alias("n_kept"), F.count("*").alias("n"))
        .where("n_kept < n").select("row_key", (F.col("n_kept") == 0).alias("__dropped"), (F.col("n_kept") > 0).alias("__repeated")),
        "changed-rows",
    )
    marked = mark_rows(docs, changed, id_col, text_col)
    rest = marked.where("not __dropped and not __repeated").select(*docs.columns)
    if changed.where("__repeated").isEmpty():
        return rest
    repeats = marked.where("__repeated").withColumn("__row_key", row_key(id_col, text_col)).dropDuplicates(["__row_key"])
    return rest.unionByName(repeats.select(*docs.columns))
