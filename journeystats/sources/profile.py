"""Profile of a CSV file whose types are not known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """One row per column of a headed, comma-separated file or folder, with the type its values have.

    ``type`` is bigint if every non-empty field is a whole number of at most 64 bits,
    else double if every one is a number, else string (also if all are empty).
    ``position`` counts from 1, ``n_missing`` are empty fields, and ``mean`` is null for
    strings. All fields are read and judged in one pass, so a rare odd value is never missed.
    """
    rows = spark.read.csv(path, header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    counts = []
    for i, name in enumerate(rows.columns):
        field = F.nullif(F.col(f"`{name}`"), F.lit(""))
        counts.append(F.struct(
            F.lit(name).alias("column"), F.lit(i + 1).alias("position"),
            F.count(field).alias("filled"), F.count(F.lit(1)).alias("n_rows"),
            F.count_if(field.rlike(r"^[+-]?\d+\z") & field.try_cast("bigint").isNotNull()).alias("whole"),
            F.count_if(field.rlike(NUMBER)).alias("numbers"),
            F.avg(F.when(field.rlike(NUMBER), field.try_cast("double"))).alias("mean"),
        ))
    kind = (
        F.when(F.col("filled") == 0, "string").when(F.col("whole") == F.col("filled"), "bigint")
        .when(F.col("numbers") == F.col("filled"), "double").otherwise("string")
    )
    return rows.agg(F.array(*counts).alias("c")).select(F.inline("c")).withColumn("type", kind).select(
        "column", "position", "type", "n_rows", (F.col("n_rows") - F.col("filled")).alias("n_missing"),
        F.when(F.col("type") != "string", F.col("mean")).alias("mean"),
    )
