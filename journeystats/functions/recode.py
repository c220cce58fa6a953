"""Recoding of categorical labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeystats.sources.sinks import small_side


def binary_recode(col: Column | str, yes: str = "oui", no: str = "non") -> Column:
    """1 for exactly ``yes``, 0 for exactly ``no``, null for anything else (case and spaces count)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(yes), F.lit(1)).when(c == F.lit(no), F.lit(0)).cast("int")


def relabel_levels(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Rename levels by exact match; other values pass through and null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def one_vs_rest_code(col: Column | str, level: str, hit: int = 1, rest: int = 0) -> Column:
    """``hit`` where the column equals ``level`` and ``rest`` elsewhere (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(level), F.lit(hit)).when(c.isNotNull(), F.lit(rest))


def category_codes(df: DataFrame, col: str, out: str = "code") -> DataFrame:
    """Add ``out``: the 0-based rank of ``col`` among its distinct non-null values, null as -1.

    Levels are ordered by code point. The level table has one row per distinct
    value; it is ranked once and joined back, so the rows are never sorted, and
    stay where they are unless there are very many levels.
    """
    levels = (
        df.select(F.col(col).alias("_level"))
        .where(F.col("_level").isNotNull())
        .distinct()
        .select("_level", (F.dense_rank().over(Window.orderBy("_level")) - 1).cast("int").alias(out))
    )
    joined = df.join(small_side(levels), F.col(col) == F.col("_level"), "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(-1))).drop("_level")
